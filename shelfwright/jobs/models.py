"""Jobs that train models on the catalog. Each also reports held-out predictions for evaluating accuracy."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.learning.labels import predict_labels, train_label_model, with_label
from shelfwright.learning.prices import estimate_prices
from shelfwright.sources.catalog import Catalog
from shelfwright.toolkit.relational import repartition_if_needed


def shop_category_suggest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a shop category for uncategorized products, and save the model as ``shop_category_model``."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    suggestions = _train_and_predict(
        catalog, "get(category_ids, 0)", "shop_category_model"
    )
    return suggestions.selectExpr(
        "product_id", "role", "label AS actual", "predicted AS suggested", "confidence"
    )


def unspsc_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing UNSPSC commodity codes, and save the model as ``unspsc_model``."""
    predictions = _train_and_predict(
        Catalog.open(spark, data_dir, output_dir), "unspsc", "unspsc_model"
    )
    return predictions.selectExpr("product_id", "role", "label AS actual", "predicted")


def list_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price from its text to detect outliers such as misplaced decimal points."""
    return estimate_prices(Catalog.open(spark, data_dir)["products"])


def _train_and_predict(
    catalog: Catalog, label_expr: str, model_table: str
) -> DataFrame:
    products = with_label(
        repartition_if_needed(catalog["products"], ["product_id"]), label_expr
    )
    published = catalog.publish(
        **{model_table: train_label_model(products.filter("role = 'training'"))}
    )
    return predict_labels(products.filter("role <> 'training'"), published[model_table])
