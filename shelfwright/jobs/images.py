"""Product image jobs. Images are fetched from the ``image_sources`` table unless another ``source`` is given."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.basics import null_safe_flags
from shelfwright.operators.images import (
    IMAGE_BATCH_SIZE,
    NEEDS_FETCH_ON_REQUEST,
    IS_FAILED_OR_MISSING,
    IS_PENDING,
    ImageSource,
    summarize_backlog,
    fetch_images,
    summarize_host_health,
    batch_pending_products,
    resolve_requested_products,
    count_products_by_url,
)
from shelfwright.plans.image_import import download_images, drain_queue
from shelfwright.plans.product_import import import_products
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.image_table import create_table_source
from shelfwright.sources.image_web import WebSource
from shelfwright.toolkit.relational import aggregate
from shelfwright.toolkit.workspace import materialize


def image_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: ImageSource | None = None,
    commits: int = 1,
) -> DataFrame:
    """Run the scheduled image import: store each pending product's image, falling back to the company logo."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    versions = drain_queue(catalog, _resolve_image_source(source, catalog), commits)
    return reduce(
        DataFrame.union, (version.written["products"] for version in versions)
    ).selectExpr(
        "product_id",
        "image_url",
        "_image.*",
        "image_failed AS is_fallback",
        "image_updated",
        "image_failed",
    )


def image_download_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: WebSource = WebSource(),
    commits: int | None = None,
) -> DataFrame:
    """Run the scheduled image import against live vendor hosts, within the limits configured on ``source``.

    Results are committed incrementally, so an interrupted job keeps most of its downloads.
    """
    return image_import(spark, data_dir, output_dir, source, commits)


def image_import_selected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: ImageSource | None = None,
    selection: str | DataFrame = IS_FAILED_OR_MISSING,
) -> DataFrame:
    """Fetch images for selected products, bypassing the queue. Defaults to all failed or missing images.

    ``selection`` is a SQL predicate on products, or a DataFrame with a ``product_id`` column.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    products = catalog["products"]
    if isinstance(selection, str):
        selected = products.filter(selection)
    else:
        selected = products.join(
            selection.selectExpr("product_id").distinct(), "product_id", "left_semi"
        )
    return (
        download_images(catalog, selected, _resolve_image_source(source, catalog))
        .written["products"]
        .selectExpr(
            "product_id",
            "_image.image_md5",
            "image_failed AS is_fallback",
            "image_updated",
            "image_failed",
        )
    )


def image_on_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: ImageSource | None = None,
) -> DataFrame:
    """Fetch flagged or missing images requested by shoppers, including those that previously failed."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    product_requests = resolve_requested_products(
        catalog["shop_requests"], catalog["product_variants"]
    )
    request_counts = materialize(
        aggregate(
            product_requests, ["product_id"], _n_requests="count(DISTINCT request_id)"
        )
    )
    requested = catalog["products"].join(request_counts, "product_id")
    downloaded = download_images(
        catalog,
        requested.filter(NEEDS_FETCH_ON_REQUEST),
        _resolve_image_source(source, catalog),
    )

    def build_report(
        products: DataFrame, outcome_expr: str, md5_expr: str
    ) -> DataFrame:
        return products.selectExpr(
            "product_id",
            "_n_requests AS n_requests",
            f"{outcome_expr} AS outcome",
            f"{md5_expr} AS image_md5",
            *null_safe_flags("image_updated", "image_failed"),
        )

    fetched = build_report(
        downloaded.written["products"],
        "if(image_failed, 'failed', 'fetched')",
        "_image.image_md5",
    )
    return fetched.union(
        build_report(
            requested.filter(f"NOT {NEEDS_FETCH_ON_REQUEST}"), "'served'", "NULL"
        )
    )


def import_then_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: ImageSource | None = None,
) -> DataFrame:
    """Upsert products from the inbox, then fetch all pending images.

    Products are committed first, so a slow or failing host cannot block price updates.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    merged = import_products(catalog, catalog.inbox())
    downloaded = download_images(
        merged,
        merged.written["products"].filter(IS_PENDING),
        _resolve_image_source(source, catalog),
    )
    return downloaded.written["products"].selectExpr(
        "if(_outcome = 'new', NULL, product_id) AS product_id",
        "product_code",
        "image_url",
        "CASE WHEN _outcome = 'new' THEN 'new' WHEN _image_changed THEN 'url_changed' ELSE 'backlog' END AS reason",
        "image_failed",
        "_image.image_md5",
    )


def image_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: ImageSource | None = None,
) -> DataFrame:
    """Populate ``image_cache`` with the content or fetch error for every image URL in the catalog."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    fetched = fetch_images(
        count_products_by_url(catalog["products"]),
        _resolve_image_source(source, catalog),
    )
    return catalog.publish(image_cache=fetched)["image_cache"].drop("content")


def image_backlog(
    spark: SparkSession, data_dir: str, batch_size: int = IMAGE_BATCH_SIZE
) -> DataFrame:
    """Count the products, batches and distinct URLs in the image queue."""
    return summarize_backlog(Catalog.open(spark, data_dir)["products"], batch_size)


def image_batches(
    spark: SparkSession, data_dir: str, batch_size: int = IMAGE_BATCH_SIZE
) -> DataFrame:
    """Split the entire image queue into ordered batches. Batch 0 is processed next."""
    return batch_pending_products(Catalog.open(spark, data_dir)["products"], batch_size)


def image_host_health(
    spark: SparkSession, data_dir: str, source: ImageSource | None = None
) -> DataFrame:
    """Report fetch failures per image host and the number of products that would fall back to the logo."""
    catalog = Catalog.open(spark, data_dir)
    return summarize_host_health(
        catalog["products"], _resolve_image_source(source, catalog)
    )


def _resolve_image_source(source: ImageSource | None, catalog: Catalog) -> ImageSource:
    return source or create_table_source(catalog["image_sources"])
