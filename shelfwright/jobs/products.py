"""Product table jobs: preview and apply inbox changes, and audit the stored data."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.fields import FIELDS
from shelfwright.functions.basics import null_safe_flags
from shelfwright.operators.audit import audit_catalog
from shelfwright.operators.entries import build_entries
from shelfwright.operators.ledger import BATCH_ROWS, compute_batch_stats
from shelfwright.operators.products import (
    DROPSHIP_ROUTE,
    NEW_PRODUCT_DEFAULTS,
    ProductRules,
    classify_entries,
    defer_derivation,
    enable_dropshipping,
    compute_field_changes,
    deduplicate_products,
    build_new_products,
    count_outcomes_by_batch,
    set_aside_products,
    split_rejected,
    update_products,
)
from shelfwright.operators.same_goods import cluster_duplicate_products
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.toolkit.relational import aggregate
from shelfwright.toolkit.workspace import materialize

_FIELD_NAMES = [field.name for field in FIELDS]


def product_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the inbox's catalog numbers as new, changed or unchanged, and flag image URL changes."""
    catalog = Catalog.open(spark, data_dir)
    return classify_entries(
        build_entries(catalog.inbox().rows), catalog["products"]
    ).selectExpr(
        "product_code",
        "product_id",
        "if(product_id IS NULL, 'new', outcome) AS status",
        "image_changed",
    )


def product_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an import by listing the old and new value of every field that the inbox would change."""
    catalog = Catalog.open(spark, data_dir)
    return compute_field_changes(
        build_entries(catalog.inbox().rows), catalog["products"]
    )


def import_summary(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Count the rows for new, changed and unchanged products per inbox file and batch."""
    catalog = Catalog.open(spark, data_dir)
    rows = catalog.inbox().rows
    classified = classify_entries(build_entries(rows), catalog["products"])
    return count_outcomes_by_batch(
        compute_batch_stats(rows, batch_rows=batch_rows), classified, batch_rows
    )


def product_insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    invoice_policy: str | None = None,
    purchase_method: str | None = None,
) -> DataFrame:
    """Insert new inbox products with the import defaults. Entries without a name go to ``rejected_entries``."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    rules = ProductRules(invoice_policy=invoice_policy, purchase_method=purchase_method)
    last_id = catalog.last_ids("product_id")["product_id"]
    unmatched = materialize(
        build_new_products(
            catalog["products"], build_entries(catalog.inbox().rows), last_id, rules
        )
    )
    created, rejected = split_rejected(unmatched)
    catalog.publish(
        products=Append(defer_derivation(created)), rejected_entries=rejected
    )
    return created.selectExpr(*_FIELD_NAMES, "file_id", *NEW_PRODUCT_DEFAULTS)


def product_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update existing products from the inbox, preserving values for columns missing from the source file."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    updated = update_products(catalog["products"], build_entries(catalog.inbox().rows))
    return catalog.publish(products=defer_derivation(updated))["products"].selectExpr(
        "product_id",
        *_FIELD_NAMES,
        "file_id",
        "active",
        "is_published",
        "image_updated",
        "image_failed",
    )


def dropship_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the dropship route to imported products that lack it, since their vendor ships them."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    missing_route = catalog["products"].filter(
        f"file_id IS NOT NULL AND array_contains(routes, {DROPSHIP_ROUTE}) IS NOT TRUE"
    )
    published = catalog.publish(
        products=Upsert(enable_dropshipping(missing_route), ["product_id"])
    )
    return published.written["products"].selectExpr(
        "product_id", "product_code", "routes"
    )


def catalog_adopt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare an existing catalog for feeds: deduplicate products by catalog number and report the duplicate IDs.

    Retained products are written to ``adopted_products``, and all others to ``set_aside_products``.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    published = catalog.publish(
        adopted_products=deduplicate_products(catalog["products"]),
        set_aside_products=set_aside_products(catalog["products"]),
    )
    duplicates = published["set_aside_products"].filter("reason = 'shadowed'")
    duplicate_ids = aggregate(
        duplicates, ["product_code"], ids="sort_array(collect_list(product_id))"
    )
    return (
        published["adopted_products"]
        .join(duplicate_ids, "product_code", "left")
        .selectExpr(
            "product_code",
            "product_id",
            "name",
            *null_safe_flags("active"),
            "coalesce(ids, array()) AS shadowed_ids",
        )
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List key and referential integrity violations in the stored catalog."""
    catalog = Catalog.open(spark, data_dir)
    return audit_catalog(
        catalog["products"],
        catalog["product_variants"],
        catalog["variant_costs"],
        catalog["partners"],
    )


def same_goods_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate products using barcodes and manufacturer part numbers."""
    return cluster_duplicate_products(Catalog.open(spark, data_dir)["products"])
