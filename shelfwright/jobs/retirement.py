"""Jobs that retire products and variants missing from vendor feeds, or preview the impact of doing so."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.fields import select_fields_with_code
from shelfwright.operators.entries import build_entries
from shelfwright.operators.feeds import resolve_origin_files
from shelfwright.operators.lookalikes import find_renumbering_candidates
from shelfwright.operators.products import get_canonical_product_ids
from shelfwright.operators.purge import PURGED_TABLES, purge
from shelfwright.operators.storefront import compute_wishlist_impact
from shelfwright.operators.sweep import (
    compare_policies,
    get_flagged_products,
    summarize_retirement_by_vendor,
    apply_stale_policy,
    with_retirement_flag,
)
from shelfwright.sources.catalog import Catalog
from shelfwright.toolkit.workspace import materialize


def stale_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Retire products and variants that are missing from both the inbox and the last completed run.

    The tables are written using ``stale_policy``. The report shows each record's state under every policy
    for comparison.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    policy = catalog.importing_company(company_id).policy(stale_policy)
    files = catalog.files_in("inbox").unionByName(catalog.last_done_files())
    current_file_ids = materialize(resolve_origin_files(files).selectExpr("file_id"))
    products = catalog["products"]
    variants = catalog["product_variants"]
    catalog.publish(
        products=apply_stale_policy(products, current_file_ids, policy),
        product_variants=apply_stale_policy(variants, current_file_ids, policy),
    )
    state_columns = ("file_id", "active", "to_remove")
    records = products.selectExpr(
        "'product' AS kind", "product_id AS record_id", *state_columns
    ).union(variants.selectExpr("'variant'", "variant_id", *state_columns))
    return compare_policies(records, current_file_ids, ["kind", "record_id"])


def sweep_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each vendor's active products an inbox import would retire, to catch missing files early."""
    catalog = Catalog.open(spark, data_dir)
    inbox = catalog.inbox()
    return summarize_retirement_by_vendor(
        catalog["products"],
        build_entries(inbox.rows, select_fields_with_code()),
        inbox.files,
    )


def renumbered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products an inbox import would retire to new entries that are likely the same item under a new code."""
    catalog = Catalog.open(spark, data_dir)
    inbox = catalog.inbox()
    products = catalog["products"]
    entries = materialize(
        build_entries(
            inbox.rows,
            select_fields_with_code("upc_code", "mfr_num", "mfr_name", "vendor_name"),
        )
    )
    new_entries = entries.join(
        get_canonical_product_ids(products), "product_code", "left_anti"
    )
    return find_renumbering_candidates(
        with_retirement_flag(products, entries, inbox.files).filter("retires"),
        new_entries,
    )


def removal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that are flagged for removal, for staff to archive or delete."""
    catalog = Catalog.open(spark, data_dir)
    return get_flagged_products(
        catalog["products"], catalog["product_variants"], catalog["feed_files"]
    )


def removal_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete flagged products and variants, cascading to options, costs and supplier prices. Report the deletions."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    remaining_by_table, deleted_records = purge(
        {name: catalog.get(name) for name in PURGED_TABLES}
    )
    catalog.publish(**remaining_by_table)
    return deleted_records


def wishlist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wishlisted variants an inbox import would drop or reprice, with the number of affected visitors."""
    catalog = Catalog.open(spark, data_dir)
    entries = build_entries(catalog.inbox().rows, select_fields_with_code(slots=True))
    return compute_wishlist_impact(
        catalog["shop_requests"], catalog["product_variants"], entries
    )
