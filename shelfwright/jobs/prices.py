"""Jobs for vendors, purchase prices and selling prices."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.fields import select_fields_with_code
from shelfwright.operators.entries import build_entries
from shelfwright.operators.lookalikes import find_vendor_name_variants
from shelfwright.operators.pricing import (
    effective_prices,
    margins_by_vendor,
    set_list_prices,
    sync_shown_prices,
)
from shelfwright.operators.suppliers import (
    find_lowest_supplier_prices,
    enrich_supplier_prices,
    create_missing_vendors,
    with_sourcing,
)
from shelfwright.plans.supplier_refresh import refresh_supplier_prices
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Append
from shelfwright.toolkit.relational import aggregate, join_lookup

# Products without a source file were created manually and keep their manually set prices.
_IS_IMPORTED = "file_id IS NOT NULL"


def vendor_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a contact for each vendor name in the inbox that matches no existing partner."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    entries = build_entries(
        catalog.inbox().rows, select_fields_with_code("vendor_name")
    )
    vendors = create_missing_vendors(
        catalog["partners"], entries, catalog.last_ids("partner_id")["partner_id"]
    )
    return (
        catalog.publish(partners=Append(vendors))
        .written["partners"]
        .selectExpr(
            "name", "display_name", "partner_type", "active", "_n_uses AS n_entries"
        )
    )


def vendor_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match inbox vendor names to partner names with minor spelling differences, to prevent duplicates."""
    catalog = Catalog.open(spark, data_dir)
    return find_vendor_name_variants(
        build_entries(catalog.inbox().rows, select_fields_with_code("vendor_name")),
        catalog["partners"],
    )


def supplier_price_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the supplier prices of all imported products. New prices and vendors are reported with null IDs."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    refreshed = refresh_supplier_prices(
        catalog, catalog["products"].filter(_IS_IMPORTED)
    )
    new_vendors = refreshed.written["partners"].selectExpr(
        "partner_id", "true AS is_new_vendor"
    )
    return join_lookup(
        refreshed.written["supplier_prices"], new_vendors, "partner_id"
    ).selectExpr(
        "if(_origin = 'kept', price_id, NULL) AS price_id",
        "product_id",
        "variant_id",
        "_origin AS origin",
        "if(is_new_vendor, NULL, partner_id) AS partner_id",
        "company_id",
        "currency",
        "price",
        "vendor_product_code",
        "mfr_name",
        "mfr_num",
        "sequence_no",
        "min_qty",
        "delay",
    )


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's supplier and whether it is priced at the product or variant level."""
    catalog = Catalog.open(spark, data_dir)
    return with_sourcing(
        catalog["products"], catalog["product_variants"], catalog["partners"]
    ).selectExpr(
        "product_id",
        "partner_id",
        "n_variants",
        "n_partners",
        "if(n_offers = 1, 'product', 'variant') AS level",
    )


def supplier_price_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all supplier prices for buyers, with the vendor, catalog number and variant removal flag."""
    catalog = Catalog.open(spark, data_dir)
    enriched = enrich_supplier_prices(
        catalog["supplier_prices"],
        catalog["products"],
        catalog["product_variants"],
        catalog["partners"],
    )
    return enriched.selectExpr(
        "price_id", "vendor", "catno", "default_code", "price", "to_remove"
    )


def cheapest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main company's lowest-priced vendor for each active variant."""
    catalog = Catalog.open(spark, data_dir)
    company = catalog.main_company()
    return find_lowest_supplier_prices(
        catalog["supplier_prices"],
        catalog["product_variants"],
        company.company_id,
        company.currency,
    )


def list_price_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprice imported products: sync variant display prices to base prices and list at the lowest active one."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    products = catalog["products"].selectExpr("*", "list_price AS _old_list_price")
    variants = sync_shown_prices(
        catalog["product_variants"], products.filter(_IS_IMPORTED)
    )
    repriced = set_list_prices(products, variants, _IS_IMPORTED)
    written = catalog.publish(product_variants=variants, products=repriced).written
    synced_counts = aggregate(
        written["product_variants"].filter("_synced"),
        ["product_id"],
        n_synced="count(*)",
    )
    return (
        written["products"]
        .join(synced_counts, "product_id", "left")
        .selectExpr(
            "product_id",
            "_old_list_price AS old_list_price",
            "list_price",
            "coalesce(n_synced, 0) AS n_synced",
        )
    )


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's selling price and flag mismatches with the stored price."""
    catalog = Catalog.open(spark, data_dir)
    return effective_prices(catalog["product_variants"], catalog["products"])


def vendor_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main company's margins on active variants by vendor."""
    catalog = Catalog.open(spark, data_dir)
    return margins_by_vendor(
        catalog["products"],
        catalog["product_variants"],
        catalog["variant_costs"],
        catalog.main_company().company_id,
    )
