"""Jobs that derive sizes, options, variants and costs from product slots."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.fields import select_fields_with_code
from shelfwright.functions.basics import null_safe_flags
from shelfwright.operators.costs import upsert_costs
from shelfwright.operators.entries import build_entries
from shelfwright.operators.options import (
    OPTION_KEY,
    extend_sizes,
    create_missing_options,
    upsert_options,
    summarize_line_upserts,
)
from shelfwright.operators.slots import (
    find_sku_collisions,
    distinct_slots,
    deduplicate_slots,
)
from shelfwright.operators.variants import IS_REFRESHED, build_combination_keys
from shelfwright.plans.variant_refresh import refresh_variants
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Append
from shelfwright.toolkit.relational import join_lookup
from shelfwright.toolkit.workspace import run_in_parallel

# Reports only include variant IDs that existed before the job ran, so newly inserted variants get a null ID.
_KNOWN_VARIANT_ID = "if(_action = 'inserted', NULL, variant_id) AS variant_id"


def slot_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each product to one row per distinct slot, with its SKU."""
    return distinct_slots(Catalog.open(spark, data_dir)["products"], ["product_id"])


def sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slots that share a SKU and indicate which one is used for the variant."""
    return find_sku_collisions(Catalog.open(spark, data_dir)["products"])


def variant_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the variants, options and costs of all products from their stored slots."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    variants = refresh_variants(catalog, catalog["products"]).written[
        "product_variants"
    ]
    return variants.selectExpr(
        _KNOWN_VARIANT_ID,
        "default_code",
        "product_id",
        "size",
        "unit",
        "unitqty",
        "base_list_price",
        "file_id",
        "active",
        "_action AS action",
    )


def size_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new sizes from the inbox to the shared ``sizes`` lookup table."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    entries = build_entries(catalog.inbox().rows, select_fields_with_code(slots=True))
    updated_catalog = catalog.publish(
        sizes=extend_sizes(catalog.get("sizes"), catalog["product_options"], entries)
    )
    return updated_catalog.written["sizes"].selectExpr(
        "size", "_is_new AS is_new", "_n_uses AS n_entries"
    )


def attribute_line_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one active size attribute line per product with sizes into ``product_options``. Report all lines."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    options = catalog["product_options"]
    products = catalog["products"]
    catalog.publish(
        product_options=upsert_options(
            options, products, catalog.last_ids("option_id")["option_id"]
        )
    )
    return summarize_line_upserts(options, products)


def product_option_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each product's missing size options and report all options, existing and new."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    last_id = catalog.last_ids("option_id")["option_id"]
    new_options = create_missing_options(
        catalog["product_options"], catalog["products"], last_id
    )
    return catalog.publish(product_options=Append(new_options))[
        "product_options"
    ].selectExpr(
        *OPTION_KEY,
        f"if(option_id > {last_id}, NULL, option_id) AS option_id",
        "price_extra",
        *null_safe_flags("active"),
        f"option_id > {last_id} AS is_new",
    )


def variant_option_relink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all variants and report each one's linked size option and any dropped size links."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    variants = refresh_variants(catalog, catalog["products"]).written[
        "product_variants"
    ]
    return variants.filter(IS_REFRESHED).selectExpr(
        _KNOWN_VARIANT_ID,
        "default_code",
        "product_id",
        "_size_option AS size_option",
        "_dropped_sizes AS dropped_sizes",
    )


def combination_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup key that maps a shopper's selected options to a variant."""
    catalog = Catalog.open(spark, data_dir)
    return build_combination_keys(
        catalog["product_variants"], catalog["product_options"]
    )


def variant_cost_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the main company's variant costs from the inbox, joining on SKU. Other companies' costs are unchanged."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    company, last_ids = run_in_parallel(
        spark, catalog.main_company, lambda: catalog.last_ids("cost_id")
    )
    slots = deduplicate_slots(
        build_entries(catalog.inbox().rows, select_fields_with_code(slots=True))
    )
    sku_costs = slots.selectExpr("sku AS default_code", "cost")
    variants_with_cost = join_lookup(
        catalog["product_variants"], sku_costs, "default_code", "inner"
    )
    costs = upsert_costs(
        catalog["variant_costs"],
        variants_with_cost.selectExpr("variant_id", "cost"),
        company.company_id,
        last_ids["cost_id"],
    )
    return (
        catalog.publish(variant_costs=costs)
        .written["variant_costs"]
        .selectExpr(
            "variant_id",
            "company_id",
            "cost",
            "_old_cost AS old_cost",
            "_action AS action",
        )
    )
