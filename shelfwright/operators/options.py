"""Options are the attribute values that a product offers. A line groups a product's options for one attribute."""

from pyspark.sql import DataFrame

from shelfwright.functions.basics import flag
from shelfwright.functions.shop import SIZE
from shelfwright.functions.slots import SLOT_SIZES, any_slot
from shelfwright.toolkit.numbering import with_new_ids
from shelfwright.toolkit.relational import aggregate, assign, join_lookup

LINE_KEY = ["product_id", "attribute_name"]
OPTION_KEY = [*LINE_KEY, "value_name"]

_HAS_SIZES = any_slot(lambda n: f"size_{n} <> ''")


def extend_sizes(
    known_sizes: DataFrame, options: DataFrame, products: DataFrame
) -> DataFrame:
    """Extend the size lookup table with sizes from existing options and from the slots of ``products``.

    ``_is_new`` flags sizes found only in slots, and ``_n_uses`` counts the products with a slot of that size.
    """
    option_sizes = options.filter(f"attribute_name = {SIZE}").selectExpr(
        "value_name AS size"
    )
    existing_sizes = known_sizes.union(option_sizes).selectExpr("size", "true AS known")
    slot_sizes = products.selectExpr(f"explode({SLOT_SIZES}) AS size", "false AS known")
    return aggregate(
        existing_sizes.union(slot_sizes),
        ["size"],
        _is_new="NOT bool_or(known)",
        _n_uses="count_if(NOT known)",
    )


def derive_size_options(products: DataFrame) -> DataFrame:
    """Derive size options from product slots. A blank size is included only if the product also has a non-blank one."""
    return products.filter(_HAS_SIZES).selectExpr(
        "product_id",
        f"{SIZE} AS attribute_name",
        f"explode({SLOT_SIZES}) AS value_name",
    )


def create_missing_options(
    options: DataFrame, products: DataFrame, last_id: int
) -> DataFrame:
    """Create option rows for product sizes that have no existing option, whether active or inactive."""
    missing = derive_size_options(products).join(options, OPTION_KEY, "left_anti")
    return with_new_ids(missing, "option_id", OPTION_KEY, last_id).selectExpr(
        "option_id",
        *OPTION_KEY,
        "0D AS price_extra",
        "true AS active",
        "true AS line_active",
    )


def upsert_options(options: DataFrame, products: DataFrame, last_id: int) -> DataFrame:
    """Return the option table with missing size options inserted and the size lines of ``products`` activated."""
    sized_products = products.filter(_HAS_SIZES).selectExpr(
        "product_id", "true AS has_sizes"
    )
    reactivated = assign(
        join_lookup(options, sized_products, "product_id"),
        line_active=flag(f"line_active OR (has_sizes AND attribute_name = {SIZE})"),
    )
    inserts = create_missing_options(options, products, last_id)
    return reactivated.selectExpr(*options.columns).unionByName(
        inserts, allowMissingColumns=True
    )


def summarize_line_upserts(options: DataFrame, products: DataFrame) -> DataFrame:
    """Return the state of every line after ``upsert_options``, including its ``value_names``.

    A line's ``action`` is 'inserted', 'reactivated' or 'kept'. Values are never removed.
    """
    existing = options.selectExpr(
        *OPTION_KEY, f"{flag('line_active')} AS was_active", "false AS wanted"
    )
    incoming = derive_size_options(products).selectExpr(
        "*", "CAST(NULL AS boolean) AS was_active", "true AS wanted"
    )
    return aggregate(
        existing.union(incoming),
        LINE_KEY,
        active="bool_or(wanted OR was_active)",
        value_names="sort_array(collect_set(value_name))",
        action="""CASE WHEN count(was_active) = 0 THEN 'inserted'
                       WHEN bool_or(wanted) AND NOT bool_or(was_active) THEN 'reactivated'
                       ELSE 'kept' END""",
    )


def explode_variant_links(variants: DataFrame) -> DataFrame:
    """Return one row per variant and distinct linked option."""
    return variants.selectExpr(
        "variant_id", "product_id", "inline(array_distinct(linked_options))"
    )


def get_selectable_options(options: DataFrame, variants: DataFrame) -> DataFrame:
    """Return active options linked to at least one active variant, with the count of those variants."""
    variant_counts = aggregate(
        explode_variant_links(variants.filter("active")),
        OPTION_KEY,
        n_variants="count(*)",
    )
    return (
        options.filter("active")
        .join(variant_counts, OPTION_KEY)
        .selectExpr("option_id", *OPTION_KEY, "n_variants")
    )
