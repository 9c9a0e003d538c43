"""Operators for product variants. A variant is an orderable form of a product, identified by its SKU."""

from pyspark.sql import DataFrame

from shelfwright.functions.basics import flag
from shelfwright.functions.shop import LINKED_SIZES, SIZE
from shelfwright.functions.slots import SLOT_SKUS
from shelfwright.operators.options import OPTION_KEY, explode_variant_links
from shelfwright.operators.products import IS_TOUCHED
from shelfwright.operators.slots import deduplicate_slots
from shelfwright.toolkit.numbering import with_new_ids
from shelfwright.toolkit.relational import aggregate, assign, join_lookup

# Predicate on the output of upsert_variants that matches updated and inserted rows.
IS_REFRESHED = "_action <> 'kept'"

_COMBINATION_KEY = "array_join(CAST(option_ids AS array<string>), ',')"


def upsert_variants(
    variants: DataFrame, products: DataFrame, last_id: int
) -> DataFrame:
    """Upsert the deduplicated slots of ``products`` into the variant table, keyed by SKU.

    An existing SKU is activated and updated with the slot's size, price and file; its parent product, unit and
    quantity are unchanged. A new SKU is inserted as a new variant. ``_action`` is 'updated', 'inserted' or
    'kept', and ``_cost`` is the slot's cost.
    """
    slots = deduplicate_slots(products).withColumnRenamed("sku", "default_code")
    updates = slots.selectExpr(
        "default_code", "struct(size, list_price, cost, file_id) AS slot"
    )
    existing_variants = assign(
        join_lookup(variants, updates, "default_code"),
        size="if(slot IS NULL, size, slot.size)",
        base_list_price="if(slot IS NULL, base_list_price, slot.list_price)",
        file_id="if(slot IS NULL, file_id, slot.file_id)",
        active=f"slot IS NOT NULL OR {flag('active')}",
        to_remove=flag("to_remove"),
    ).selectExpr(
        *variants.columns,
        "if(slot IS NULL, 'kept', 'updated') AS _action",
        "slot.cost AS _cost",
    )
    unmatched_slots = slots.join(
        variants.selectExpr("default_code").distinct(), "default_code", "left_anti"
    )
    new_variants = with_new_ids(
        unmatched_slots, "variant_id", ["default_code"], last_id
    ).selectExpr(
        "variant_id",
        "product_id",
        "default_code",
        "size",
        "unit",
        "unitqty",
        "list_price AS base_list_price",
        "list_price AS lst_price",
        "true AS active",
        "false AS to_remove",
        "file_id",
        "'inserted' AS _action",
        "cost AS _cost",
    )
    return existing_variants.unionByName(new_variants, allowMissingColumns=True)


def propagate_product_changes(
    variants: DataFrame, merged_products: DataFrame
) -> DataFrame:
    """Propagate the results of a product merge to upserted ``variants``.

    Variants of new and changed products are reset to their base price and flagged with ``_owner_touched``.
    Active variants of unchanged products inherit the product's ``file_id`` if its slots still list their SKU,
    so that the sweep does not treat them as stale.
    """
    parent_products = merged_products.filter("_outcome <> 'unlisted'").selectExpr(
        "product_id",
        f"struct({IS_TOUCHED} AS touched, file_id, {SLOT_SKUS} AS skus) AS owner",
    )
    is_still_listed = (
        "NOT owner.touched AND active AND array_contains(owner.skus, default_code)"
    )
    return assign(
        join_lookup(variants, parent_products, "product_id"),
        file_id=f"if(NOT {IS_REFRESHED} AND {is_still_listed}, owner.file_id, file_id)",
        lst_price="if(owner.touched, base_list_price, lst_price)",
    ).selectExpr(*variants.columns, f"{flag('owner.touched')} AS _owner_touched")


def build_combination_keys(variants: DataFrame, options: DataFrame) -> DataFrame:
    """Build each linked variant's combination key: its option ids, sorted ascending and comma-separated."""
    return _resolve_links(variants, options).selectExpr(
        "variant_id",
        "bigint(size(option_ids)) AS n_options",
        f"{_COMBINATION_KEY} AS combination_indices",
    )


def link_refreshed_variants(variants: DataFrame, options: DataFrame) -> DataFrame:
    """Link updated and inserted ``variants`` to their current size option and recompute their combination key.

    All previous size links are removed, and the new one is added only if the product has that size option.
    ``_size_option`` is the linked size, and ``_dropped_sizes`` lists the sizes that were unlinked.
    """
    refreshed = variants.filter(IS_REFRESHED)
    links_without_size = f"filter(coalesce(linked_options, array()), link -> NOT link.attribute_name <=> {SIZE})"
    links_with_size = f"concat({links_without_size}, array(struct({SIZE} AS attribute_name, size AS value_name)))"
    resolved_links = _resolve_links(
        assign(refreshed, linked_options=links_with_size), options
    )
    linked = assign(
        refreshed.join(resolved_links, "variant_id", "left"),
        linked_options=f"if(_size_option IS NULL, {links_without_size}, {links_with_size})",
        combination_indices=_COMBINATION_KEY,
        _dropped_sizes=f"sort_array(array_except({LINKED_SIZES}, array(_size_option)))",
    )
    return variants.filter(f"NOT {IS_REFRESHED}").unionByName(
        linked.drop("option_ids"), allowMissingColumns=True
    )


def count_variants(variants: DataFrame) -> DataFrame:
    """Count total and active variants for each product that has any."""
    return aggregate(
        variants,
        ["product_id"],
        n_variants="count(*)",
        n_active_variants="count_if(active)",
    )


def _resolve_links(variants: DataFrame, options: DataFrame) -> DataFrame:
    """Join each variant's links to its product's options and return the matched option ids and size."""
    matched = join_lookup(
        explode_variant_links(variants),
        options.selectExpr(*OPTION_KEY, "option_id"),
        OPTION_KEY,
        "inner",
    )
    return aggregate(
        matched,
        ["variant_id"],
        option_ids="sort_array(collect_list(option_id))",
        _size_option=f"max(if(attribute_name = {SIZE}, value_name, NULL))",
    )
