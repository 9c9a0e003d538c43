"""Unpivot the slot columns of products, entries or cleaned feed rows into one row per slot."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfwright.fields import SLOT_NUMBERS
from shelfwright.functions.slots import differs_from_earlier_slots, sku, slot_exists
from shelfwright.toolkit.relational import aggregate, first_by, join_lookup

# Tie-break order for slots that share a SKU. The variant is built from the first slot.
_PRECEDENCE = ("product_code", "product_id", "slot_no")


def unpivot_slots(
    df: DataFrame,
    keep: Sequence[str],
    condition: Callable[[int], str] = lambda n: "true",
) -> DataFrame:
    """Return one row per existing slot that satisfies ``condition(n)``, with the ``keep`` columns. Needs no shuffle."""
    slot_structs = ", ".join(
        f"""struct(
            {n} AS slot_no, {sku(n)} AS sku, size_{n} AS size, unit_{n} AS unit, unitqty_{n} AS unitqty,
            cost_{n} AS cost, list_{n} AS list_price, {slot_exists(n)} AND {condition(n)} AS wanted)"""
        for n in SLOT_NUMBERS
    )
    return (
        df.selectExpr(*keep, f"inline(array({slot_structs}))")
        .filter("wanted")
        .drop("wanted")
    )


def distinct_slots(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Like ``unpivot_slots``, but deduplicate slots within each row, keeping the lowest slot number."""
    return unpivot_slots(df, keep, differs_from_earlier_slots)


def deduplicate_slots(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Unpivot products or entries and keep one slot per SKU within each ``partition_by`` group."""
    product_keys = [
        column for column in ("product_code", "product_id") if column in df.columns
    ]
    return first_by(
        unpivot_slots(df, [*partition_by, *product_keys, "file_id"]),
        [*partition_by, "sku"],
        *product_keys,
        "slot_no",
    )


def find_sku_collisions(products: DataFrame) -> DataFrame:
    """Return the distinct slots that share a SKU, with ``is_winner`` marking the one that takes precedence."""
    slots = distinct_slots(products, ["product_id", "product_code"])
    sort_key = f"struct({', '.join(_PRECEDENCE)})"
    sku_stats = aggregate(
        slots,
        ["sku"],
        n_slots="count(*)",
        n_products="count(DISTINCT product_id)",
        winner=f"min({sort_key})",
    )
    return join_lookup(
        slots, sku_stats.filter("n_slots > 1"), "sku", "inner"
    ).selectExpr(
        "product_id",
        "slot_no",
        "sku",
        "product_code",
        "size",
        "list_price",
        "n_slots",
        "n_products",
        f"{sort_key} <=> winner AS is_winner",
    )
