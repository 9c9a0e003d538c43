"""Cascade-delete flagged products and variants along with their dependent records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shelfwright.toolkit.relational import assign, join_lookup

# Maps each table affected by a purge to its (record kind, primary key column).
PURGED_TABLES = {
    "products": ("product", "product_id"),
    "product_variants": ("variant", "variant_id"),
    "product_options": ("option", "option_id"),
    "variant_costs": ("cost", "cost_id"),
    "supplier_prices": ("supplier_price", "price_id"),
}


def purge(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the ``PURGED_TABLES`` after deletion, and each deleted row's ``kind``, ``record_id`` and ``reason``."""
    marked_tables = {
        name: assign(
            df,
            _reason=(
                "if(to_remove, 'flagged', NULL)"
                if "to_remove" in df.columns
                else "string(NULL)"
            ),
        )
        for name, df in tables.items()
    }
    for parent_table, child_tables in (
        ("products", ("product_variants", "product_options", "supplier_prices")),
        ("product_variants", ("variant_costs", "supplier_prices")),
    ):
        kind, key = PURGED_TABLES[parent_table]
        deleted_keys = (
            marked_tables[parent_table]
            .filter("_reason IS NOT NULL")
            .selectExpr(key, f"'{kind}_deleted' AS _cause")
        )
        for name in child_tables:
            marked_tables[name] = assign(
                join_lookup(marked_tables[name], deleted_keys, key),
                _reason="coalesce(_reason, _cause)",
            ).drop("_cause")

    audit_dfs = (
        marked_tables[name].selectExpr(
            f"'{kind}' AS kind", f"{key} AS record_id", "_reason AS reason"
        )
        for name, (kind, key) in PURGED_TABLES.items()
    )
    remaining = {
        name: df.filter("_reason IS NULL").drop("_reason")
        for name, df in marked_tables.items()
    }
    return remaining, reduce(DataFrame.union, audit_dfs).filter("reason IS NOT NULL")
