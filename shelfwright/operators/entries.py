"""Merge feed rows into entries, one per product code.

A code may appear in many rows, and a later file may contain only some columns, so each field takes its last
non-null cell in feed order (``file_id``, then ``row_no``). Each cell is stored with its position, so ``max``
selects the latest. This allows map-side aggregation even for skewed keys, and makes the result independent
of input order and batching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwright.fields import FIELDS, Fields, value_names
from shelfwright.operators.feeds import ORIGIN_KEY, ROW_KEY, get_valid_rows
from shelfwright.toolkit.relational import aggregate


def build_entries(
    rows: DataFrame, fields: Fields = FIELDS, per: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Build one entry per product code and ``per`` group from the valid raw ``rows``.

    ``file_id`` and ``row_no`` come from the entry's last row. ``extra_aggs`` are additional aggregates over its rows.
    """
    return cells_to_entries(
        get_latest_cells(rows, fields, per, **extra_aggs), fields, [*per, *extra_aggs]
    )


def get_latest_cells(
    rows: DataFrame, fields: Fields = FIELDS, per: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate like ``build_entries``, but retain each cell's position to support incremental merges."""
    origin_columns = [column for column in ORIGIN_KEY if column in rows.columns]
    position = ", ".join(
        f"{column} AS {name}"
        for column, name in zip(origin_columns or ROW_KEY, ORIGIN_KEY)
    )
    field_names = value_names(fields)
    cell_aggs = {
        name: f"max(if({name} IS NULL, NULL, struct({position}, {name} AS value)))"
        for name in field_names
    }
    valid_rows = get_valid_rows(rows, fields, [*per, *origin_columns])
    last_row = f"max(struct({position}, file_id, row_no))"
    return aggregate(
        valid_rows, [*per, "product_code"], last_row=last_row, **cell_aggs, **extra_aggs
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge partial ``get_latest_cells`` results, keeping the latest cell per product code and field."""
    latest_aggs = {
        column: f"max({column})" for column in cells.columns if column != "product_code"
    }
    return aggregate(cells, ["product_code"], **latest_aggs)


def cells_to_entries(
    cells: DataFrame, fields: Fields = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert ``get_latest_cells`` output to entries by dropping the cell positions."""
    value_exprs = (f"{name}.value AS {name}" for name in value_names(fields))
    return cells.selectExpr(
        *keep, "product_code", *value_exprs, "last_row.file_id", "last_row.row_no"
    )
