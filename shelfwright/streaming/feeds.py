"""Streaming validation and price tracking for feed rows. Rows may arrive out of order; late rows are never dropped."""

from pyspark.sql import DataFrame

from shelfwright.fields import select_fields_with_code
from shelfwright.functions.slots import is_quote
from shelfwright.operators.feeds import ROW_KEY, get_valid_rows, get_quarantined_rows
from shelfwright.operators.ledger import compute_batch_stats, aggregate_file_stats
from shelfwright.operators.slots import unpivot_slots
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.streaming.runner import run_available_now
from shelfwright.toolkit.relational import aggregate, join_lookup, repartition_if_needed


def validate_row_stream(catalog: Catalog, rows: DataFrame) -> Catalog:
    """Route rows to ``validated_rows`` or ``validation_quarantine``, and update ``validation_ledger``.

    A late invalid row can fail a previously accepted batch. Stats are therefore stored per batch, and a file's
    ledger entry is recomputed from them whenever more of its rows arrive.
    """

    def apply_batch(current: Catalog, batch: DataFrame) -> Catalog:
        staged = current.write(
            validated_rows=Append(
                get_valid_rows(repartition_if_needed(batch, ROW_KEY))
            ),
            validation_quarantine=Append(get_quarantined_rows(batch)),
            validation_tallies=Append(compute_batch_stats(batch)),
        )
        affected_ids = (
            staged.written["validation_tallies"].selectExpr("file_id").distinct()
        )
        ledger = aggregate_file_stats(
            join_lookup(
                staged["validation_tallies"], affected_ids, "file_id", "left_semi"
            )
        ).selectExpr(
            "file_id",
            "n_rows - n_bad AS n_good",
            "n_bad",
            "last_row_no",
            "failed_batch AS first_bad_batch",
            "rows_imported AS n_importable",
        )
        return staged.write(validation_ledger=Upsert(ledger, ["file_id"]))

    owned_tables = [
        "validated_rows",
        "validation_quarantine",
        "validation_tallies",
        "validation_ledger",
    ]
    return run_available_now(
        catalog, "feed_validation", rows, apply_batch, owned_tables
    )


def track_quote_stream(catalog: Catalog, rows: DataFrame) -> Catalog:
    """Maintain each SKU's last two quotes by feed order in ``latest_quotes``. A micro-batch upserts only its own SKUs.

    Spark applies the rank limit map-side, so even a heavily skewed SKU shuffles at most two rows per task.
    """

    def apply_batch(current: Catalog, quotes: DataFrame) -> Catalog:
        if "latest_quotes" in current:
            existing_quotes = current["latest_quotes"].join(
                quotes.selectExpr("sku").distinct(), "sku", "left_semi"
            )
            quotes = quotes.unionByName(
                existing_quotes.selectExpr("sku", "inline(quotes)")
            )
        rank = "row_number() OVER (PARTITION BY sku ORDER BY file_id DESC, row_no DESC)"
        latest = aggregate(
            quotes.selectExpr("*", f"{rank} AS age").filter("age <= 2"),
            ["sku"],
            quotes="sort_array(collect_list(struct(file_id, row_no, list_price)), false)",
        )
        return current.write(latest_quotes=Upsert(latest, ["sku"]))

    slots = unpivot_slots(
        get_valid_rows(rows, select_fields_with_code(slots=True)),
        ["file_id", "row_no"],
        is_quote,
    )
    quotes = slots.selectExpr("sku", "file_id", "row_no", "list_price")
    return run_available_now(
        catalog, "price_changes", quotes, apply_batch, ["latest_quotes"]
    )


def find_price_changes(latest_quotes: DataFrame) -> DataFrame:
    """Return the SKUs whose last two quotes differ in list price."""
    price_pairs = latest_quotes.selectExpr(
        "sku",
        "get(quotes, 1).list_price AS old_price",
        "quotes[0].list_price AS new_price",
        "quotes[0].file_id AS file_id",
        "quotes[0].row_no AS row_no",
    )
    changed = price_pairs.filter("old_price <> new_price")
    return changed.selectExpr(
        "sku",
        "old_price",
        "new_price",
        "new_price / old_price AS ratio",
        "file_id",
        "row_no",
    )
