"""Streaming imports that merge feed rows and vendor files into the catalog.

Arrival order may differ from feed order, so each stream maintains a state table with the latest cell and its
position for each product code and field. Each micro-batch is written to that table first, and the catalog is
derived from it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfwright.functions.sheets import SOURCE_FILE_ID
from shelfwright.operators.entries import (
    cells_to_entries,
    get_latest_cells,
    merge_cells,
)
from shelfwright.operators.feeds import (
    ROW_KEY,
    get_quarantined_rows,
    resolve_origin_files,
)
from shelfwright.operators.ledger import (
    get_accepted_rows,
    advance_file_cursors,
    compute_batch_stats,
    build_file_ledger,
)
from shelfwright.operators.products import defer_derivation, merge_products
from shelfwright.operators.sweep import apply_stale_policy
from shelfwright.plans.catalog_import import NEW_IDS, apply_entries, swept
from shelfwright.sources.catalog import Catalog, Company
from shelfwright.sources.documents import Documents
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.streaming.runner import run_available_now, stream_key
from shelfwright.toolkit.relational import (
    aggregate,
    assign,
    join_lookup,
    repartition_if_needed,
)
from shelfwright.toolkit.workspace import materialize


class ImportResult(NamedTuple):
    """The catalog after a streaming import, and the maximum product ID when the stream first started."""

    catalog: Catalog
    last_old_id: int

    def products(self) -> DataFrame:
        """Return all products, with ``is_new`` flagging those created since the stream first started."""
        return assign(
            self.catalog["products"], is_new=f"product_id > {self.last_old_id}"
        )


def merge_row_stream(
    catalog: Catalog, rows: DataFrame, files: DataFrame, stale_policy: str
) -> ImportResult:
    """Merge the streamed feed rows that belong to ``files`` into the products, then apply the stale policy.

    Each micro-batch upserts only the affected products. The stale policy runs at the end, because applying it
    per micro-batch would retire products whose rows have not arrived yet.
    """
    inbox_ids = resolve_origin_files(files).selectExpr("file_id")
    writer = _ProductWriter(catalog, "product_stream_cells")
    catalog, initial_max_id = _checkpoint_initial_max_id(
        catalog, "product_stream", writer.last_id
    )

    def apply_batch(current: Catalog, batch: DataFrame) -> Catalog:
        quarantined = Append(get_quarantined_rows(batch))
        return writer.merge(
            current,
            repartition_if_needed(batch, ROW_KEY),
            product_stream_quarantine=quarantined,
        )

    owned_tables = ["product_stream_cells", "product_stream_quarantine"]
    updated = run_available_now(
        catalog,
        "product_stream",
        join_lookup(rows, inbox_ids, "file_id", "left_semi"),
        apply_batch,
        owned_tables,
    )
    if not inbox_ids.isEmpty():
        updated = updated.publish(
            products=apply_stale_policy(updated["products"], inbox_ids, stale_policy)
        )
    return ImportResult(updated, initial_max_id)


def import_row_stream(
    catalog: Catalog,
    rows: DataFrame,
    files: DataFrame,
    company: Company,
    stale_policy: str,
) -> ImportResult:
    """Run the full import on the streamed feed rows that belong to ``files``, then mark the files as done.

    Each micro-batch only validates its rows and reduces them to cells. Variants and prices depend on all rows, so
    they are derived once the stream finishes. The result matches the batch import with invalid rows quarantined.
    """
    pending_files = files.join(
        catalog.files_in("done").selectExpr("file_id"), "file_id", "left_anti"
    )
    inbox_ids = materialize(
        pending_files.selectExpr(f"{SOURCE_FILE_ID} AS file_id").distinct()
    )
    last_ids = catalog.last_ids(*NEW_IDS)
    catalog, initial_max_id = _checkpoint_initial_max_id(
        catalog, "import_stream", last_ids["product_id"]
    )

    def apply_batch(current: Catalog, batch: DataFrame) -> Catalog:
        # Store cells per file, in case a file is dismissed before the stream finishes.
        cells = get_latest_cells(
            assign(repartition_if_needed(batch, ROW_KEY), in_file="file_id"),
            per=["in_file"],
        )
        return current.write(
            import_stream_cells=Append(cells.withColumnRenamed("in_file", "file_id")),
            import_stream_tallies=Append(compute_batch_stats(batch)),
            import_stream_quarantine=Append(get_quarantined_rows(batch)),
        )

    state_tables = ["import_stream_cells", "import_stream_tallies"]
    inbox_rows = join_lookup(rows, inbox_ids, "file_id", "left_semi")
    updated = run_available_now(
        catalog,
        "import_stream",
        inbox_rows,
        apply_batch,
        [*state_tables, "import_stream_quarantine"],
    )
    if inbox_ids.isEmpty() or "import_stream_cells" not in updated:
        return ImportResult(updated, initial_max_id)

    cells = join_lookup(
        updated["import_stream_cells"], inbox_ids, "file_id", "left_semi"
    ).drop("file_id")
    staged, tables = apply_entries(
        updated, materialize(cells_to_entries(merge_cells(cells))), company, last_ids
    )
    batch_stats = inbox_ids.join(updated["import_stream_tallies"], "file_id", "left")
    cursors = aggregate(
        batch_stats, ["file_id"], batches_done="coalesce(max(batch_no) + 1, 0)"
    )
    file_updates = Upsert(
        advance_file_cursors(pending_files, cursors, file_away=True), ["file_id"]
    )
    final_catalog = staged.write(
        **swept(tables, inbox_ids, stale_policy), feed_files=file_updates
    )
    return ImportResult(final_catalog.without(*state_tables).commit(), initial_max_id)


def import_file_stream(
    catalog: Catalog, files: DataFrame, uploads: DataFrame
) -> ImportResult:
    """Merge the streamed CSV and XLSX files that are still in ``uploads`` into the products.

    Each file is recorded in ``document_ledger``, and files already recorded there are skipped.
    """
    writer = _ProductWriter(catalog, "document_cells")
    catalog, initial_max_id = _checkpoint_initial_max_id(
        catalog, "document_import", writer.last_id
    )

    def apply_batch(current: Catalog, batch: DataFrame) -> Catalog:
        if "document_ledger" in current:
            batch = materialize(
                batch.join(current["document_ledger"], "file_id", "left_anti"),
                bulky=True,
            )
        feed = Documents.from_bytes(batch).ordered_feed()
        staged = current.write(document_ledger=Append(build_file_ledger(feed)))
        return writer.merge(
            staged, get_accepted_rows(feed, staged.written["document_ledger"])
        )

    pending_files = files.join(uploads.selectExpr("file_id"), "file_id", "left_semi")
    owned_tables = ["document_cells", "document_ledger"]
    return ImportResult(
        run_available_now(
            catalog, "document_import", pending_files, apply_batch, owned_tables
        ),
        initial_max_id,
    )


def _checkpoint_initial_max_id(
    catalog: Catalog, stream_name: str, current_max_id: int
) -> tuple[Catalog, int]:
    """Store the maximum product ID from the stream's first start alongside its progress metadata."""
    metadata_key = f"{stream_key(catalog, stream_name)}.last_old_id"
    initial_max_id = catalog.notes.get(metadata_key, current_max_id)
    return catalog.noting(**{metadata_key: initial_max_id}), initial_max_id


class _ProductWriter:
    """Upserts the products of each micro-batch and tracks the maximum product ID across batches."""

    def __init__(self, catalog: Catalog, cells_table: str) -> None:
        self.last_id = catalog.last_ids("product_id")["product_id"]
        self._cells_table = cells_table

    def merge(
        self, catalog: Catalog, rows: DataFrame, **other_changes: Append
    ) -> Catalog:
        if "products" in catalog.written:
            max_written_id = (
                catalog.written["products"].selectExpr("max(product_id)").first()[0]
            )
            self.last_id = max(self.last_id, max_written_id or 0)
        cells = get_latest_cells(rows)
        if self._cells_table in catalog:
            existing_cells = catalog[self._cells_table].join(
                cells, "product_code", "left_semi"
            )
            cells = merge_cells(existing_cells.unionByName(cells))
        staged = catalog.write(
            **{self._cells_table: Upsert(cells, ["product_code"])}, **other_changes
        )

        entries = cells_to_entries(staged.written[self._cells_table])
        affected = join_lookup(
            staged.get("products"),
            entries.selectExpr("product_code"),
            "product_code",
            "left_semi",
        )
        merged = defer_derivation(merge_products(affected, entries, self.last_id))
        return staged.write(
            products=Upsert(
                merged.filter("_outcome NOT IN ('unlisted', 'rejected')"),
                ["product_id"],
            )
        )
