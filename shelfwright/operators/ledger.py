"""The file ledger, which tracks the import status and progress of each vendor file.

Rows are grouped into fixed-size batches. An invalid row fails its batch and the rest of its file; earlier batches
and other files are unaffected.
"""

from pyspark.sql import DataFrame

from shelfwright.fields import FIELDS, Fields
from shelfwright.functions.basics import batch_number
from shelfwright.functions.sheets import SOURCE_FILE_ID
from shelfwright.operators.feeds import (
    SHEET_ROW_OFFSET,
    Feed,
    valid_row_expr,
    filter_row_range,
)
from shelfwright.toolkit.relational import aggregate, assign, join_lookup
from shelfwright.toolkit.workspace import materialize

BATCH_ROWS = 1000


def compute_batch_stats(
    rows: DataFrame, fields: Fields = FIELDS, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Compute the row count, invalid row count and row number range per file and batch."""
    flagged_rows = rows.selectExpr(
        "file_id",
        "row_no",
        f"{batch_number('row_no', batch_rows)} AS batch_no",
        f"{valid_row_expr(fields)} AS good",
    )
    return aggregate(
        flagged_rows,
        ["file_id", "batch_no"],
        n_rows="count(*)",
        n_bad="count_if(NOT good)",
        first_row_no="min(row_no)",
        last_row_no="max(row_no)",
    )


def aggregate_file_stats(
    batch_stats: DataFrame, first_batch: str = "0", is_failed: str = "n_bad > 0"
) -> DataFrame:
    """Aggregate batch stats per file. Batches count as imported from ``first_batch`` until one matches ``is_failed``."""
    failed_batches = batch_stats.filter(f"batch_no >= {first_batch} AND {is_failed}")
    first_failures = aggregate(
        failed_batches, ["file_id"], failed_batch="min(batch_no)"
    )
    is_imported = (
        f"batch_no >= {first_batch} AND coalesce(batch_no < failed_batch, true)"
    )
    return aggregate(
        join_lookup(batch_stats, first_failures, "file_id"),
        ["file_id"],
        n_rows="sum(n_rows)",
        n_bad="sum(n_bad)",
        last_row_no="max(last_row_no)",
        failed_batch="min(failed_batch)",
        rows_skipped=f"sum(if(batch_no < {first_batch}, n_rows, 0))",
        rows_imported=f"sum(if({is_imported}, n_rows, 0))",
        last_batch=f"max(if({is_imported}, batch_no, NULL))",
    )


def build_file_ledger(
    feed: Feed,
    fields: Fields = FIELDS,
    batch_rows: int = BATCH_ROWS,
    resume: bool = False,
    quarantine: bool = False,
) -> DataFrame:
    """Return one row per file with its status and the batch range to import, [``first_batch``, ``batches_done``).

    With ``resume``, batches before the file's cursor are skipped. With ``quarantine``, a file does not fail
    for being empty or containing invalid rows.
    """
    cursor = "coalesce(batches_done, 0)" if resume else "0L"
    files = feed.files.selectExpr(
        "file_id", "file_name", "problem", f"{cursor} AS first_batch"
    )
    batch_stats = materialize(compute_batch_stats(feed.rows, fields, batch_rows))
    if resume:
        batch_stats = join_lookup(batch_stats, files, "file_id", "inner")
    file_stats = aggregate_file_stats(
        batch_stats,
        "first_batch" if resume else "0",
        "false" if quarantine else "n_bad > 0",
    )
    row_error = "CASE WHEN n_rows IS NULL THEN 'no_rows' WHEN failed_batch IS NOT NULL THEN 'bad_rows' END"
    error = "problem" if quarantine else f"coalesce(problem, {row_error})"
    return files.join(file_stats, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        f"if({error} IS NULL, 'imported', 'failed') AS status",
        f"{error} AS error",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(rows_skipped, 0) AS rows_skipped",
        "coalesce(rows_imported, 0) AS rows_imported",
        "coalesce(n_rows - rows_skipped - rows_imported, 0) AS rows_left",
        "first_batch",
        "coalesce(last_batch + 1, first_batch) AS batches_done",
        "failed_batch",
        f"failed_batch * {batch_rows} + {SHEET_ROW_OFFSET} AS from_sheet_row",
        f"(failed_batch + 1) * {batch_rows} + {SHEET_ROW_OFFSET} AS to_sheet_row",
    )


def get_accepted_rows(
    feed: Feed, ledger: DataFrame, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return the rows in the batches that the ledger marks for import."""
    batch_ranges = ledger.filter("rows_imported > 0").selectExpr(
        "file_id", "first_batch", "batches_done"
    )
    rows = join_lookup(feed.scanned_rows, batch_ranges, "file_id", "inner")
    accepted = filter_row_range(
        rows, f"first_batch * {batch_rows}", f"batches_done * {batch_rows}"
    )
    return accepted.drop("first_batch", "batches_done")


def advance_file_cursors(
    files: DataFrame, ledger: DataFrame, file_away: bool
) -> DataFrame:
    """Return the ledger's files and their parts with updated cursors, archived to 'done' if ``file_away`` is set."""
    cursors = ledger.selectExpr("file_id AS origin_id", "batches_done AS cursor")
    imported = assign(files, origin_id=SOURCE_FILE_ID).join(cursors, "origin_id")
    return assign(
        imported, batches_done="cursor", folder="'done'" if file_away else "folder"
    ).select(files.columns)


def withdraw_files(files: DataFrame) -> DataFrame:
    """Move files to 'done' and clear their ``run_date``, so that their rows are neither imported nor reported."""
    return assign(files, folder="'done'", run_date="CAST(NULL AS date)")


def run_verdicts(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize file statuses per run. A run is eligible for the sweep and archiving only if no file failed."""
    run_stats = aggregate(
        ledger.join(files.selectExpr("file_id", "run_date"), "file_id"),
        ["run_date"],
        n_files="count(*)",
        n_failed="count_if(status = 'failed')",
        n_rows="sum(n_rows)",
        first_failed_file="min(if(status = 'failed', file_id, NULL))",
    )
    return run_stats.selectExpr(
        "*",
        "n_failed = 0 AS may_sweep",
        "if(n_failed = 0, 'done', 'inbox') AS next_folder",
    )
