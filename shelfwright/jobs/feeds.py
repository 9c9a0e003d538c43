"""Jobs that validate, clean and profile vendor feed rows, before or independently of an import."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.fields import select_fields_with_code
from shelfwright.operators.feeds import (
    get_valid_rows,
    get_quarantined_rows,
    get_rejected_cells,
    filter_row_range,
)
from shelfwright.operators.history import entries_by_run, rows_by_run
from shelfwright.operators.ledger import (
    BATCH_ROWS,
    compute_batch_stats,
    build_file_ledger,
    run_verdicts,
)
from shelfwright.operators.quality import (
    profile_columns,
    estimate_price_quantiles,
    compute_vendor_scores,
)
from shelfwright.plans.splitting import PIECE_ROWS, split_staged_files
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Upsert
from shelfwright.toolkit.relational import assign, join_lookup


def feed_row_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid, typed feed rows to ``clean_feed_rows`` and invalid rows to ``feed_quarantine``."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    valid_rows = get_valid_rows(catalog.feed_rows())
    invalid_rows = get_quarantined_rows(catalog["feed_rows"])
    return catalog.publish(clean_feed_rows=valid_rows, feed_quarantine=invalid_rows)[
        "clean_feed_rows"
    ]


def feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every cell that would fail an import, by file and sheet row, so that vendors can fix it."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    return catalog.publish(
        feed_rejects=get_rejected_cells(catalog["feed_rows"], catalog["feed_files"])
    )["feed_rejects"]


def batch_assign(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Report the row range, row counts and commit status of each batch in each inbox file."""
    inbox = Catalog.open(spark, data_dir).inbox()
    return join_lookup(
        compute_batch_stats(inbox.rows, batch_rows=batch_rows), inbox.files, "file_id"
    ).selectExpr(
        "file_id",
        "batch_no",
        "first_row_no",
        "last_row_no",
        "n_rows",
        "n_bad",
        "batch_no < coalesce(batches_done, 0) AS committed",
    )


def feed_slice(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return the raw rows that an interrupted import has not read, starting at each inbox file's resume offset."""
    inbox = Catalog.open(spark, data_dir).inbox()
    resume_offsets = inbox.files.selectExpr(
        "file_id", f"coalesce(batches_done, 0) * {batch_rows} AS start"
    )
    return filter_row_range(
        join_lookup(inbox.scanned_rows, resume_offsets, "file_id", "inner"), "start"
    ).drop("start")


def failure_isolation(
    spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Report each file's first failing batch, the number of rows before it and the sheet row range to inspect."""
    catalog = Catalog.open(spark, data_dir)
    feed = catalog.feed(catalog["feed_files"].filter("folder IN ('inbox', 'done')"))
    return build_file_ledger(feed, batch_rows=batch_rows).selectExpr(
        "file_id",
        "if(n_rows = 0, 'empty', status) AS status",
        "n_rows",
        "rows_imported AS rows_kept",
        "failed_batch",
        "from_sheet_row",
        "to_sheet_row",
    )


def completion_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each run is complete, and move all its files to 'done' or 'inbox' accordingly."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    files = catalog["feed_files"].filter("run_date IS NOT NULL")
    staged = catalog.write(import_ledger=build_file_ledger(catalog.feed(files)))
    run_statuses = run_verdicts(staged["import_ledger"], files)
    files_with_target = join_lookup(
        files, run_statuses.selectExpr("run_date", "next_folder"), "run_date"
    )
    files_to_move = files_with_target.filter(
        "NOT folder <=> next_folder AND is_split IS NOT TRUE"
    )
    file_updates = assign(files_to_move, folder="next_folder").drop("next_folder")
    return staged.publish(
        run_verdicts=run_statuses, feed_files=Upsert(file_updates, ["file_id"])
    )["run_verdicts"]


def last_row_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed rows to one record per run and product code, with source row and file counts."""
    catalog = Catalog.open(spark, data_dir)
    report_columns = ("name", "vendor_name", "cost_1", "list_1")
    count_exprs = {"n_rows": "count(*)", "n_files": "count(DISTINCT file_id)"}
    entries = entries_by_run(
        catalog.feed_rows(),
        catalog["feed_files"],
        select_fields_with_code(*report_columns),
        **count_exprs,
    )
    return entries.selectExpr(
        "run_date",
        "product_code",
        "n_rows",
        "n_files",
        "file_id",
        "row_no",
        *report_columns,
    )


def feed_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Replace inbox files with CSV chunks of at most ``piece_rows`` rows, and return the chunk manifest."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    manifest = split_staged_files(catalog, catalog.files_in("inbox"), piece_rows)[
        "piece_manifest"
    ]
    return manifest.selectExpr(
        "file_id", "piece_no", "piece_name", "n_rows", "first_row_no", "last_row_no"
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per vendor and run, based on invalid, duplicate and incomplete rows."""
    return compute_vendor_scores(_load_rows_by_run(spark, data_dir))


def feed_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column per run to detect missing columns or cardinality drops before an import."""
    return profile_columns(_load_rows_by_run(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate list price quantiles per run and vendor category, to detect drift and set thresholds."""
    return estimate_price_quantiles(_load_rows_by_run(spark, data_dir))


def _load_rows_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog.open(spark, data_dir)
    return rows_by_run(catalog.feed_rows(), catalog["feed_files"])
