"""Ingest vendor files into the inbox."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from shelfwright.fields import FIELDS, Fields
from shelfwright.functions.sheets import SOURCE_FILE_ID
from shelfwright.operators.feeds import ORIGIN_KEY, ROW_KEY
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.documents import Documents
from shelfwright.sources.folders import list_folder
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.toolkit.relational import assign
from shelfwright.toolkit.workspace import materialize


def ingest_files(
    catalog: Catalog,
    folder: str,
    run_date: datetime.date | None = None,
    fields: Fields = FIELDS,
) -> Catalog:
    """Ingest a folder's new files and their rows into the inbox.

    Files already in the catalog, matched by name and modification time, are skipped, so a drop folder can be
    polled. An unreadable file is still registered, without rows. It then fails the import, which prevents the
    sweep from treating that file's products as stale.

    ``run_date`` defaults to the date of the run currently in the inbox, or to today if there is none.
    """
    listed_files = list_folder(
        catalog.spark, folder, catalog.last_ids("file_id")["file_id"]
    )
    existing_files = (
        catalog.get("feed_files").selectExpr("file_name", "uploaded_at").distinct()
    )
    new_files = materialize(
        listed_files.join(existing_files, ["file_name", "uploaded_at"], "left_anti")
    )
    feed = Documents.from_folder(new_files, folder).feed(fields)
    inbox_files = assign(
        new_files,
        folder="'inbox'",
        run_date=lit(run_date) if run_date else _get_current_run_date(catalog),
        batches_done="0L",
        content="CAST(NULL AS binary)",
    )
    files_with_status = inbox_files.join(
        feed.files.selectExpr("file_id", "problem AS _problem"), "file_id"
    )
    return catalog.publish(
        feed_files=Append(files_with_status), feed_rows=Append(feed.rows)
    )


def ingest_uploads(catalog: Catalog, fields: Fields = FIELDS) -> Catalog:
    """Move all uploads into the current inbox run and store their rows, keying piece rows by their source file."""
    uploads = catalog.files_in("upload")
    rows = Documents.from_bytes(uploads).ordered_feed(fields).rows
    affected_file_ids = uploads.selectExpr(
        f"explode(array(file_id, {SOURCE_FILE_ID})) AS file_id"
    )
    updated_files = assign(
        catalog["feed_files"].join(affected_file_ids, "file_id", "left_semi"),
        folder="if(is_split, folder, 'inbox')",
        run_date=_get_current_run_date(catalog),
        batches_done="0L",
    )
    rekeyed_rows = assign(rows, **dict(zip(ROW_KEY, ORIGIN_KEY))).drop(*ORIGIN_KEY)
    return catalog.publish(
        feed_files=Upsert(updated_files, ["file_id"]), feed_rows=Append(rekeyed_rows)
    )


def _get_current_run_date(catalog: Catalog) -> Column:
    inbox = catalog.get("feed_files").filter("folder = 'inbox'")
    return inbox.selectExpr("coalesce(max(run_date), current_date())").scalar()
