"""Jobs that process CSV and XLSX files.

They read the catalog's uploads or, where supported, a ``folder``. Files read from a folder are not registered
in the catalog, so their reports also include a ``file_name`` column.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwright.fields import FIELDS, SHIPPING_FIELDS, Fields
from shelfwright.functions.sheets import FILE_FORMAT, SOURCE_FILE_ID
from shelfwright.operators.ledger import withdraw_files
from shelfwright.operators.products import ProductRules
from shelfwright.plans.catalog_import import ImportOptions, run_import
from shelfwright.plans.product_import import import_products
from shelfwright.plans.receiving import ingest_files
from shelfwright.plans.splitting import split_uploads
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.documents import Documents
from shelfwright.sources.folders import list_folder
from shelfwright.sources.snapshot import Upsert
from shelfwright.toolkit.relational import assign, join_lookup


def csv_feed_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read CSV files into numbered rows of raw text. Failures are written to ``unreadable_files``."""
    return _scan(Catalog.open(spark, data_dir, output_dir), folder, "csv")


def xlsx_feed_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read each workbook's first sheet into numbered rows of text. Failures are written to ``unreadable_files``."""
    return _scan(Catalog.open(spark, data_dir, output_dir), folder, "xlsx")


def header_mapping(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report each file's column-to-field mapping, including the columns that an import ignores."""
    documents = _load_documents(Catalog.open(spark, data_dir), folder, with_rows=False)
    return _build_report(documents.columns(), documents, folder)


def upload_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each file before import, reporting 'ok' or its first validation error."""
    documents = _load_documents(Catalog.open(spark, data_dir), folder)
    return _build_report(documents.verdicts(), documents, folder)


def feed_folder_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stage files of any format and column order as one table of raw feed rows, ``staged_feed_rows``.

    Files that produced no rows are listed in ``skipped_files``.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    documents = _load_documents(catalog, folder)
    feed = documents.feed()
    skipped_files = feed.files.filter("problem IS NOT NULL").drop("batches_done")
    published = catalog.publish(staged_feed_rows=feed.rows, skipped_files=skipped_files)
    return _build_report(published["staged_feed_rows"], documents, folder)


def inbox_receive(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    output_dir: str | None = None,
    run_date: str | None = None,
    extra_fields: Fields = (),
) -> DataFrame:
    """Ingest a folder's new files into the inbox, as part of the current run or the run for ``run_date``."""
    parsed_date = datetime.date.fromisoformat(run_date) if run_date else None
    ingest_result = ingest_files(
        Catalog.open(spark, data_dir, output_dir),
        folder,
        parsed_date,
        (*FIELDS, *extra_fields),
    )
    return ingest_result.written["feed_files"].selectExpr(
        "file_id", "file_name", "run_date", "_problem AS problem"
    )


def inbox_dismiss(
    spark: SparkSession,
    data_dir: str,
    file_ids: Sequence[int],
    output_dir: str | None = None,
) -> DataFrame:
    """Remove invalid files from the inbox and their run so that the import can finish.

    Ingest their replacements first, or stale-product cleanup will retire products listed only in those files.
    All chunks of a split file are removed together.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    source_ids = catalog.files_in("inbox", file_ids).selectExpr(
        f"{SOURCE_FILE_ID} AS origin_id"
    )
    files = (
        assign(catalog["feed_files"], origin_id=SOURCE_FILE_ID)
        .join(source_ids, "origin_id", "left_semi")
        .drop("origin_id")
    )
    published = catalog.publish(feed_files=Upsert(withdraw_files(files), ["file_id"]))
    return published.written["feed_files"].selectExpr("file_id", "file_name", "folder")


def document_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    piece_rows: int = 100,
    file_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Split the selected uploads (all by default) into CSV chunks, and report the rows read back from them."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    split_result = split_uploads(
        catalog, catalog.files_in("upload", file_ids), piece_rows
    )
    records = Documents.from_bytes(split_result.written["feed_files"]).records()
    chunk_records = records.selectExpr(
        "file_id AS piece_file_id", "row_no AS row_in_piece", "headers", "cells"
    )
    # A sheet with an empty first row has zero-cell rows. CSV reads them back as one cell, so slice to the original width.
    slice_exprs = (
        f"slice({column}, 1, n_columns) AS {column}" for column in ("headers", "cells")
    )
    return join_lookup(
        chunk_records, split_result["piece_manifest"], "piece_file_id", "inner"
    ).selectExpr("file_id", "piece_no", "row_in_piece", "piece_name", *slice_exprs)


def document_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    file_ids: Sequence[int] | None = None,
    company_id: int | None = None,
) -> DataFrame:
    """Import a folder, selected uploads or all uploads, and report the outcome for each product code.

    The files are treated as partial feeds, so no products are retired.
    """
    if folder is not None and file_ids is not None:
        raise ValueError("give either a folder or the ids of uploads, not both")
    catalog = Catalog.open(spark, data_dir, output_dir)
    feed = _load_documents(catalog, folder, file_ids=file_ids).ordered_feed()
    import_result = run_import(
        catalog,
        feed,
        ImportOptions(partial=True, track_files=False, company_id=company_id),
    )
    if "products" in import_result.written:
        rejected = assign(import_result["rejected_entries"], _outcome="'rejected'")
        outcomes = import_result.written["products"].unionByName(
            rejected, allowMissingColumns=True
        )
    else:
        outcomes = assign(import_result.get("products"), _outcome="'unlisted'")
    return outcomes.filter("_outcome <> 'unlisted'").selectExpr(
        "product_code",
        "if(_outcome = 'new', NULL, product_id) AS product_id",
        "file_id",
        "_outcome AS outcome",
        "name",
        "vendor_name",
        "mfr_name",
        "upc_code",
        "list_1",
    )


def custom_field_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    extra_fields: Fields = SHIPPING_FIELDS,
    on_create: Mapping[str, str | Column] | None = None,
    on_update: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """Import products with custom fields, and set custom values on created and updated products.

    By default, this imports hazard class and weight, and sets ``review_state``.
    """
    rules = ProductRules(
        fields=(*FIELDS, *extra_fields),
        on_create={"review_state": "'to_review'"} if on_create is None else on_create,
        on_update={"review_state": "'refreshed'"} if on_update is None else on_update,
    )
    catalog = Catalog.open(spark, data_dir, output_dir)
    import_result = import_products(
        catalog, _load_documents(catalog, folder).ordered_feed(rules.fields), rules
    )
    custom_columns = dict.fromkeys(
        [*(field.name for field in extra_fields), *rules.on_create, *rules.on_update]
    )
    feed_products = import_result.written["products"].filter("_outcome <> 'unlisted'")
    return feed_products.selectExpr(
        "product_code",
        "if(_outcome = 'new', NULL, product_id) AS product_id",
        *custom_columns,
    )


def _load_documents(
    catalog: Catalog,
    folder: str | None,
    condition: str = "true",
    file_ids: Sequence[int] | None = None,
    with_rows: bool = True,
) -> Documents:
    if folder is None:
        return Documents.from_bytes(
            catalog.files_in("upload", file_ids).filter(condition), with_rows=with_rows
        )
    files = list_folder(catalog.spark, folder, catalog.last_ids("file_id")["file_id"])
    return Documents.from_folder(files.filter(condition), folder, with_rows=with_rows)


def _scan(catalog: Catalog, folder: str | None, file_format: str) -> DataFrame:
    documents = _load_documents(catalog, folder, f"{FILE_FORMAT} = '{file_format}'")
    catalog.publish(unreadable_files=documents.unreadable())
    return _build_report(documents.records(), documents, folder)


def _build_report(df: DataFrame, documents: Documents, folder: str | None) -> DataFrame:
    return df if folder is None else documents.with_names(df)
