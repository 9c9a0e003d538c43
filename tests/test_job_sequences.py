"""Tests that jobs stay correct when rerun, or run after other jobs, on the same catalog."""

import datetime

import pytest

from shelfwright.jobs import (
    documents,
    feeds,
    imports,
    retirement,
    streams,
    tables,
    variants,
)
from shelfwright.operators.purge import PURGED_TABLES
from shelfwright.schemas import IMPORTED_TABLES
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Upsert
from tests.builders import make_csv_bytes, collect_rows, make_vendor_file, write_tables
from tests.comparison import assert_same_rows

RUN_DATE = datetime.date(2026, 7, 1)
HEADER = ["CATNO", "name", "UNITQTY_1", "LIST1"]


def make_feed_row(file_id, row_no, code, price):
    return {
        "file_id": file_id,
        "row_no": row_no,
        "product_code": code,
        "name": code,
        "unitqty_1": "1",
        "list_1": price,
    }


@pytest.fixture(scope="module")
def unsplit_and_split(spark, tmp_path_factory) -> tuple[str, str]:
    """Return catalog paths before and after splitting a partially imported file; its later correction is not split."""
    files = [make_vendor_file(1, batches_done=1, run_date=RUN_DATE)]
    files += [make_vendor_file(2, file_name="x_Split_1.csv", run_date=RUN_DATE)]
    rows = [
        make_feed_row(1, 0, "EARLY", "1"),
        make_feed_row(1, 1, "BAD", "n/a"),
        make_feed_row(1, 1000, "A", "10"),
        make_feed_row(2, 0, "A", "20"),
    ]
    unsplit_dir = write_tables(
        tmp_path_factory.mktemp("unsplit"), feed_files=files, feed_rows=rows
    )
    split_dir = str(tmp_path_factory.mktemp("split"))
    assert feeds.feed_split(spark, unsplit_dir, split_dir, piece_rows=2).count() == 2
    return unsplit_dir, split_dir


@pytest.fixture
def uploads(tmp_path) -> str:
    """Build a catalog with a three-row upload and a later correction that is excluded from splitting."""
    original_csv = make_csv_bytes(
        [HEADER, *([code, code, "1", "10"] for code in "BCA")]
    )
    correction_csv = make_csv_bytes([HEADER, ["A", "A", "1", "20"]])
    files = [
        make_vendor_file(1, "upload", content=original_csv),
        make_vendor_file(
            2, "upload", file_name="x_Split_1.csv", content=correction_csv
        ),
    ]
    return write_tables(tmp_path, feed_files=files)


@pytest.mark.parametrize(
    "job", [imports.catalog_import_quarantine, imports.import_resume]
)
def test_split_then_import_matches_direct_import(
    spark, unsplit_and_split, tmp_path, job
):
    output_dirs = [tmp_path / "unsplit", tmp_path / "split"]
    assert_same_rows(
        *(
            collect_rows(job(spark, *dirs))
            for dirs in zip(unsplit_and_split, output_dirs)
        )
    )
    catalogs = [Catalog.open(spark, output_dir) for output_dir in output_dirs]
    for name in IMPORTED_TABLES:
        assert_same_rows(*(collect_rows(catalog[name]) for catalog in catalogs))
    assert catalogs[1].files_in("inbox").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        feeds.feed_row_clean,
        feeds.feed_rejects,
        feeds.completion_gate,
        feeds.last_row_wins,
        streams.stream_price_changes,
    ],
)
def test_split_does_not_change_row_reports(spark, unsplit_and_split, job):
    before, after = (
        collect_rows(job(spark, data_dir)) for data_dir in unsplit_and_split
    )
    assert before
    assert_same_rows(after, before)


def test_split_files_are_readable_as_feed_folder(spark, unsplit_and_split):
    _, split_dir = unsplit_and_split
    feed_dir = (
        Catalog.open(spark, split_dir)["piece_manifest"].first().path.rpartition("/")[0]
    )
    assert collect_rows(
        documents.feed_folder_scan(spark, split_dir, folder=feed_dir),
        "file_name",
        "row_no",
        "product_code",
    ) == [
        ("1_Split_1.csv", 0, "EARLY"),
        ("1_Split_1.csv", 1, "BAD"),
        ("1_Split_2.csv", 0, "A"),
    ]
    assert feeds.feed_split(spark, split_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        documents.document_import,
        streams.document_stream_import,
        imports.receive_then_import,
    ],
)
def test_correction_takes_precedence_after_upload_split(spark, uploads, job):
    documents.document_split(spark, uploads, uploads, piece_rows=2)
    job(spark, uploads, uploads)
    assert collect_rows(Catalog.open(spark, uploads)["products"], "name", "list_1") == [
        ("A", 20),
        ("B", 10),
        ("C", 10),
    ]


def test_upload_stream_reports_each_current_upload_once(spark, uploads):
    before = collect_rows(streams.document_stream_import(spark, uploads, uploads), "*")
    assert before == [(1, "imported", 3, 2, 2), (2, "imported", 1, 1, 1)]
    catalog = Catalog.open(spark, uploads, uploads)
    noop_upsert = Upsert(catalog["feed_files"].filter("file_id = 1"), ["file_id"])
    for _ in range(9):
        catalog = catalog.publish(feed_files=noop_upsert)
    tables.table_compact(spark, uploads, "feed_files", uploads)
    assert (
        collect_rows(streams.document_stream_import(spark, uploads, uploads), "*")
        == before
    )

    documents.document_split(spark, uploads, uploads, piece_rows=2)
    report_df = streams.document_stream_import(spark, uploads, uploads)
    assert collect_rows(report_df, "file_id", "rows_imported", "n_products") == [
        (2, 1, 1),
        (3, 2, 2),
        (4, 1, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_feed_validation,
        streams.stream_price_changes,
        streams.inbox_stream_import,
    ],
)
def test_in_place_restart_after_compaction_returns_same_report(spark, tmp_path, job):
    rows = [make_feed_row(1, 0, "A", "1"), make_feed_row(1, 1, "A", "2")]
    data_dir = write_tables(tmp_path, feed_files=[make_vendor_file(1)], feed_rows=rows)
    before = collect_rows(job(spark, data_dir, data_dir))
    tables.table_compact(spark, data_dir, "feed_rows", data_dir)
    assert collect_rows(job(spark, data_dir, data_dir)) == before != []


def test_full_stream_backfills_variants_after_product_only_stream(spark, tmp_path):
    common_fields = {"product_id": 1, "active": True}
    data_dir = write_tables(
        tmp_path,
        products=[
            {
                **common_fields,
                "product_code": "A",
                "name": "A",
                "unitqty_1": "1",
                "list_1": 5.0,
                "is_published": True,
            }
        ],
        product_variants=[
            {**common_fields, "variant_id": 1, "default_code": "A1", "lst_price": 5.0}
        ],
        feed_files=[make_vendor_file(1)],
        feed_rows=[make_feed_row(1, 0, "A", "9"), make_feed_row(1, 1, "B", "3")],
    )
    streams.inbox_stream_import(spark, data_dir, data_dir)
    streams.inbox_stream(spark, data_dir, data_dir)
    actual = collect_rows(
        Catalog.open(spark, data_dir)["product_variants"],
        "default_code",
        "lst_price",
        "active",
    )
    assert actual == [("A1", 9, True), ("B1", 3, True)]


def test_size_attribute_line_stays_active_and_retains_previous_values(spark, tmp_path):
    option = {
        "option_id": 1,
        "product_id": 1,
        "attribute_name": "Size",
        "value_name": "S",
        "line_active": False,
    }
    product = {"product_id": 1, "name": "", "size_1": "M", "unitqty_1": "1"}
    data_dir = write_tables(tmp_path, products=[product], product_options=[option])
    assert collect_rows(
        variants.attribute_line_upsert(spark, data_dir, data_dir), "action"
    ) == [("reactivated",)]
    catalog = Catalog.open(spark, data_dir, data_dir)
    catalog.publish(products=catalog["products"].replace("M", "L"))
    report_df = variants.attribute_line_upsert(spark, data_dir, data_dir)
    assert collect_rows(report_df, "action", "value_names") == [
        ("kept", ["L", "M", "S"])
    ]


def test_purge_deletes_only_reported_records_and_is_idempotent(
    spark, data_dirs, tmp_path
):
    deleted_keys = collect_rows(
        retirement.removal_purge(spark, data_dirs["messy"], tmp_path),
        "kind",
        "record_id",
    )
    before = Catalog.open(spark, data_dirs["messy"])
    after = Catalog.open(spark, tmp_path)
    for name, (kind, key) in PURGED_TABLES.items():
        retained_rows = [
            row
            for row in collect_rows(before[name])
            if (kind, row[key]) not in deleted_keys
        ]
        assert_same_rows(collect_rows(after[name]), retained_rows)
    assert retirement.removal_purge(spark, tmp_path, tmp_path).isEmpty()
