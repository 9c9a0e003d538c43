"""Streaming jobs must reach the same final state regardless of input batching or restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from shelfwright.jobs import documents, feeds, streams, streams_sql
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.image_table import create_table_source
from tests.builders import append_rows, make_csv_bytes, collect_rows, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.messy_catalog import generate_messy_tables


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.inbox_stream_import, "feed_rows", streams_sql.INBOX_STREAM_IMPORT_SQL),
        (
            streams.stream_feed_validation,
            "feed_rows",
            streams_sql.STREAM_FEED_VALIDATION_SQL,
        ),
        (
            streams.stream_price_changes,
            "feed_rows",
            streams_sql.STREAM_PRICE_CHANGES_SQL,
        ),
        (
            streams.stream_hidden_cart_hourly,
            "shop_requests",
            streams_sql.STREAM_HIDDEN_CART_HOURLY_SQL,
        ),
        (
            streams.stream_image_requests,
            "shop_requests",
            streams_sql.STREAM_IMAGE_REQUESTS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, tmp_path, monkeypatch, job, table, statement
):
    tables = generate_messy_tables(seed=6)
    rows = tables[table]
    data_dir = write_tables(tmp_path / "in", **tables | {table: rows[::3]})
    output_dir = tmp_path / "out"
    job(spark, data_dir, output_dir)

    append_rows(data_dir, table, rows[1::3])
    append_rows(data_dir, table, rows[2::3], days_old=30)
    original_commit = Catalog.commit

    def commit_then_crash(catalog, **kwargs):
        original_commit(catalog, **kwargs)
        raise ConnectionError(
            "lost after the tables were committed, before the offsets were"
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Catalog, "commit", commit_then_crash)
        job(spark, data_dir, output_dir, files_per_batch=1)
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1).toArrow(),
        run_sql(data_dir, statement),
    )


def test_validation_routes_each_row_exactly_once_with_interleaved_jobs(
    spark, data_dirs, tmp_path
):
    streams.stream_feed_validation(spark, data_dirs["messy"], tmp_path)
    for other_job in (feeds.feed_row_clean, streams.inbox_stream_import):
        other_job(spark, data_dirs["messy"], tmp_path)
        streams.stream_feed_validation(spark, data_dirs["messy"], tmp_path)
    feeds.feed_row_clean(spark, tmp_path, tmp_path)
    catalog = Catalog.open(spark, tmp_path)
    tables = ("validated_rows", "validation_quarantine")
    routed_keys = [
        key
        for table in tables
        for key in collect_rows(catalog[table], "file_id", "row_no")
    ]
    assert Counter(routed_keys) == Counter(
        collect_rows(catalog["feed_rows"], "file_id", "row_no")
    )


def test_each_url_is_fetched_once_across_restarts(spark, tmp_path):
    tables = generate_messy_tables(seed=6)
    requests = tables["shop_requests"]
    data_dir = write_tables(tmp_path, **tables | {"shop_requests": requests[::2]})
    fetched_urls = []

    def recording_source(urls_df):
        fetched_urls.extend(collect_rows(urls_df, "url"))
        return create_table_source(Catalog.open(spark, data_dir)["image_sources"])(
            urls_df
        )

    streams.stream_image_requests(spark, data_dir, data_dir, source=recording_source)
    append_rows(data_dir, "shop_requests", requests[1::2])
    report_df = streams.stream_image_requests(
        spark, data_dir, data_dir, source=recording_source
    )
    assert sorted(fetched_urls) == sorted(collect_rows(report_df, "url"))


def test_stream_ingests_new_inbox_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "catalog")
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    for code in ("P1", "P2"):
        (landing_dir / f"{code}.csv").write_bytes(
            make_csv_bytes([["CATNO", "name"], [code, "Flask"]])
        )
        received_df = documents.inbox_receive(
            spark, data_dir, str(landing_dir), data_dir
        )
        assert collect_rows(received_df, "file_name") == [(f"{code}.csv",)]
        report_df = streams.inbox_stream_import(spark, data_dir, tmp_path / "out")
    assert collect_rows(report_df, "product_code", "active") == [
        ("P1", True),
        ("P2", True),
    ]


def test_stream_restart_raises_when_checkpoint_is_missing(spark, data_dirs, tmp_path):
    catalog = Catalog.open(spark, data_dirs["messy"], tmp_path)
    catalog.commit(**{f"{catalog.output_dir}/_streams/price_changes": 7})
    with pytest.raises(FileNotFoundError):
        streams.stream_price_changes(spark, data_dirs["messy"], tmp_path)
