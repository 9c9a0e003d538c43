"""Tests for the image jobs' output tables and for the web source, using in-memory fake hosts."""

import io
import sys
import threading
import time

import pytest
from pyspark import cloudpickle

from shelfwright.jobs import images
from shelfwright.jobs.images_sql import IMAGE_IMPORT_SQL
from shelfwright.plans.image_import import load_stored_images
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.image_table import create_table_source
from shelfwright.sources.image_web import NO_RESPONSE, WebSource, is_public_host
from tests.builders import collect_rows, write_tables
from tests.comparison import assert_same_rows, run_sql

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_HEADERS = {"Content-Type": "image/png"}
HTTP_RESPONSES = {
    "https://a.example/ok": (200, PNG_HEADERS, b"picture"),
    "https://a.example/%C3%A9%20b": (200, PNG_HEADERS, b"accented"),
    "https://a.example/moved": (302, {"Location": "/ok"}, b""),
    "https://a.example/loop": (302, {"Location": "/loop"}, b""),
    "https://a.example/inward": (302, {"Location": "http://intranet/ok"}, b""),
    "https://a.example/to-file": (302, {"Location": "file://a.example/ok"}, b""),
    "https://a.example/gone": (404, PNG_HEADERS, b"sorry"),
    "https://a.example/huge": (200, PNG_HEADERS, b"x" * 101),
    "https://a.example/cut": (200, PNG_HEADERS | {"Content-Length": "50"}, b"half"),
    "http://intranet/ok": (200, PNG_HEADERS, b"secret"),
    "file://a.example/ok": (200, PNG_HEADERS, b"secret"),
}


def open_page(url, timeout):
    if url not in HTTP_RESPONSES:
        raise ConnectionRefusedError(url)
    status, headers, body = HTTP_RESPONSES[url]
    response = io.BytesIO(body)
    response.status, response.headers = status, headers
    return response


WEB_SOURCE = WebSource(
    max_bytes=100,
    allows_host=lambda host: host.endswith(".example"),
    open_url=open_page,
)


@pytest.mark.parametrize(
    ("path", "answer"),
    [
        ("ok", (200, "image/png", b"picture")),
        ("é b", (200, "image/png", b"accented")),
        ("moved", (200, "image/png", b"picture")),
        ("gone", (404, "image/png", None)),
        ("huge", (200, "image/png", None)),
        *(
            (path, NO_RESPONSE)
            for path in ("loop", "inward", "to-file", "cut", "unknown")
        ),
    ],
)
def test_download(path, answer):
    assert WEB_SOURCE.download(f"https://a.example/{path}", {}) == answer


@pytest.mark.parametrize(
    "url",
    [
        "file://a.example/ok",
        "see website",
        "https://",
        "https://[bad",
        "http://intranet/ok",
    ],
)
def test_unsafe_and_malformed_urls_return_no_response(url):
    assert WEB_SOURCE.download(url, {}) == NO_RESPONSE


@pytest.mark.parametrize("address", ["127.0.0.1", "10.1.2.3", "169.254.169.254", "::1"])
def test_rejects_private_addresses(address):
    assert not is_public_host(address)


def test_slow_host_times_out():
    def open_with_delay(url, timeout):
        time.sleep(0.05)
        return open_page(url, timeout)

    source = WebSource(timeout_seconds=0.02, allows_host=bool, open_url=open_with_delay)
    assert source.download("https://a.example/ok", {}) == NO_RESPONSE


def test_connection_limit_caps_partitions_per_host(spark):
    urls_df = spark.range(2000).selectExpr(
        "concat('https://', if(id % 2 = 0, 'Big', 'user@big'), '.example:443/', id) AS url"
    )
    partitions_df = (
        WebSource(connections_per_host=2)
        .in_lanes(urls_df)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partitions_df.count() <= 2


def test_live_download_stores_images_and_falls_back_to_logo(spark, tmp_path):
    urls = [
        "https://a.example/ok",
        "https://a.example/moved",
        "https://a.example/gone",
        None,
    ]
    products = [
        {"product_id": n, "name": "", "image_url": url, "image_updated": True}
        for n, url in enumerate(urls)
    ]
    data_dir = write_tables(
        tmp_path, products=products, companies=[{"company_id": 1, "logo": b"logo"}]
    )
    report_df = images.image_download_live(spark, data_dir, data_dir, WEB_SOURCE)
    assert collect_rows(report_df, "product_id", "n_bytes", "is_fallback") == [
        (0, 7, False),
        (1, 7, False),
        (2, 4, True),
        (3, 4, True),
    ]
    catalog = Catalog.open(spark, data_dir)
    assert collect_rows(load_stored_images(catalog), "product_id", "content") == list(
        enumerate([b"picture"] * 2 + [b"logo"] * 2)
    )
    assert catalog["image_contents"].count() == 2


def test_interrupted_image_import_resumes_with_pending_urls(spark, data_dirs, tmp_path):
    table_source = create_table_source(
        Catalog.open(spark, data_dirs["messy"])["image_sources"]
    )
    requested_urls = []

    def fail_on_second_fetch(urls_df):
        requested_urls.append(
            None if len(requested_urls) == 1 else collect_rows(urls_df, "url")
        )
        if requested_urls[-1] is None:
            raise ConnectionError
        return table_source(urls_df)

    with pytest.raises(ConnectionError):
        images.image_import(
            spark, data_dirs["messy"], tmp_path, fail_on_second_fetch, commits=2
        )
    images.image_import(spark, tmp_path, tmp_path, fail_on_second_fetch)
    before_failure, _, after_failure = requested_urls
    assert (
        before_failure
        and after_failure
        and not set(before_failure) & set(after_failure)
    )

    catalog = Catalog.open(spark, tmp_path)
    flags_df = catalog["products"].selectExpr(
        "product_id", "image_updated", "image_failed"
    )
    actual_df = catalog["product_images"].drop("error").join(flags_df, "product_id")
    assert_same_rows(
        collect_rows(actual_df), run_sql(data_dirs["messy"], IMAGE_IMPORT_SQL)
    )
    assert images.image_import(spark, tmp_path).isEmpty()


def test_selection_accepts_dataframe_of_ids(spark, data_dirs):
    ids_df = spark.createDataFrame([(0,), (0,), (3,), (1,)], "product_id bigint")
    assert collect_rows(
        images.image_import_selected(spark, data_dirs["messy"], selection=ids_df),
        "product_id",
    ) == [(0,), (3,)]


def make_pending_products(urls) -> list[dict]:
    return [
        {"product_id": n, "name": "", "image_url": url, "image_updated": True}
        for n, url in enumerate(urls)
    ]


def test_stores_error_code_for_each_fallback(spark, tmp_path):
    urls = [
        "https://a.example/ok",
        "https://a.example/huge",
        "https://a.example/gone",
        "file://a.example/ok",
        "",
    ]
    data_dir = write_tables(tmp_path, products=make_pending_products(urls))
    images.image_download_live(spark, data_dir, data_dir, WEB_SOURCE)
    errors = collect_rows(
        Catalog.open(spark, data_dir)["product_images"], "product_id", "error"
    )
    assert errors == list(
        enumerate([None, "too_large", "http_error", "bad_scheme", "no_url"])
    )


def test_mirror_serves_any_url_scheme(spark, tmp_path):
    mirror_row = {
        "url": "ftp://a.example/ok",
        "http_status": 200,
        "content_type": "image/png",
        "content": b"picture",
    }
    data_dir = write_tables(
        tmp_path,
        products=make_pending_products([mirror_row["url"], "ftp://b"]),
        image_sources=[mirror_row],
    )
    assert collect_rows(images.image_fetch(spark, data_dir), "error", "n_bytes") == [
        ("bad_scheme", None),
        (None, 7),
    ]


def test_interrupted_live_download_preserves_committed_batches(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        products=make_pending_products(f"https://a.example/{n}" for n in range(100)),
    )
    original_commit = Catalog.commit

    def commit_then_crash(catalog):
        original_commit(catalog)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Catalog, "commit", commit_then_crash)
        images.image_download_live(spark, data_dir, data_dir, WEB_SOURCE)
    n_committed = Catalog.open(spark, data_dir)["product_images"].count()
    assert (
        0
        < n_committed
        < 100
        == n_committed
        + images.image_download_live(spark, data_dir, data_dir, WEB_SOURCE).count()
    )


def test_slow_host_does_not_block_other_hosts():
    release_event = threading.Event()

    def open_when_released(url, timeout):
        assert "slow" not in url or release_event.wait(timeout)
        return open_page(url, timeout)

    source = WebSource(allows_host=bool, open_url=open_when_released)
    responses = source.download_lanes(
        [["https://slow.example/"], ["https://a.example/ok"] * 3]
    )
    assert [next(responses)[0] for _ in range(3)] == ["https://a.example/ok"] * 3
    release_event.set()
    assert list(responses) == [("https://slow.example/", NO_RESPONSE)]
