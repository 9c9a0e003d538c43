"""Tests for the catalog tables written by the smaller jobs, rather than the reports they return."""

import hashlib

import pytest

from shelfwright.jobs import feeds, images, prices, products
from shelfwright.sources.catalog import Catalog
from tests.builders import collect_rows
from tests.comparison import assert_same_rows


def test_rebuilt_supplier_prices_reference_persisted_partners(
    spark, data_dirs, tmp_path
):
    report_df = prices.supplier_price_refresh(spark, data_dirs["messy"], tmp_path)
    catalog = Catalog.open(spark, tmp_path)
    rebuilt_df = (
        catalog["supplier_prices"]
        .join(report_df, "price_id", "left_anti")
        .join(catalog["partners"], "partner_id")
    )
    assert (
        rebuilt_df.select("price_id").distinct().count()
        == report_df.filter("origin <> 'kept'").count()
    )
    assert set(
        collect_rows(rebuilt_df.filter("name = 'Newcomer'"), "partner_type", "active")
    ) == {("contact", True)}


@pytest.mark.parametrize(
    ("data", "folder"), [("messy", "inbox"), ("messy_but_valid", "done")]
)
def test_completion_gate_moves_all_run_files_or_none(
    spark, data_dirs, tmp_path, data, folder
):
    feeds.completion_gate(spark, data_dirs[data], tmp_path)
    files_df = Catalog.open(spark, tmp_path)["feed_files"]
    assert set(collect_rows(files_df, "run_date IS NULL", "folder")) == {
        (False, folder),
        (True, "inbox"),
    }


def test_adoption_accounts_for_every_product(spark, data_dirs, tmp_path):
    products.catalog_adopt(spark, data_dirs["messy"], tmp_path)
    catalog = Catalog.open(spark, tmp_path)
    excluded_df = catalog["set_aside_products"]
    assert set(collect_rows(excluded_df, "reason", "matched_id IS NULL")) == {
        ("shadowed", False),
        ("no_code", True),
    }
    output_rows = collect_rows(catalog["adopted_products"]) + collect_rows(
        excluded_df.drop("reason", "matched_id")
    )
    assert_same_rows(output_rows, collect_rows(catalog["products"]))


def test_image_cache_stores_content_and_md5(spark, data_dirs, tmp_path):
    images.image_fetch(spark, data_dirs["messy"], tmp_path)
    cached_rows = collect_rows(
        Catalog.open(spark, tmp_path)["image_cache"].filter("error IS NULL"),
        "content",
        "image_md5",
    )
    assert cached_rows == [
        (content, hashlib.md5(content).hexdigest())
        for content in (b"one", b"one", b"two")
    ]
