"""Example-based tests for the catalog's less obvious business rules."""

import pytest
from pyspark.sql.functions import lit, upper

from shelfwright.jobs import imports, prices
from shelfwright.operators.entries import build_entries
from shelfwright.operators.options import get_selectable_options
from shelfwright.operators.products import ProductRules, merge_products
from shelfwright.operators.search import execute_searches, deduplicate_searches
from shelfwright.operators.sweep import apply_stale_policy
from shelfwright.sources.catalog import Catalog
from tests.builders import (
    append_rows,
    make_df,
    make_option_link,
    collect_rows,
    make_vendor_file,
    write_tables,
)

PUBLISHED_FLAGS = {"active": True, "is_published": True, "sale_ok": True}


def merged(spark, existing, feed_rows, rules=ProductRules()):
    products = [
        {"product_id": n, "name": "Flask", **PUBLISHED_FLAGS, **fields}
        for n, fields in enumerate(existing)
    ]
    feed_df = make_df(
        spark,
        "feed_rows",
        [{"file_id": 1, "row_no": n, **fields} for n, fields in enumerate(feed_rows)],
    )
    return merge_products(
        make_df(spark, "products", products),
        build_entries(feed_df),
        len(existing),
        rules,
    )


def test_reactivation_counts_as_change_and_only_oldest_duplicate_matches(spark):
    existing = [
        {"product_code": "7", "active": False},
        {"product_code": "7"},
        {"product_code": "B"},
    ]
    result_df = merged(
        spark,
        existing,
        [{"product_code": "007"}, {"product_code": "B", "name": "Flask"}],
    )
    assert collect_rows(result_df, "product_id", "_outcome") == [
        (0, "changed"),
        (1, "unlisted"),
        (2, "unchanged"),
    ]


def test_failed_image_is_retried_for_new_url_but_not_cleared_url(spark):
    existing = [
        {"product_code": code, "image_url": "old", "image_failed": True}
        for code in "AB"
    ]
    result_df = merged(
        spark,
        existing,
        [
            {"product_code": "A", "image_url": "new"},
            {"product_code": "B", "image_url": ""},
        ],
    )
    assert collect_rows(result_df, "product_code", "image_updated", "image_failed") == [
        ("A", True, False),
        ("B", False, True),
    ]


def test_custom_rules_accept_columns_and_override_defaults(spark):
    rules = ProductRules(
        on_create={"is_published": lit(False)},
        on_update={"default_code": upper("name")},
    )
    rows = [{"product_code": code, "name": "Tube"} for code in "AC"]
    result_df = merged(
        spark,
        [{"product_code": "A"}, {"product_code": "B", "default_code": "own"}],
        rows,
        rules,
    )
    expected = [("A", True, "TUBE"), ("B", True, "own"), ("C", False, None)]
    assert (
        collect_rows(result_df, "product_code", "is_published", "default_code")
        == expected
    )


@pytest.mark.parametrize(
    ("policy", "stale_flags"),
    [("archive", (False, True)), ("flag", (True, True)), ("none", (True, False))],
)
def test_stale_policies(spark, policy, stale_flags):
    feed_product = {"product_id": 1, "file_id": 5, "to_remove": True}
    manual_product = {"product_id": 2, "active": True}
    result_df = apply_stale_policy(
        make_df(spark, "products", [feed_product, manual_product]),
        make_df(spark, "feed_files", [make_vendor_file(5)]),
        policy,
    )
    assert collect_rows(result_df, "product_id", "active", "to_remove") == [
        (1, True, False),
        (2, *stale_flags),
    ]


def test_stale_variant_stays_flagged_and_sets_price_until_archived_and_refreshed(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, feed_files=[make_vendor_file(n, "done") for n in range(4)]
    )
    base_row = {
        "row_no": 0,
        "product_code": "P",
        "name": "Flask",
        "unitqty_1": "1",
        "list_1": "9",
        "list_2": "5",
    }
    append_rows(
        data_dir,
        "feed_rows",
        [{**base_row, "file_id": n, "unitqty_2": "" if n else "2"} for n in range(4)],
    )

    def reimport_and_get_state(file_id, policy):
        imports.catalog_reimport(spark, data_dir, data_dir, policy, [file_id])
        catalog = Catalog.open(spark, data_dir)
        (flags,) = collect_rows(
            catalog["product_variants"].filter("default_code = 'P2'"),
            "active",
            "to_remove",
        )
        return *flags, catalog["products"].first().list_price

    assert reimport_and_get_state(0, "flag") == (True, False, 5)
    assert reimport_and_get_state(1, "flag") == (True, True, 5)
    assert reimport_and_get_state(2, "flag") == (True, True, 5)
    assert reimport_and_get_state(3, "archive") == (False, True, 5)
    assert collect_rows(prices.list_price_refresh(spark, data_dir), "list_price") == [
        (9,)
    ]


def test_option_is_selectable_for_flagged_but_not_archived_variant(spark):
    options = [
        {"product_id": 1, **make_option_link("Size", size), "active": True}
        for size in "SM"
    ]
    variants = [
        {
            "product_id": 1,
            "linked_options": [make_option_link("Size", size)],
            "active": active,
            "to_remove": True,
        }
        for size, active in [("S", True), ("M", False)]
    ]
    selectable_df = get_selectable_options(
        make_df(spark, "product_options", options),
        make_df(spark, "product_variants", variants),
    )
    assert collect_rows(selectable_df, "value_name") == [("S",)]


def test_only_adjacent_facets_of_same_attribute_are_combined_with_or(spark):
    small = make_option_link("Size", "S")
    medium = make_option_link("Size", "M")
    red = make_option_link("Color", "red")
    options_by_product = {1: [small, red], 2: [small, medium, red], 3: [small, medium]}
    options = [
        {"product_id": product_id, **value}
        for product_id, values in options_by_product.items()
        for value in values
    ]
    facets_by_request = {10: [small, medium, red], 20: [small, red, medium]}
    requests = [
        {"request_id": n, "kind": "search", "facets": facets}
        for n, facets in facets_by_request.items()
    ]
    matches_df = execute_searches(
        deduplicate_searches(make_df(spark, "shop_requests", requests)),
        make_df(
            spark,
            "products",
            [
                {"product_id": product_id, **PUBLISHED_FLAGS}
                for product_id in options_by_product
            ],
        ),
        make_df(spark, "product_options", options),
        make_df(spark, "shop_categories", []),
    )
    assert collect_rows(matches_df, "search_id", "product_id") == [
        (10, 1),
        (10, 2),
        (20, 2),
    ]
