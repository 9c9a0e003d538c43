"""Tests that approximate aggregations stay within tolerance of the exact results."""

import bisect

import pytest

from shelfwright.jobs import feeds, search
from shelfwright.jobs.feeds_sql import EXACT_FEED_PROFILE_SQL, SORTED_LIST_PRICES_SQL
from shelfwright.jobs.search_sql import EXACT_CATEGORY_REACH_SQL
from shelfwright.operators.quality import approx_distinct
from tests.builders import collect_rows
from tests.comparison import run_sql

parametrize_catalogs = pytest.mark.parametrize("data", ["messy", "large", "empty"])


def pair_rows_by_key(estimates_df, exact_table, *key_columns):
    """Assert that both results have the same keys, then return (estimate, exact) pairs matched on ``key_columns``."""
    estimates_by_key, exact_by_key = (
        {tuple(row[name] for name in key_columns): row for row in rows}
        for rows in (collect_rows(estimates_df), exact_table.to_pylist())
    )
    assert estimates_by_key.keys() == exact_by_key.keys()
    return [(estimates_by_key[key], exact_by_key[key]) for key in estimates_by_key]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=min(count, 2))


@parametrize_catalogs
def test_feed_profile(spark, data_dirs, data):
    estimates_df = feeds.feed_profile_approx(spark, data_dirs[data])
    exact_table = run_sql(data_dirs[data], EXACT_FEED_PROFILE_SQL)
    for estimate, exact in pair_rows_by_key(
        estimates_df, exact_table, "run_date", "field", "n_rows", "n_absent", "n_empty"
    ):
        assert estimate["approx_distinct"] == approx_count(exact["n_distinct"])


@parametrize_catalogs
def test_category_reach(spark, data_dirs, data):
    estimates_df = search.category_reach_approx(spark, data_dirs[data])
    exact_table = run_sql(data_dirs[data], EXACT_CATEGORY_REACH_SQL)
    for estimate, exact in pair_rows_by_key(
        estimates_df, exact_table, "category_id", "n_requests"
    ):
        assert estimate["approx_visitors"] == approx_count(exact["n_visitors"])


@parametrize_catalogs
def test_price_quantiles(spark, data_dirs, data):
    estimates_df = feeds.price_quantiles_approx(spark, data_dirs[data])
    exact_table = run_sql(data_dirs[data], SORTED_LIST_PRICES_SQL)
    for estimate, exact in pair_rows_by_key(
        estimates_df, exact_table, "run_date", "categ_one"
    ):
        prices = exact["prices"]
        assert estimate["n_prices"] == len(prices)
        assert estimate["p05"] <= estimate["p50"] <= estimate["p95"]
        for name, quantile in [("p05", 0.05), ("p50", 0.5), ("p95", 0.95)]:
            ranks = range(
                bisect.bisect_left(prices, estimate[name]) + 1,
                bisect.bisect_right(prices, estimate[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.01 * len(prices) + 1
                for rank in ranks
            )


def test_approx_distinct_is_invariant_to_order_duplicates_and_partitioning(spark):
    single_partition_df = spark.range(0, 50_000, numPartitions=1)
    input_dfs = [
        single_partition_df,
        spark.range(49_999, -1, -1, 1),
        single_partition_df.union(single_partition_df).repartition(5),
    ]
    assert (
        len({df.selectExpr(approx_distinct("id")).first()[0] for df in input_dfs}) == 1
    )


def test_approx_distinct_returns_zero_for_all_null_input(spark):
    assert (
        spark.range(9).selectExpr(approx_distinct("if(id < 0, 'x', NULL)")).first()[0]
        == 0
    )
