"""Tests that core operations stay parallel under data skew, where one key holds a third of the rows."""

import random
from collections import namedtuple
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from shelfwright.jobs import imports, prices, search, streams
from shelfwright.operators.search import find_products
from shelfwright.sources.catalog import Catalog
from shelfwright.toolkit.components import connected_components
from shelfwright.toolkit.numbering import with_new_ids, with_positions
from shelfwright.toolkit.relational import aggregate, join_lookup, repartition_if_needed
from tests.builders import (
    append_rows,
    make_df,
    collect_rows,
    make_vendor_file,
    write_tables,
)

Write = namedtuple("Write", "rows path n_rows")


@pytest.fixture
def cluster(spark):
    """Return a session that treats tiny tables as large by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_lookup_uses_skew_join_between_two_aggregations(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    cluster.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = cluster.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = join_lookup(df, aggregate(df, ["key"], first="min(value)"), "key")
    assert "skew=true" in get_final_plan(
        aggregate(joined_df, ["key"], n_later="count_if(value > first)")
    )


def test_repartitions_only_when_rows_are_in_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100 * cores, 1, cores)
    assert "Exchange" not in get_final_plan(repartition_if_needed(df, ["id"]))
    assert (
        "Exchange" in get_final_plan(repartition_if_needed(df, ["id"], "id < 100"))
    ) == (cores > 2)


def test_positions_are_contiguous_across_partitions(cluster):
    df = cluster.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 7)) AS code", "id"
    )
    ranked_rows = sorted(
        collect_rows(
            with_positions(df, "code", "id"), "position", "coalesce(code, '')", "id"
        )
    )
    assert [row[0] for row in ranked_rows] == list(range(3000))
    assert ranked_rows == sorted(ranked_rows, key=lambda row: row[1:])


def test_new_ids_are_unique_and_greater_than_last_id(cluster):
    ids_df = with_new_ids(cluster.range(200_000), "new_id", ["id"], last_id=41)
    assert tuple(
        ids_df.selectExpr("count(DISTINCT new_id)", "min(new_id) > 41").first()
    ) == (200_000, True)


def test_connected_components_of_long_chain_and_star_graph(cluster):
    nodes = random.Random(7).sample(range(-500, 500), 450)
    chain, star = nodes[:300], nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (chain[1], chain[0]),
        (900, 900),
    ]
    roots = collect_rows(
        connected_components(cluster.createDataFrame(edges, "a bigint, b bigint")),
        "node",
        "root",
    )
    assert sorted(roots) == sorted(
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    )


def test_first_page_limit_is_applied_before_shuffle(spark, data_dirs):
    plan = get_final_plan(search.shop_first_page(spark, data_dirs["small"]))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_inbox_scan_skips_already_processed_rows(cluster, tmp_path):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    processed_rows = [{"file_id": 1, "row_no": n} for n in range(50)]
    data_dir = write_tables(
        tmp_path,
        feed_files=[make_vendor_file(1, "done"), make_vendor_file(2)],
        feed_rows=processed_rows,
    )
    append_rows(data_dir, "feed_rows", [{"file_id": 2, "row_no": 0}])
    inbox_df = Catalog.open(cluster, data_dir).inbox().rows
    assert len(inbox_df.collect()) == 1
    scan = inbox_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_search_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    published_flags = {"active": True, "is_published": True, "sale_ok": True}
    names = ["b " + "a" * 20_000, "a" * 20_000 + " b"]
    products_df = make_df(
        spark,
        "products",
        [
            {"product_id": n, "name": name, **published_flags}
            for n, name in enumerate(names)
        ],
    )
    matches_df = find_products(
        products_df,
        make_df(spark, "product_options", []),
        make_df(spark, "shop_categories", []),
        "a%" * 30 + "b",
    )
    assert collect_rows(matches_df, "product_id") == [(1,)]


@pytest.fixture
def writes(monkeypatch) -> list:
    """Capture the DataFrame, path and row count of every Parquet write."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        original_parquet(writer, path)
        captured_writes.append(
            Write(writer._df, path, writer._spark.read.parquet(path).count())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


def test_import_scans_feed_rows_three_times(spark, data_dirs, writes):
    imports.catalog_import(spark, data_dirs["messy"])
    plans = [
        write.rows._jdf.queryExecution().sparkPlan().toString() for write in writes
    ]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert (
        sum(
            "struct<file_id:bigint,row_no:bigint,product_code" in scan for scan in scans
        )
        == 3
    )


def test_first_page_does_not_materialize_matches(spark, data_dirs, writes):
    search.shop_first_page(spark, data_dirs["messy"])
    assert writes and not any(
        {"search_id", "product_id"} <= set(write.rows.columns) for write in writes
    )


def test_identical_vendor_margins_are_sorted_across_partitions(
    cluster, tmp_path, writes
):
    variants = [
        {"variant_id": n, "product_id": 1, "base_list_price": 2.0, "active": True}
        for n in range(4000)
    ]
    data_dir = write_tables(
        tmp_path,
        companies=[{"company_id": 1}],
        products=[{"product_id": 1, "name": "", "vendor_name": "Acme", "active": True}],
        product_variants=variants,
        variant_costs=[
            {"cost_id": n, "variant_id": n, "company_id": 1, "cost": 1.0}
            for n in range(4000)
        ],
    )
    assert collect_rows(prices.vendor_margins(cluster, data_dir), "median_margin") == [
        (0.5,)
    ]
    partition_sizes_df = cluster.read.parquet(writes[-1].path).groupBy("_range").count()
    assert max(n_rows for _, n_rows in partition_sizes_df.collect()) < 1000


def test_price_micro_batch_writes_only_affected_skus(spark, tmp_path, writes):
    def make_price_row(file_id, n):
        return {
            "file_id": file_id,
            "row_no": n,
            "product_code": f"P{n}",
            "unitqty_1": "1",
            "list_1": str(file_id),
        }

    data_dir = write_tables(
        tmp_path,
        feed_rows=[make_price_row(file_id, n) for file_id in (1, 2) for n in range(20)],
    )
    streams.stream_price_changes(spark, data_dir, data_dir)
    append_rows(data_dir, "feed_rows", [make_price_row(3, 0)])
    writes.clear()
    assert streams.stream_price_changes(spark, data_dir, data_dir).count() == 20
    assert {write.n_rows for write in writes} == {1}
