"""Tests that the models outperform simple baselines on held-out products."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from shelfwright.jobs import models
from shelfwright.learning.labels import predict_labels
from shelfwright.sources.catalog import Catalog
from tests.builders import make_df, collect_rows, write_tables
from tests.comparison import run_sql


def product(product_id, name, category=None, price=None):
    return {
        "product_id": product_id,
        "name": name,
        "category_ids": [category],
        "unitqty_1": "1",
        "list_1": price,
    }


@pytest.mark.parametrize(
    ("job", "label", "column"),
    [
        (models.shop_category_suggest, "category_ids[1]", "suggested"),
        (models.unspsc_fill, "unspsc", "predicted"),
    ],
)
def test_classifier_beats_majority_class_baseline_by_vendor_category(
    spark, data_dirs, job, label, column
):
    labeled_sql = f"""
        SELECT product_id % 5 = 0 AS held_out, coalesce(categ_two, '') AS kind, {label} AS label
        FROM products WHERE label <> ''"""
    rows = run_sql(data_dirs["large"], labeled_sql).to_pylist()
    label_counts = defaultdict(Counter)
    for row in rows:
        label_counts[row["kind"]][row["label"]] += not row["held_out"]
    baseline = fmean(
        label_counts[row["kind"]].most_common(1)[0][0] == row["label"]
        for row in rows
        if row["held_out"]
    )

    held_out = collect_rows(
        job(spark, data_dirs["large"]).filter("role = 'held_out'"), "actual", column
    )
    assert len(held_out) == sum(row["held_out"] for row in rows)
    assert fmean(actual == predicted for actual, predicted in held_out) >= max(
        baseline + 0.15, 0.8
    )


def test_suggestions_handle_edge_cases_and_ignore_held_out_labels(spark, tmp_path):
    train_rows = [
        product(1, "Glass tube", "glass"),
        product(2, "glass rod", "glass"),
        product(3, "Steel clamp", "steel"),
    ]
    test_rows = [
        product(4, "STEEL!", ""),
        product(5, "Rubber duck", "toys"),
        product(6, "Rubber duck"),
        product(7, ""),
    ]
    data_dir = write_tables(tmp_path, products=train_rows + test_rows)
    report_df = models.shop_category_suggest(spark, data_dir, data_dir)
    assert collect_rows(
        report_df,
        "product_id",
        "role",
        "actual",
        "suggested",
        "confidence BETWEEN 0 AND 1",
    ) == [
        (4, "unlabeled", None, "steel", True),
        (5, "held_out", "toys", "glass", True),
        (6, "unlabeled", None, "glass", True),
        (7, "unlabeled", None, "glass", True),
    ]
    model_df = Catalog.open(spark, data_dir)["shop_category_model"]
    assert collect_rows(
        predict_labels(make_df(spark, "products", [product(9, "clamp")]), model_df),
        "predicted",
    ) == [("steel",)]


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, products=[product(5, "Flask", "glass", 3.0)])
    assert collect_rows(
        models.shop_category_suggest(spark, data_dir), "suggested", "confidence"
    ) == [(None, 0)]
    assert collect_rows(
        models.list_price_model(spark, data_dir), "held_out", "expected_price > 0"
    ) == [(True, True)]


@pytest.mark.parametrize("data", ["sample", "large"])
def test_price_model_beats_geometric_mean_baseline(spark, data_dirs, data):
    rows = collect_rows(models.list_price_model(spark, data_dirs[data]))
    mean_log_price = fmean(
        math.log(row["list_1"]) for row in rows if not row["held_out"]
    )
    held_out = [row for row in rows if row["held_out"]]
    log_mae = fmean(
        abs(math.log(row["list_1"] / row["expected_price"])) for row in held_out
    )
    assert log_mae <= 0.6 * fmean(
        abs(math.log(row["list_1"]) - mean_log_price) for row in held_out
    )


def test_flags_misplaced_decimal_point_as_outlier(spark, tmp_path):
    inliers = [
        product(n, "Pump" if n % 2 else "Swab", price=200.0 if n % 2 else 2.0)
        for n in range(1, 200)
    ]
    outliers = [
        product(200, "Swab", price=200.0),
        product(205, "Pump", price=2.0),
        product(206, "Swab", price=0.0),
    ]
    report_df = models.list_price_model(
        spark, write_tables(tmp_path, products=inliers + outliers)
    )
    assert report_df.count() == 201
    assert collect_rows(report_df.filter("suspect"), "product_id") == [(200,), (205,)]
