"""Predict a label, such as a shop category or a commodity code, from a product's text.

Each unigram and bigram votes for its most frequent training label, weighted by the square of that label's share.
The model is an ordinary table of (``feature``, ``label``, ``weight``) with one row per feature. Training is a count
aggregation and inference is a join, so the cost does not grow with the number of labels.
"""

from pyspark.sql import DataFrame

from shelfwright.learning.features import (
    TEXT_FEATURE_COLUMNS,
    IS_HELD_OUT,
    unigrams_and_bigrams,
)
from shelfwright.toolkit.relational import aggregate, join_lookup

# Every product gets the empty feature: a low-weight vote for the most frequent label, in case no other feature matches.
_FALLBACK_WEIGHT = 1e-6


def with_label(products: DataFrame, label_expr: str) -> DataFrame:
    """Add ``label`` (null where ``label_expr`` is empty) and ``role`` ('training', 'held_out' or 'unlabeled')."""
    role_expr = f"CASE WHEN label IS NULL THEN 'unlabeled' WHEN {IS_HELD_OUT} THEN 'held_out' ELSE 'training' END"
    labeled = products.selectExpr(
        "product_id", *TEXT_FEATURE_COLUMNS, f"nullif({label_expr}, '') AS label"
    )
    return labeled.selectExpr("*", f"{role_expr} AS role")


def train_label_model(examples: DataFrame) -> DataFrame:
    """Train the model on products with a ``label``."""
    features = examples.selectExpr(
        "label", f"explode({unigrams_and_bigrams(TEXT_FEATURE_COLUMNS)}) AS feature"
    )
    counts = aggregate(features, ["feature", "label"], n="count(*)")
    # Smooth the denominator by 1 so that a feature seen only once does not get full weight.
    votes = aggregate(
        counts,
        ["feature"],
        label="min(struct(-n, label)).label",
        weight="pow(max(n) / (sum(n) + 1), 2)",
    )
    most_frequent = (
        aggregate(examples, ["label"], rarity="-count(*)")
        .orderBy("rarity", "label")
        .limit(1)
    )
    fallback = most_frequent.selectExpr("''", "label", f"double({_FALLBACK_WEIGHT})")
    return votes.union(fallback)


def predict_labels(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``, the label's share of the total vote weight."""
    features_expr = f"array_append({unigrams_and_bigrams(TEXT_FEATURE_COLUMNS)}, '')"
    features = products.selectExpr("product_id", f"explode({features_expr}) AS feature")
    # Decimal sums do not depend on the order of addition, so tie-breaking is deterministic.
    scores = aggregate(
        join_lookup(features, model, "feature", "inner"),
        ["product_id", "label"],
        score="sum(CAST(weight AS decimal(8, 7)))",
    )
    predictions = aggregate(
        scores,
        ["product_id"],
        predicted="min(struct(-score, label)).label",
        share="double(max(score)) / double(sum(score))",
    )
    return (
        products.join(predictions, "product_id", "left")
        .selectExpr("*", "coalesce(share, 0) AS confidence")
        .drop("share")
    )
