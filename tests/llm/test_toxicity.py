import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import jobs, kneser_ney, toxicity
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
    write_corpus,
)

LABELS = "doc_id bigint, toxic int"

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["xqblorf", "xqsnarg", "xqwump"]


def rude(n_words: int, seed: int) -> str:
    choose = random.Random(-seed).choice
    return " ".join(
        choose(INSULTS) if i % 20 == 7 else word
        for i, word in enumerate(words(n_words, seed))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + n, (rude if n % 5 == 0 else prose)(100, 100 + n)) for n in range(300)
    ]
    rows += [(1000 + 5 * n, f"{rude(200, 9)} {n}") for n in range(150)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (100, 0),
        (21, 0),
    ]
    return toxicity.train(
        documents(spark, [*rows, *make_edge_case_rows()]),
        spark.createDataFrame(labels, LABELS),
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = toxicity.score_documents(
        documents(spark, list(enumerate(texts))), model
    )
    return [row.score for row in scored_df.sort("doc_id").collect()]


def test_class_model_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(0)
    encoded_texts = [
        rng.integers(1, 9 if n % 2 else 6, 30).astype("<u4").tobytes()
        for n in range(200)
    ]
    counts = pa.table(
        kneser_ney.count_bigrams(pa.array(encoded_texts), np.arange(200) % 2)
    )
    models = kneser_ney.fit_class_models(
        spark.createDataFrame(counts), (3100, 3100), max_ngrams=1000
    )
    assert len(models.bigrams) > 0 and (models.token_probabilities > 0).all()
    assert models.token_probabilities.sum(axis=0) == pytest.approx([1, 1])
    for context, backoff in zip(models.tokens, models.backoff_weights):
        assert models.bigram_shares[:-1][models.bigrams >> 32 == context].sum(
            axis=0
        ) + backoff == pytest.approx([1, 1])


def test_scores_reflect_insult_density_regardless_of_length(spark, model):
    assert (
        min(
            scores(
                spark,
                model,
                [rude(30, 1), rude(20_000, 2), prose(5000, 3) + " " + rude(20_000, 4)],
            )
        )
        > 0.7
    )
    assert (
        max(scores(spark, model, [prose(30, 1), f"{prose(20_000, 2)} {INSULTS[0]}"]))
        < 0.3
    )


def test_duplicated_toxic_text_does_not_bias_scores_of_its_benign_words(spark, model):
    assert scores(spark, model, [prose(200, 9)])[0] < 0.3


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    scored_df = toxicity.score_documents(docs_df, model)
    assert all(0 <= row.score < 0.7 for row in scored_df.collect())
    passthrough_df = scored_df.drop(
        "score", "toxic_log_likelihood", "ordinary_log_likelihood"
    )
    assert sort_rows(passthrough_df.collect()) == sort_rows(
        docs_df.drop("score").collect()
    )
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 0), (1, 1)]])
def test_score_is_neutral_without_training_text(spark, labels):
    model = toxicity.train(
        documents(spark, [(0, None), (1, "")]), spark.createDataFrame(labels, LABELS)
    )
    assert scores(spark, model, [None, rude(50, 1)]) == pytest.approx([0.5, 0.5])


def test_subsampled_training_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, (rude if n % 5 == 0 else prose)(100, n)) for n in range(100, 400)]
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    baseline, coalesced = (
        toxicity.train(df, labels_df, max_examples=150)
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert baseline.slope > 0 and (baseline.slope, baseline.intercept) == (
        coalesced.slope,
        coalesced.intercept,
    )
    assert [
        score > 0.7 for score in scores(spark, baseline, [rude(100, 1), prose(100, 2)])
    ] == [True, False]


def test_held_out_accuracy(spark, data_dirs):
    labels_df = jobs.read_table(spark, data_dirs["large"], "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, data_dirs["large"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_dirs, tmp_path):
    docs_df, labels_df = (
        jobs.read_table(spark, data_dirs["sample"], name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    flipped_dir = write_corpus(
        tmp_path, documents=docs_df.repartition(5), labels=flipped_df
    )
    baseline, flipped = (
        jobs.toxicity_scores(spark, path).sort("doc_id").collect()
        for path in (data_dirs["sample"], flipped_dir)
    )
    assert [row.score for row in baseline] == pytest.approx(
        [row.score for row in flipped]
    )
