import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm import jobs, near_dedup, order_minhash, tiles
from shelfwright.llm.alignment import is_within_edit_distance
from shelfwright.llm.hashing import mix64
from shelfwright.llm.near_dedup import cluster_documents, drop_near_duplicates
from shelfwright.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    documents,
    sort_rows,
    find_connected_components,
    prose,
    words,
    write_corpus,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)
SEQUENCES |= st.lists(st.sampled_from([0] * 20 + [1]), min_size=60, max_size=90)


def edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for i, first_token in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_token in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_token != second_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(tokens: list[str], n_edits: int, seed: int) -> list[str]:
    tokens, rng = list(tokens), random.Random(seed)
    for edit in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            f"new{seed}x{edit}"
        ] * rng.randrange(2)
    return tokens


@pytest.fixture(scope="module")
def corpus() -> tuple[list, dict]:
    """Return document rows and their expected cluster IDs, computed by brute force.

    Covers one large near-duplicate cluster, several small ones, a chain of successive edits,
    and many documents that share a passage.
    """
    texts = [apply_random_edits(words(100, 0), n % 7, n) for n in range(90)]
    texts += [
        apply_random_edits(words(80, 1 + n // 3), n % 5, 100 + n) for n in range(90)
    ]
    texts += itertools.accumulate(
        range(200, 220),
        lambda text, seed: apply_random_edits(text, 2, seed),
        initial=words(100, 50),
    )
    texts += [words(n, 300 + n) + words(60, 51) for n in range(60)]
    kmers = [set(zip(*(text[offset:] for offset in range(5)))) for text in texts]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if 5 * len(kmers[a] & kmers[b]) >= 4 * len(kmers[a] | kmers[b])
        and 5 * edit_distance(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b]))
    ]
    return [
        (n, " ".join(text)) for n, text in enumerate(texts)
    ], find_connected_components(range(len(texts)), edges)


@given(first=SEQUENCES, second=SEQUENCES)
@settings(max_examples=500, deadline=None)
def test_edit_distance_check_matches_reference(first, second):
    distance = edit_distance(first, second)
    for max_distance in {0, max(distance - 1, 0), distance, distance + 3}:
        assert is_within_edit_distance(
            np.array(first), np.array(second), max_distance
        ) == (distance <= max_distance)


def test_sketches_are_sensitive_to_order_and_repetition(monkeypatch):
    kmers = mix64(np.arange(1, 1001, dtype=np.uint64))
    sketch = OrderMinHash(n_entries=400).sketch
    baseline = sketch(kmers)
    assert (sketch(kmers[:900]) == baseline).mean() == pytest.approx(0.9**3, abs=0.07)
    assert (sketch(np.tile(kmers, 2)) == baseline).mean() == pytest.approx(
        0.5**3, abs=0.05
    )
    assert not (sketch(kmers[::-1]) == baseline).any()
    monkeypatch.setattr(order_minhash, "_KMERS_PER_PASS", 64)
    assert (sketch(kmers) == baseline).all()


@pytest.mark.parametrize("block_size", [8, 1024])
def test_clusters_match_brute_force(spark, tmp_path, monkeypatch, corpus, block_size):
    monkeypatch.setattr(tiles, "BLOCK_SIZE", block_size)
    rows, cluster_ids = corpus
    actual = jobs.near_duplicate_classes(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (n, cluster_id, n == cluster_id) for n, cluster_id in cluster_ids.items()
    )


def test_second_pass_alone_recovers_all_clusters(spark, monkeypatch, corpus):
    monkeypatch.setattr(tiles, "BLOCK_SIZE", 8)
    monkeypatch.setattr(
        near_dedup,
        "_spanning_pairs",
        lambda *_: spark.createDataFrame([], "one bigint, other bigint"),
    )
    rows, cluster_ids = corpus
    assert (
        dict(
            cluster_documents(documents(spark, rows))
            .select("doc_id", "class_id")
            .collect()
        )
        == cluster_ids
    )


def test_reordered_text_is_not_a_near_duplicate(spark):
    first, second = prose(200, 1), prose(200, 2)
    docs_df = documents(
        spark,
        [
            (1, f"{first} {second}"),
            (2, f"{second} {first}"),
            (3, f"{first.upper()},\n{second}!"),
        ],
    )
    assert dict(cluster_documents(docs_df).select("doc_id", "class_id").collect()) == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_deduplicates_edge_cases_to_one_row_per_cluster(spark):
    long_doc = words(40_000, 1)
    clusters = [
        [(1, None), (2, ""), (None, None)],
        [(3, "?!"), (4, "?!")],
        [(5, "...")],
        [(6, "two words"), (7, "Two  words.")],
        [(8, " ".join(long_doc)), (9, " ".join(apply_random_edits(long_doc, 400, 1)))],
        [(10, " ".join(long_doc[:20_000] + words(20_000, 2)))],
        [(11, prose(50, 3)), (11, prose(50, 3)), (None, prose(51, 3))],
        [(11, prose(50, 4))],
        [(None, prose(50, 5)), (None, prose(50, 5))],
    ]
    docs_df = documents(spark, [row for cluster in clusters for row in cluster])
    clusters_df = cluster_documents(docs_df)
    expected = [
        (row[0], cluster[0][0], n == 0)
        for cluster in clusters
        for n, row in enumerate(cluster)
    ]
    assert sort_rows(clusters_df.drop("row_key").collect()) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df, clusters_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        cluster[0] for cluster in clusters
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert drop_near_duplicates(docs_df, cluster_documents(docs_df)).collect() == []
