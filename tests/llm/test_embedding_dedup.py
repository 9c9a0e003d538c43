import numpy as np
import pytest

from shelfwright.llm import embedding_dedup, jobs, tiles
from shelfwright.llm.cap_filters import CapFilters, ProductCode, choose_code_shape, unit
from shelfwright.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import (
    sort_rows,
    find_connected_components,
    with_conflicting_columns,
    write_corpus,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_decode_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode(32, 2, 256, rng)
    vectors = unit(rng.standard_normal((40, 32)))
    filters = (code.words[0][:, None] + code.words[1]).reshape(-1, 32)
    assert np.allclose(np.linalg.norm(filters, axis=1), 1)
    expected = set(zip(*np.nonzero(vectors @ filters.T > 0.6)))
    assert set(zip(*code.decode(vectors, 0.6))) == expected and len(expected) > 40


@pytest.mark.parametrize(
    "dimension, n_vectors", [(2, 10), (64, 10**5), (64, 10**8), (300, 1000)]
)
def test_pairs_at_cosine_threshold_share_a_filter(dimension, n_vectors):
    first, noise = unit(np.random.default_rng(1).standard_normal((2, 2000, dimension)))
    second = 0.98 * first + (1 - 0.98**2) ** 0.5 * unit(
        noise - first * (noise * first).sum(axis=1, keepdims=True)
    )
    filters = CapFilters(
        dimension, choose_code_shape(n_vectors), min_cosine=0.98, miss_rate=1e-4, seed=0
    )
    collisions = set(zip(*filters.decode(first))) & set(zip(*filters.decode(second)))
    assert len({pair_index for pair_index, _, _ in collisions}) >= 1996


@pytest.mark.parametrize("block_size", [16, 1024])
def test_clusters_match_brute_force(spark, tmp_path, monkeypatch, block_size):
    monkeypatch.setattr(tiles, "BLOCK_SIZE", block_size)
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((200, 64))[
        np.r_[np.zeros(200, int), rng.integers(1, 200, 400)]
    ]
    vectors = (
        centers + rng.uniform(0, 0.2, (600, 1)) * rng.standard_normal((600, 64))
    ).astype(np.float32)
    vectors[:30], vectors[30] = vectors[0], vectors[0] * 2
    labels = (rng.random(600) < 0.2).astype(int)
    unit_vectors = unit(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )

    embeddings_df = spark.createDataFrame(
        zip(range(600), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = (
        jobs.embedding_groups(spark, write_corpus(tmp_path, embeddings=embeddings_df))
        .sort("vec_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    compared_row_counts = []

    def count_and_compare(members_df, *args):
        compared_row_counts.append(members_df.count())
        return tiles.compare_in_tiles(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", count_and_compare)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal(64) + 0.03 * rng.standard_normal((3000, 64))
    clusters_df = cluster_embeddings(
        spark.createDataFrame(
            [(n, vec, 0) for n, vec in enumerate(vectors.tolist())], SCHEMA
        )
    )
    assert sort_rows(
        clusters_df.groupBy("n_links", "component_id").count().collect()
    ) == [(2999, 0, 3000)]
    assert compared_row_counts == [0]


@pytest.mark.parametrize("block_size", [1, 1024])
def test_edge_case_vectors(spark, monkeypatch, block_size):
    monkeypatch.setattr(tiles, "BLOCK_SIZE", block_size)
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2 + [[1.0, 2.0, 0.0]]
    rows = [(n, vector, 0) for n, vector in enumerate(singletons)] + [
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0], None),
    ]
    rows += [
        (20, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (None, [1e30, 2e30], 0),
        (21, [1e-30, 2e-30], 0),
    ]
    rows += [(21, [-1.0, 0.0], 0), (None, [0.0, -1.0], 0)]
    expected = [(n, 0, n, True) for n in range(15)] + [(20, 3, 20, True)] * 2
    expected += [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (21, 0, 21, True),
        (None, 0, None, False),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_table(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
