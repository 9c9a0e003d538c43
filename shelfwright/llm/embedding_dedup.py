"""Cluster near-duplicate embeddings: bucket by spherical cap filters, join on buckets, verify cosine similarity."""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwright.llm.batches import limit_arrow_batch_size, cache_per_worker
from shelfwright.llm.cap_filters import CapFilters, choose_code_shape, unit
from shelfwright.llm.groups import (
    build_distinct_nodes,
    with_component_representatives,
    with_component_roots,
)
from shelfwright.llm.rows import digest
from shelfwright.llm.tiles import (
    Tile,
    compare_in_tiles,
    assign_blocks_by_main_group,
    explode_bucket_memberships,
    block_count_expr,
    find_shared_buckets,
)
from shelfwright.toolkit.components import connected_components, label_local_components
from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import materialize

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""

_VECTORS_PER_DECODING = 512

_LINKS = "node bigint, root bigint, n_links bigint"

# Safety margin on the clique membership threshold, so that rounding errors cannot create false links.
_CLIQUE_MARGIN = 1e-9


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = 0.98, miss_rate: float = 1e-4, seed: int = 0
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``, ``label``) rows into ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two rows are linked if they have the same label and dimension and their double-precision cosine similarity is at
    least ``min_cosine``. The false negative rate is about ``miss_rate`` at the threshold and lower for closer pairs.
    There are no false positives. ``component_id`` is the lowest id in the connected component, and a row is
    ``kept`` if it has that id.

    Links are counted as they are found and never materialized. Links among exact duplicates, and within the dense
    core of a large cluster, are counted without pairwise comparison. Each vector outside the core is compared with
    the whole cluster, and this work is distributed across tasks.

    Rows with a null label, or with a vector that is null, empty, all zeros or has a non-finite element, have no
    links. Each row counts as a separate vector, so duplicate rows link to each other. A row with a null id is never
    kept. Other columns are ignored, and empty input produces an empty result.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    content_hash = digest("to_json(struct(label, embedding))")
    rows = vectors.select("vec_id", "embedding", "label").selectExpr(
        "vec_id AS id",
        f"if({_IS_COMPARABLE}, {content_hash}, NULL) AS digest",
        "xxhash64(label, size(embedding)) AS space",
        "embedding",
    )
    nodes = build_distinct_nodes(
        rows.filter("digest IS NOT NULL"), "space", "embedding"
    )

    filters = cache_per_worker(
        spark,
        _make_filter_factory,
        choose_code_shape(nodes.count()),
        min_cosine,
        miss_rate,
        seed,
    )
    filter_matches = nodes.select("node", "space", "embedding").mapInArrow(
        functools.partial(_assign_buckets, filters),
        "node bigint, space bigint, code bigint, filter bigint",
    )
    postings = materialize(
        filter_matches.selectExpr("node", "xxhash64(space, code, filter) AS bucket")
    )
    candidates = materialize(
        nodes.select("node", "space", "n_rows", "embedding").join(
            find_shared_buckets(postings), "node"
        )
    )
    cliques = _find_clique_links(candidates, min_cosine)
    links = materialize(
        _find_cross_clique_links(candidates, cliques.drop("n_links"), min_cosine)
    ).union(cliques)

    clustered = with_component_representatives(
        nodes.drop("space", "embedding"),
        connected_components(links.select("node", "root")),
    )
    with_link_counts = clustered.join(
        aggregate(links, ["node"], n_links="sum(n_links)"), "node", "left"
    )
    return join_lookup(
        rows.select("id", "digest"), with_link_counts, "digest"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_rows - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(leader.first_id, id) AS component_id",
        "(id = coalesce(leader.first_id, id)) IS TRUE AS kept",
    )


def _find_clique_links(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Return the ``_LINKS`` rows that can be inferred without pairwise comparison.

    Vectors within half the threshold angle of a common center form a clique. Nodes are grouped by their largest
    bucket if it spans more than one block, and each group's center is its mean direction. Vectors whose squares
    would overflow or lose precision fall back to pairwise comparison.
    """

    def dot_product_sql(other: str) -> str:
        return f"aggregate(zip_with(embedding, {other}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"

    large_bucket_nodes = candidates.filter(
        f"{block_count_expr('array_max(shared).size')} > 1"
    ).selectExpr(
        "node",
        "n_rows",
        "embedding",
        "struct(space, array_max(shared).bucket) AS crowd",
        f"sqrt({dot_product_sql('embedding')}) AS norm",
    )
    large_bucket_nodes = large_bucket_nodes.filter("norm BETWEEN 1e-100 AND 1e100")
    coordinates = large_bucket_nodes.selectExpr(
        "crowd", "norm", "posexplode(embedding) AS (place, x)"
    )
    centers = aggregate(
        aggregate(coordinates, ["crowd", "place"], x="sum(x / norm)"),
        ["crowd"],
        center="sort_array(collect_list(struct(place, x))).x",
        height=f"sqrt(sum(x * x)) * {math.sqrt((1 + min_cosine) / 2) + _CLIQUE_MARGIN}D",
    )
    within_cap = join_lookup(large_bucket_nodes, centers, "crowd", "inner").filter(
        f"{dot_product_sql('center')} > height * norm"
    )
    members = materialize(within_cap.select("node", "n_rows", "crowd"))
    clique_totals = aggregate(
        members, ["crowd"], root="min(node)", n_in_clique="sum(n_rows)"
    )
    with_totals = join_lookup(members, clique_totals, "crowd", "inner")
    return materialize(
        with_totals.selectExpr("node", "root", "n_in_clique - n_rows AS n_links")
    )


def _find_cross_clique_links(
    candidates: DataFrame, cliques: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the ``_LINKS`` rows for nodes that share a bucket but are not in the same clique."""
    clique_sizes = aggregate(
        explode_bucket_memberships(candidates.join(cliques, "node")),
        ["bucket", "root"],
        n_members="count(*)",
    )
    largest_cliques = materialize(
        aggregate(clique_sizes, ["bucket"], main="max(struct(n_members, root))")
    )
    members = join_lookup(
        explode_bucket_memberships(with_component_roots(candidates, cliques)),
        largest_cliques,
        "bucket",
    )
    block_assignments = assign_blocks_by_main_group(
        members, "size - coalesce(main.n_members, 0)"
    )
    return compare_in_tiles(
        block_assignments,
        functools.partial(_verify_candidate_pairs, min_cosine),
        _LINKS,
        ["space"],
    )


def _make_filter_factory(*settings: object) -> Callable[[int], CapFilters]:
    return functools.lru_cache(4)(lambda dimension: CapFilters(dimension, *settings))


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    return unit(
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _assign_buckets(
    filters: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths()
        for dimension in dimensions.unique().to_pylist():
            dimension_batch = batch.filter(pc.equal(dimensions, dimension))
            for start in range(0, len(dimension_batch), _VECTORS_PER_DECODING):
                chunk = dimension_batch.slice(start, _VECTORS_PER_DECODING)
                row_indices, code_ids, filter_ids = filters()(dimension).decode(
                    _normalize_embeddings(chunk["embedding"])
                )
                key_columns = {
                    name: chunk[name].take(row_indices) for name in ("node", "space")
                }
                yield pa.record_batch(
                    key_columns | {"code": code_ids, "filter": filter_ids}
                )


def _verify_candidate_pairs(min_cosine: float, tile: Tile) -> dict[str, np.ndarray]:
    """Return the linked row count and local component root for each node that has links in this tile."""
    unit_vectors = _normalize_embeddings(tile.rows["embedding"])
    is_similar = unit_vectors[tile.left] @ unit_vectors[tile.right].T >= min_cosine
    nodes, cliques, n_rows = (
        tile.rows[name].to_numpy() for name in ("node", "root", "n_rows")
    )
    left, right = tile.pairs(
        is_similar
        & (cliques[tile.left, None] != cliques[tile.right])
        & tile.first_meetings()
    )
    n_links = np.bincount(left, n_rows[right], len(nodes)) + np.bincount(
        right, n_rows[left], len(nodes)
    )
    roots = nodes[label_local_components(left, right, len(nodes))]
    has_links = n_links > 0
    return {
        "node": nodes[has_links],
        "root": roots[has_links],
        "n_links": n_links[has_links].astype(np.int64),
    }
