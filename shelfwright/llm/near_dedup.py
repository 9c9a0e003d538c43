"""Near-duplicate document clustering: Order MinHash generates candidate pairs, and banded alignment verifies them.

Only the connected components are needed, so pairs are verified in two passes. The first verifies a spanning forest
of the candidate pairs in each block of a bucket, which connects a cluster of n duplicates with O(n) alignments. The
second verifies every candidate pair that still spans two components, so no edge that would merge them is missed.
"""

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from shelfwright.llm.alignment import is_within_edit_distance
from shelfwright.llm.batches import make_arrow_udf, cache_per_worker, split_values
from shelfwright.llm.chunks import ChunkCache
from shelfwright.llm.groups import (
    build_distinct_nodes,
    with_component_representatives,
    with_component_roots,
)
from shelfwright.llm.hashing import tokenize_casefolded, hash_shingles
from shelfwright.llm.order_minhash import OrderMinHash, parity_bitmap
from shelfwright.llm.rows import (
    ROW_HASH_EXPR,
    TEXT_EXPR,
    ROW_STRUCT_EXPR,
    digest,
    row_key,
    flatten_row_struct,
)
from shelfwright.llm.tiles import (
    Tile,
    block_id_expr,
    compare_in_tiles,
    assign_blocks_by_main_group,
    explode_bucket_memberships,
    find_shared_buckets,
)
from shelfwright.toolkit.components import connected_components, label_local_components
from shelfwright.toolkit.relational import aggregate, assign, join_lookup
from shelfwright.toolkit.workspace import materialize

_WORD = np.dtype("<u8")
_PAIRS = "one bigint, other bigint"
_MAX_CELLS = 1 << 20

# Prevents floating-point rounding from rejecting a pair that is exactly at a threshold.
_TOLERANCE = 1e-9


def cluster_documents(
    docs: DataFrame,
    min_similarity: float = 0.8,
    min_overlap: float = 0.8,
    minhash: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``class_id`` (the lowest id in the cluster) and ``kept`` for each row.

    Texts are compared as word sequences, ignoring case and punctuation. Two texts match if their edit similarity,
    1 - edits / longer length, is at least ``min_similarity`` and the Jaccard similarity of their k-mers is at least
    ``min_overlap``. With ``min_overlap=0``, only the sketches and the alignment apply. Clusters are the connected
    components of the matches. Exactly one row per cluster is marked ``kept``: one with the lowest id.

    Null and empty texts are duplicates of each other; other texts without words match only their exact duplicates.
    A text shorter than a k-mer counts as one k-mer. Long texts are sketched and aligned without truncation.
    Repeated rows are duplicates, while different texts with the same id are separate documents. Null ids sort
    last. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    get_word_hasher = cache_per_worker(spark, _create_word_hasher)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        kmers = (
            hash_shingles(words, minhash.kmer_words)
            for words in split_values(get_word_hasher()(texts), _WORD)
        )
        return pa.array(
            [minhash.sketch(doc_kmers) for doc_kmers in kmers], pa.list_(pa.int64())
        )

    texts = docs.selectExpr("doc_id AS id", f"{TEXT_EXPR} AS text").withColumn(
        "digest", expr(digest("text"))
    )
    sketch_udf = make_arrow_udf(spark, compute_sketches, "array<bigint>")
    sketched = materialize(
        texts.select("id", "digest", sketch_udf("text").alias("sketch"))
    )
    nodes = build_distinct_nodes(sketched, "sketch")

    candidates = _find_candidate_nodes(texts, nodes, get_word_hasher, minhash)
    verify_pairs = functools.partial(
        _verify_pairs, candidates, minhash.kmer_words, min_similarity, min_overlap
    )
    components = connected_components(
        verify_pairs(_spanning_pairs(candidates, min_overlap))
    )
    remaining_pairs = materialize(
        _find_remaining_pairs(with_component_roots(candidates, components), min_overlap)
    )
    if not remaining_pairs.isEmpty():
        components = connected_components(
            components.union(verify_pairs(remaining_pairs))
        )

    representatives = with_component_representatives(
        nodes.drop("sketch"), components
    ).select("digest", "leader")
    clusters = join_lookup(
        aggregate(sketched, ["id", "digest"], n_repeats="count(*)"),
        representatives,
        "digest",
        "inner",
    )
    return clusters.selectExpr(
        "*", "explode(sequence(1, n_repeats)) AS repeat"
    ).selectExpr(
        "id AS doc_id",
        f"{row_key('id', 'digest')} AS row_key",
        "leader.first_id AS class_id",
        "id <=> leader.first_id AND digest = leader.digest AND repeat = 1 AS kept",
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the one row per cluster that ``cluster_documents`` marked ``kept``, with all columns unchanged."""
    rows = docs.selectExpr(ROW_STRUCT_EXPR, f"{row_key()} AS row_key")
    ranked = rows.withColumn(
        "repeat",
        expr(f"row_number() OVER (PARTITION BY row_key ORDER BY {ROW_HASH_EXPR})"),
    )
    return flatten_row_struct(
        ranked.filter("repeat = 1").join(
            clusters.filter("kept"), "row_key", "left_semi"
        )
    )


def is_near_duplicate(
    one: np.ndarray,
    other: np.ndarray,
    kmer_words: int,
    min_similarity: float,
    min_overlap: float,
) -> bool:
    """Return whether two sequences of word hashes meet both the Jaccard and edit similarity thresholds."""
    left_kmers, right_kmers = (
        np.unique(hash_shingles(words, kmer_words)) for words in (one, other)
    )
    n_shared = len(np.intersect1d(left_kmers, right_kmers, assume_unique=True))
    if n_shared + _TOLERANCE < min_overlap * (
        len(left_kmers) + len(right_kmers) - n_shared
    ):
        return False
    return is_within_edit_distance(
        one,
        other,
        math.floor((1 - min_similarity) * max(len(one), len(other)) + _TOLERANCE),
    )


def _create_word_hasher() -> ChunkCache:
    def hash_words(chunk: str) -> bytes:
        return b"".join(
            [
                xxhash.xxh3_64_digest(word.encode())
                for word in tokenize_casefolded(chunk)
            ]
        )

    return ChunkCache(lambda chunks: list(map(hash_words, chunks)))


def _find_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, get_word_hasher: Callable, minhash: OrderMinHash
) -> DataFrame:
    """Return nodes that share enough sketch entries, with their buckets, ``words``, ``n_kmers`` and ``bitmap``.

    Applies prefix filtering: two nodes that share m buckets also share one outside the m - 1 largest of either.
    Dropping those buckets avoids comparing documents that merely quote the same passage.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        words = get_word_hasher()(texts)
        kmers = [
            np.unique(hash_shingles(doc_words, minhash.kmer_words))
            for doc_words in split_values(words, _WORD)
        ]
        columns = [
            words,
            pa.array(map(len, kmers), pa.int64()),
            pa.array(map(parity_bitmap, kmers), pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["words", "n_kmers", "bitmap"])

    node_buckets = find_shared_buckets(
        nodes.selectExpr("node", "explode(sketch) AS bucket")
    )
    node_buckets = node_buckets.filter(f"size(shared) >= {minhash.min_matches}").join(
        nodes, "node"
    )
    prefix_expr = (
        f"slice(shared, 1, size(shared) - {minhash.min_matches - 1}) AS shared"
    )
    candidates = materialize(
        node_buckets.selectExpr(
            "node", prefix_expr, f"{row_key('first_id', 'digest')} AS row_key"
        )
    )
    candidate_texts = texts.selectExpr(
        "text", f"{row_key('id', 'digest')} AS row_key"
    ).join(candidates, "row_key")
    features_udf = make_arrow_udf(
        texts.sparkSession,
        extract_features,
        "words binary, n_kmers bigint, bitmap binary",
    )
    features = candidate_texts.dropDuplicates(["row_key"]).select(
        "node", "shared", features_udf("text").alias("description")
    )
    return materialize(features.select("node", "shared", "description.*"))


def _spanning_pairs(suspects: DataFrame, min_overlap: float) -> DataFrame:
    members = assign(
        explode_bucket_memberships(suspects.drop("words")), block=block_id_expr("size")
    )
    build_forest = functools.partial(_build_spanning_forest, min_overlap)
    return compare_in_tiles(
        members.withColumn("partners", array("block")), build_forest, _PAIRS
    )


def _find_remaining_pairs(suspects: DataFrame, min_overlap: float) -> DataFrame:
    """Return all candidate pairs with different roots, skipping comparisons within a bucket's largest component."""
    members = explode_bucket_memberships(suspects.drop("words"))
    group_sizes = aggregate(members, ["bucket", "root"], n_members="count(*)")
    bucket_stats = aggregate(
        group_sizes,
        ["bucket"],
        main="max(struct(n_members, root))",
        n_others="sum(n_members) - max(n_members)",
    )
    blocked = assign_blocks_by_main_group(
        join_lookup(members, bucket_stats, "bucket", "inner"), "n_others"
    )
    return compare_in_tiles(
        blocked, functools.partial(_find_cross_component_pairs, min_overlap), _PAIRS
    )


def _verify_pairs(
    suspects: DataFrame,
    kmer_words: int,
    min_similarity: float,
    min_overlap: float,
    pairs: DataFrame,
) -> DataFrame:
    def verify_batch(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        doc_pairs = zip(
            split_values(left_words, _WORD), split_values(right_words, _WORD)
        )
        return pa.array(
            [
                is_near_duplicate(*pair, kmer_words, min_similarity, min_overlap)
                for pair in doc_pairs
            ],
            pa.bool_(),
        )

    for side in ("one", "other"):
        pairs = join_lookup(
            pairs,
            suspects.selectExpr(f"node AS {side}", f"words AS {side}_words"),
            side,
            "inner",
        )
    is_match = make_arrow_udf(suspects.sparkSession, verify_batch, "boolean")(
        "one_words", "other_words"
    )
    return (
        pairs.withColumn("is_linked", is_match)
        .filter("is_linked")
        .select("one", "other")
    )


def _build_spanning_forest(min_overlap: float, tile: Tile) -> dict[str, np.ndarray]:
    """Build a spanning forest of a tile's candidate pairs with Boruvka's algorithm, preferring higher-ranked edges."""
    nodes = tile.rows["node"].to_numpy()
    pairs = _rank_candidate_pairs(tile, tile.first_meetings(), min_overlap)
    forest = pairs[:0]
    roots = np.arange(len(nodes))
    while len(pairs):
        best_edge_indices = np.unique(roots[pairs], return_index=True)[1] // 2
        forest = np.vstack([forest, pairs[np.unique(best_edge_indices)]])
        roots = label_local_components(*forest.T, len(nodes))
        pairs = pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]
    return {"one": nodes[forest[:, 0]], "other": nodes[forest[:, 1]]}


def _find_cross_component_pairs(
    min_overlap: float, tile: Tile
) -> dict[str, np.ndarray]:
    nodes = tile.rows["node"].to_numpy()
    roots = tile.rows["root"].to_numpy()
    pairs = _rank_candidate_pairs(
        tile,
        (roots[tile.left, None] != roots[tile.right]) & tile.first_meetings(),
        min_overlap,
    )
    return {"one": nodes[pairs[:, 0]], "other": nodes[pairs[:, 1]]}


def _rank_candidate_pairs(
    tile: Tile, mask: np.ndarray, min_overlap: float
) -> np.ndarray:
    """Return the row pairs in ``mask`` whose bitmap-based Jaccard upper bound meets ``min_overlap``, highest first."""
    pairs = np.stack(tile.pairs(mask), axis=1)
    if not len(pairs):
        return pairs
    bitmaps = split_values(tile.rows["bitmap"], np.uint64)
    widths = np.array([len(bitmap) for bitmap in bitmaps])[pairs].min(axis=1)
    n_kmers = tile.rows["n_kmers"].to_numpy()[pairs]
    n_differing = np.ptp(n_kmers, axis=1)
    for width in np.unique(widths).tolist():
        pair_indices = np.flatnonzero(widths == width)
        rows, inverse = np.unique(pairs[pair_indices], return_inverse=True)
        folded = np.stack(
            [np.bitwise_xor.reduce(bitmaps[row].reshape(-1, width)) for row in rows]
        )
        for batch in np.array_split(
            np.arange(len(pair_indices)), -(-len(pair_indices) * width // _MAX_CELLS)
        ):
            n_bits = np.bitwise_count(
                folded[inverse[batch, 0]] ^ folded[inverse[batch, 1]]
            ).sum(axis=1, dtype=np.int64)
            n_differing[pair_indices[batch]] = np.maximum(
                n_differing[pair_indices[batch]], n_bits
            )
    total_kmers = n_kmers.sum(axis=1)
    max_jaccard = (total_kmers - n_differing) / (total_kmers + n_differing)
    candidate_indices = np.flatnonzero(max_jaccard + _TOLERANCE >= min_overlap)
    return pairs[
        candidate_indices[np.argsort(-max_jaccard[candidate_indices], kind="stable")]
    ]
