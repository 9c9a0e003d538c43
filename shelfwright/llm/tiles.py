"""Compare nodes that share a bucket without materializing all pairs or sending a large bucket to a single task.

A bucket's members are hash-partitioned into blocks of about ``BLOCK_SIZE``. A tile is one block or a pair of blocks,
and is compared as a matrix. Two nodes usually share many buckets, but are compared only in the first.
"""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.batches import limit_arrow_batch_size
from shelfwright.toolkit.relational import aggregate, assign, join_lookup

BLOCK_SIZE = 1024

_RESULTS_PER_BATCH = 1024


def find_shared_buckets(postings: DataFrame) -> DataFrame:
    """Collect each node's non-singleton buckets into a ``shared`` array, given distinct (``node``, ``bucket``) rows.

    Buckets are sorted by ``size``, in the same order for all nodes. ``bucket`` is replaced with a hash of its
    members, so buckets with identical members compare equal.
    """
    bucket_stats = aggregate(
        postings, ["bucket"], size="count(*)", members="bit_xor(xxhash64(node))"
    ).filter("size > 1")
    sorted_buckets_expr = "sort_array(collect_list(struct(size, members AS bucket)))"
    return aggregate(
        join_lookup(postings, bucket_stats, "bucket", "inner"),
        ["node"],
        shared=sorted_buckets_expr,
    )


def explode_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return one row per node and distinct ``shared`` bucket, with ``bucket``, ``size`` and its ``earlier`` buckets."""
    exploded = assign(nodes, shared="array_distinct(shared)").selectExpr(
        "*", "posexplode(shared) AS (place, one)"
    )
    members = exploded.selectExpr(
        "*", "one.*", "slice(shared.bucket, 1, place) AS earlier"
    )
    return members.drop("shared", "place", "one")


def block_count_expr(n_members: str) -> str:
    """Return a SQL expression for the number of blocks needed for ``n_members`` members."""
    return f"ceil(({n_members}) / {BLOCK_SIZE})"


def block_id_expr(n_members: str) -> str:
    """Return a SQL expression for a node's block id when ``n_members`` members of its bucket are hash-partitioned."""
    return f"pmod(xxhash64(node, bucket), {block_count_expr(n_members)})"


def assign_blocks_by_main_group(members: DataFrame, n_others: str) -> DataFrame:
    """Add ``block`` and ``partners``, isolating a bucket's main group in blocks that are never paired with each other.

    Members are grouped by ``root``. ``main`` holds the ``root`` and ``n_members`` of the bucket's main group, or is
    null. ``n_others`` is a SQL expression for the number of other members; buckets with none are dropped.
    """
    is_main = "root = main.root"
    n_main = "coalesce(main.n_members, 0)"
    first_main_block = block_count_expr(n_others)
    blocked = assign(
        members.filter(f"{n_others} > 0"),
        block=f"if({is_main}, {first_main_block} + {block_id_expr(n_main)}, {block_id_expr(n_others)})",
        partners=f"sequence(0L, {first_main_block} + if({is_main}, 0, {block_count_expr(n_main)}) - 1)",
    )
    return blocked.drop("main")


class Tile:
    """The ``rows`` of one or two blocks. Comparison matrices are indexed by (``left`` row, ``right`` row)."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        blocks = rows["block"].to_numpy()
        n_left = int(np.searchsorted(blocks, blocks[0], side="right"))
        self.rows = rows
        self.left = slice(0, n_left)
        self.right = slice(n_left % len(rows), len(rows))

    def first_meetings(self) -> np.ndarray:
        """Return a boolean mask with one true cell for each pair of distinct nodes that share no earlier bucket."""
        earlier = self.rows["earlier"]
        _, bucket_idx, counts = np.unique(
            earlier.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        row_idx = np.repeat(
            np.arange(len(earlier)), np.diff(earlier.offsets.to_numpy())
        )
        is_shared = counts > 1
        incidence = np.zeros((len(earlier), is_shared.sum()), np.float32)
        incidence[
            row_idx[is_shared[bucket_idx]],
            (np.cumsum(is_shared) - 1)[bucket_idx[is_shared[bucket_idx]]],
        ] = 1
        is_new_pair = incidence[self.left] @ incidence[self.right].T == 0
        return np.triu(is_new_pair, 1) if self.left == self.right else is_new_pair

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices into ``rows`` for each true cell of ``mask``."""
        left, right = np.nonzero(mask)
        return left, right + self.right.start


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[Tile], dict[str, np.ndarray]],
    schema: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to each tile and return its output columns as a DataFrame.

    ``members`` is the output of ``explode_bucket_memberships`` plus a ``block`` and a ``partners`` array of the
    blocks to compare it with. Nodes that differ in the integer columns ``partition_cols`` are never compared.
    """
    limit_arrow_batch_size(members.sparkSession)
    keys = [*partition_cols, "bucket", "low", "high"]
    tile_rows = members.selectExpr("*", "explode(partners) AS partner")
    tile_rows = assign(
        tile_rows, low="least(block, partner)", high="greatest(block, partner)"
    ).drop("partners", "partner")
    sorted_rows = tile_rows.repartition(*keys).sortWithinPartitions(
        *keys, "block", "node"
    )
    return sorted_rows.mapInArrow(
        functools.partial(_compare_tiles, compare, keys), schema
    )


def _compare_tiles(
    compare: Callable, keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = []
    for rows in _iter_key_groups(batches, keys):
        results.append(pa.record_batch(compare(Tile(rows))))
        if len(results) == _RESULTS_PER_BATCH:
            yield pa.concat_batches(results)
            results = []
    if results:
        yield pa.concat_batches(results)


def _iter_key_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group of consecutive rows with equal keys, merging groups that span batch boundaries."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        values = np.stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
            ).tolist(),
        ]
        yield from (batch[start:stop] for start, stop in zip(starts, starts[1:]))
        pending = [batch[starts[-1] :]]
    yield from pending
