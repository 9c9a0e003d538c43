"""Deterministically shuffle rows into evenly sized shards.

Rows are numbered in key order, and a keyed permutation maps each row number to a position in the shuffled
corpus. The shard and slot are the remainder and quotient of that position divided by the shard count, so a
data loader can map rows to slots and back without a lookup table.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfwright.llm.batches import make_arrow_udf
from shelfwright.llm.hashing import mix64
from shelfwright.llm.rows import ROW_HASH_EXPR, ROW_STRUCT_EXPR, flatten_row_struct
from shelfwright.toolkit.numbering import with_positions

_N_ROUND_KEYS = 8


class FeistelPermutation:
    """A keyed permutation of ``range(size)`` (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).

    A balanced Feistel network permutes a domain rounded up to the next power of four. Cycle walking reapplies
    the network to out-of-range results until they are below ``size``, which takes under four steps on average.
    """

    def __init__(self, size: int, seed: int) -> None:
        self._size = size
        self._half_bits = max(1, -(-(size - 1).bit_length() // 2))
        self._keys = np.frombuffer(
            hashlib.shake_128(str(seed).encode()).digest(8 * _N_ROUND_KEYS), "<u8"
        )

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"numbers must lie in range({self._size})")
        bits = np.uint64(self._half_bits)
        mask = np.uint64((1 << self._half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace ``row_no``, ``shard`` and ``slot``. Slots are contiguous; shard sizes differ by at most one row.

    ``row_no`` is zero-based and ordered by ``keys`` (nulls first), then by row hash. The result therefore depends
    only on the rows and the seed, not on input order or partitioning. Every row gets its own slot, including
    duplicates, and no value is modified or truncated. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_cols = [f"key_{i}" for i in range(len(keys))]
    wrapped = df.select(
        expr(ROW_STRUCT_EXPR),
        *(col(key).alias(name) for key, name in zip(keys, sort_cols)),
    )
    numbered = with_positions(
        wrapped.withColumn("tie", expr(ROW_HASH_EXPR)), *sort_cols, "tie"
    )
    permutation = FeistelPermutation(numbered.count(), seed)
    permute_udf = make_arrow_udf(
        df.sparkSession,
        lambda indices: pa.array(permutation.forward(indices)),
        "bigint",
    )
    sharded = numbered.withColumn("place", permute_udf("position")).selectExpr(
        "row",
        "position AS row_no",
        f"int(place % {n_shards}) AS shard",
        f"place div {n_shards} AS slot",
    )
    return flatten_row_struct(sharded, "row_no", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned as ``shard=S/first_slot=N``.

    Each file holds up to ``rows_per_file`` consecutive slots in order, so multiple tasks can write one shard.
    """
    partition_cols = ["shard", "first_slot"]
    partitioned = sharded.withColumn(
        "first_slot", expr(f"slot - slot % {rows_per_file}")
    ).repartition(*partition_cols)
    partitioned.sortWithinPartitions(*partition_cols, "slot").write.partitionBy(
        *partition_cols
    ).parquet(path)
