"""Pack documents into training sequences using Sum-of-Squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each chunk is placed
to minimize the sum of N(g) squared. This keeps gap sizes diverse, so later chunks are likely to find an exact fit.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwright.llm.batches import make_arrow_udf
from shelfwright.llm.rows import (
    ROW_HASH_EXPR,
    TEXT_EXPR,
    ROW_STRUCT_EXPR,
    flatten_row_struct,
)
from shelfwright.llm.tokenizer import TOKEN_DTYPE, create_document_encoder
from shelfwright.toolkit.numbering import with_positions
from shelfwright.toolkit.relational import aggregate
from shelfwright.toolkit.workspace import materialize

_NO_SEQUENCE = 1 << 30


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split into chunks of ``capacity`` tokens plus any remainder.

    Each chunk has ``doc_id``, ``piece`` (its index), ``start`` (its offset in the document), ``length`` and ``ids``.
    A null or empty text produces one chunk containing only the EOS token. Every row is chunked regardless of its
    id, including duplicates. Other columns are ignored.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        create_document_encoder(docs.sparkSession, tokenizer_file, eos_id),
        "binary",
    )
    bytes_per_token = TOKEN_DTYPE.itemsize
    starts_expr = f"posexplode(sequence(0L, length(ids) div {bytes_per_token} - 1, {capacity})) AS (piece, start)"
    chunks = docs.select("doc_id", encode_udf(expr(TEXT_EXPR)).alias("ids")).selectExpr(
        "*", starts_expr
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least({capacity}, length(ids) div {bytes_per_token} - start) AS length",
        f"substring(ids, start * {bytes_per_token} + 1, {capacity * bytes_per_token}) AS ids",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, chunks_per_group: int = 10_000
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for chunks with a ``length`` between 1 and ``capacity``.

    Chunks are sorted by descending length and distributed round-robin into groups of at most ``chunks_per_group``,
    so all groups have a similar length distribution. Each group is packed independently, longest chunk first. Ties
    are broken by row hash, which makes the result independent of input order and partitioning. Duplicate rows are
    packed separately. Any other length raises ``ValueError``, and empty input produces empty output.
    """
    wrapped = materialize(
        chunks.selectExpr(ROW_STRUCT_EXPR, f"{capacity} - bigint(length) AS room")
    )
    ranked = with_positions(
        wrapped.withColumn("tie", expr(ROW_HASH_EXPR)), "room", "tie"
    )
    n_chunks, n_valid = ranked.selectExpr(
        "count(*)", f"count_if(room >= 0 AND room < {capacity})"
    ).first()
    if n_valid < n_chunks:
        raise ValueError(f"every length must be between 1 and {capacity}")
    n_groups = max(1, -(-n_chunks // chunks_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        local_ids, offsets = pack_sum_of_squares(
            capacity - group["room"].to_numpy(), capacity
        )
        sequence_ids = local_ids * n_groups + group["lane"].to_numpy()
        return pa.table(
            {
                "position": group["position"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    groups = ranked.selectExpr(f"position % {n_groups} AS lane", "position", "room")
    assignments = groups.groupBy("lane").applyInArrow(
        pack_group, "position bigint, sequence_id bigint, offset bigint"
    )
    return flatten_row_struct(
        ranked.join(assignments, "position"), "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sequences = aggregate(
        packed_chunks,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return their sequence ids and offsets. Ties are broken by best fit.

    ``remove_cost[g]`` and ``add_cost[g]`` are the changes in the sum of squares when N(g) is decremented or
    incremented. Full and unused sequences are excluded from the sum.
    """
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    remove_cost = np.full(capacity + 1, _NO_SEQUENCE, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        if old_gap == capacity:
            sequences_by_gap[old_gap].append(n_sequences)
            n_sequences += 1
        sequences_by_gap[new_gap].append(sequences_by_gap[old_gap].pop())
        sequence_ids[i], offsets[i] = sequences_by_gap[new_gap][-1], capacity - old_gap
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(sequences_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else _NO_SEQUENCE
                ), 1 + 2 * count
    return sequence_ids, offsets
