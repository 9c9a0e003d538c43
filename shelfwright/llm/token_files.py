"""Store a corpus as a single stream of token ids, encoded in patched frame-of-reference (PFOR) blocks.

``<path>/segments`` holds the stream. A segment is a few megabytes of consecutive whole documents, with their ids,
boundary offsets and tokens encoded by ``frames``. Segments are rows of uncompressed Parquet files, so Spark
commits them on any file system and task retries leave no partial output. ``<path>/parts`` is written last and
records each file's start offset in the stream, which saves the writer a separate pass to count tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from shelfwright.llm import frames
from shelfwright.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    flatten_values,
    lengths_to_offsets,
)
from shelfwright.llm.rows import TEXT_EXPR
from shelfwright.llm.tokenizer import TOKEN_DTYPE, create_document_encoder
from shelfwright.toolkit.relational import aggregate

_SEGMENTS_SCHEMA = "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, bounds array<bigint>, blocks binary"
_PARTS_SCHEMA = "part int, part_start bigint"

# Readers decode one row group at a time, so row groups must stay small even when rows are large.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "4",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int, percentile: float = 90
) -> None:
    """Tokenize ``text``, end each document with ``eos_id``, and write the tokens to a new directory in ``doc_id`` order.

    Null ids sort first, and ties are broken by text hash. Every row is written, including duplicates. A null or
    empty text produces only the EOS token, and long texts are never truncated. Other columns are ignored. Empty
    input produces an empty stream.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    encode = create_document_encoder(spark, tokenizer_file, eos_id)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        start = 0
        for batch in batches:
            bounds, token_ids = flatten_values(encode(batch["text"]), TOKEN_DTYPE)
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            metadata = {
                "part": partition_id,
                "start": [start],
                "n_tokens": [len(token_ids)],
            }
            payload = {
                "doc_ids": doc_ids,
                "bounds": [bounds],
                "blocks": [frames.pack(token_ids, percentile)],
            }
            yield pa.record_batch(metadata | payload)
            start += len(token_ids)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text"
    ).withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_texts.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/segments")

    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    sizes = (
        aggregate(segments, ["part"], n_tokens="sum(n_tokens)")
        .toArrow()
        .sort_by("part")
    )
    parts = pa.table(
        {
            "part": sizes["part"],
            "part_start": lengths_to_offsets(sizes["n_tokens"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its token offset in the stream) and ``ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, bounds, blocks in zip(*batch.columns):
                bounds = bounds.values.to_numpy()
                token_ids = to_binary_array(bounds, frames.unpack(blocks.as_py()))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + bounds[:-1],
                        "ids": token_ids,
                    }
                )

    segments = _read_segments(spark, path).select(
        "start", "doc_ids", "bounds", "blocks"
    )
    return segments.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping segment."""

    def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, blocks in zip(*batch.to_pydict().values()):
                token_ids = frames.unpack(blocks, max(start - offset, 0), stop - offset)
                yield pa.record_batch(
                    {
                        "start": [max(start, offset)],
                        "ids": [np.asarray(token_ids, TOKEN_DTYPE).tobytes()],
                    }
                )

    overlapping = _read_segments(spark, path).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return overlapping.select("start", "blocks").mapInArrow(
        decode_slices, "start bigint, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read segments with ``start`` converted to a global stream offset. The broadcast table has one row per file."""
    limit_arrow_batch_size(spark)
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    return segments.join(broadcast(parts), "part").withColumn(
        "start", expr("part_start + start")
    )
