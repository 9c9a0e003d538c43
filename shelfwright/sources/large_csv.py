"""Parallel parsing of a single CSV file, with support for multiline quoted cells.

The file is split into chunks at line boundaries. A chunk starts either outside or inside a quoted cell, which
cannot be determined from the chunk alone. Each chunk is therefore scanned for both cases, and a running
aggregate over the resulting flags resolves the actual state. Chunks are then realigned to record boundaries
and parsed in parallel.
"""

import codecs
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfwright.sources.decoding import parse_csv_records
from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import materialize

_CLOSING_QUOTE_PATTERN = rb'(?:[^"]++|"")*+"'
_CELL_PATTERN = rb'(?:"%b|(?!"))[^,\n]*+' % _CLOSING_QUOTE_PATTERN
_COMPLETE_CELLS_PATTERN = re.compile(rb"(?:%b[,\n])*+" % _CELL_PATTERN)
_RECORD_REMAINDER_PATTERN = re.compile(
    rb"%b[^,\n]*+(?:,%b)*+\n" % (_CLOSING_QUOTE_PATTERN, _CELL_PATTERN)
)

_CHUNK_KEY = ["file_id", "split_start", "chunk_no"]
_CHUNK_COLUMNS = "split_start bigint, chunk_no bigint, data binary"
_QUOTING_COLUMNS = "opens_quote boolean, keeps_quote_open boolean, rest_of_record int"


def chunk_lines(lines: DataFrame) -> DataFrame:
    """Group (``file_name``, ``split_start``, ``line``) rows into chunks. Rows must come directly from a file scan."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_no, batch in enumerate(batches):
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for (file_name, split_start), group in groupby(
                rows, key=lambda row: row[:2]
            ):
                data = b"".join(line + b"\n" for _, _, line in group)
                yield _to_single_row_batch(
                    file_name=file_name,
                    split_start=split_start,
                    chunk_no=chunk_no,
                    data=data,
                )

    return lines.mapInArrow(build_chunks, f"file_name string, {_CHUNK_COLUMNS}")


def chunk_contents(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each file's ``content`` into chunks and repartition them across the cluster."""

    def split_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, content_scalar in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            content = content_scalar.as_py()
            start = len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0
            while start <= len(content):
                line_end = content.find(b"\n", start + chunk_bytes, len(content) - 1)
                end = len(content) if line_end < 0 else line_end
                data = content[start : end + 1].removesuffix(b"\n") + b"\n"
                yield _to_single_row_batch(
                    file_id=file_id.as_py(), split_start=start, chunk_no=0, data=data
                )
                start = end + 1

    chunks = files.selectExpr("file_id", "content").mapInArrow(
        split_contents, f"file_id bigint, {_CHUNK_COLUMNS}"
    )
    return chunks.repartition(*_CHUNK_KEY)


def decode_chunks(chunks: DataFrame) -> DataFrame:
    """Decode CSV chunks into the same blocks that ``decode_files`` returns."""
    quoting = arrow_udf(_scan_quoting, _QUOTING_COLUMNS)("data")
    scanned = chunks.withColumn("quoting", quoting).selectExpr(
        *_CHUNK_KEY, "data", "quoting.*"
    )
    records = arrow_udf(_parse_segments, "array<array<string>>")("data")
    parsed = (
        _align_to_record_boundaries(materialize(scanned, bulky=True))
        .withColumn("records", records)
        .drop("data")
    )
    segments = parsed.selectExpr(
        "*", "array_size(records) AS n_records", "get(records, 0) AS first_record"
    )
    return _segments_to_blocks(materialize(segments, bulky=True))


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Realign chunks into segments that start and end on record boundaries.

    A chunk preserves, toggles or overwrites the quote state. The state after a chunk is therefore the last value
    written, inverted once for each later toggle. The window functions process only these flags, not the data.
    """
    file_window = "OVER (PARTITION BY file_id ORDER BY split_start, chunk_no)"
    last_set_state = f"last(if(opens_quote = keeps_quote_open, opens_quote <> flipped, NULL), true) {file_window}"
    boundaries = (
        chunks.drop("data")
        .selectExpr(
            "*",
            f"count_if(opens_quote AND NOT keeps_quote_open) {file_window} % 2 = 1 AS flipped",
        )
        .selectExpr("*", f"coalesce({last_set_state}, false) <> flipped AS ends_inside")
        .selectExpr(
            *_CHUNK_KEY,
            f"if(lag(ends_inside, 1, false) {file_window}, rest_of_record, 0) AS cut",
        )
        .selectExpr("*", f"count(cut) {file_window} AS n_cuts")
    )
    head = "substring(data, 1, cut)"
    tail = "substring(data, coalesce(cut, 0) + 1)"
    parts = chunks.join(boundaries, _CHUNK_KEY).selectExpr(
        *_CHUNK_KEY,
        f"stack(2, n_cuts - 1, {head}, n_cuts, {tail}) AS (segment_no, part)",
    )
    sorted_parts = "sort_array(collect_list(struct(split_start, chunk_no, part))).part"
    return aggregate(
        parts.filter("length(part) > 0"),
        ["file_id", "segment_no"],
        data=f"aggregate({sorted_parts}, X'', (so_far, next) -> concat(so_far, next))",
    )


def _segments_to_blocks(segments: DataFrame) -> DataFrame:
    """Compute row offsets across segments and attach the file's header to each segment."""
    prior_window = "OVER (PARTITION BY file_id ORDER BY segment_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = segments.selectExpr(
        "*", f"coalesce(sum(n_records) {prior_window}, 0) AS n_before"
    )
    data_offsets = offsets.filter("n_records > if(n_before = 0, 1, 0)").selectExpr(
        "file_id", "segment_no", "n_before"
    )
    files = aggregate(
        segments,
        ["file_id"],
        problem="if(bool_or(n_records IS NULL), 'unreadable', NULL)",
        headers="min_by(first_record, if(n_records > 0, segment_no, NULL))",
        has_rows="bool_and(n_records IS NOT NULL) AND sum(n_records) > 1",
    )
    segment_metadata = materialize(
        join_lookup(data_offsets, files.filter("has_rows"), "file_id", "inner")
    )
    resized_cells = "slice(concat(cells, array_repeat('', size(headers) - size(cells))), 1, size(headers))"
    data_blocks = segments.join(segment_metadata, ["file_id", "segment_no"]).selectExpr(
        "file_id",
        "problem",
        "headers",
        "greatest(n_before - 1, 0) AS first_row_no",
        f"transform(if(n_before = 0, slice(records, 2, n_records), records), cells -> {resized_cells}) AS rows",
    )
    empty_blocks = files.filter("NOT has_rows").selectExpr(
        "file_id",
        "problem",
        "if(problem IS NULL, coalesce(headers, array()), array())",
        "0",
        "array()",
    )
    return data_blocks.union(empty_blocks)


def _scan_quoting(chunks: pa.Array) -> pa.Array:
    """Return whether each chunk ends inside quotes when starting outside them and when starting inside them,
    plus the end offset of the continued record in the latter case."""
    results = []
    for data in chunks.to_pylist():
        remainder = _RECORD_REMAINDER_PATTERN.match(data)
        closes_quote = remainder and _COMPLETE_CELLS_PATTERN.fullmatch(
            data, remainder.end()
        )
        results.append(
            (
                not _COMPLETE_CELLS_PATTERN.fullmatch(data),
                not closes_quote,
                remainder and remainder.end(),
            )
        )
    field_types = {
        "opens_quote": pa.bool_(),
        "keeps_quote_open": pa.bool_(),
        "rest_of_record": pa.int32(),
    }
    return pa.array(results, pa.struct(field_types))


def _parse_segments(segments: pa.Array) -> pa.Array:
    """Parse each segment into records, returning null for segments that are not valid UTF-8."""

    def parse(data: bytes) -> list[list[str]] | None:
        try:
            return list(parse_csv_records(data, "utf-8"))
        except UnicodeDecodeError:
            return None

    records_type = pa.list_(pa.list_(pa.string()))
    return pa.concat_arrays(
        [pa.array([parse(segment.as_py())], records_type) for segment in segments]
    )


def _to_single_row_batch(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])
