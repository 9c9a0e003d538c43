"""Decode file bytes into blocks of text rows. Header matching and all later steps are done in Spark."""

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.functions.basics import bigint
from shelfwright.functions.sheets import FILE_FORMAT
from shelfwright.sources.workbook import parse_workbook_records
from shelfwright.toolkit.relational import assign

# Rows have one cell per header. Every file has exactly one block with first_row_no 0, even if it has no rows.
BLOCK_SCHEMA = "file_id bigint, problem string, headers array<string>, first_row_no bigint, rows array<array<string>>"

# The csv module ends a record at any CR, so lone CRs are masked with a surrogate, which decoded UTF-8 never contains.
_LONE_CR_PATTERN = re.compile("\r(?!\n)")
_CR_SENTINEL = "\ud800"

_BLOCK_ROWS = 1000
_BATCH_BYTES = 8 << 20
_ARROW_BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "problem": pa.string(),
        "headers": pa.list_(pa.string()),
        "first_row_no": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)


def decode_files(files: DataFrame, max_csv_bytes: int | None = None) -> DataFrame:
    """Decode (``file_id``, ``mimetype``, ``content``) rows into blocks. Each file is decoded by a single task.

    A file that cannot be decoded has ``problem`` set to 'unsupported_type' or 'unreadable'. A CSV file larger
    than ``max_csv_bytes`` is skipped and marked 'too_large' for the caller to handle.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        return _batch_blocks(
            block for file_row in file_rows for block in _decode_file_blocks(*file_row)
        )

    is_too_large = (
        f"({FILE_FORMAT} = 'csv' AND length(content) > {bigint(max_csv_bytes)}) IS TRUE"
    )
    input_files = files.selectExpr(
        "file_id", f"{FILE_FORMAT} AS format", f"{is_too_large} AS too_large", "content"
    )
    return assign(input_files, content="if(too_large, NULL, content)").mapInArrow(
        decode_partition, BLOCK_SCHEMA
    )


def parse_csv_records(
    content: bytes, encoding: str = "utf-8-sig"
) -> Iterator[list[str]]:
    """Parse CSV bytes into records, skipping empty lines. Lines end in LF or CRLF.

    The final line terminator is stripped, even if it falls inside an unclosed quote.
    """
    csv.field_size_limit(2**31 - 1)
    content = content.removesuffix(b"\n").removesuffix(b"\r")
    lines = io.TextIOWrapper(io.BytesIO(content), encoding, newline="\n")
    if content.count(b"\r") == content.count(b"\r\n"):
        return filter(None, csv.reader(lines))
    records = filter(
        None, csv.reader(_LONE_CR_PATTERN.sub(_CR_SENTINEL, line) for line in lines)
    )
    return ([cell.replace(_CR_SENTINEL, "\r") for cell in cells] for cells in records)


def _batch_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_file_blocks(
    file_id: int, file_format: str | None, is_too_large: bool, content: bytes | None
) -> list[pa.RecordBatch]:
    """Decode one file into blocks. All blocks are buffered because corruption anywhere invalidates the whole file."""

    def make_block(problem=None, headers=(), first_row_no=0, rows=()):
        return pa.record_batch(
            [[file_id], [problem], [headers], [first_row_no], [rows]],
            schema=_ARROW_BLOCK_SCHEMA,
        )

    if file_format is None:
        return [make_block("unsupported_type")]
    if is_too_large:
        return [make_block("too_large")]
    if content is None:
        return [make_block("unreadable")]
    try:
        records = (
            parse_csv_records(content)
            if file_format == "csv"
            else parse_workbook_records(content)
        )
        headers, blocks = next(records, []), []
        normalized_rows = (
            cells[: len(headers)] + [""] * (len(headers) - len(cells))
            for cells in records
        )
        while rows := list(islice(normalized_rows, _BLOCK_ROWS)):
            blocks.append(make_block(None, headers, len(blocks) * _BLOCK_ROWS, rows))
        return blocks or [make_block(None, headers)]
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives, XML and text raise many unrelated exception types, all meaning the file is unreadable.
        return [make_block("unreadable")]
