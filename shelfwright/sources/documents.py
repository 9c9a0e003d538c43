"""Decoded CSV and XLSX files, with columns mapped to fields using each file's own header."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from shelfwright.fields import PRODUCT_CODE_FIELD, FIELDS, Fields
from shelfwright.functions.sheets import SOURCE_FILE_ID, match_header_to_field
from shelfwright.operators.feeds import Feed, valid_row_expr
from shelfwright.sources.decoding import decode_files
from shelfwright.sources.folders import decode_folder
from shelfwright.sources.large_csv import chunk_contents, decode_chunks
from shelfwright.toolkit.relational import (
    aggregate,
    assign,
    join_lookup,
    repartition_if_needed,
)
from shelfwright.toolkit.workspace import materialize

# CSV files above this size are parsed by multiple tasks. A workbook is not splittable, but has at most 2^20 rows.
LARGE_CSV_BYTES = 32 << 20
_MIN_CHUNKS = 32


@dataclass(frozen=True)
class Documents:
    """Decoded vendor files: ``blocks`` of text rows, file ``names``, and ``origins`` mapping pieces to source files.

    Files are decoded once into a splittable table, so the rows of a large file are distributed across tasks.
    Each block includes its file's header, so mapping cells to fields needs neither a join nor per-row matching.
    """

    blocks: DataFrame
    names: DataFrame
    origins: DataFrame | None = None

    @classmethod
    def from_bytes(
        cls,
        files: DataFrame,
        large_csv_bytes: int = LARGE_CSV_BYTES,
        with_rows: bool = True,
    ) -> Self:
        """Decode the ``content`` column of ``feed_files`` rows. If ``with_rows`` is False, keep only the headers."""
        names = files.selectExpr("file_id", "file_name")
        origins = files.filter("piece_of IS NOT NULL").selectExpr(
            "file_id", "piece_of", "piece_start"
        )
        blocks = _materialize_blocks(
            decode_files(repartition_if_needed(files, ["file_id"]), large_csv_bytes),
            with_rows,
        )
        large_files = blocks.filter("problem = 'too_large'")
        if large_files.isEmpty():
            return cls(blocks, names, origins)
        chunks = chunk_contents(
            files.join(large_files, "file_id", "left_semi"),
            large_csv_bytes // _MIN_CHUNKS,
        )
        large_file_blocks = _materialize_blocks(decode_chunks(chunks), with_rows)
        return cls(
            blocks.filter("NOT problem <=> 'too_large'").union(large_file_blocks),
            names,
            origins,
        )

    @classmethod
    def from_folder(
        cls,
        files: DataFrame,
        folder: str,
        large_csv_bytes: int = LARGE_CSV_BYTES,
        with_rows: bool = True,
    ) -> Self:
        """Decode some or all of the files returned by ``list_folder``."""
        blocks = _materialize_blocks(
            decode_folder(files, folder, large_csv_bytes), with_rows
        )
        return cls(blocks, files.selectExpr("file_id", "file_name"))

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add ``file_name`` by joining on ``file_id``."""
        return join_lookup(df, self.names, "file_id")

    def unreadable(self) -> DataFrame:
        """Return the files that could not be decoded, with the reason in ``problem``."""
        return self.with_names(
            self.blocks.filter("problem IS NOT NULL").selectExpr("file_id", "problem")
        )

    def shapes(self) -> DataFrame:
        """Count the data rows and columns of each readable file."""
        readable_blocks = self.blocks.filter("problem IS NULL")
        return aggregate(
            readable_blocks,
            ["file_id"],
            n_rows="sum(size(rows))",
            n_columns="max(size(headers))",
        )

    def records(self) -> DataFrame:
        """Return every data row as raw text, with one cell per header."""
        rows = self.blocks.selectExpr("*", "posexplode(rows) AS (offset, cells)")
        return rows.selectExpr(
            "file_id", "first_row_no + offset AS row_no", "headers", "cells"
        )

    def columns(self, fields: Fields = FIELDS) -> DataFrame:
        """Return each header with the field it maps to. If several map to the same field, the rightmost is used."""
        headers = (
            self._named(fields)
            .filter("first_row_no = 0")
            .selectExpr("*", "posexplode(headers) AS (i, header)")
        )
        return headers.selectExpr(
            "file_id",
            "bigint(i) AS column_no",
            "header",
            "named[i] AS field",
            f"i <=> {_column_index_expr('named[i]')} AS is_used",
        )

    def feed(self, fields: Fields = FIELDS) -> Feed:
        """Convert the files to a feed, setting ``problem`` for files with no rows or no product code column."""
        mapped_blocks = self._named(fields)
        has_code = f"array_position(named, '{PRODUCT_CODE_FIELD.name}') > 0"
        problem_expr = f"CASE WHEN size(rows) = 0 THEN 'no_rows' WHEN NOT {has_code} THEN 'no_code_column' END"
        files = mapped_blocks.filter("first_row_no = 0").selectExpr(
            "file_id",
            "0L AS batches_done",
            f"coalesce(problem, {problem_expr}) AS problem",
        )
        indices = ", ".join(_column_index_expr(f"'{field.name}'") for field in fields)
        indexed = mapped_blocks.filter(has_code).selectExpr(
            "file_id", "first_row_no", "rows", f"array({indices}) AS at"
        )
        rows = indexed.selectExpr(
            "file_id", "first_row_no", "at", "posexplode(rows) AS (offset, cells)"
        ).selectExpr(
            "file_id",
            "first_row_no + offset AS row_no",
            *(
                f"get(cells, get(at, {index})) AS {field.name}"
                for index, field in enumerate(fields)
            ),
        )
        return Feed(self.with_names(files), rows, scanned_rows=rows)

    def ordered_feed(self, fields: Fields = FIELDS) -> Feed:
        """Like ``feed``, but rows from pieces preserve the feed order they had before the split."""
        feed = self.feed(fields)
        if self.origins is None:
            return feed
        rows_with_origin = join_lookup(feed.rows, self.origins, "file_id")
        rows = assign(
            rows_with_origin,
            origin_id=SOURCE_FILE_ID,
            origin_row_no="coalesce(piece_start, 0) + row_no",
        )
        rows = rows.drop("piece_of", "piece_start")
        return Feed(feed.files, rows, scanned_rows=rows)

    def verdicts(self, fields: Fields = FIELDS) -> DataFrame:
        """Validate each file, returning 'ok' or its first error along with total and invalid row counts."""
        feed = self.feed(fields)
        flagged_rows = feed.rows.selectExpr(
            "file_id", f"if({valid_row_expr(fields)}, NULL, row_no) AS bad_row_no"
        )
        error_stats = aggregate(
            flagged_rows,
            ["file_id"],
            n_bad_rows="count(bad_row_no)",
            first_bad_row="min(bad_row_no)",
        )
        return (
            feed.files.join(self.shapes(), "file_id", "left")
            .join(error_stats, "file_id", "left")
            .selectExpr(
                "file_id",
                "coalesce(problem, if(n_bad_rows > 0, 'bad_rows', 'ok')) AS verdict",
                "n_rows",
                "n_bad_rows",
                "first_bad_row",
            )
        )

    def _named(self, fields: Fields) -> DataFrame:
        return self.blocks.selectExpr(
            "*",
            f"transform(headers, header -> {match_header_to_field('header', fields)}) AS named",
        )


def _materialize_blocks(blocks: DataFrame, with_rows: bool) -> DataFrame:
    selected_blocks = (
        blocks
        if with_rows
        else assign(blocks.filter("first_row_no = 0"), rows="slice(rows, 1, 0)")
    )
    return materialize(selected_blocks, bulky=True)


def _column_index_expr(field_name_expr: str) -> str:
    """Build a SQL expression for the index of a field's rightmost match in ``named``, or null if there is none."""
    return f"int(size(named) - nullif(array_position(reverse(named), {field_name_expr}), 0))"
