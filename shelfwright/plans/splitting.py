"""Split vendor files into CSV pieces.

Pieces are written as CSV files and listed in the ``piece_manifest`` table. In ``feed_files`` they replace
their source files, which move to 'done'. Each piece records its source file and row offset to preserve feed
order, so splitting does not change which row is kept during deduplication.
"""

from pyspark.sql import DataFrame

from shelfwright.fields import FIELDS
from shelfwright.functions.basics import batch_number, literal
from shelfwright.functions.sheets import (
    CSV_MIMETYPE,
    SOURCE_FILE_ID,
    needs_split,
    piece_name,
)
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.documents import Documents
from shelfwright.sources.pieces import STORED_NAME, read_pieces, write_pieces
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.toolkit.numbering import with_positions
from shelfwright.toolkit.relational import aggregate, assign, join_lookup
from shelfwright.toolkit.workspace import run_in_parallel, materialize

PIECE_ROWS = 100_000


def split_staged_files(
    catalog: Catalog, files: DataFrame, rows_per_piece: int = PIECE_ROWS
) -> Catalog:
    """Split files staged in ``feed_rows``. Each piece's header holds the labels of its file's populated fields.

    The staged rows and the batch cursor still refer to the source file, so a file is split only once.
    """
    files = files.filter("piece_of IS NULL")
    ordered_rows, last_ids = run_in_parallel(
        catalog.spark,
        lambda: with_positions(catalog.feed(files).rows, "file_id", "row_no"),
        lambda: catalog.last_ids("file_id"),
    )
    has_values = ", ".join(f"count({field.name}) > 0" for field in FIELDS)
    stats = aggregate(
        ordered_rows,
        ["file_id"],
        n_rows="count(*)",
        start="min(position)",
        present=f"array({has_values})",
    )
    files_with_stats = files.selectExpr("file_id", "file_name", "mimetype").join(
        stats, "file_id"
    )
    n_columns_expr = "size(array_remove(present, false)) AS n_columns"
    files_to_split = materialize(
        files_with_stats.filter(needs_split(rows_per_piece)).selectExpr(
            "*", n_columns_expr
        )
    )
    rows = _assign_pieces(
        join_lookup(ordered_rows, files_to_split, "file_id", "inner"),
        "position - start",
        rows_per_piece,
    )
    labels = ", ".join(literal(field.label) for field in FIELDS)
    field_names = [field.name for field in FIELDS]
    records = assign(
        rows,
        headers=f"filter(array({labels}), (label, i) -> present[i])",
        cells=f"transform(filter(array({', '.join(field_names)}), (cell, i) -> present[i]), cell -> coalesce(cell, ''))",
    )
    pieces = aggregate(
        rows,
        ["file_id", "piece_no", "file_name"],
        piece_file_id=f"{last_ids['file_id']} + 1 + min(position)",
        n_columns="max(n_columns)",
        n_rows="count(*)",
        first_row_no="min(row_no)",
        last_row_no="max(row_no)",
    )
    folder = catalog.new_table_folder("pieces")
    staged, _ = run_in_parallel(
        catalog.spark,
        lambda: catalog.write(piece_manifest=_build_manifest(pieces, folder)),
        lambda: write_pieces(records, folder),
    )
    pieces_without_content = staged["piece_manifest"].selectExpr(
        "*", "CAST(NULL AS binary) AS content"
    )
    return _replace_originals(staged, files, pieces_without_content, rows_per_piece)


def split_uploads(
    catalog: Catalog, files: DataFrame, rows_per_piece: int = PIECE_ROWS
) -> Catalog:
    """Split stored CSV and XLSX files, preserving their headers. The pieces are registered as uploads."""
    documents, last_ids = run_in_parallel(
        catalog.spark,
        lambda: Documents.from_bytes(files),
        lambda: catalog.last_ids("file_id"),
    )
    files_with_stats = files.selectExpr("file_id", "file_name", "mimetype").join(
        documents.shapes(), "file_id"
    )
    offsets = files_with_stats.filter(needs_split(rows_per_piece)).selectExpr(
        "*",
        f"explode(sequence(0, greatest(n_rows - 1, 0), {rows_per_piece})) AS first_row_no",
    )
    pieces = _assign_pieces(
        with_positions(offsets, "file_id", "first_row_no"),
        "first_row_no",
        rows_per_piece,
    ).selectExpr(
        "file_id",
        "piece_no",
        f"{last_ids['file_id']} + 1 + position AS piece_file_id",
        "file_name",
        "n_columns",
        f"least(n_rows - first_row_no, {rows_per_piece}) AS n_rows",
        "first_row_no",
        f"least(n_rows, first_row_no + {rows_per_piece}) - 1 AS last_row_no",
    )
    records = _assign_pieces(documents.records(), "row_no", rows_per_piece).join(
        pieces, ["file_id", "piece_no"]
    )
    folder = catalog.new_table_folder("pieces")
    staged, _ = run_in_parallel(
        catalog.spark,
        lambda: catalog.write(
            piece_manifest=_build_manifest(pieces, folder),
            unreadable_files=documents.unreadable(),
        ),
        lambda: write_pieces(records, folder),
    )
    pieces_with_content = staged["piece_manifest"].join(
        read_pieces(catalog.spark, folder), "stored_name"
    )
    return _replace_originals(staged, files, pieces_with_content, rows_per_piece)


def _assign_pieces(
    df: DataFrame, row_offset_expr: str, rows_per_piece: int
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{batch_number(row_offset_expr, rows_per_piece)} + 1 AS piece_no",
        f"pmod({row_offset_expr}, {rows_per_piece}) AS row_in_piece",
    )


def _build_manifest(pieces: DataFrame, folder: str) -> DataFrame:
    return assign(
        pieces,
        piece_name=piece_name("file_name", "piece_no"),
        stored_name=STORED_NAME,
        path=f"concat({literal(folder)}, '/', {STORED_NAME})",
    ).drop("file_name")


def _replace_originals(
    catalog: Catalog, files: DataFrame, pieces: DataFrame, rows_per_piece: int
) -> Catalog:
    """Move split files to 'done' and publish their pieces as an append, so streaming readers pick them up."""
    source_files = files.join(pieces.filter("piece_no = 1"), "file_id", "left_semi")
    piece_files = assign(
        join_lookup(pieces, files.drop("content"), "file_id", "inner"),
        file_id="piece_file_id",
        file_name="piece_name",
        mimetype=literal(CSV_MIMETYPE),
        piece_of=SOURCE_FILE_ID,
        piece_start=f"coalesce(piece_start, 0) + (piece_no - 1) * {rows_per_piece}",
    )
    staged = catalog.write(
        feed_files=Upsert(
            assign(source_files, folder="'done'", is_split="true"), ["file_id"]
        )
    )
    return staged.publish(feed_files=Append(piece_files.selectExpr(*files.columns)))
