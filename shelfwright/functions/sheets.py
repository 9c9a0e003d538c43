"""Expressions for vendor files: header-to-field mapping, and naming and serialization of CSV chunks."""

from shelfwright.fields import Fields
from shelfwright.functions.basics import literal, trim_whitespace

CSV_MIMETYPE = "text/csv"
XLSX_MIMETYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

# A file's format: 'csv', 'xlsx', or null if neither. Based on the MIME type, never the file name.
FILE_FORMAT = f"""CASE WHEN mimetype = '{CSV_MIMETYPE}' THEN 'csv'
                       WHEN endswith(mimetype, 'spreadsheetml.sheet') THEN 'xlsx' END"""

# File name marker that identifies a chunk of a larger file.
SPLIT_FILE_MARKER = "_Split_"

# The source file's id for a chunk, otherwise the file's own id. Determines its position in feed order.
SOURCE_FILE_ID = "coalesce(piece_of, file_id)"


def match_header_to_field(header: str, fields: Fields) -> str:
    """Match a header to a field by label or name, ignoring case and surrounding whitespace. Labels take precedence."""
    header_to_field = {field.name: field.name for field in fields} | {
        field.label.lower(): field.name for field in fields
    }
    entries = ", ".join(
        f"{literal(alias)}, '{name}'" for alias, name in header_to_field.items()
    )
    return f"try_element_at(map({entries}), lower({trim_whitespace(header)}))"


def piece_name(file_name: str, chunk_no: str) -> str:
    """Build a chunk's file name: 'prices.v2.xlsx' becomes 'prices_Split_1.csv', 'prices_Split_2.csv' and so on."""
    return f"concat(substring_index({file_name}, '.', 1), '{SPLIT_FILE_MARKER}', CAST({chunk_no} AS string), '.csv')"


def needs_split(max_rows: int) -> str:
    """True unless the file is empty or is already a CSV chunk within the row limit. Requires an ``n_rows`` column."""
    is_chunk = (
        f"mimetype <=> '{CSV_MIMETYPE}' AND contains(file_name, '{SPLIT_FILE_MARKER}')"
    )
    return f"n_rows > 0 AND NOT ({is_chunk} AND n_rows <= {max_rows})"


def to_csv_line(cells: str) -> str:
    """Serialize an array of cells as one CSV record. Quoting every cell preserves spaces and line breaks."""
    return f"""concat('"', array_join(transform({cells}, cell -> replace(cell, '"', '""')), '","'), '"')"""
