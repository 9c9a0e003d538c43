"""Parse the first sheet of an XLSX workbook into rows of strings. Runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# XLSX sheet size limits and the epoch for serial dates.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384
_EXCEL_EPOCH = datetime(1899, 12, 30)

# XLSX escape sequences for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def parse_workbook_records(content: bytes) -> Iterator[list[str]]:
    """Yield the sheet's rows up to the last populated one, truncated to the width of the first row."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _find_first_sheet(archive)
        width, last_row_no = 0, 0
        for row_no, cells in _iter_populated_rows(archive, sheet_path, shared_strings):
            if not last_row_no < row_no <= _MAX_ROWS or max(cells) >= _MAX_COLUMNS:
                raise ValueError(f"cell address out of order or range in row {row_no}")
            if row_no == 1:
                width = max(cells) + 1
            yield from ([] for _ in range(row_no - last_row_no - 1))
            yield [
                cells.get(column, "") for column in range(min(width, max(cells) + 1))
            ]
            last_row_no = row_no


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, and the shared strings."""
    workbook_path = next(
        (
            path
            for rel_type, path in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        ),
        "xl/workbook.xml",
    )
    rels = _read_relationships(archive, workbook_path)
    sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in sheet.attrib.items() if name.endswith("}id"))
    strings_paths = [
        path for rel_type, path in rels.values() if rel_type == "sharedStrings"
    ] or ["xl/sharedStrings.xml"]
    items = (
        _iter_elements(archive, strings_paths[0], "si")
        if strings_paths[0] in archive.namelist()
        else ()
    )
    return rels[rel_id][1], [_text(item) for item in items]


def _read_relationships(
    archive: zipfile.ZipFile, part_path: str
) -> dict[str, tuple[str, str]]:
    """Return a package part's relationships as a mapping of ID to (relationship type, target path)."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    rels = (
        ElementTree.fromstring(archive.read(rels_path))
        if rels_path in archive.namelist()
        else ()
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target", ""))).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given local tag name, clearing each one after use."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element) == tag:
                yield element
                element.clear()


def _iter_populated_rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, values by column index) for each populated row, ignoring formatting-only cells."""
    row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column = {}, -1
        for cell in row:
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            if len(cell) and _local_name(cell) == "c":
                cells[column] = _parse_cell_value(cell, shared_strings)
        if cells:
            yield row_no, cells


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789").upper():
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    children = {_local_name(child): child for child in cell}
    if "is" in children:
        return _text(children["is"])
    raw_value = children["v"].text if "v" in children else None
    cell_type = cell.get("t", "n")
    if not raw_value:
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "n":
        return _format_decimal(float(raw_value))
    if cell_type == "d":
        return _format_decimal(
            (datetime.fromisoformat(raw_value).replace(tzinfo=None) - _EXCEL_EPOCH)
            / timedelta(days=1)
        )
    return _unescape(raw_value)


def _text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    nodes = [
        node
        for child in item
        for node in (child if _local_name(child) == "r" else [child])
    ]
    return _unescape(
        "".join(node.text or "" for node in nodes if _local_name(node) == "t")
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _format_decimal(number: float) -> str:
    return format(Decimal(repr(number)).normalize(), "f")


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]
