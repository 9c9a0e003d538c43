"""Builders for small test catalogs and vendor files."""

import csv
import datetime
import functools
import io
import os
import re
import time
import uuid
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwright.functions.sheets import CSV_MIMETYPE
from shelfwright.schemas import OPTION_LINKS, SCHEMAS

NOON = datetime.datetime(2026, 7, 1, 12, tzinfo=datetime.UTC)

_DERIVED_TABLES = ("sizes", "product_images", "image_contents")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "links": pa.list_(
        pa.struct({"attribute_name": pa.string(), "value_name": pa.string()})
    ),
}
_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


@functools.cache
def arrow_schema(table: str) -> pa.Schema:
    columns = re.findall(
        r"(\w+) ([\w<>]+)", SCHEMAS[table].replace(OPTION_LINKS, "links")
    )
    return pa.schema({name: _ARROW_TYPES[type_name] for name, type_name in columns})


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table``. Columns missing from a row are null."""
    assert {name for row in rows for name in row} <= set(arrow_schema(table).names)
    return pa.Table.from_pylist(rows, arrow_schema(table))


def make_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_rows(
    folder: str | Path, table: str, rows: list[dict], days_old: int = 0
) -> None:
    """Append rows to a table as a new Parquet file, with its modification time backdated by ``days_old`` days."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), file_path)
    os.utime(file_path, (time.time() - days_old * 86400,) * 2)


def write_tables(folder: str | Path, **tables: list[dict]) -> str:
    """Write the given tables to a catalog folder and return its path. All other input tables are empty."""
    for name in SCHEMAS.keys() - _DERIVED_TABLES:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def read_tables(folder: str | Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS.keys() - _DERIVED_TABLES
    }


def collect_rows(df, *columns: str) -> list:
    """Collect a DataFrame's rows as dicts, or only the given columns as sorted tuples."""
    if not columns:
        return df.toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))), key=repr
    )


def make_vendor_file(file_id: int, folder: str = "inbox", **overrides) -> dict:
    defaults = {
        "file_name": f"feed{file_id}.csv",
        "mimetype": CSV_MIMETYPE,
        "uploaded_at": NOON,
    }
    return {"file_id": file_id, "folder": folder, **defaults, **overrides}


def make_option_link(attribute: str | None, value: str | None) -> dict:
    return {"attribute_name": attribute, "value_name": value}


def make_csv_bytes(
    records: list[list[str]], line_terminator: str = "\r\n", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode(encoding)


def make_workbook_bytes(records: list[list[str]]) -> bytes:
    """Build an XLSX workbook whose first sheet contains the records as inline strings."""
    rows = (
        "".join(
            f'<c t="inlineStr"><is><t>{escape(cell, {chr(13): "&#13;"})}</t></is></c>'
            for cell in record
        )
        for record in records
    )
    return workbook_from_xml("".join(f"<row>{cells}</row>" for cells in rows))


def workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook with ``rows_xml`` in its first sheet, which the archive stores after a dummy sheet."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIP_NAMESPACE}/{rel_type}" Target="{part}"/>'
            for i, (rel_type, part) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}"><sheets>
            <sheet name="Range" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/worksheets/sheet1.xml": "<worksheet><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/strings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
