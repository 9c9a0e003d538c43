"""Tests that compare scans of the sample uploads against reference parsers sharing no code with the library."""

import io
import re
import zipfile
from xml.dom import minidom

import numpy as np
import pytest

from shelfwright.functions.sheets import CSV_MIMETYPE, XLSX_MIMETYPE
from shelfwright.jobs import documents
from tests.builders import collect_rows
from tests.comparison import assert_same_rows, run_sql


def csv_grid(content: bytes) -> list[list[str]]:
    rows, record = [], []
    for cell, delimiter in re.findall(
        r'("(?:[^"]|"")*"|[^,\r\n]*)(,|\r?\n|\Z)', content.decode("utf-8-sig")
    ):
        record.append(cell)
        if delimiter != ",":
            if record != [""]:
                rows.append(
                    [
                        cell[1:-1].replace('""', '"') if cell.startswith('"') else cell
                        for cell in record
                    ]
                )
            record = []
    return rows


def workbook_grid(content: bytes) -> list[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    cell_parsers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "": lambda cell: np.format_float_positional(
            float(get_text(cell, "v")), trim="-"
        ),
    }
    cells = find_elements(
        parts[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    )
    values = {
        cell.getAttribute("r"): cell_parsers[cell.getAttribute("t")](cell)
        for cell in cells
    }
    letters = [
        first + chr(second)
        for first in ("", "A", "B")
        for second in range(ord("A"), ord("Z") + 1)
    ]
    n_cols = max(
        (n for n, letter in enumerate(letters, 1) if f"{letter}1" in values), default=0
    )
    n_rows = max((int(re.sub("[A-Z]", "", address)) for address in values), default=0)
    return [
        [values.get(f"{letter}{row}", "") for letter in letters[:n_cols]]
        for row in range(1, n_rows + 1)
    ]


@pytest.mark.parametrize(
    ("job", "mimetype", "read"),
    [
        (documents.csv_feed_scan, CSV_MIMETYPE, csv_grid),
        (documents.xlsx_feed_scan, XLSX_MIMETYPE, workbook_grid),
    ],
    ids=["csv", "xlsx"],
)
def test_scan_reads_every_sample_file(spark, data_dirs, job, mimetype, read):
    uploads_sql = f"SELECT file_id, content FROM feed_files WHERE folder = 'upload' AND mimetype = '{mimetype}'"
    expected = []
    for file in run_sql(data_dirs["large"], uploads_sql).to_pylist():
        try:
            header, *records = read(file["content"]) or [[]]
        except (UnicodeDecodeError, zipfile.BadZipFile):
            continue
        for row_no, record in enumerate(records):
            cells = (record + [""] * len(header))[: len(header)]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "row_no": row_no,
                    "headers": header,
                    "cells": cells,
                }
            )
    assert expected
    assert_same_rows(collect_rows(job(spark, data_dirs["large"])), expected)
