"""Tests for reading, splitting and importing CSV and XLSX files."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest

from shelfwright.cli import main
from shelfwright.fields import FIELDS, SHIPPING_FIELDS
from shelfwright.functions.sheets import CSV_MIMETYPE, XLSX_MIMETYPE
from shelfwright.jobs import documents, feeds, imports, streams
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.documents import Documents
from shelfwright.sources.folders import list_folder
from shelfwright.sources.workbook import parse_workbook_records
from tests.builders import (
    append_rows,
    make_csv_bytes,
    make_df,
    collect_rows,
    make_vendor_file,
    make_workbook_bytes,
    workbook_from_xml,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.import_model import (
    TABLES,
    CatalogModel,
    get_rows_before_failed_batch,
    parse_row,
    build_entries,
    normalize_tables,
)
from tests.messy_catalog import generate_messy_tables, generate_cells

ALL_FIELDS = (*FIELDS, *SHIPPING_FIELDS)

# Synthetic, deliberately malformed files: (file ID, MIME type, content, expected problem).
MALFORMED_FILES = [
    (200, CSV_MIMETYPE, "CATNO\nété\n".encode("latin-1"), "unreadable"),
    (201, CSV_MIMETYPE, None, "unreadable"),
    (202, XLSX_MIMETYPE, make_workbook_bytes([["CATNO"], ["P1"]])[:-40], "unreadable"),
    (
        203,
        XLSX_MIMETYPE,
        workbook_from_xml("<row><c><v>1</v></c></row>" * 1500 + "<row>"),
        "unreadable",
    ),
    (204, "text/plain", b"CATNO\nP1\n", "unsupported_type"),
    (205, None, b"CATNO\nP1\n", "unsupported_type"),
]


@pytest.fixture(scope="module")
def sheets() -> dict[int, list[list[str]]]:
    """Return the rows of each readable upload by file ID, header first. Odd IDs are stored as XLSX."""
    rng = random.Random(3)
    grids = {
        110: [],
        111: [["CATNO"]],
        112: [["CATNO;LIST1"], ["P1;2"]],
        114: [["catno"], [""], ["P1"]],
    }
    for file_id, n_rows in enumerate([1200, 30, 30, 30, 30, 30, 5], 100):
        fields = [FIELDS[0], *rng.sample(ALL_FIELDS[1:], rng.choice([4, 28, 31]))]
        rng.shuffle(fields)
        header = [
            rng.choice([f.label, f.name.upper(), f" {f.label.title()}\t"])
            for f in fields
        ]
        grids[file_id] = [[fields[-1].label, *header, "Buyer notes", ""]]
        for row_no in range(n_rows):
            cells = generate_cells(
                rng,
                [f.name for f in fields],
                0.1 if row_no > 1100 or file_id == 103 else 0,
            )
            cells["weight"] = rng.choice(["", "1.5", "2", "heavy"])
            grids[file_id].append(
                ["shadowed", *(cells[f.name] for f in fields), 'a,\r\n"b"', " "]
            )
    return grids


@pytest.fixture(scope="module")
def tables(sheets) -> dict[str, list[dict]]:
    uploads = [
        make_vendor_file(file_id, "upload", mimetype=mimetype, content=content)
        for file_id, mimetype, content, _ in MALFORMED_FILES
    ]
    for file_id, grid in sheets.items():
        serialized = (
            (XLSX_MIMETYPE, make_workbook_bytes(grid))
            if file_id % 2
            else (CSV_MIMETYPE, make_csv_bytes(grid))
        )
        name = "list_Split_1.v2.dat" if file_id in (100, 101, 106) else "list.v2.dat"
        uploads.append(
            make_vendor_file(
                file_id,
                "upload",
                file_name=name,
                mimetype=serialized[0],
                content=serialized[1],
            )
        )
    return generate_messy_tables(seed=4) | {"feed_files": uploads, "feed_rows": []}


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("uploads"), **tables)


def find_field_for_header(header, fields=FIELDS):
    return next(
        (f.name for f in fields if header.strip().lower() in (f.name, f.label.lower())),
        None,
    )


def feed_rows(sheets, fields=FIELDS):
    rows = []
    for file_id, grid in sheets.items():
        for row_no, cells in enumerate(grid[1:]):
            cells_by_field = {
                find_field_for_header(header, fields): cell
                for header, cell in zip(grid[0], cells)
            }
            if "product_code" in cells_by_field:
                rows.append(
                    {
                        "file_id": file_id,
                        "row_no": row_no,
                        **{f.name: cells_by_field.get(f.name) for f in fields},
                    }
                )
    return rows


def decoded(spark, content):
    files_df = make_df(spark, "feed_files", [make_vendor_file(1, content=content)])
    return [
        (headers, cells)
        for _, headers, cells in collect_rows(
            Documents.from_bytes(files_df).records(), "row_no", "headers", "cells"
        )
    ]


@pytest.mark.parametrize(
    ("job", "parity", "failed"),
    [
        (documents.csv_feed_scan, 0, [200, 201]),
        (documents.xlsx_feed_scan, 1, [202, 203]),
    ],
)
def test_scans_return_all_cells_and_report_unreadable_files(
    spark, data_dir, sheets, tmp_path, job, parity, failed
):
    expected = [
        {"file_id": file_id, "row_no": row_no, "headers": grid[0], "cells": cells}
        for file_id, grid in sheets.items()
        for row_no, cells in enumerate(grid[1:])
        if file_id % 2 == parity
    ]
    assert_same_rows(collect_rows(job(spark, data_dir, tmp_path)), expected)
    assert collect_rows(
        Catalog.open(spark, tmp_path)["unreadable_files"], "file_id"
    ) == [(file_id,) for file_id in failed]


def test_csv_dialect(spark):
    content = '\ufeff\n a,"b"\r\n"x""\r\ny", 3/4" \\\n\n1\n1,2,3\n""\n \n'.encode()
    cells = [['x"\r\ny', ' 3/4" \\'], ["1", ""], ["1", "2"], ["", ""], [" ", ""]]
    assert decoded(spark, content) == [([" a", "b"], row) for row in cells]


def test_bare_carriage_return_is_not_a_record_delimiter(spark):
    assert decoded(spark, b'a,b,c\r\nA,x\ry,"\r"\n') == [
        (["a", "b", "c"], ["A", "x\ry", "\r"])
    ]


def test_csv_cells_have_no_length_limit(spark):
    assert decoded(spark, b"a\n" + b"x" * 500_000) == [(["a"], ["x" * 500_000])]


def test_workbook_cell_types():
    shared_strings = "<si><t> plain </t></si><si><r><rPr/><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    cells = {
        '<c t="s"><v>0</v></c>': " plain ",
        '<c t="s"><v>1</v></c>': "rich\r",
        "<c><v>12.0</v></c>": "12",
        "<c><v>12.50</v></c>": "12.5",
        "<c><v>1.2E+22</v></c>": "12000000000000000000000",
        "<c><v>1E-7</v></c>": "0.0000001",
        "<c><v>0.10000000000000001</v></c>": "0.1",
        '<c t="b"><v>1</v></c>': "1",
        "<c><f>A1*2</f><v>100</v></c>": "100",
        '<c t="str"><f>A1</f><v>007</v></c>': "007",
        '<c t="d"><v>2026-07-01T12:00:00</v></c>': "46204.5",
    }
    assert list(
        parse_workbook_records(
            workbook_from_xml(f"<row>{''.join(cells)}</row>", shared_strings)
        )
    ) == [list(cells.values())]


def test_workbook_cells_are_positioned_by_cell_reference(spark):
    rows_xml = """
        <row r="1"><c r="A1"><v>1</v></c><c r="C1"><v>3</v></c></row>
        <row r="3"><c r="B3"><v>5</v></c><c r="AA3"><v>6</v></c></row>
        <row r="4"><c r="D4"><v>7</v></c></row>
        <row r="9"><c r="A9" s="1"/></row>"""
    files_df = make_df(
        spark,
        "feed_files",
        [
            make_vendor_file(
                1, mimetype=XLSX_MIMETYPE, content=workbook_from_xml(rows_xml)
            )
        ],
    )
    records = collect_rows(
        Documents.from_bytes(files_df).records(), "row_no", "headers", "cells"
    )
    assert records == [
        (n, ["1", "", "3"], cells)
        for n, cells in enumerate([[""] * 3, ["", "5", ""], [""] * 3])
    ]


def test_header_mapping(spark, data_dir, sheets):
    expected = []
    for file_id, grid in sheets.items():
        field_names = (
            [find_field_for_header(header) for header in grid[0]] if grid else []
        )
        expected += [
            {
                "file_id": file_id,
                "column_no": n,
                "header": grid[0][n],
                "field": name,
                "is_used": bool(name) and name not in field_names[n + 1 :],
            }
            for n, name in enumerate(field_names)
        ]
    assert_same_rows(collect_rows(documents.header_mapping(spark, data_dir)), expected)


def test_feed_folder_scan(spark, data_dir, sheets, tmp_path):
    assert_same_rows(
        collect_rows(documents.feed_folder_scan(spark, data_dir, tmp_path)),
        feed_rows(sheets),
    )
    skipped = [
        (110, "no_rows"),
        (111, "no_rows"),
        (112, "no_code_column"),
        *((file[0], file[3]) for file in MALFORMED_FILES),
    ]
    assert (
        collect_rows(
            Catalog.open(spark, tmp_path)["skipped_files"], "file_id", "problem"
        )
        == skipped
    )


def test_upload_validation(spark, data_dir, sheets):
    expected = [
        (110, "no_rows", 0, None, None),
        (111, "no_rows", 0, None, None),
        (112, "no_code_column", 1, None, None),
    ]
    expected += [
        (file_id, problem, None, None, None)
        for file_id, _, _, problem in MALFORMED_FILES
    ]
    for file_id in sheets.keys() - {110, 111, 112}:
        invalid_row_nos = [
            row["row_no"]
            for row in feed_rows({file_id: sheets[file_id]})
            if not parse_row(row)
        ]
        expected.append(
            (
                file_id,
                "bad_rows" if invalid_row_nos else "ok",
                len(sheets[file_id]) - 1,
                len(invalid_row_nos),
                min(invalid_row_nos, default=None),
            )
        )
    assert collect_rows(documents.upload_validation(spark, data_dir), "*") == sorted(
        expected
    )


def test_document_split_round_trips_all_rows(spark, data_dir, sheets, tmp_path):
    expected = [
        {
            "file_id": file_id,
            "piece_no": row_no // 100 + 1,
            "row_in_piece": row_no % 100,
            "piece_name": f"{'list_Split_1' if file_id < 102 else 'list'}_Split_{row_no // 100 + 1}.csv",
            "headers": grid[0],
            "cells": cells,
        }
        for file_id, grid in sheets.items()
        for row_no, cells in enumerate(grid[1:])
        if file_id != 106
    ]
    assert_same_rows(
        collect_rows(documents.document_split(spark, data_dir, tmp_path)), expected
    )
    done_file_ids = collect_rows(
        Catalog.open(spark, tmp_path).files_in("done"), "file_id"
    )
    assert done_file_ids == sorted({(row["file_id"],) for row in expected})
    assert documents.document_split(spark, tmp_path).isEmpty()


def test_headerless_sheet_splits_into_empty_rows(spark, tmp_path):
    content = workbook_from_xml('<row r="3"><c><v>1</v></c></row>')
    data_dir = write_tables(
        tmp_path,
        feed_files=[
            make_vendor_file(1, "upload", mimetype=XLSX_MIMETYPE, content=content)
        ],
    )
    report_df = documents.document_split(spark, data_dir)
    assert collect_rows(report_df, "row_in_piece", "headers", "cells") == [
        (0, [], []),
        (1, [], []),
    ]


def test_document_import(spark, data_dir, tables, sheets, tmp_path):
    model = CatalogModel(tables)
    rows = get_rows_before_failed_batch(feed_rows(sheets))
    model.import_rows(rows)
    expected = []
    for code, entry in build_entries(rows).items():
        product = min(
            model.find("products", product_code=code),
            key=lambda p: p["product_id"],
            default=entry,
        )
        report_values = {
            name: product[name]
            for name in (
                "product_code",
                "file_id",
                "name",
                "vendor_name",
                "mfr_name",
                "upc_code",
                "list_1",
            )
        }
        outcome = model.outcomes[code]
        expected.append(
            report_values
            | {
                "outcome": outcome,
                "product_id": product["product_id"] if "changed" in outcome else None,
            }
        )
    assert_same_rows(
        collect_rows(documents.document_import(spark, data_dir, tmp_path)), expected
    )
    actual_tables = normalize_tables(Catalog.open(spark, tmp_path), tables)
    for name in TABLES:
        assert_same_rows(actual_tables[name], model.tables[name])


def test_document_import_filters_by_file_ids(spark, data_dir):
    assert set(
        collect_rows(
            documents.document_import(spark, data_dir, file_ids=[101, 102]), "file_id"
        )
    ) == {(101,), (102,)}


def test_custom_field_import(spark, data_dir, tables, sheets, tmp_path):
    expected = []
    for code, entry in build_entries(feed_rows(sheets, ALL_FIELDS), ALL_FIELDS).items():
        product_id = min(
            (p["product_id"] for p in tables["products"] if p["product_code"] == code),
            default=None,
        )
        if product_id is not None or entry["name"] is not None:
            report_values = {
                name: entry[name] for name in ("product_code", "hazard_class", "weight")
            }
            expected.append(
                report_values
                | {
                    "product_id": product_id,
                    "review_state": "to_review" if product_id is None else "refreshed",
                }
            )
    assert_same_rows(
        collect_rows(documents.custom_field_import(spark, data_dir, tmp_path)), expected
    )
    unmatched_df = Catalog.open(spark, tmp_path)["products"].filter(
        "review_state IS NULL"
    )
    assert set(collect_rows(unmatched_df, "hazard_class", "weight")) == {(None, None)}


def test_receive_then_import_loads_extra_fields_idempotently(
    spark, data_dir, tables, sheets, tmp_path
):
    rows = feed_rows(sheets, ALL_FIELDS)
    failed_batches = [
        (row["file_id"], row["row_no"] // 1000)
        for row in rows
        if not parse_row(row, ALL_FIELDS)
    ]
    first_failed_batch = dict(sorted(failed_batches, reverse=True))
    imported_rows = [
        row
        for row in rows
        if row["row_no"] // 1000 < first_failed_batch.get(row["file_id"], 1e9)
    ]
    report_columns = (
        "product_code",
        "name",
        "list_1",
        "hazard_class",
        "weight",
        "file_id",
    )
    expected = [
        {name: product.get(name) for name in ("product_id", *report_columns)}
        | {name: bool(product.get(name)) for name in ("active", "to_remove")}
        for product in sorted(
            tables["products"], key=lambda product: product["product_id"]
        )
    ]
    for code, entry in build_entries(imported_rows, ALL_FIELDS).items():
        product = next(
            (product for product in expected if product["product_code"] == code), None
        )
        if product:
            product |= {
                name: entry[name] for name in report_columns if entry[name] is not None
            } | {"active": True}
        elif entry["name"] is not None:
            insert_defaults = {"product_id": None, "active": True, "to_remove": False}
            expected.append(
                {name: entry[name] for name in report_columns} | insert_defaults
            )
    assert_same_rows(
        collect_rows(imports.receive_then_import(spark, data_dir, tmp_path)), expected
    )
    imports.receive_then_import(spark, tmp_path, tmp_path)
    catalog = Catalog.open(spark, tmp_path)
    assert_same_rows(collect_rows(catalog["feed_rows"]), rows)
    assert catalog["import_ledger"].count() == len(tables["feed_files"])


def test_scheduled_import_loads_extra_fields_from_uploads_and_folders(spark, tmp_path):
    upload = make_vendor_file(
        1,
        "upload",
        content=make_csv_bytes([["CATNO", "name", "WEIGHT"], ["P1", "Flask", "2.5"]]),
    )
    data_dir = write_tables(tmp_path / "catalog", feed_files=[upload])
    folder = tmp_path / "drop"
    for _ in range(2):
        assert collect_rows(
            imports.receive_then_import(spark, data_dir, data_dir), "name", "weight"
        ) == [("Flask", 2.5)]
    folder.mkdir()
    (folder / "list.csv").write_bytes(
        make_csv_bytes([["CATNO", "Mass: kg"], ["P1", "3"]])
    )
    options = ["--folder", str(folder), "--extra-fields", "weight:Mass: kg:decimal"]
    main(["catalog_import", data_dir, "--output-dir", data_dir, *options])
    assert collect_rows(
        Catalog.open(spark, data_dir)["products"], "weight", "active"
    ) == [(3, True)]


def test_files_with_underscore_or_dot_prefix_are_imported(spark, tmp_path):
    existing_products = [
        {"product_id": n, "product_code": f"P{n}", "name": "", "active": True}
        for n in range(4)
    ]
    data_dir = write_tables(tmp_path / "catalog", products=existing_products)
    folder = tmp_path / "drop"
    folder.mkdir()
    for n, name in enumerate(["a.csv", "_b.csv"]):
        (folder / name).write_bytes(make_csv_bytes([["CATNO"], [f"P{n}"]]))
    (folder / ".c.xlsx").write_bytes(make_workbook_bytes([["CATNO"], ["P2"]]))
    report_df = imports.catalog_import(spark, data_dir, data_dir, folder=str(folder))
    assert collect_rows(report_df, "product_id", "active") == [
        (0, True),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_out_of_order_stream_import_matches_batch_import(
    spark, tables, sheets, tmp_path
):
    uploads = sorted(tables["feed_files"], key=lambda file: -file["file_id"])
    data_dir = write_tables(tmp_path / "in", **tables | {"feed_files": uploads[:-3]})
    streams.document_stream_import(spark, data_dir, tmp_path / "out")
    append_rows(data_dir, "feed_files", uploads[-3:])
    report_df = streams.document_stream_import(spark, data_dir, tmp_path / "out")

    model = CatalogModel(tables)
    rows = get_rows_before_failed_batch(feed_rows(sheets))
    model.import_rows(rows)
    imported_counts = Counter(row["file_id"] for row in rows)
    expected = []
    for file_id in (file["file_id"] for file in uploads):
        file_products = model.find("products", file_id=file_id)
        status = (
            "imported"
            if 0 < imported_counts[file_id] == len(sheets[file_id]) - 1
            else "failed"
        )
        expected.append(
            (
                file_id,
                status,
                imported_counts[file_id],
                len(file_products),
                sum(isinstance(p["product_id"], str) for p in file_products),
            )
        )
    assert collect_rows(report_df, "*") == sorted(expected)


def test_feed_split_replaces_source_files_with_ordered_chunks(spark, tmp_path):
    names = [' a "b" ', "line\nbreak", "", "é,\\", None]
    rows = [
        {"file_id": 1, "row_no": n * n, "product_code": f"P{n}", "name": name}
        for n, name in enumerate(names)
    ]
    rows += [
        {"file_id": file_id, "row_no": 0, "product_code": "P0", "list_1": str(file_id)}
        for file_id in (2, 0)
    ]
    files = [
        make_vendor_file(n, file_name=name)
        for n, name in enumerate(["x_Split_1.csv", "a.1.xlsx", "a.2.csv", "empty.csv"])
    ]
    data_dir = write_tables(tmp_path, feed_files=files, feed_rows=rows[::-1])

    assert collect_rows(
        feeds.feed_split(spark, data_dir, data_dir, piece_rows=3), "*"
    ) == [
        (1, 1, "a_Split_1.csv", 3, 0, 4),
        (1, 2, "a_Split_2.csv", 2, 9, 16),
        (2, 1, "a_Split_1.csv", 1, 0, 0),
    ]
    catalog = Catalog.open(spark, data_dir)
    chunks = []
    for _, path in sorted(
        collect_rows(catalog["piece_manifest"], "piece_file_id", "path")
    ):
        with Path(path.removeprefix("file:")).open(
            encoding="utf-8", newline=""
        ) as csv_file:
            chunks.append(list(csv.reader(csv_file)))
    header = ["CATNO", "SHORT DESCRIPTION"]
    cells = [[f"P{n}", name or ""] for n, name in enumerate(names)]
    assert chunks == [
        [header, *cells[:3]],
        [header, *cells[3:]],
        [["CATNO", "LIST1"], ["P0", "2"]],
    ]
    assert collect_rows(catalog.files_in("done"), "file_id") == [(1,), (2,)]
    entries_after_split = build_entries(collect_rows(catalog.inbox().rows))
    assert [{**entry, "file_id": 0} for entry in entries_after_split.values()] == [
        {**entry, "file_id": 0} for entry in build_entries(rows).values()
    ]


def test_folder_is_ingested_into_catalog_via_inbox(spark, tmp_path):
    folder = tmp_path / "vendor files"
    folder.mkdir()
    (folder / "a b+é_Split_10.csv").write_bytes(
        make_csv_bytes([["LIST1", "CATNO"], ["10", "P1"]])
    )
    (folder / "a b+é_Split_2.XLSX").write_bytes(
        make_workbook_bytes(
            [["CATNO", "name", "UNITQTY_1", "LIST1"], ["P1", "Flask", "1", "2"]]
        )
    )
    (folder / "empty.csv").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"CATNO\nP2")
    data_dir = write_tables(
        tmp_path / "catalog",
        products=[{"product_id": 1, "name": "Hand-made", "active": True}],
    )

    received_df = documents.inbox_receive(spark, data_dir, str(folder), data_dir)
    assert collect_rows(received_df, "file_id", "file_name", "problem") == [
        (1, "a b+é_Split_2.XLSX", None),
        (2, "a b+é_Split_10.csv", None),
        (3, "empty.csv", "no_rows"),
        (4, "notes.txt", "unsupported_type"),
    ]
    assert documents.inbox_receive(spark, data_dir, str(folder), data_dir).isEmpty()
    invalid_files_df = documents.upload_validation(spark, data_dir, str(folder)).filter(
        "verdict <> 'ok'"
    )
    assert collect_rows(invalid_files_df, "file_name", "verdict") == [
        ("empty.csv", "no_rows"),
        ("notes.txt", "unsupported_type"),
    ]

    imports.catalog_import(spark, data_dir, data_dir)
    catalog = Catalog.open(spark, data_dir)
    assert collect_rows(
        catalog["import_ledger"].filter("status = 'failed'"), "file_name"
    ) == [("empty.csv",), ("notes.txt",)]
    products_df = catalog["products"]
    assert collect_rows(products_df, "name", "list_price", "active") == [
        ("Flask", 10, True),
        ("Hand-made", None, True),
    ]

    main(["inbox_dismiss", data_dir, "3", "4", "--output-dir", data_dir])
    imports.import_resume(spark, data_dir, data_dir)
    catalog = Catalog.open(spark, data_dir)
    assert collect_rows(catalog["products"], "name", "active") == [
        ("Flask", True),
        ("Hand-made", False),
    ]
    assert collect_rows(catalog["product_variants"], "default_code", "active") == [
        ("P11", True)
    ]
    assert catalog.files_in("inbox").isEmpty()


def test_catalog_import_bootstraps_catalog_in_empty_directory(spark, tmp_path):
    data_dir = tmp_path / "catalog"
    folder = tmp_path / "drop"
    data_dir.mkdir()
    folder.mkdir()
    (folder / "list.csv").write_bytes(
        make_csv_bytes([["CATNO", "name"], ["P1", "Flask"]])
    )
    report_df = imports.catalog_import(spark, data_dir, data_dir, folder=str(folder))
    assert collect_rows(report_df, "name", "outcome") == [("Flask", "new")]
    assert collect_rows(
        Catalog.open(spark, data_dir)["feed_files"], "folder", "run_date IS NULL"
    ) == [("done", False)]


def test_split_reads_of_large_csv_files_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        " ",
        "long cell " * 3,
    ]
    # The random quoting and the invalid byte are synthetic worst-case inputs for the parser.
    for n in range(6):
        (tmp_path / f"random {n}+%.csv").write_bytes(
            (
                "\ufeff" * (n % 2)
                + "".join(rng.choices(tokens, k=1500))
                + "\n" * (n % 3)
            ).encode()
        )
    (tmp_path / "one cell.csv").write_bytes(
        b"\n" * 900 + b'a,b\n"' + b"many lines\n" * 400 + b'",end'
    )
    (tmp_path / "_cut off.csv").write_bytes(b"a\n" * 900 + b'"open')
    (tmp_path / "header only.csv").write_bytes(b"a,b" + b"\n" * 900)
    (tmp_path / "blank.csv").write_bytes(b"\n" * 900)
    (tmp_path / "invalid.csv").write_bytes(b"a\n" * 900 + b"\xff\n")
    (tmp_path / "small.csv").write_bytes(b"a\n1\n")
    (tmp_path / "book.xlsx").write_bytes(make_workbook_bytes([["a"], ["1"]]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    files_df = list_folder(session, str(tmp_path))
    unsplit_docs = Documents.from_folder(files_df, str(tmp_path))
    file_rows = [
        make_vendor_file(**file, content=(tmp_path / file["file_name"]).read_bytes())
        for file in collect_rows(files_df)
    ]
    docs_from_bytes = Documents.from_bytes(
        make_df(spark, "feed_files", file_rows), large_csv_bytes=800
    )
    for split_docs in (
        Documents.from_folder(files_df, str(tmp_path), large_csv_bytes=800),
        docs_from_bytes,
    ):
        assert split_docs.blocks.count() > 10 * unsplit_docs.blocks.count()
        for view in (Documents.records, Documents.columns, Documents.verdicts):
            assert_same_rows(
                collect_rows(view(split_docs)), collect_rows(view(unsplit_docs))
            )


@pytest.mark.parametrize(
    "job",
    [
        documents.csv_feed_scan,
        documents.header_mapping,
        documents.upload_validation,
        documents.feed_folder_scan,
        documents.document_import,
        documents.custom_field_import,
        streams.document_stream_import,
    ],
    ids=lambda job: job.__name__,
)
def test_report_is_empty_without_uploads(spark, data_dirs, job):
    assert job(spark, data_dirs["messy"]).isEmpty()
