"""Tests for cell cleaning and validation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.fields import PRODUCT_CODE_FIELD, Field, select_fields_with_code
from shelfwright.functions.basics import literal
from shelfwright.functions.cells import INTEGER, VERBATIM
from shelfwright.operators.entries import build_entries
from shelfwright.operators.feeds import (
    get_valid_rows,
    get_quarantined_rows,
    require_fields,
    filter_row_range,
)
from tests.builders import make_df, collect_rows
from tests.import_model import parse_row, clean_text

NUMBER_LIKE = st.text("0123456789" + "00_+-.eEfd \t\n\x0b\x0c\u2028٣", max_size=7)


def sheet(spark, column, cells):
    rows = [
        {"file_id": 1, "row_no": n, "product_code": "P", column: cell}
        for n, cell in enumerate(cells)
    ]
    return make_df(spark, "feed_rows", rows)


def parse_cells(spark, column, cells):
    """Return each cell's parsed value, or 'bad' if its row fails validation."""
    values = dict(
        collect_rows(
            get_valid_rows(
                sheet(spark, column, cells), select_fields_with_code(column)
            ),
            "row_no",
            column,
        )
    )
    return [values.get(n, "bad") for n in range(len(cells))]


def test_integer_strings_are_normalized(spark):
    expected = {
        "00123": "123",
        " 12 ": "12",
        "+5": "5",
        "-007": "-7",
        "-0": "0",
        "1_000": "1000",
        "0" + "9" * 40: "9" * 40,
    }
    unchanged = ["12.50", "A007", "", None, " ", "1__0", "_1", "1 2", "12\u2028", "--1"]
    assert parse_cells(spark, "name", [*expected, *unchanged]) == [
        *expected.values(),
        *unchanged,
    ]


def test_prices_must_be_finite_decimals(spark):
    expected = {
        "": 0,
        None: None,
        " 1.5 ": 1.5,
        "1e3": 1000,
        ".5": 0.5,
        "3.": 3,
        "125E-2": 1.25,
        "-1_0.0_1": -10.01,
    }
    invalid = [
        " ",
        "$1",
        "1,200",
        "2f",
        "1.5d",
        "nan",
        "inf",
        "1e999",
        ".",
        "1_.5",
        "0x10",
        "1e",
    ]
    assert parse_cells(spark, "cost_1", [*expected, *invalid]) == [
        *expected.values(),
        *["bad"] * len(invalid),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(NUMBER_LIKE, min_size=60, max_size=60))
def test_cell_parsing_matches_python_reference(spark, cells):
    prices = [
        parse_row({"product_code": "P", "list_2": cell}) or {"list_2": "bad"}
        for cell in cells
    ]
    assert parse_cells(spark, "list_2", cells) == [row["list_2"] for row in prices]
    assert parse_cells(spark, "upc_code", cells) == [clean_text(cell) for cell in cells]


def test_long_cells_are_cleaned_without_truncation(spark):
    assert parse_cells(spark, "name", ["0" + "_1" * 200_000, "1" * 200_000 + "x"]) == [
        "1" * 200_000,
        "1" * 200_000 + "x",
    ]


def test_verbatim_and_integer_field_types(spark):
    fields = (
        PRODUCT_CODE_FIELD,
        Field("upc_code", "UPC", VERBATIM),
        Field("mfr_num", "STOCK", INTEGER),
    )
    feed_df = sheet(spark, "mfr_num", ["", " 1_2 ", "1.5", "9" * 20]).fillna(
        "007", "upc_code"
    )
    assert collect_rows(get_valid_rows(feed_df, fields), "upc_code", "mfr_num") == [
        ("007", 0),
        ("007", 12),
    ]
    assert collect_rows(get_quarantined_rows(feed_df, fields), "row_no") == [(2,), (3,)]


def test_missing_column_preserves_value_and_empty_cell_clears_it(spark):
    rows = [
        {
            "file_id": 2,
            "row_no": 0,
            "product_code": "7",
            "vendor_name": "",
            "cost_1": "",
        },
        {
            "file_id": 1,
            "row_no": 9,
            "product_code": "007",
            "name": "Flask",
            "vendor_name": "Acme",
            "cost_1": "4",
        },
        {
            "file_id": 2,
            "row_no": 1,
            "product_code": "7",
            "name": "Spoiled",
            "cost_1": "n/a",
        },
    ]
    entries_df = build_entries(make_df(spark, "feed_rows", rows))
    assert collect_rows(
        entries_df, "product_code", "name", "vendor_name", "cost_1", "file_id"
    ) == [("7", "Flask", "", 0, 2)]


def test_filter_row_range_excludes_upper_bound(spark):
    feed_df = sheet(spark, "name", "abcd")
    assert collect_rows(filter_row_range(feed_df, 1, 3), "name") == [("b",), ("c",)]
    assert collect_rows(filter_row_range(feed_df, 3), "name") == [("d",)]


def test_require_fields_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="upc_code"):
        require_fields(
            sheet(spark, "name", []).drop("upc_code"),
            select_fields_with_code("name", "upc_code"),
        )


def test_field_name_rejects_sql_injection():
    with pytest.raises(ValueError):
        Field("weight) --", "WEIGHT")


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "back\\slash\\n", "${env:HOME}", "a\nb", "50\\%", "é😀", None]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
