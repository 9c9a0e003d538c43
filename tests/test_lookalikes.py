"""Tests for matching vendor name variants and detecting renumbered products."""

import itertools

from shelfwright.jobs import prices, retirement
from shelfwright.jobs.retirement_sql import RENUMBERED_PRODUCTS_SQL
from tests.builders import collect_rows, make_vendor_file, write_tables
from tests.comparison import assert_same_rows, run_sql


def test_vendor_name_matching_ignores_case_whitespace_and_accents(spark, tmp_path):
    vendors = ["Müller & Söhne", "Straße", "Ørsted", "Acme", " "]
    partners = [
        "MULLER& Söhne",
        "Muller Sohne",
        "Strasse",
        "Orsted",
        "Acme",
        "A cme",
        "A cme",
        " ",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=[make_vendor_file(1)],
        feed_rows=[
            {"file_id": 1, "row_no": n, "product_code": v, "vendor_name": v}
            for n, v in enumerate(vendors)
        ],
        partners=[{"partner_id": n, "name": name} for n, name in enumerate(partners)],
    )
    assert collect_rows(
        prices.vendor_name_matches(spark, data_dir),
        "vendor_name",
        "partner_id",
        "is_new",
    ) == [("Acme", 5, False), ("Acme", 6, False), ("Müller & Söhne", 0, True)]


def test_renumbered_products_match_reference_sql_for_all_identifier_combinations(
    spark, tmp_path
):
    combinations = itertools.product(
        [None, "0", "7"], ["", "0", "7"], [None, "", "any", "ANY", "barcode"]
    )
    identifiers = [
        dict(zip(("upc_code", "mfr_num", "mfr_name"), row)) for row in combinations
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=[make_vendor_file(1)],
        feed_rows=[
            {"file_id": 1, "row_no": n, "product_code": f"NEW{n}", **ids}
            for n, ids in enumerate(identifiers)
        ],
        products=[
            {"product_id": n, "name": "", "active": True, **ids}
            for n, ids in enumerate(identifiers)
        ],
    )
    report_df = retirement.renumbered_products(spark, data_dir)
    assert_same_rows(report_df.toArrow(), run_sql(data_dir, RENUMBERED_PRODUCTS_SQL))
