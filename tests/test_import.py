"""Tests for the full import's guarantees, with helpers to compare tables against a row-by-row reference model."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfwright.cli import main
from shelfwright.jobs import imports, products, retirement, streams
from shelfwright.schemas import IMPORTED_TABLES
from shelfwright.sources.catalog import Catalog
from tests.builders import (
    append_rows,
    make_option_link,
    read_tables,
    collect_rows,
    make_vendor_file,
    write_tables,
)
from tests.comparison import assert_same_rows
from tests.import_model import TABLES, normalize_tables

COMPANY = {
    "company_id": 1,
    "name": "Shop",
    "currency": "USD",
    "stale_policy": "archive",
}


def make_feed_row(file_id, row_no, product_code, **fields):
    return {
        "file_id": file_id,
        "row_no": row_no,
        "product_code": product_code,
        "name": product_code,
        **fields,
    }


def get_inbox(tables):
    inbox_file_ids = {
        file["file_id"] for file in tables["feed_files"] if file["folder"] == "inbox"
    }
    return inbox_file_ids, [
        row for row in tables["feed_rows"] if row["file_id"] in inbox_file_ids
    ]


def assert_same_tables(actual, expected, table_names=IMPORTED_TABLES):
    for name in table_names:
        assert_same_rows(collect_rows(actual[name]), collect_rows(expected[name]))


def assert_matches_model(catalog, model, initial_tables):
    actual_tables = normalize_tables(catalog, initial_tables)
    for name in TABLES:
        assert_same_rows(actual_tables[name], model.tables[name])


@pytest.mark.parametrize("job", [imports.catalog_first_load])
def test_rebuild_without_files_commits_nothing(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, products=[{"product_id": 1, "name": "Hand-made"}])
    assert job(spark, data_dir, data_dir).isEmpty()
    assert Catalog.open(spark, data_dir).version == 0


def test_micro_batch_stream_matches_batch_import_after_crash(
    spark, data_dirs, tmp_path, monkeypatch
):
    tables = read_tables(data_dirs["messy"])
    data_dir = write_tables(
        tmp_path / "in", **tables | {"feed_rows": tables["feed_rows"][::3]}
    )
    append_rows(data_dir, "feed_rows", tables["feed_rows"][1::3])
    append_rows(data_dir, "feed_rows", tables["feed_rows"][2::3], days_old=1)
    expected = collect_rows(
        imports.catalog_import_quarantine(spark, data_dir, tmp_path / "batch")
    )
    original_commit = Catalog.commit

    def commit_then_crash(catalog, **metadata):
        original_commit(catalog, **metadata)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Catalog, "commit", commit_then_crash)
        streams.inbox_stream(spark, data_dir, data_dir, files_per_batch=1)
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                streams.inbox_stream(spark, data_dir, data_dir, files_per_batch=1)
            ),
            expected,
        )
    stream_catalog = Catalog.open(spark, data_dir)
    assert_same_tables(
        stream_catalog,
        Catalog.open(spark, tmp_path / "batch"),
        [*IMPORTED_TABLES, "feed_files"],
    )
    assert stream_catalog.files_in("inbox").isEmpty()


def test_first_load_is_idempotent_in_place(spark, data_dirs, tmp_path):
    imports.catalog_first_load(spark, data_dirs["messy"], tmp_path)
    first_run_catalog = Catalog.open(spark, tmp_path)
    imports.catalog_first_load(spark, tmp_path, tmp_path)
    assert not first_run_catalog["products"].isEmpty()
    assert_same_tables(Catalog.open(spark, tmp_path), first_run_catalog)


def test_sku_collisions_and_supplier_price_levels(spark, tmp_path):
    rows = [
        make_feed_row(1, 0, "A1", unit_1="B", unitqty_1="2", list_1="9"),
        make_feed_row(
            1,
            1,
            "A",
            unit_1="1B",
            unitqty_1="2",
            list_1="5",
            size_1="S",
            unit_2="1B",
            unitqty_2="2",
            size_2="",
        ),
        make_feed_row(
            1,
            2,
            "LATE",
            vendor_name="Once",
            cost_1="",
            unitqty_2="1",
            cost_2="4",
            size_2="",
        ),
        make_feed_row(1, 3, "TWIN", vendor_name="Twice", unitqty_1="1", cost_1="3"),
    ]
    partners = [
        {"partner_id": n, "name": name}
        for n, name in [(1, "Once"), (3, "Twice"), (8, "Twice")]
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=[make_vendor_file(1)],
        feed_rows=rows,
        partners=partners,
        companies=[COMPANY],
    )

    assert collect_rows(
        imports.catalog_import_supplier_prices(spark, data_dir, data_dir), "*"
    ) == [
        ("LATE", "product", None, "Once", 1, 0),
        ("TWIN", "variant", "TWIN1", "Twice", 8, 3),
    ]
    catalog = Catalog.open(spark, data_dir)
    option_ids = dict(
        collect_rows(catalog["product_options"], "value_name", "option_id")
    )
    assert option_ids.keys() == {"S", ""}
    colliding_sku_df = catalog["product_variants"].filter("default_code = 'A1B2'")
    assert collect_rows(
        colliding_sku_df, "lst_price", "linked_options", "combination_indices"
    ) == [(5, [make_option_link("Size", "S")], str(option_ids["S"]))]
    assert collect_rows(
        catalog["sku_collisions"], "product_code", "slot_no", "is_winner"
    ) == [("A", 1, True), ("A", 2, False), ("A1", 1, False)]


def test_import_with_empty_inbox_is_noop(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, products=[{"product_id": 1, "name": "Hand-made", "active": True}]
    )
    assert collect_rows(
        imports.catalog_import(spark, data_dir, data_dir), "active", "outcome"
    ) == [(True, "unlisted")]
    assert Catalog.open(spark, data_dir).tables == {}


def test_inserted_products_get_unused_ids_and_configured_policies(spark, tmp_path):
    rows = [make_feed_row(1, 0, "NEW"), make_feed_row(1, 1, "NAMELESS", name=None)]
    orphan_variant = {"variant_id": 1, "product_id": 10**9}
    data_dir = write_tables(
        tmp_path,
        feed_files=[make_vendor_file(1)],
        feed_rows=rows,
        product_variants=[orphan_variant],
    )
    products.product_insert(spark, data_dir, data_dir, invoice_policy="delivery")
    assert products.product_insert(spark, data_dir, data_dir).isEmpty()
    catalog = Catalog.open(spark, data_dir)
    assert collect_rows(
        catalog["products"], "product_id > 1e9", "invoice_policy", "purchase_method"
    ) == [(True, "delivery", "receive")]
    assert collect_rows(catalog["rejected_entries"], "product_code") == [("NAMELESS",)]


def test_stale_sweep_persists_results_of_selected_policy(spark, data_dirs, tmp_path):
    report_df = retirement.stale_sweep(
        spark, data_dirs["messy"], tmp_path, "flag"
    ).filter("policy = 'flag'")
    catalog = Catalog.open(spark, tmp_path)
    for kind, table in [("product", "products"), ("variant", "product_variants")]:
        expected = collect_rows(
            report_df.filter(f"kind = '{kind}'"), "record_id", "active", "to_remove"
        )
        assert (
            collect_rows(catalog[table], f"{kind}_id", "active", "to_remove")
            == expected
        )


@pytest.mark.parametrize("job", [imports.catalog_import, retirement.stale_sweep])
def test_rejects_unknown_stale_policy(spark, data_dirs, tmp_path, job):
    with pytest.raises(ValueError, match="unknown stale policy"):
        job(spark, data_dirs["messy"], tmp_path, "delete")
    assert not list(tmp_path.iterdir())


@pytest.fixture
def two_companies(tmp_path) -> str:
    """Build a catalog with a manually created product, one feed product, and a second company using the flag policy."""
    return write_tables(
        tmp_path,
        companies=[
            COMPANY,
            {**COMPANY, "company_id": 7, "currency": "EUR", "stale_policy": "flag"},
        ],
        products=[{"product_id": 1, "name": "Hand-made", "active": True}],
        feed_files=[make_vendor_file(1)],
        feed_rows=[
            make_feed_row(1, 0, "A", vendor_name="Acme", unitqty_1="1", cost_1="4")
        ],
    )


@pytest.mark.parametrize(
    "job", ["catalog_import", "inbox_stream", "inbox_stream_import", "stale_sweep"]
)
def test_stale_policy_is_configurable_per_company(spark, two_companies, job):
    main(
        [
            job,
            two_companies,
            "--output-dir",
            two_companies,
            "--stale-policy",
            "company",
            "--company-id",
            "7",
        ]
    )
    manual_product_df = Catalog.open(spark, two_companies)["products"].filter(
        "product_id = 1"
    )
    assert collect_rows(manual_product_df, "active", "to_remove") == [(True, True)]


def test_secondary_company_import_writes_costs_in_main_currency(spark, two_companies):
    with pytest.raises(ValueError, match="no company 9"):
        imports.company_import(spark, two_companies, two_companies, company_id=9)
    assert collect_rows(
        imports.company_import(spark, two_companies, two_companies), "cost", "main_cost"
    ) == [(4, None)]
    catalog = Catalog.open(spark, two_companies)
    assert collect_rows(
        catalog["supplier_prices"], "company_id", "currency", "price"
    ) == [(7, "USD", 4)]
    assert catalog.files_in("inbox").isEmpty()
