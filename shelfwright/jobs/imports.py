"""End-to-end import jobs that load vendor files from the inbox into all catalog tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwright.fields import FIELDS, SHIPPING_FIELDS, Fields
from shelfwright.functions.basics import null_safe_flags
from shelfwright.operators.costs import with_costs
from shelfwright.operators.products import ProductRules
from shelfwright.operators.suppliers import enrich_supplier_prices
from shelfwright.operators.variants import count_variants
from shelfwright.plans.catalog_import import ImportOptions, run_import
from shelfwright.plans.receiving import ingest_files, ingest_uploads
from shelfwright.plans.replay import first_load
from shelfwright.sources.catalog import Catalog
from shelfwright.toolkit.relational import aggregate, assign, join_lookup

# Reports identify records by their pre-import ID, which is null for new records.
_KNOWN_PRODUCT_ID = "if(_outcome = 'new', NULL, product_id) AS product_id"
_KNOWN_VARIANT_ID = "if(_action = 'inserted', NULL, variant_id) AS variant_id"


def catalog_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    folder: str | None = None,
    company_id: int | None = None,
    extra_fields: Fields = (),
) -> DataFrame:
    """Run the scheduled import and report each product as 'new', 'changed', 'unchanged' or 'unlisted'.

    If ``folder`` is given, its new files are added to the inbox first. Each inbox file is imported up to, but not
    including, its first batch with an invalid row. The stale policy is applied to unlisted products, and files are
    moved to 'done', only if every file succeeds; an incomplete feed must not empty the shop.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    rules = ProductRules(fields=(*FIELDS, *extra_fields))
    if folder is not None:
        catalog = ingest_files(catalog, folder, fields=rules.fields)
    imported = run_import(
        catalog,
        catalog.inbox(),
        ImportOptions(stale_policy, rules=rules, company_id=company_id),
    )
    return _get_annotated_products(imported).selectExpr(
        _KNOWN_PRODUCT_ID,
        "product_code",
        "name",
        "vendor_name",
        "file_id",
        *null_safe_flags("active", "is_published", "to_remove"),
        "_outcome AS outcome",
    )


def receive_then_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    folder: str | None = None,
    company_id: int | None = None,
    extra_fields: Fields = SHIPPING_FIELDS,
) -> DataFrame:
    """Ingest all uploads and any new files in ``folder`` into the inbox, then run the scheduled import.

    ``extra_fields`` (hazard class and weight by default) are stored on both the feed rows and the products.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    rules = ProductRules(fields=(*FIELDS, *extra_fields))
    if folder is not None:
        catalog = ingest_files(catalog, folder, fields=rules.fields)
    catalog = ingest_uploads(catalog, rules.fields)
    imported = run_import(
        catalog,
        catalog.inbox(),
        ImportOptions(stale_policy, rules=rules, company_id=company_id),
    )
    products = _get_annotated_products(imported)
    null_columns = {
        f.name: f"CAST(NULL AS {f.type.sql_type})"
        for f in extra_fields
        if f.name not in products.columns
    }
    report_columns = [
        "product_code",
        "name",
        "list_1",
        *(field.name for field in extra_fields),
        "file_id",
    ]
    return assign(products, **null_columns).selectExpr(
        _KNOWN_PRODUCT_ID, *report_columns, *null_safe_flags("active", "to_remove")
    )


def company_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company_id: int | None = None,
) -> DataFrame:
    """Run the import for a company using its own stale policy. Defaults to the first company after the main one.

    Costs and supplier prices are written for that company. Reports each variant's cost for it and the main company.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    lowest_ids = (
        catalog.get("companies").select("company_id").orderBy("company_id").limit(2)
    )
    main_id, next_id = lowest_ids.selectExpr(
        "min(company_id)", "max(company_id)"
    ).first()
    company_id = next_id if company_id is None else company_id
    imported = _import_with_quarantine(catalog, "company", company_id)
    variants = _get_annotated_table(imported, "product_variants", _action="'kept'")
    with_main_cost = with_costs(
        variants, imported["variant_costs"], main_id
    ).withColumnRenamed("cost", "main_cost")
    return with_costs(
        with_main_cost.drop("has_cost"), imported["variant_costs"], company_id
    ).selectExpr(
        _KNOWN_VARIANT_ID,
        "default_code",
        "file_id",
        "cost",
        "main_cost",
        *null_safe_flags("active", "to_remove"),
    )


def catalog_import_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Run the full import with invalid rows quarantined, and report each product's list price and variant count."""
    imported = _import_with_quarantine(
        Catalog.open(spark, data_dir, output_dir), stale_policy, company_id
    )
    with_counts = _get_annotated_products(imported).join(
        count_variants(imported["product_variants"]), "product_id", "left"
    )
    return with_counts.selectExpr(
        _KNOWN_PRODUCT_ID,
        "product_code",
        "file_id",
        "list_price",
        "coalesce(n_variants, 0) AS n_variants",
        *null_safe_flags("active", "to_remove"),
    )


def catalog_import_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Run the import with invalid rows quarantined, and report the variants after the stale policy is applied."""
    imported = _import_with_quarantine(
        Catalog.open(spark, data_dir, output_dir), stale_policy, company_id
    )
    variants = _get_annotated_table(imported, "product_variants", _action="'kept'")
    return join_lookup(
        variants,
        imported["products"].selectExpr("product_id", "product_code"),
        "product_id",
    ).selectExpr(
        _KNOWN_VARIANT_ID,
        "default_code",
        "product_code",
        "size",
        "unit",
        "unitqty",
        "base_list_price",
        "lst_price",
        "file_id",
        *null_safe_flags("active", "to_remove"),
    )


def catalog_import_supplier_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Run the import with invalid rows quarantined, and report the rebuilt supplier prices."""
    existing_partners = (
        Catalog.open(spark, data_dir)
        .get("partners")
        .selectExpr("partner_id", "partner_id AS known_id")
    )
    imported = _import_with_quarantine(
        Catalog.open(spark, data_dir, output_dir), stale_policy, company_id
    )
    rebuilt = _get_annotated_table(
        imported, "supplier_prices", _origin="'kept'"
    ).filter("_origin <> 'kept'")
    enriched = enrich_supplier_prices(
        rebuilt,
        imported["products"],
        imported["product_variants"],
        imported["partners"],
    )
    return join_lookup(enriched, existing_partners, "partner_id").selectExpr(
        "catno AS product_code",
        "_origin AS level",
        "default_code",
        "vendor AS vendor_name",
        "known_id AS partner_id",
        "price",
    )


def catalog_first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial catalog load from the inbox alone. Reports the vendor, variant count and lowest price of
    each orderable product."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    loaded = first_load(
        catalog, catalog.inbox(), ImportOptions(quarantine=True, partial=True)
    )
    orderable = loaded["products"].join(
        count_variants(loaded["product_variants"]), "product_id"
    )
    return orderable.selectExpr(
        "product_code", "vendor_name", "n_variants", "list_price"
    )


def catalog_reimport(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "flag",
    file_ids: Sequence[int] | None = None,
    company_id: int | None = None,
) -> DataFrame:
    """Restore an earlier snapshot by reimporting its files, and flag records that are missing from it.

    ``file_ids`` selects files in 'done' and defaults to those from the most recent run.
    """
    catalog = Catalog.open(spark, data_dir, output_dir)
    selected_files = (
        catalog.last_done_files()
        if file_ids is None
        else catalog.files_in("done", file_ids)
    )
    imported = run_import(
        catalog,
        catalog.feed(selected_files),
        ImportOptions(stale_policy, company_id=company_id),
    )
    return _get_annotated_products(imported).selectExpr(
        _KNOWN_PRODUCT_ID,
        "product_code",
        "name",
        "list_1",
        "file_id",
        *null_safe_flags("active", "to_remove"),
    )


def import_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Resume an interrupted import from each file's cursor, and report the status and row counts per file."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    imported = run_import(
        catalog,
        catalog.inbox(),
        ImportOptions(stale_policy, resume=True, company_id=company_id),
    )
    product_counts = aggregate(imported["products"], ["file_id"], n_products="count(*)")
    return (
        imported["import_ledger"]
        .join(product_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "status",
            "rows_skipped",
            "rows_imported",
            "rows_left",
            "batches_done",
            "coalesce(n_products, 0) AS n_products",
        )
    )


def _import_with_quarantine(
    catalog: Catalog, stale_policy: str, company_id: int | None
) -> Catalog:
    return run_import(
        catalog,
        catalog.inbox(),
        ImportOptions(stale_policy, quarantine=True, company_id=company_id),
    )


def _get_annotated_products(imported: Catalog) -> DataFrame:
    return _get_annotated_table(imported, "products", _outcome="'unlisted'")


def _get_annotated_table(imported: Catalog, table: str, **defaults: str) -> DataFrame:
    """Return a table with its import metadata columns, using ``defaults`` if it was not written (empty inbox)."""
    return (
        imported.written[table]
        if table in imported.written
        else assign(imported[table], **defaults)
    )
