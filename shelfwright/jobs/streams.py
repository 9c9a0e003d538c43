"""Streaming jobs. Each processes all available data in an input table of ``data_dir`` and then stops.

Checkpoints and output tables are stored in ``output_dir``. Rerunning a job with the same ``output_dir``, after a
failure or when new data arrives, resumes from the checkpoint without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.basics import null_safe_flags
from shelfwright.operators.images import ImageSource
from shelfwright.operators.variants import count_variants
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.image_table import create_table_source
from shelfwright.streaming.feeds import (
    find_price_changes,
    track_quote_stream,
    validate_row_stream,
)
from shelfwright.streaming.imports import (
    import_file_stream,
    import_row_stream,
    merge_row_stream,
)
from shelfwright.streaming.requests import count_hidden_carts, fetch_requested_images
from shelfwright.streaming.runner import read_table_stream
from shelfwright.toolkit.relational import aggregate


def inbox_stream_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Upsert inbox rows into ``products`` as they arrive, then apply the stale policy.

    The report lists every product. ``product_id`` is null for those created since the stream first started.
    """
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    row_stream = read_table_stream(input_catalog, "feed_rows", files_per_batch)
    policy = catalog.importing_company(company_id).policy(stale_policy)
    return (
        merge_row_stream(catalog, row_stream, input_catalog.files_in("inbox"), policy)
        .products()
        .selectExpr(
            "if(is_new, NULL, product_id) AS product_id",
            "product_code",
            "name",
            "image_url",
            "cost_1",
            "list_1",
            "file_id",
            *null_safe_flags("active", "is_published", "to_remove"),
        )
    )


def inbox_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    stale_policy: str = "archive",
    company_id: int | None = None,
) -> DataFrame:
    """Ingest inbox rows as they arrive, then finalize the import and move the processed files out of the inbox.

    The report has each product's list price and variant count. Neither depends on arrival order or micro-batching.
    """
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    row_stream = read_table_stream(input_catalog, "feed_rows", files_per_batch)
    company = catalog.importing_company(company_id)
    import_result = import_row_stream(
        catalog,
        row_stream,
        input_catalog.files_in("inbox"),
        company,
        company.policy(stale_policy),
    )
    variant_counts = count_variants(import_result.catalog["product_variants"])
    return (
        import_result.products()
        .join(variant_counts, "product_id", "left")
        .selectExpr(
            "if(is_new, NULL, product_id) AS product_id",
            "product_code",
            "file_id",
            "list_price",
            "coalesce(n_variants, 0) AS n_variants",
            *null_safe_flags("active", "to_remove"),
        )
    )


def document_stream_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Import each uploaded CSV or XLSX file once, as it arrives, and report its status and product counts."""
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    uploads = input_catalog.files_in("upload")
    import_result = import_file_stream(
        catalog,
        read_table_stream(input_catalog, "feed_files", files_per_batch),
        uploads,
    )
    product_counts = aggregate(
        import_result.products(),
        ["file_id"],
        n_products="count(*)",
        n_new="count_if(is_new)",
    )
    ledger = import_result.catalog["document_ledger"].join(
        uploads, "file_id", "left_semi"
    )
    return ledger.join(product_counts, "file_id", "left").selectExpr(
        "file_id",
        "status",
        "rows_imported",
        "coalesce(n_products, 0) AS n_products",
        "coalesce(n_new, 0) AS n_new",
    )


def stream_feed_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming feed rows and report the valid, invalid and importable row counts per file."""
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    return validate_row_stream(
        catalog, read_table_stream(input_catalog, "feed_rows", files_per_batch)
    )["validation_ledger"]


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track price quotes in incoming feed rows and report the SKUs whose latest quote changed the list price."""
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    updated_catalog = track_quote_stream(
        catalog, read_table_stream(input_catalog, "feed_rows", files_per_batch)
    )
    return find_price_changes(updated_catalog["latest_quotes"])


def stream_hidden_cart_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count all shop requests and those with a hidden cart, per company and hour."""
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    return count_hidden_carts(
        catalog, read_table_stream(input_catalog, "shop_requests", files_per_batch)
    )["hidden_cart_hourly"]


def stream_image_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    source: ImageSource | None = None,
) -> DataFrame:
    """Fetch missing images on demand and report the request count and fetch result for each URL."""
    input_catalog, catalog = _open_catalogs(spark, data_dir, output_dir)
    request_stream = read_table_stream(input_catalog, "shop_requests", files_per_batch)
    updated_catalog = fetch_requested_images(
        catalog,
        request_stream,
        source or create_table_source(input_catalog["image_sources"]),
    )
    return updated_catalog["image_demand"].join(
        updated_catalog["requested_images"].selectExpr("url", "image_md5"), "url"
    )


def _open_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Catalog, Catalog]:
    """Return the input catalog and the catalog to resume from (the latest version in ``output_dir``, if any)."""
    input_catalog = Catalog.open(spark, data_dir, output_dir)
    return input_catalog, (
        Catalog.open(spark, output_dir, output_dir)
        if input_catalog.version
        else input_catalog
    )
