"""Manage the image fetch queue and apply fetch results to products."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwright.functions.basics import batch_number, bigint, flag, is_blank, literal
from shelfwright.functions.urls import FETCH_ERROR, extract_host
from shelfwright.toolkit.numbering import with_positions
from shelfwright.toolkit.relational import aggregate, assign, join_lookup

# Takes rows with distinct ``url`` values and adds ``http_status``, ``content_type`` and ``content``.
# A source that rejects content may report the reason in an optional ``refusal`` column.
ImageSource = Callable[[DataFrame], DataFrame]

IMAGE_BATCH_SIZE = 80

# SQL predicates on a product row.
IS_PENDING = f"image_updated AND NOT {flag('image_failed')}"
IS_FAILED_OR_MISSING = f"image_failed OR NOT {flag('has_image')}"
NEEDS_FETCH_ON_REQUEST = flag(
    f"image_updated OR (NOT {flag('has_image')} AND image_url <> '')"
)


def count_products_by_url(products: DataFrame) -> DataFrame:
    """Count products per non-blank image URL."""
    urls = products.filter("image_url <> ''").selectExpr("image_url AS url")
    return aggregate(urls, ["url"], n_products="count(*)")


def fetch_images(urls: DataFrame, source: ImageSource) -> DataFrame:
    """Fetch each URL, adding ``content``, ``n_bytes`` and ``image_md5`` on success or ``error`` on failure."""
    responses = source(urls)
    error = (
        f"coalesce(refusal, {FETCH_ERROR})"
        if "refusal" in responses.columns
        else FETCH_ERROR
    )
    validated = responses.selectExpr(
        *urls.columns,
        f"{error} AS error",
        f"if({error} IS NULL, content, NULL) AS content",
    )
    return validated.selectExpr(
        "*", "bigint(length(content)) AS n_bytes", "md5(content) AS image_md5"
    )


def apply_fetch_results(
    products: DataFrame,
    fetch_results: DataFrame,
    logo_md5: str | None,
    logo_bytes: int | None,
) -> DataFrame:
    """Update the image flags of ``products`` from the fetch results for their URLs.

    Success clears ``image_updated`` and ``image_failed``. Failure or a blank URL sets ``image_failed`` and falls back
    to the logo, if any. ``_image`` holds the resulting image's metadata, and ``_error`` the failure reason.
    """
    images = fetch_results.selectExpr(
        "url AS image_url",
        "error AS _error",
        "if(error IS NULL, struct(image_md5, n_bytes), NULL) AS fetched",
    )
    image_md5 = f"coalesce(fetched.image_md5, {literal(logo_md5)})"
    n_bytes = f"coalesce(fetched.n_bytes, {bigint(logo_bytes)})"
    return assign(
        join_lookup(products, images, "image_url"),
        image_updated=f"fetched IS NULL AND {flag('image_updated')}",
        image_failed="fetched IS NULL",
        has_image=f"{image_md5} IS NOT NULL",
        _image=f"struct({image_md5} AS image_md5, {n_bytes} AS n_bytes)",
        _error=f"if({is_blank('image_url')}, 'no_url', _error)",
    ).selectExpr(*products.columns, "_image", "_error")


def resolve_requested_products(requests: DataFrame, variants: DataFrame) -> DataFrame:
    """Resolve each image request to a ``product_id``, either directly or through its variant."""
    image_requests = requests.filter("kind = 'image'").selectExpr(
        "request_id", "requested_at", "product_id", "variant_id"
    )
    resolved = join_lookup(
        image_requests,
        variants.selectExpr("variant_id", "product_id AS owner_id"),
        "variant_id",
    )
    return resolved.selectExpr(
        "request_id", "requested_at", "coalesce(product_id, owner_id) AS product_id"
    )


def summarize_backlog(
    products: DataFrame, batch_size: int = IMAGE_BATCH_SIZE
) -> DataFrame:
    """Return a single row of image queue counts."""
    counts = aggregate(
        products,
        [],
        n_pending=f"count_if({IS_PENDING})",
        n_urls=f"count(DISTINCT if({IS_PENDING} AND image_url <> '', image_url, NULL))",
        n_without_url=f"count_if({IS_PENDING} AND {is_blank('image_url')})",
        n_failed="count_if(image_failed)",
    )
    n_batches = f"{batch_number('n_pending - 1', batch_size)} + 1 AS n_batches"
    return counts.selectExpr(
        "n_pending", n_batches, "n_urls", "n_without_url", "n_failed"
    )


def batch_pending_products(
    products: DataFrame, batch_size: int = IMAGE_BATCH_SIZE
) -> DataFrame:
    """Assign pending products to fixed-size batches, ordered by product code."""
    columns = ["product_id", "product_code", "image_url"]
    queue = with_positions(
        products.filter(IS_PENDING).selectExpr(*columns), "product_code", "product_id"
    )
    return queue.selectExpr(
        *columns, f"{batch_number('position', batch_size)} AS batch_no"
    )


def summarize_host_health(products: DataFrame, source: ImageSource) -> DataFrame:
    """Count total and failed URLs, total and failed products, and distinct images per image host."""
    fetch_results = fetch_images(count_products_by_url(products), source).selectExpr(
        f"{extract_host('url')} AS host",
        "n_products",
        "error",
        "sha2(content, 256) AS digest",
    )
    return aggregate(
        fetch_results,
        ["host"],
        n_products="sum(n_products)",
        n_urls="count(*)",
        n_failed_urls="count(error)",
        n_failed_products="sum(if(error IS NULL, 0, n_products))",
        n_images="count(DISTINCT digest)",
    )
