"""DuckDB SQL equivalents of the image job reports."""

from shelfwright.jobs.shared_sql import (
    IMAGE_REQUESTS,
    IMAGES,
    INBOX_ENTRIES,
    MAIN_COMPANY,
    MERGED,
)

_PENDING = "image_updated AND image_failed IS NOT TRUE"
_IS_WEB_URL = "regexp_matches(image_url, '^https?://')"


def _fetched_cte(products_table: str) -> str:
    """Build the ``fetched`` CTE: products with a ``failed`` flag and the image bytes to write as ``stored``."""
    return f"""{IMAGES}, {MAIN_COMPANY},
    fetched AS (
        SELECT *, content IS NULL AS failed, coalesce(content, (SELECT logo FROM main_company)) AS stored
        FROM {products_table} LEFT JOIN images USING (image_url))"""


IMAGE_IMPORT_SQL = f"""
WITH {_fetched_cte("products")}
SELECT product_id, image_url, md5(stored) AS image_md5, octet_length(stored) AS n_bytes, failed AS is_fallback,
    failed AS image_updated, failed AS image_failed
FROM fetched WHERE {_PENDING}"""

IMAGE_IMPORT_SELECTED_SQL = f"""
WITH {_fetched_cte("products")}
SELECT product_id, md5(stored) AS image_md5, failed AS is_fallback,
    failed AND image_updated IS TRUE AS image_updated, failed AS image_failed
FROM fetched WHERE image_failed OR has_image IS NOT TRUE"""

IMAGE_ON_DEMAND_SQL = f"""
WITH {_fetched_cte("products")}, {IMAGE_REQUESTS},
asked AS (
    SELECT *, (image_updated OR (has_image IS NOT TRUE AND image_url <> '')) IS TRUE AS due
    FROM fetched JOIN (SELECT product_id, count(*) AS n_requests FROM image_requests GROUP BY 1) USING (product_id))
SELECT product_id, n_requests, CASE WHEN NOT due THEN 'served' WHEN failed THEN 'failed' ELSE 'fetched' END AS outcome,
    if(due, md5(stored), NULL) AS image_md5, image_updated IS TRUE AND failed AS image_updated,
    if(due, failed, image_failed IS TRUE) AS image_failed
FROM asked"""

IMPORT_THEN_IMAGES_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED}, {_fetched_cte("merged")}
SELECT product_id, product_code, image_url,
    CASE WHEN outcome = 'new' THEN 'new' WHEN image_changed THEN 'url_changed' ELSE 'backlog' END AS reason,
    failed AS image_failed, md5(stored) AS image_md5
FROM fetched WHERE {_PENDING}"""

IMAGE_FETCH_SQL = f"""
WITH used AS (SELECT image_url, count(*) AS n_products FROM products WHERE image_url <> '' GROUP BY 1)
SELECT image_url AS url, n_products,
    CASE WHEN http_status = 200 AND starts_with(content_type, 'image/') AND octet_length(content) > 0 THEN NULL
         WHEN NOT {_IS_WEB_URL} THEN 'bad_scheme'
         WHEN http_status IS NULL THEN 'no_answer'
         WHEN http_status <> 200 THEN 'http_error'
         ELSE 'not_an_image'
    END AS error,
    if(error IS NULL, octet_length(content), NULL) AS n_bytes, if(error IS NULL, md5(content), NULL) AS image_md5
FROM used LEFT JOIN image_sources s ON s.url = image_url"""

IMAGE_BACKLOG_SQL = f"""
SELECT count(*) AS n_pending, ceil(count(*) / 80)::BIGINT AS n_batches, count(DISTINCT nullif(image_url, '')) AS n_urls,
    count(*) FILTER (coalesce(image_url, '') = '') AS n_without_url,
    (SELECT count(*) FROM products WHERE image_failed) AS n_failed
FROM products WHERE {_PENDING}"""

IMAGE_BATCHES_SQL = f"""
SELECT product_id, product_code, image_url,
    (row_number() OVER (ORDER BY product_code NULLS FIRST, product_id) - 1) // 80 AS batch_no
FROM products WHERE {_PENDING}"""

IMAGE_HOST_HEALTH_SQL = f"""
WITH {_fetched_cte("products")}
SELECT regexp_extract(image_url, '^https?://([^/]*)', 1) AS host, count(*) AS n_products,
    count(DISTINCT image_url) AS n_urls, count(DISTINCT image_url) FILTER (failed) AS n_failed_urls,
    count(*) FILTER (failed) AS n_failed_products, count(DISTINCT content) AS n_images
FROM fetched WHERE image_url <> '' GROUP BY 1"""
