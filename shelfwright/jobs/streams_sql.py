"""DuckDB reference queries for the streaming jobs' final reports, computed over all available input."""

from shelfwright.jobs.imports_sql import CATALOG_IMPORT_QUARANTINE_SQL
from shelfwright.jobs.shared_sql import (
    CHECKED,
    FAILURES,
    IMAGE_REQUESTS,
    IMAGES,
    INBOX_FILE_IDS,
    INBOX_ENTRIES,
    MERGED,
    REQUESTS,
    slots_cte,
)

INBOX_STREAM_IMPORT_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED}
SELECT product_id, product_code, name, image_url, cost_1, list_1, file_id,
    if(EXISTS {INBOX_FILE_IDS}, (file_id IN {INBOX_FILE_IDS}) IS TRUE, active) AS active, is_published,
    if(EXISTS {INBOX_FILE_IDS}, (file_id IN {INBOX_FILE_IDS}) IS NOT TRUE, to_remove) AS to_remove
FROM merged"""

# Processing all rows in a single micro-batch produces the same catalog as the batch import.
INBOX_STREAM_SQL = CATALOG_IMPORT_QUARANTINE_SQL

STREAM_FEED_VALIDATION_SQL = f"""
WITH {CHECKED}, {FAILURES}
SELECT file_id, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad, max(row_no) AS last_row_no,
    failed_batch AS first_bad_batch, count(*) FILTER (failed_batch IS NULL OR batch_no < failed_batch) AS n_importable
FROM checked LEFT JOIN failures USING (file_id) GROUP BY file_id, failed_batch"""

STREAM_PRICE_CHANGES_SQL = f"""
WITH {CHECKED}, {slots_cte("checked WHERE good")},
quotes AS (
    SELECT * FROM slots WHERE list > 0 QUALIFY slot_no = min(slot_no) OVER (PARTITION BY file_id, row_no, sku))
SELECT sku, lag(list) OVER in_order AS old_price, list AS new_price, list / old_price AS ratio, file_id, row_no
FROM quotes WINDOW in_order AS (PARTITION BY sku ORDER BY file_id, row_no)
QUALIFY lead(row_no) OVER in_order IS NULL AND old_price <> list"""

STREAM_HIDDEN_CART_HOURLY_SQL = f"""
WITH {REQUESTS}
SELECT company_id, date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (NOT can_buy) AS n_hidden,
    count(*) FILTER (NOT can_buy AND kind IN ('wishlist', 'compare')) AS n_hidden_saves
FROM requests WHERE known_company GROUP BY ALL"""

STREAM_IMAGE_REQUESTS_SQL = f"""
WITH {IMAGE_REQUESTS}, {IMAGES}
SELECT image_url AS url, make_timestamp(epoch_us(min(requested_at))) AS first_requested_at, count(*) AS n_requests,
    md5(content) AS image_md5
FROM image_requests JOIN products USING (product_id) LEFT JOIN images USING (image_url)
WHERE image_url <> '' AND (image_updated OR has_image IS NOT TRUE) GROUP BY image_url, content"""
