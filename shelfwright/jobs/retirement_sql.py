"""DuckDB reference queries for the retirement job reports."""

from shelfwright.jobs.shared_sql import (
    INBOX_FILE_IDS,
    INBOX_ENTRIES,
    LAST_DONE_FILE_IDS,
    MERGED,
    first_slot_per_sku_ctes,
)

STALE_SWEEP_SQL = f"""
WITH records AS (
    SELECT 'product' AS kind, product_id AS record_id, file_id, active, to_remove FROM products
    UNION ALL SELECT 'variant', variant_id, file_id, active, to_remove FROM product_variants),
judged AS (SELECT *, (file_id IN {INBOX_FILE_IDS} OR file_id IN {LAST_DONE_FILE_IDS}) IS NOT TRUE AS stale FROM records)
SELECT policy, kind, record_id, stale,
    CASE WHEN NOT stale THEN true WHEN policy = 'archive' THEN false ELSE active IS TRUE END AS active,
    CASE WHEN NOT stale THEN false WHEN policy = 'none' THEN to_remove IS TRUE ELSE true END AS to_remove
FROM judged, (VALUES ('archive'), ('flag'), ('none')) policies (policy)"""

SWEEP_PREVIEW_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED},
judged AS (
    SELECT coalesce(p.vendor_name, '') AS vendor_name,
        outcome = 'unlisted' AND (p.file_id IN {INBOX_FILE_IDS}) IS NOT TRUE AS retired
    FROM products p JOIN merged USING (product_id) WHERE p.active)
SELECT vendor_name, count(*) AS n_active, count(*) FILTER (retired) AS n_retired,
    n_retired / n_active AS retired_share
FROM judged GROUP BY vendor_name"""

RENUMBERED_PRODUCTS_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED},
retiring AS (
    SELECT p.* FROM products p JOIN merged USING (product_id)
    WHERE p.active AND outcome = 'unlisted' AND (p.file_id IN {INBOX_FILE_IDS}) IS NOT TRUE)
SELECT p.product_id, e.product_code AS new_code, p.product_code AS old_code,
    (p.upc_code = e.upc_code AND e.upc_code NOT IN ('', '0')) IS TRUE AS same_barcode,
    (p.mfr_num = e.mfr_num AND e.mfr_num NOT IN ('', '0')) IS TRUE
        AND (lower(nullif(p.mfr_name, '')) <> lower(nullif(e.mfr_name, ''))) IS NOT TRUE AS same_maker_number,
    (p.vendor_name = e.vendor_name AND e.vendor_name <> '') IS TRUE AS same_vendor
FROM retiring p, matched e WHERE e.product_id IS NULL AND (same_barcode OR same_maker_number)"""

REMOVAL_PURGE_SQL = """
WITH gone_products AS (SELECT product_id FROM products WHERE to_remove),
gone_variants AS (SELECT variant_id FROM product_variants WHERE to_remove OR product_id IN (FROM gone_products)),
records AS (
    SELECT 'product' AS kind, product_id AS record_id, to_remove, product_id, NULL AS variant_id FROM products
    UNION ALL SELECT 'variant', variant_id, to_remove, product_id, variant_id FROM product_variants
    UNION ALL SELECT 'option', option_id, false, product_id, NULL FROM product_options
    UNION ALL SELECT 'cost', cost_id, false, NULL, variant_id FROM variant_costs
    UNION ALL SELECT 'supplier_price', price_id, false, product_id, variant_id FROM supplier_prices)
SELECT kind, record_id,
    CASE WHEN to_remove THEN 'flagged' WHEN product_id IN (FROM gone_products) THEN 'product_deleted'
         ELSE 'variant_deleted' END AS reason
FROM records WHERE product_id IN (FROM gone_products) OR variant_id IN (FROM gone_variants)"""

REMOVAL_REVIEW_SQL = """
SELECT p.product_id, product_code, name, vendor_name, p.active IS TRUE AS active, count(variant_id) AS n_variants,
    count(*) FILTER (v.active) AS n_active_variants, file_name AS last_file_name, run_date AS last_run_date
FROM products p LEFT JOIN feed_files USING (file_id) LEFT JOIN product_variants v USING (product_id)
WHERE p.to_remove GROUP BY ALL"""

WISHLIST_IMPACT_SQL = f"""
WITH {INBOX_ENTRIES}, {first_slot_per_sku_ctes("entries", owner="product_code")}
SELECT variant_id, CASE WHEN sku IS NULL THEN 'dropped' WHEN list < base_list_price THEN 'cheaper' ELSE 'dearer' END
        AS effect,
    base_list_price AS old_price, list AS new_price, count(DISTINCT visitor_id) AS n_visitors
FROM product_variants JOIN shop_requests USING (variant_id) LEFT JOIN winners ON sku = default_code
WHERE active AND kind = 'wishlist' AND visitor_id IS NOT NULL AND (sku IS NULL OR list <> base_list_price)
GROUP BY ALL"""
