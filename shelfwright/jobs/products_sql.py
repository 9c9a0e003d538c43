"""DuckDB reference queries for the product job reports."""

from shelfwright.jobs.shared_sql import (
    INBOX_ENTRIES,
    LINKS,
    MERGED,
    PRICE_FIELD_NAMES,
    VALUES,
    each,
    slots_cte,
)

PRODUCT_CHANGE_DETECT_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED}
SELECT product_code, product_id, if(outcome = 'rejected', 'new', outcome) AS status, image_changed
FROM outcomes WHERE outcome <> 'unlisted'"""

_CHANGED = "FROM matched e JOIN products p USING (product_id) WHERE e.{0} IS NOT NULL AND e.{0} IS DISTINCT FROM p.{0}"
_TEXT_CHANGE = (
    "SELECT product_id, '{0}', p.{0}, e.{0}, NULL::DOUBLE, NULL::DOUBLE " + _CHANGED
)
_PRICE_CHANGE = "SELECT product_id, '{0}', NULL, NULL, p.{0}, e.{0} " + _CHANGED

PRODUCT_FIELD_CHANGES_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED},
changes (product_id, field, old_text, new_text, old_price, new_price) AS (
    {each(_TEXT_CHANGE, [name for name in VALUES if name not in PRICE_FIELD_NAMES], " UNION ALL ")}
    UNION ALL {each(_PRICE_CHANGE, PRICE_FIELD_NAMES, " UNION ALL ")})
SELECT * FROM changes"""

IMPORT_SUMMARY_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED}
SELECT file_id, batch_no, count(*) AS n_rows, count(*) FILTER (NOT good) AS n_bad,
    count(*) FILTER (good AND outcome IS NULL) AS n_superseded, count(*) FILTER (outcome = 'rejected') AS n_rejected,
    count(*) FILTER (outcome = 'new') AS n_created, count(*) FILTER (outcome = 'changed') AS n_changed,
    count(*) FILTER (outcome = 'unchanged') AS n_unchanged
FROM checked LEFT JOIN outcomes USING (file_id, row_no) WHERE folder = 'inbox' GROUP BY file_id, batch_no"""

PRODUCT_INSERT_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED}
SELECT {each("{0}")}, file_id, 'all' AS internal_category, 'consu' AS product_type, 'none' AS tracking,
    'unit' AS uom, 'unit' AS purchase_uom, 'no-message' AS sale_line_warn, 'no-message' AS purchase_line_warn,
    'order' AS invoice_policy, 'receive' AS purchase_method, ['dropship'] AS routes, active, is_published,
    true AS sale_ok, true AS purchase_ok, image_updated
FROM merged WHERE outcome = 'new'"""

PRODUCT_UPDATE_SQL = f"""
WITH {INBOX_ENTRIES}, {MERGED}
SELECT product_id, {each("{0}")}, file_id, active, is_published, image_updated, image_failed
FROM merged WHERE outcome <> 'new'"""

DROPSHIP_ROUTE_SQL = """
SELECT product_id, product_code,
    list_append(list_filter(coalesce(routes, []), lambda route, i: list_position(routes, route) = i), 'dropship')
        AS routes
FROM products WHERE file_id IS NOT NULL AND list_contains(routes, 'dropship') IS NOT TRUE"""

CATALOG_ADOPT_SQL = """
SELECT product_code, min(product_id) AS product_id, first(name ORDER BY product_id) AS name,
    first(active IS TRUE ORDER BY product_id) AS active, array_agg(product_id ORDER BY product_id)[2:] AS shadowed_ids
FROM products WHERE product_code <> '' GROUP BY product_code"""

CATALOG_AUDIT_SQL = f"""
WITH {slots_cte("products")}, {LINKS}
SELECT 'repeated_code' AS finding, product_id AS record_id FROM products
WHERE product_code <> '' QUALIFY product_id > min(product_id) OVER (PARTITION BY product_code)
UNION SELECT 'missing_variant', product_id FROM slots ANTI JOIN product_variants v ON v.default_code = sku
UNION SELECT 'foreign_sku', s.product_id
    FROM slots s JOIN product_variants v ON v.default_code = sku AND v.product_id <> s.product_id
UNION SELECT 'unknown_vendor', product_id
    FROM products ANTI JOIN partners ON partners.name = vendor_name WHERE vendor_name <> ''
UNION SELECT 'live_under_archived', variant_id
    FROM product_variants v LEFT JOIN products p USING (product_id) WHERE v.active AND p.active IS NOT TRUE
UNION SELECT 'several_sizes', variant_id
    FROM links WHERE attribute_name = 'Size' GROUP BY variant_id HAVING count(value_name) > 1
UNION SELECT 'no_cost', variant_id FROM product_variants ANTI JOIN variant_costs USING (variant_id)
UNION SELECT 'orphan_cost', cost_id FROM variant_costs ANTI JOIN product_variants USING (variant_id)"""

SAME_GOODS_GROUPS_SQL = """
WITH RECURSIVE linked AS (
    SELECT a.product_id AS a, b.product_id AS b FROM products a JOIN products b USING (upc_code)
    WHERE upc_code NOT IN ('', '0')
    UNION
    SELECT a.product_id, b.product_id FROM products a JOIN products b USING (mfr_num)
    WHERE mfr_num <> '' AND a.mfr_name <> '' AND lower(a.mfr_name) = lower(b.mfr_name)),
reached (product_id, other) AS (
    SELECT product_id, product_id FROM products
    UNION SELECT product_id, b FROM reached JOIN linked ON a = other),
grouped AS (SELECT product_id, min(other) AS group_id FROM reached GROUP BY product_id)
SELECT product_id, group_id, count(*) OVER members AS group_size,
    count(DISTINCT nullif(vendor_name, '')) OVER members AS n_vendors
FROM grouped JOIN products USING (product_id) WINDOW members AS (PARTITION BY group_id)"""
