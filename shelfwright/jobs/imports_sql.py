"""DuckDB SQL equivalents of the import job reports."""

from shelfwright.jobs.shared_sql import (
    BEFORE_FAILURE,
    CHECKED,
    FAILURES,
    INBOX_FILE_IDS,
    INBOX_ENTRIES,
    LAST_DONE_FILE_IDS,
    MAIN_COMPANY,
    MERGED,
    entries,
    first_slot_per_sku_ctes,
)


def _strict_import_ctes(file_ids_sql: str) -> str:
    """Build ``merged`` from the batches before each file's first failure; ``swept`` adds ``sweeps`` and ``listed``."""
    return f"""{CHECKED}, {FAILURES}, {entries(f"file_id IN {file_ids_sql} AND {BEFORE_FAILURE}")}, {MERGED},
    gate AS (
        SELECT bool_and(file_id IN (SELECT file_id FROM checked) AND file_id NOT IN (SELECT file_id FROM failures))
            IS TRUE AS sweeps
        FROM {file_ids_sql}),
    swept AS (SELECT *, (file_id IN {file_ids_sql}) IS TRUE AS listed FROM merged, gate)"""


_SWEPT_FLAGS = f"""
    if(EXISTS {INBOX_FILE_IDS}, (file_id IN {INBOX_FILE_IDS}) IS TRUE, active) AS active,
    if(EXISTS {INBOX_FILE_IDS}, (file_id IN {INBOX_FILE_IDS}) IS NOT TRUE, to_remove) AS to_remove"""

_UPSERT_CTES = f"""{INBOX_ENTRIES}, {MERGED},
touched AS (SELECT * FROM merged WHERE outcome IN ('new', 'changed')),
{first_slot_per_sku_ctes("touched")},
restamped AS (
    SELECT v.* REPLACE (coalesce(p.file_id, v.file_id) AS file_id)
    FROM product_variants v LEFT JOIN merged p
        ON p.product_id = v.product_id AND p.outcome = 'unchanged' AND v.active AND v.default_code IN (
            if(unitqty_1 <> '', concat(product_code, unit_1, unitqty_1), NULL),
            if(unitqty_2 <> '', concat(product_code, unit_2, unitqty_2), NULL),
            if(unitqty_3 <> '', concat(product_code, unit_3, unitqty_3), NULL))),
upserted AS (
    SELECT v.variant_id, v.default_code, v.product_id::VARCHAR AS product_key,
        if(sku IS NULL, v.size, w.size) AS size, v.unit, v.unitqty,
        if(sku IS NULL, v.base_list_price, w.list) AS base_list_price, v.lst_price,
        if(sku IS NULL, v.file_id, w.file_id) AS file_id, sku IS NOT NULL OR v.active IS TRUE AS active,
        v.to_remove IS TRUE AS to_remove, sku IS NOT NULL AS quoted, w.cost
    FROM restamped v LEFT JOIN winners w ON w.sku = v.default_code
    UNION ALL
    SELECT NULL, sku, product_key, size, unit, unitqty, list, NULL, file_id, true, false, true, cost
    FROM winners ANTI JOIN product_variants v ON v.default_code = sku)"""

CATALOG_IMPORT_SQL = f"""
WITH {_strict_import_ctes(INBOX_FILE_IDS)}
SELECT product_id, product_code, name, vendor_name, file_id, if(sweeps, listed, active) AS active,
    is_published, if(sweeps, NOT listed, to_remove) AS to_remove, outcome
FROM swept"""

CATALOG_REIMPORT_SQL = f"""
WITH {_strict_import_ctes(LAST_DONE_FILE_IDS)}
SELECT product_id, product_code, name, list_1, file_id, active OR (sweeps AND listed) AS active,
    if(sweeps, NOT listed, to_remove) AS to_remove
FROM swept"""

CATALOG_IMPORT_QUARANTINE_SQL = f"""
WITH {_UPSERT_CTES},
owned AS (SELECT product_key, count(*) AS n, min(base_list_price) FILTER (active) AS lowest FROM upserted GROUP BY 1)
SELECT product_id, product_code, file_id,
    if(outcome IN ('new', 'changed'), coalesce(lowest, list_price), list_price) AS list_price,
    coalesce(n, 0) AS n_variants, {_SWEPT_FLAGS}
FROM merged LEFT JOIN owned USING (product_key)"""

CATALOG_IMPORT_VARIANTS_SQL = f"""
WITH {_UPSERT_CTES}
SELECT variant_id, default_code, product_code, size, unit, unitqty, base_list_price,
    if(outcome IN ('new', 'changed'), base_list_price, lst_price) AS lst_price, file_id, {_SWEPT_FLAGS}
FROM upserted LEFT JOIN (SELECT product_key, product_code, outcome FROM merged) USING (product_key)"""

CATALOG_IMPORT_SUPPLIER_PRICES_SQL = f"""
WITH {_UPSERT_CTES}, {MAIN_COMPANY},
sourced AS (
    SELECT product_key, product_code, vendor_name, cost_1,
        (SELECT max(partner_id) FROM partners WHERE partners.name = t.vendor_name) AS partner_id,
        (SELECT greatest(count(*), 1) FROM partners WHERE partners.name = t.vendor_name)
            * (SELECT count(*) FROM upserted u WHERE u.product_key = t.product_key) AS n
    FROM touched t WHERE vendor_name <> '')
SELECT product_code, 'product' AS level, NULL::VARCHAR AS default_code, vendor_name, partner_id, cost_1 AS price
FROM sourced WHERE n = 1
UNION ALL
SELECT product_code, 'variant', default_code, vendor_name, partner_id, if(quoted, u.cost, c.cost)
FROM sourced JOIN upserted u USING (product_key)
    LEFT JOIN (FROM variant_costs SEMI JOIN main_company USING (company_id)) c USING (variant_id)
WHERE n > 1 AND (quoted OR cost_id IS NOT NULL)"""

COMPANY_IMPORT_SQL = f"""
WITH {_UPSERT_CTES}, {MAIN_COMPANY},
importer AS (FROM (FROM companies ORDER BY company_id LIMIT 2) ORDER BY company_id DESC LIMIT 1),
judged AS (SELECT *, if(EXISTS {INBOX_FILE_IDS}, (file_id IN {INBOX_FILE_IDS}) IS TRUE, NULL) AS listed FROM upserted)
SELECT j.variant_id, default_code, file_id, if(quoted, j.cost, own.cost) AS cost,
    if(quoted AND i.company_id = m.company_id, j.cost, main.cost) AS main_cost,
    CASE WHEN listed THEN true WHEN NOT listed AND i.stale_policy = 'archive' THEN false ELSE active END AS active,
    CASE WHEN listed THEN false WHEN NOT listed AND i.stale_policy <> 'none' THEN true ELSE to_remove END AS to_remove
FROM judged j CROSS JOIN importer i CROSS JOIN main_company m
    LEFT JOIN variant_costs own ON own.variant_id = j.variant_id AND own.company_id = i.company_id
    LEFT JOIN variant_costs main ON main.variant_id = j.variant_id AND main.company_id = m.company_id"""

CATALOG_FIRST_LOAD_SQL = f"""
WITH {INBOX_ENTRIES}, {first_slot_per_sku_ctes("entries WHERE name IS NOT NULL", owner="product_code")}
SELECT product_code, vendor_name, count(*) AS n_variants, min(list) AS list_price FROM winners GROUP BY ALL"""

_PENDING = "EXISTS (FROM spans s WHERE s.file_id = checked.file_id AND batch_no >= s.first_batch AND batch_no < s.stop)"

IMPORT_RESUME_SQL = f"""
WITH {CHECKED},
spans AS (
    SELECT file_id, coalesce(batches_done, 0) AS first_batch,
        (SELECT coalesce(min(batch_no), 1e18) FROM checked c
         WHERE c.file_id = f.file_id AND NOT good AND batch_no >= coalesce(f.batches_done, 0)) AS stop
    FROM feed_files f WHERE folder = 'inbox'),
{entries(_PENDING)}, {MERGED},
counted AS (
    SELECT file_id, count(row_no) AS n_rows, count(*) FILTER (batch_no < first_batch) AS rows_skipped,
        count(*) FILTER (batch_no >= first_batch AND batch_no < stop) AS rows_imported,
        count(*) FILTER (batch_no >= stop) AS rows_left,
        coalesce(max(batch_no) FILTER (batch_no >= first_batch AND batch_no < stop) + 1, first_batch) AS batches_done
    FROM spans LEFT JOIN checked USING (file_id) GROUP BY file_id, first_batch)
SELECT file_id, if(n_rows = 0 OR rows_left > 0, 'failed', 'imported') AS status, rows_skipped, rows_imported,
    rows_left, batches_done, (SELECT count(*) FROM merged m WHERE m.file_id = counted.file_id) AS n_products
FROM counted"""
