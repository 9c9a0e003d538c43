"""DuckDB SQL equivalents of the price job reports."""

from shelfwright.jobs.shared_sql import INBOX_ENTRIES, MAIN_COMPANY

VENDOR_INSERT_SQL = f"""
WITH {INBOX_ENTRIES}
SELECT vendor_name AS name, vendor_name AS display_name, 'contact' AS partner_type, true AS active,
    count(*) AS n_entries
FROM entries ANTI JOIN partners ON partners.name = vendor_name WHERE vendor_name <> '' GROUP BY vendor_name"""

# DuckDB does not support Unicode decomposition. Stripping accents gives the same matches for Latin script.
_NORMALIZED_NAME = (
    r"regexp_replace(strip_accents(lower({0})), '[\t-\r\x85\pZ]', '', 'g')"
)

VENDOR_NAME_MATCHES_SQL = f"""
WITH {INBOX_ENTRIES},
vendors AS (
    SELECT vendor_name, count(*) AS n_entries, {_NORMALIZED_NAME.format("vendor_name")} AS folded FROM entries GROUP BY 1)
SELECT vendor_name, partner_id, name AS partner_name, n_entries,
    NOT EXISTS (FROM partners exact WHERE exact.name = vendor_name) AS is_new
FROM vendors JOIN partners ON folded = {_NORMALIZED_NAME.format("name")} WHERE folded <> '' AND name <> vendor_name"""

SUPPLIER_PRICE_REFRESH_SQL = f"""
WITH {MAIN_COMPANY},
refreshed AS (
    SELECT *, (SELECT max(partner_id) FROM partners WHERE partners.name = p.vendor_name) AS partner_id,
        (SELECT greatest(count(*), 1) FROM partners WHERE partners.name = p.vendor_name)
            * (SELECT count(*) FROM product_variants v WHERE v.product_id = p.product_id) AS n
    FROM products p WHERE file_id IS NOT NULL),
rebuilt AS (
    SELECT product_id, NULL AS variant_id, 'product' AS origin, cost_1 AS price FROM refreshed WHERE n = 1
    UNION ALL
    SELECT product_id, variant_id, 'variant', cost
    FROM refreshed JOIN product_variants USING (product_id) JOIN variant_costs USING (variant_id)
        JOIN main_company USING (company_id)
    WHERE n > 1)
SELECT price_id, product_id, variant_id, 'kept' AS origin, partner_id, company_id, currency, price,
    vendor_product_code, mfr_name, mfr_num, sequence_no, min_qty, delay
FROM supplier_prices ANTI JOIN refreshed USING (product_id)
    ANTI JOIN (SELECT variant_id FROM product_variants JOIN refreshed USING (product_id)) USING (variant_id)
UNION ALL
SELECT NULL, product_id, variant_id, origin, partner_id, company_id, currency, price, default_code, mfr_name,
    mfr_num, 1, 0, 1
FROM rebuilt JOIN refreshed USING (product_id), main_company WHERE vendor_name <> ''"""

VARIANT_COUNTS_SQL = """
SELECT product_id, max(partner_id) AS partner_id, count(DISTINCT variant_id) AS n_variants,
    count(DISTINCT partner_id) AS n_partners, if(count(*) = 1, 'product', 'variant') AS level
FROM products JOIN product_variants USING (product_id) JOIN partners ON partners.name = vendor_name
WHERE vendor_name <> '' GROUP BY product_id"""

SUPPLIER_PRICE_VIEW_SQL = """
SELECT price_id, partners.name AS vendor, p.product_code AS catno, v.default_code, price,
    v.to_remove IS TRUE AS to_remove
FROM supplier_prices LEFT JOIN partners USING (partner_id) LEFT JOIN products p USING (product_id)
    LEFT JOIN product_variants v USING (variant_id)"""

CHEAPEST_SOURCE_SQL = f"""
WITH {MAIN_COMPANY},
usable AS (
    SELECT s.* FROM supplier_prices s JOIN main_company m USING (currency)
    WHERE price > 0 AND coalesce(s.company_id, m.company_id) = m.company_id AND coalesce(min_qty, 0) <= 1),
offers AS (
    SELECT v.variant_id, price_id, partner_id, price FROM product_variants v JOIN usable USING (variant_id) WHERE active
    UNION ALL
    SELECT v.variant_id, price_id, partner_id, price FROM product_variants v JOIN usable u USING (product_id)
    WHERE active AND u.variant_id IS NULL)
SELECT *, count(DISTINCT partner_id) OVER (PARTITION BY variant_id) AS n_vendors
FROM offers QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY price, price_id) = 1"""

LIST_PRICE_REFRESH_SQL = """
SELECT p.product_id, p.list_price AS old_list_price,
    coalesce(min(base_list_price) FILTER (v.active), p.list_price) AS list_price,
    count(*) FILTER (lst_price IS DISTINCT FROM base_list_price) AS n_synced
FROM products p LEFT JOIN product_variants v ON v.product_id = if(p.file_id IS NULL, NULL, p.product_id)
GROUP BY p.product_id, p.list_price"""

EFFECTIVE_PRICE_SQL = """
SELECT variant_id, coalesce(nullif(base_list_price, 0), list_price) AS price,
    coalesce(base_list_price, 0) = 0 AS from_product, price IS DISTINCT FROM lst_price AS differs
FROM product_variants LEFT JOIN products USING (product_id)"""

VENDOR_MARGINS_SQL = f"""
WITH {MAIN_COMPANY},
priced AS (
    SELECT coalesce(vendor_name, '') AS vendor_name, coalesce(nullif(base_list_price, 0), list_price) AS price, cost
    FROM product_variants v JOIN products p USING (product_id) JOIN variant_costs USING (variant_id)
        JOIN main_company USING (company_id)
    WHERE v.active AND p.active)
SELECT vendor_name, count(*) AS n_variants, count(*) FILTER (cost > price) AS n_at_loss,
    min((price - cost) / price) AS min_margin, median((price - cost) / price) AS median_margin
FROM priced WHERE price > 0 AND cost > 0 GROUP BY vendor_name"""
