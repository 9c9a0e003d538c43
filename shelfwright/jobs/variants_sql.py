"""DuckDB SQL queries for the variant job reports."""

from shelfwright.jobs.shared_sql import (
    INBOX_ENTRIES,
    LINKS,
    MAIN_COMPANY,
    slots_cte,
    first_slot_per_sku_ctes,
)

_DISTINCT_SLOTS = f"""{slots_cte("products")},
distinct_slots AS (
    SELECT product_id, min(slot_no) AS slot_no, sku, size, unit, unitqty, cost, list AS list_price, product_code
    FROM slots GROUP BY ALL)"""

_WANTED_SIZES = """wanted AS (
    SELECT DISTINCT product_id, 'Size' AS attribute_name, size AS value_name FROM slots
    WHERE size IS NOT NULL AND product_id IN (SELECT product_id FROM slots WHERE size <> ''))"""

SLOT_UNPIVOT_SQL = (
    f"WITH {_DISTINCT_SLOTS} SELECT * EXCLUDE (product_code) FROM distinct_slots"
)

SKU_COLLISIONS_SQL = f"""
WITH {_DISTINCT_SLOTS}
SELECT product_id, slot_no, sku, product_code, size, list_price, count(*) OVER (PARTITION BY sku) AS n_slots,
    count(DISTINCT product_id) OVER (PARTITION BY sku) AS n_products,
    row_number() OVER (PARTITION BY sku ORDER BY product_code NULLS FIRST, product_id, slot_no) = 1 AS is_winner
FROM distinct_slots QUALIFY n_slots > 1"""

VARIANT_REFRESH_SQL = f"""
WITH {first_slot_per_sku_ctes("products")}
SELECT variant_id, v.default_code, v.product_id, w.size, v.unit, v.unitqty, list AS base_list_price, w.file_id,
    true AS active, 'updated' AS action
FROM product_variants v JOIN winners w ON sku = v.default_code
UNION ALL
SELECT NULL, sku, product_id, size, unit, unitqty, list, file_id, true, 'inserted'
FROM winners ANTI JOIN product_variants v ON sku = v.default_code
UNION ALL
SELECT variant_id, default_code, product_id, size, unit, unitqty, base_list_price, file_id, active IS TRUE, 'kept'
FROM product_variants v ANTI JOIN winners ON sku = v.default_code"""

SIZE_DICTIONARY_SQL = f"""
WITH {INBOX_ENTRIES}, {slots_cte("entries")},
known AS (SELECT DISTINCT value_name AS size, true AS is_known FROM product_options WHERE attribute_name = 'Size'),
used AS (SELECT size, count(DISTINCT product_code) AS n FROM slots WHERE size IS NOT NULL GROUP BY size)
SELECT size, is_known IS NULL AS is_new, coalesce(n, 0) AS n_entries FROM known FULL JOIN used USING (size)"""

ATTRIBUTE_LINE_UPSERT_SQL = f"""
WITH {slots_cte("products")}, {_WANTED_SIZES},
stored AS (
    SELECT product_id, attribute_name, bool_or(line_active IS TRUE) AS was_active FROM product_options GROUP BY ALL),
qualifying AS (SELECT DISTINCT product_id, attribute_name, true AS qualifies FROM wanted),
valued AS (
    SELECT product_id, attribute_name, array_agg(value_name ORDER BY value_name) AS value_names
    FROM (SELECT product_id, attribute_name, value_name FROM product_options UNION SELECT * FROM wanted)
    GROUP BY ALL)
SELECT product_id, attribute_name, coalesce(qualifies, was_active) AS active, value_names,
    CASE WHEN was_active IS NULL THEN 'inserted' WHEN qualifies AND NOT was_active THEN 'reactivated' ELSE 'kept' END
        AS action
FROM valued LEFT JOIN stored USING (product_id, attribute_name)
    LEFT JOIN qualifying USING (product_id, attribute_name)"""

PRODUCT_OPTION_INSERT_SQL = f"""
WITH {slots_cte("products")}, {_WANTED_SIZES}
SELECT product_id, attribute_name, value_name, option_id, price_extra, active IS TRUE AS active, false AS is_new
FROM product_options
UNION ALL
SELECT *, NULL, 0, true, true FROM wanted ANTI JOIN product_options USING (product_id, attribute_name, value_name)"""

VARIANT_OPTION_RELINK_SQL = f"""
WITH {first_slot_per_sku_ctes("products")}, {_WANTED_SIZES}, {LINKS},
offered AS (
    SELECT product_id, value_name FROM product_options WHERE attribute_name = 'Size'
    UNION SELECT product_id, value_name FROM wanted),
relinked AS (
    SELECT variant_id, sku AS default_code, coalesce(v.product_id, w.product_id) AS product_id,
        o.value_name AS size_option
    FROM winners w LEFT JOIN product_variants v ON v.default_code = sku
        LEFT JOIN offered o ON o.product_id = coalesce(v.product_id, w.product_id) AND o.value_name = w.size)
SELECT *, coalesce((
    SELECT array_agg(value_name ORDER BY value_name) FROM links l
    WHERE l.variant_id = r.variant_id AND attribute_name = 'Size' AND value_name IS NOT NULL
        AND value_name IS DISTINCT FROM size_option), []) AS dropped_sizes
FROM relinked r"""

COMBINATION_INDICES_SQL = f"""
WITH {LINKS}
SELECT variant_id, count(*) AS n_options, string_agg(option_id::VARCHAR, ',' ORDER BY option_id) AS combination_indices
FROM links JOIN product_options USING (product_id, attribute_name, value_name) GROUP BY variant_id"""

VARIANT_COST_UPSERT_SQL = f"""
WITH {INBOX_ENTRIES}, {first_slot_per_sku_ctes("entries", owner="product_code")}, {MAIN_COMPANY},
quoted AS (
    SELECT variant_id, company_id, cost, sku FROM product_variants JOIN winners ON sku = default_code, main_company)
SELECT variant_id, company_id, if(sku IS NULL, c.cost, q.cost) AS cost, c.cost AS old_cost,
    CASE WHEN sku IS NULL THEN 'kept' WHEN cost_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM variant_costs c FULL JOIN quoted q USING (variant_id, company_id)"""
