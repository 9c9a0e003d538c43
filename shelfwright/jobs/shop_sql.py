"""DuckDB reference queries for the shop job reports."""

from shelfwright.jobs.shared_sql import LINKS, REQUESTS, SALEABLE

_VISIBLE_OPTIONS_CTES = f"""{LINKS},
visible AS (
    SELECT option_id, product_id, attribute_name, value_name, count(*) AS n_variants
    FROM product_options JOIN links USING (product_id, attribute_name, value_name)
    WHERE active AND variant_active GROUP BY ALL)"""

VISIBLE_OPTIONS_SQL = f"WITH {_VISIBLE_OPTIONS_CTES} SELECT * FROM visible"

PRODUCT_PAGE_SQL = f"""
WITH {REQUESTS}, {_VISIBLE_OPTIONS_CTES}
SELECT request_id, product_id, name, list_price, nullif(mfr_name, '') AS mfr_name, nullif(mfr_num, '') AS mfr_num,
    nullif(vendor_name, '') AS vendor_name, nullif(product_code, '') AS product_code,
    coalesce((SELECT array_agg(option_id ORDER BY option_id) FROM visible v WHERE v.product_id = p.product_id), [])
        AS option_ids,
    can_buy, coalesce(cart_quantity, 0) AS cart_quantity
FROM requests JOIN products p USING (product_id) WHERE kind = 'product' AND {SALEABLE}"""

SAVED_LIST_PRICES_SQL = f"""
WITH {REQUESTS}
SELECT visitor_id, kind, r.variant_id, name, description_sale, coalesce(offer_price, lst_price) AS price,
    if(kind = 'compare' AND price < lst_price, lst_price, NULL) AS struck_price, can_buy
FROM requests r JOIN product_variants v USING (variant_id) JOIN products p ON p.product_id = v.product_id
WHERE kind IN ('wishlist', 'compare') AND visitor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visitor_id, kind, r.variant_id ORDER BY requested_at DESC, request_id DESC) = 1"""

PRICE_LOOKUP_SQL = f"""
WITH {REQUESTS},
units (uom, measure, size) AS (VALUES ('unit', 'count', 1), ('dozen', 'count', 12), ('kg', 'weight', 1)),
priced AS (
    SELECT request_id, variant_id, lst_price, coalesce(nullif(base_list_price, 0), list_price) AS price,
        r.uom AS asked, p.uom AS sold
    FROM requests r JOIN product_variants v USING (variant_id) JOIN products p ON p.product_id = v.product_id
    WHERE kind = 'price')
SELECT request_id, variant_id, lst_price,
    if(a.measure = s.measure, price * a.size / s.size, price) AS uom_price
FROM priced LEFT JOIN units a ON a.uom = asked LEFT JOIN units s ON s.uom = sold"""

CART_ELIGIBILITY_SQL = f"""
WITH {REQUESTS} SELECT request_id, can_buy, coalesce(cart_quantity, 0) AS cart_quantity FROM requests"""

PRICE_EXTRA_BADGE_SQL = """
SELECT option_id, company_id, if(price_extra > 0, '+', '-') AS sign,
    abs(price_extra) * coalesce(currency_rate, 1) AS amount, currency
FROM product_options, companies WHERE active AND price_extra <> 0"""

SHOP_LISTING_SQL = f"""
WITH {_VISIBLE_OPTIONS_CTES}
SELECT p.product_id, name, count(variant_id) AS n_variants,
    min(coalesce(nullif(base_list_price, 0), list_price)) AS price_from,
    max(coalesce(nullif(base_list_price, 0), list_price)) AS price_to,
    list_sort(list_distinct(array_agg(v.default_code))) AS skus,
    coalesce((SELECT array_agg(value_name ORDER BY value_name) FROM visible o
              WHERE o.product_id = p.product_id AND attribute_name = 'Size'), []) AS sizes
FROM products p LEFT JOIN (SELECT * FROM product_variants WHERE active) v ON v.product_id = p.product_id
WHERE {SALEABLE} GROUP BY p.product_id, name"""
