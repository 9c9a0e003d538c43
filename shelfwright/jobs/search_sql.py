"""DuckDB reference queries for the search job reports. These compare every search with every product."""

from shelfwright.jobs.shared_sql import REQUESTS, SALEABLE

_CATEGORY_SUBTREE_CTES = """paths (member_id, category_id, parent_id, path) AS (
    SELECT category_id, category_id, parent_id, [category_id] FROM shop_categories
    UNION ALL
    SELECT member_id, c.category_id, c.parent_id, list_append(path, c.category_id)
    FROM paths JOIN shop_categories c ON c.category_id = paths.parent_id WHERE NOT list_contains(path, c.category_id)),
under AS (
    SELECT category_id, product_id, min(len(path) - 1)::INT AS distance
    FROM (SELECT product_id, unnest(category_ids) AS member_id FROM products) JOIN paths USING (member_id)
    GROUP BY ALL)"""

_IN_NAME = "lower(name) LIKE '%' || lower(phrase) || '%'"
_IN_DESCRIPTIONS = """(lower(description) LIKE '%' || lower(phrase) || '%'
    OR lower(description_sale) LIKE '%' || lower(phrase) || '%')"""

_SEARCH_RESULTS_CTES = f"""{_CATEGORY_SUBTREE_CTES}, {REQUESTS},
asked AS (
    SELECT *, min(request_id) OVER (PARTITION BY phrase, in_description, category_id, facets) AS search_id
    FROM (
        SELECT request_id, coalesce(phrase, '') AS phrase, coalesce(in_description, true) AS in_description,
            coalesce(category_id, '') AS category_id, coalesce(facets, []) AS facets
        FROM requests WHERE kind = 'search')),
searches AS (SELECT * FROM asked WHERE request_id = search_id),
ticked AS (
    SELECT search_id, facets[i].attribute_name AS attribute_name, facets[i].value_name AS value_name,
        count(*) FILTER (i = 1 OR facets[i].attribute_name IS DISTINCT FROM facets[i - 1].attribute_name)
            OVER (PARTITION BY search_id ORDER BY i) AS group_no
    FROM (SELECT *, generate_subscripts(facets, 1) AS i FROM searches)),
faceted AS (
    SELECT search_id, product_id FROM ticked t JOIN product_options USING (attribute_name, value_name)
    GROUP BY search_id, product_id
    HAVING count(DISTINCT group_no) = (SELECT max(group_no) FROM ticked WHERE search_id = t.search_id)),
results AS (
    SELECT s.search_id, p.product_id, name, list_price FROM searches s, products p
    WHERE {SALEABLE} AND (phrase = '' OR {_IN_NAME} OR (in_description AND {_IN_DESCRIPTIONS}))
        AND (s.category_id = ''
            OR EXISTS (FROM under u WHERE u.category_id = s.category_id AND u.product_id = p.product_id))
        AND (len(facets) = 0
            OR EXISTS (FROM faceted f WHERE f.search_id = s.search_id AND f.product_id = p.product_id)))"""

SHOP_SEARCH_SQL = f"WITH RECURSIVE {_SEARCH_RESULTS_CTES} SELECT * FROM results"

SHOP_FIRST_PAGE_SQL = f"""
WITH RECURSIVE {_SEARCH_RESULTS_CTES},
pages AS (
    SELECT search_id, count(*) AS n, array_agg(product_id ORDER BY list_price NULLS LAST, product_id)[:20] AS page
    FROM results GROUP BY search_id)
SELECT request_id, coalesce(n, 0) AS n_results, coalesce(page, []) AS first_page
FROM asked LEFT JOIN pages USING (search_id)"""

TEXT_SEARCH_HITS_SQL = f"""
SELECT phrase, n_requests, (SELECT count(*) FROM products p WHERE {SALEABLE} AND {_IN_NAME}) AS n_by_name,
    (SELECT count(*) FROM products p WHERE {SALEABLE} AND ({_IN_NAME} OR {_IN_DESCRIPTIONS})) AS n_by_any
FROM (
    SELECT phrase, count(DISTINCT request_id) AS n_requests FROM shop_requests
    WHERE kind = 'search' AND phrase <> '' GROUP BY phrase)"""

CATEGORY_SUBTREE_SQL = f"WITH RECURSIVE {_CATEGORY_SUBTREE_CTES} SELECT * FROM under"

FACET_COUNTS_SQL = f"""
WITH RECURSIVE {_CATEGORY_SUBTREE_CTES},
placed AS (
    SELECT category_id, product_id, count(*) OVER (PARTITION BY category_id) AS n_in_category
    FROM under JOIN products p USING (product_id) WHERE {SALEABLE})
SELECT category_id, attribute_name, value_name, count(DISTINCT product_id) AS n_products, n_in_category
FROM placed JOIN product_options USING (product_id) GROUP BY ALL"""

# Exact counts that serve as the baseline for the approximate category reach.
EXACT_CATEGORY_REACH_SQL = f"""
WITH RECURSIVE {_CATEGORY_SUBTREE_CTES}
SELECT under.category_id, count(DISTINCT request_id) AS n_requests, count(DISTINCT visitor_id) AS n_visitors
FROM shop_requests JOIN under USING (product_id) WHERE kind = 'product' AND visitor_id IS NOT NULL GROUP BY 1"""
