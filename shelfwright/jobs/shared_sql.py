"""Common table expressions that the jobs' DuckDB statements share.

The statements restate each result in the most direct way, with sorts, windows and correlated subqueries, as
an independent check on the distributed code.
"""

from shelfwright.fields import FIELDS, SLOT_NUMBERS

FIELD_NAMES = [field.name for field in FIELDS]
VALUES = FIELD_NAMES[1:]
PRICE_FIELD_NAMES = [field.name for field in FIELDS if field.type.sql_type == "double"]

SALEABLE = "p.active AND p.is_published AND p.sale_ok"
MAIN_COMPANY = "main_company AS (SELECT * FROM companies ORDER BY company_id LIMIT 1)"
INBOX_FILE_IDS = "(SELECT file_id FROM feed_files WHERE folder = 'inbox')"
LAST_DONE_FILE_IDS = """(
    SELECT file_id FROM feed_files
    WHERE folder = 'done' AND run_date = (SELECT max(run_date) FROM feed_files WHERE folder = 'done'))"""


def each(template: str, names: list = FIELD_NAMES, separator: str = ", ") -> str:
    """Repeat a template for every name, which it refers to as ``{0}``."""
    return separator.join(template.format(name) for name in names)


_DIGITS = "[0-9]+(_[0-9]+)*"
_TEXT = rf"""CASE
    WHEN NOT regexp_full_match({{0}}, '\s*[+-]?{_DIGITS}\s*') THEN {{0}}
    WHEN NOT regexp_matches({{0}}, '[1-9]') THEN '0'
    ELSE if(contains({{0}}, '-'), '-', '') || ltrim(regexp_replace({{0}}, '[^0-9]', '', 'g'), '0') END"""
_NUMBER = r"try_cast(regexp_replace({0}, '[\s_]', '', 'g') AS DOUBLE)"
PRICE = rf"""CASE
    WHEN {{0}} = '' THEN 0
    WHEN regexp_full_match({{0}}, '\s*[+-]?({_DIGITS}\.?|({_DIGITS})?\.{_DIGITS})([eE][+-]?{_DIGITS})?\s*')
        AND isfinite({_NUMBER}) THEN {_NUMBER} END"""
_CLEANED_COLUMNS = ", ".join(
    f"{(PRICE if name in PRICE_FIELD_NAMES else _TEXT).format('r.' + name)} AS {name}"
    for name in FIELD_NAMES
)
_PRICES_VALID = " AND ".join(
    f"(r.{name} IS NULL OR {PRICE.format('r.' + name)} IS NOT NULL)"
    for name in PRICE_FIELD_NAMES
)

CHECKED = f"""checked AS (
    SELECT file_id, row_no, floor(row_no / 1000)::BIGINT AS batch_no, f.run_date, f.folder, {_CLEANED_COLUMNS},
        coalesce(r.product_code, '') <> '' AND {_PRICES_VALID} AS good
    FROM feed_rows r LEFT JOIN feed_files f USING (file_id))"""

FAILURES = "failures AS (SELECT file_id, min(batch_no) AS failed_batch FROM checked WHERE NOT good GROUP BY 1)"
BEFORE_FAILURE = """NOT EXISTS (
    SELECT 1 FROM failures f WHERE f.file_id = checked.file_id AND f.failed_batch <= checked.batch_no)"""


def entries(condition: str, key: str = "product_code") -> str:
    """``entries``: the last non-null cells of the good rows that meet a condition."""
    last_cells = each(
        "last({0} ORDER BY file_id, row_no) FILTER ({0} IS NOT NULL) AS {0}",
        [*VALUES, "file_id", "row_no"],
    )
    return f"""entries AS (
        SELECT {key}, {last_cells}, count(*) AS n_rows, count(DISTINCT file_id) AS n_files
        FROM checked WHERE good AND {condition} GROUP BY {key})"""


def slots_cte(source: str) -> str:
    """``slots``: the rows of a table once for each slot that they have."""
    one_slot = """
        SELECT *, {0} AS slot_no, concat(product_code, unit_{0}, unitqty_{0}) AS sku, size_{0} AS size,
            unit_{0} AS unit, unitqty_{0} AS unitqty, cost_{0} AS cost, list_{0} AS list
        FROM slotted WHERE unitqty_{0} <> ''"""
    return f"slotted AS (SELECT * FROM {source}), slots AS ({each(one_slot, SLOT_NUMBERS, ' UNION ALL')})"


def first_slot_per_sku_ctes(
    source: str, key: str = "sku", owner: str = "product_code NULLS FIRST, product_id"
) -> str:
    """``slots`` and ``winners``: the first slot for each SKU."""
    return f"""{slots_cte(source)},
    winners AS (SELECT * FROM slots QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {owner}, slot_no) = 1)"""


INBOX_ENTRIES = CHECKED + ", " + entries("folder = 'inbox'")
RUN_ENTRIES = CHECKED + ", " + entries("run_date IS NOT NULL", "run_date, product_code")

RUNS = """runs AS (
    SELECT run_date, row_number() OVER by_date AS run_no, lead(run_date) OVER by_date AS next_run
    FROM (SELECT DISTINCT run_date FROM feed_files WHERE run_date IS NOT NULL)
    WINDOW by_date AS (ORDER BY run_date))"""

# Needs ``entries``. New products have no id, so ``product_key`` identifies them.
MERGED = f"""
matched AS (
    SELECT *, (SELECT min(product_id) FROM products p WHERE p.product_code = e.product_code) AS product_id
    FROM entries e),
outcomes AS (
    SELECT p.product_id, coalesce(p.product_id::VARCHAR, 'new ' || e.product_code) AS product_key,
        {each("coalesce(e.{0}, p.{0}) AS {0}", [*FIELD_NAMES, "file_id"])}, e.row_no, p.list_price,
        CASE WHEN e.product_code IS NULL THEN 'unlisted'
             WHEN p.product_id IS NULL THEN if(e.name IS NULL, 'rejected', 'new')
             WHEN (p.active AND p.is_published) IS NOT TRUE
                 OR {each("coalesce(e.{0}, p.{0}) IS DISTINCT FROM p.{0}", VALUES, " OR ")} THEN 'changed'
             ELSE 'unchanged' END AS outcome,
        (p.product_id IS NOT NULL AND e.image_url <> '' AND e.image_url IS DISTINCT FROM p.image_url) IS TRUE
            AS image_changed,
        outcome <> 'unlisted' OR p.active IS TRUE AS active,
        outcome <> 'unlisted' OR p.is_published IS TRUE AS is_published,
        p.to_remove IS TRUE AS to_remove,
        outcome = 'new' OR image_changed OR p.image_updated IS TRUE AS image_updated,
        NOT image_changed AND p.image_failed IS TRUE AS image_failed
    FROM products p FULL JOIN matched e ON e.product_id = p.product_id),
merged AS (SELECT * FROM outcomes WHERE outcome <> 'rejected')"""

REQUESTS = """requests AS (
    SELECT r.*, c.company_id IS NOT NULL AS known_company,
        c.hide_cart_public IS NOT TRUE OR list_has_any(user_groups, ['portal', 'internal', 'technical']) IS TRUE
            AS can_buy
    FROM (SELECT DISTINCT * FROM shop_requests) r LEFT JOIN companies c ON c.company_id = r.company_id)"""

IMAGE_REQUESTS = f"""{REQUESTS},
image_requests AS (
    SELECT request_id, requested_at, coalesce(r.product_id, v.product_id) AS product_id
    FROM requests r LEFT JOIN product_variants v USING (variant_id) WHERE kind = 'image')"""

IMAGES = """images AS (
    SELECT url AS image_url, content FROM image_sources
    WHERE url <> '' AND http_status = 200 AND starts_with(content_type, 'image/') AND octet_length(content) > 0)"""

LINKS = """links AS (
    SELECT DISTINCT variant_id, product_id, active AS variant_active, link.attribute_name, link.value_name
    FROM (SELECT *, unnest(linked_options) AS link FROM product_variants))"""
