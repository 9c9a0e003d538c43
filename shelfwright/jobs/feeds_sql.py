"""DuckDB reference queries for the feed jobs."""

from shelfwright.jobs.shared_sql import (
    CHECKED,
    FAILURES,
    PRICE,
    PRICE_FIELD_NAMES,
    RUN_ENTRIES,
    each,
    slots_cte,
)

FEED_ROW_CLEAN_SQL = (
    f"WITH {CHECKED} SELECT file_id, row_no, {each('{0}')} FROM checked WHERE good"
)

FEED_REJECTS_SQL = f"""
WITH price_cells AS (
    {each("SELECT file_id, row_no, '{0}' AS field, {0} AS cell FROM feed_rows", PRICE_FIELD_NAMES, " UNION ALL ")}),
faults AS (
    SELECT *, 'bad_number' AS reason FROM price_cells WHERE cell IS NOT NULL AND {PRICE.format("cell")} IS NULL
    UNION ALL
    SELECT file_id, row_no, 'product_code', product_code, 'blank_code' FROM feed_rows
    WHERE coalesce(product_code, '') = '')
SELECT file_id, row_no, field, file_name, row_no + 2 AS sheet_row, cell, reason
FROM faults LEFT JOIN feed_files USING (file_id)"""

BATCH_ASSIGN_SQL = f"""
WITH {CHECKED}
SELECT file_id, batch_no, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS n_rows,
    count(*) FILTER (NOT good) AS n_bad, batch_no < coalesce(min(batches_done), 0) AS committed
FROM checked JOIN feed_files f USING (file_id) WHERE f.folder = 'inbox' GROUP BY file_id, batch_no"""

FEED_SLICE_SQL = """
SELECT feed_rows.* FROM feed_rows JOIN feed_files USING (file_id)
WHERE folder = 'inbox' AND row_no >= 1000 * coalesce(batches_done, 0)"""

_FILE_STATUS = f"""{CHECKED}, {FAILURES},
file_status AS (
    SELECT file_id, f.folder, f.run_date, failed_batch, count(row_no) AS n_rows,
        count(row_no) FILTER (failed_batch IS NULL OR batch_no < failed_batch) AS rows_kept,
        CASE WHEN count(row_no) = 0 THEN 'empty' WHEN failed_batch IS NULL THEN 'imported' ELSE 'failed' END AS status
    FROM feed_files f LEFT JOIN failures USING (file_id) LEFT JOIN checked USING (file_id)
    GROUP BY file_id, f.folder, f.run_date, failed_batch)"""

FAILURE_ISOLATION_SQL = f"""
WITH {_FILE_STATUS}
SELECT file_id, status, n_rows, rows_kept, failed_batch, 1000 * failed_batch + 2 AS from_sheet_row,
    1000 * (failed_batch + 1) + 2 AS to_sheet_row
FROM file_status WHERE folder IN ('inbox', 'done')"""

COMPLETION_GATE_SQL = f"""
WITH {_FILE_STATUS}
SELECT run_date, count(*) AS n_files, count(*) FILTER (status <> 'imported') AS n_failed,
    sum(n_rows)::BIGINT AS n_rows, min(file_id) FILTER (status <> 'imported') AS first_failed_file,
    n_failed = 0 AS may_sweep, if(n_failed = 0, 'done', 'inbox') AS next_folder
FROM file_status WHERE run_date IS NOT NULL GROUP BY run_date"""

LAST_ROW_WINS_SQL = f"""
WITH {RUN_ENTRIES}
SELECT run_date, product_code, n_rows, n_files, file_id, row_no, name, vendor_name, cost_1, list_1 FROM entries"""

FEED_SPLIT_SQL = """
WITH numbered AS (
    SELECT file_id, file_name, mimetype, row_no, count(*) OVER (PARTITION BY file_id) AS file_rows,
        (row_number() OVER (PARTITION BY file_id ORDER BY row_no) - 1) // 100000 + 1 AS piece_no
    FROM feed_rows JOIN feed_files USING (file_id) WHERE folder = 'inbox')
SELECT file_id, piece_no, split_part(file_name, '.', 1) || '_Split_' || piece_no || '.csv' AS piece_name,
    count(*) AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM numbered
WHERE (mimetype = 'text/csv' AND file_rows <= 100000 AND contains(file_name, '_Split_')) IS NOT TRUE
GROUP BY ALL"""

_BELOW_COST = each(
    "(unitqty_{0} <> '' AND list_{0} > 0 AND list_{0} < cost_{0})", [1, 2, 3], " OR "
)

VENDOR_SCORECARD_SQL = f"""
WITH {CHECKED}
SELECT run_date, coalesce(vendor_name, '') AS vendor_name, count(*) AS n_rows, count(*) FILTER (NOT good) AS n_bad,
    count(DISTINCT product_code) FILTER (good) AS n_codes,
    count(*) FILTER (good AND coalesce(image_url, '') = '') AS n_no_image,
    count(*) FILTER (good AND concat(unitqty_1, unitqty_2, unitqty_3) = '') AS n_no_slot,
    count(*) FILTER (good AND ({_BELOW_COST})) AS n_below_cost
FROM checked WHERE run_date IS NOT NULL GROUP BY 1, 2"""

# Exact baselines for the two approximate jobs.
EXACT_FEED_PROFILE_SQL = each(
    """
    SELECT run_date, '{0}' AS field, count(*) AS n_rows, count(*) FILTER ({0} IS NULL) AS n_absent,
        count(*) FILTER ({0} = '') AS n_empty, count(DISTINCT nullif({0}, '')) AS n_distinct
    FROM feed_rows JOIN feed_files USING (file_id) WHERE run_date IS NOT NULL GROUP BY run_date""",
    separator=" UNION ALL",
)

SORTED_LIST_PRICES_SQL = f"""
WITH {CHECKED}, {slots_cte("checked WHERE good AND run_date IS NOT NULL")}
SELECT run_date, coalesce(categ_one, '') AS categ_one, array_agg(list ORDER BY list) AS prices
FROM slots WHERE list > 0 GROUP BY 1, 2"""
