"""DuckDB reference queries for the history jobs."""

from shelfwright.jobs.shared_sql import (
    FIELD_NAMES,
    RUN_ENTRIES,
    RUNS,
    VALUES,
    each,
    first_slot_per_sku_ctes,
)

SNAPSHOT_DIFF_SQL = f"""
WITH {RUN_ENTRIES}, {RUNS},
earlier AS (
    SELECT e.* REPLACE (next_run AS run_date) FROM entries e JOIN runs USING (run_date) WHERE next_run IS NOT NULL),
later AS (SELECT e.* FROM entries e JOIN runs USING (run_date) WHERE run_no > 1),
compared AS (
    SELECT run_date, product_code,
        CASE WHEN a.file_id IS NULL THEN 'added' WHEN b.file_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_sort(list_distinct([{each("if(a.{0} <> b.{0}, '{0}', NULL)", VALUES)}])) AS changed_fields
    FROM earlier a FULL JOIN later b USING (run_date, product_code))
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_fields) > 0"""

PRICE_HISTORY_SQL = f"""
WITH {RUN_ENTRIES}, {RUNS}, {first_slot_per_sku_ctes("entries", "run_date, sku", "product_code")},
stretches AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY sku, cost, list ORDER BY run_no) AS stretch
    FROM winners JOIN runs USING (run_date))
SELECT sku, min(run_date) AS valid_from, last(next_run ORDER BY run_no) AS valid_to, cost, list AS list_price
FROM stretches GROUP BY sku, cost, list, stretch"""

CATALOG_REPLAY_SQL = f"""
WITH RECURSIVE {RUN_ENTRIES}, {RUNS},
numbered AS MATERIALIZED (SELECT * FROM entries JOIN runs USING (run_date)),
states AS (
    (SELECT run_no, {each("{0}")}, run_date AS created_run, run_date AS last_run, 0::BIGINT AS n_changes, true AS active
     FROM numbered WHERE name IS NOT NULL QUALIFY run_no = min(run_no) OVER (PARTITION BY product_code))
    UNION ALL
    SELECT r.run_no, {each("coalesce(e.{0}, s.{0})", FIELD_NAMES)}, created_run, coalesce(e.run_date, last_run),
        n_changes + if(e.run_no IS NOT NULL
            AND (NOT active OR {each("coalesce(e.{0}, s.{0}) IS DISTINCT FROM s.{0}", VALUES, " OR ")}), 1, 0),
        e.run_no IS NOT NULL
    FROM states s JOIN runs r ON r.run_no = s.run_no + 1
        LEFT JOIN numbered e ON e.run_no = r.run_no AND e.product_code = s.product_code)
SELECT product_code, name, vendor_name, list_1, created_run, last_run, n_changes, active
FROM states WHERE run_no = (SELECT max(run_no) FROM runs)"""
