"""DuckDB reference queries for the reports in :mod:`sheetdock.plans.logged_rows`."""

from sheetdock.plans.shared_sql import (
    HAS_ROW_KEY,
    IS_BLANK,
    ROW_KEY,
    STAGED_ROWS,
    TYPED_ROWS,
    VALUE_COLUMNS,
    cast_expr,
)

CLEAN_SHEET_ROWS = f"""
SELECT DISTINCT run_id, row_no, feed_id,
       nullif(COLUMNS(* EXCLUDE (run_id, row_no, feed_id, read_at)), '') AS "\\0"
FROM sheet_rows WHERE NOT {IS_BLANK}"""

CAST_TO_TABLE = (
    f"WITH {TYPED_ROWS} SELECT run_id, row_no, {VALUE_COLUMNS} FROM typed_rows"
)

CAST_REJECTS = " UNION ".join(
    f"""SELECT run_id, row_no, '{name}' AS column_name, feed_id, '{data_type}' AS data_type,
               {name} AS raw_text
        FROM sheet_rows WHERE {name} <> '' AND {cast_expr(name, data_type)} IS NULL"""
    for name, data_type in [
        ("fiscal_month", "date"),
        ("invoices", "int"),
        ("volume_mt", "double"),
        ("revenue", "decimal(18,2)"),
        ("cost", "decimal(18,2)"),
        ("is_export", "boolean"),
    ]
)

COLUMN_PROFILE = f"""
WITH cells AS (
    FROM ({CLEAN_SHEET_ROWS})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN ({VALUE_COLUMNS}, remark))),
counted AS (SELECT *, count(text) OVER (PARTITION BY feed_id, column_name, text) AS n FROM cells)
SELECT feed_id, column_name, count(*) AS n_rows, count(text) AS n_filled,
       count(DISTINCT text) AS n_distinct,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS n_padded,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM counted GROUP BY ALL"""

DUPLICATE_STAGE_KEYS = f"""
WITH {TYPED_ROWS}
SELECT run_id, {ROW_KEY}, count(*) AS n_rows,
       count(DISTINCT (invoices, volume_mt, revenue, cost, is_export)) AS n_variants,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM typed_rows WHERE {HAS_ROW_KEY}
GROUP BY ALL HAVING count(*) > 1"""

RECONCILE_ROW_COUNTS = f"""
WITH found AS (
    SELECT run_id, count(*) FILTER (NOT {IS_BLANK}) AS found_rows,
           count(*) FILTER ({IS_BLANK}) AS blank_rows
    FROM (SELECT DISTINCT * FROM sheet_rows) GROUP BY 1)
SELECT *, CASE WHEN logged_rows IS NULL THEN 'not_logged'
               WHEN found_rows < logged_rows THEN 'short'
               WHEN found_rows > logged_rows THEN 'over'
               ELSE 'equal' END AS verdict
FROM found
LEFT JOIN (SELECT DISTINCT run_id, row_count AS logged_rows FROM run_log) USING (run_id)"""

RECONCILE_STAGE_TARGET = f"""
WITH {STAGED_ROWS},
s AS (SELECT feed_id, fiscal_month, count(*) AS n, sum(revenue) AS sum
      FROM staged_rows GROUP BY ALL),
t AS (SELECT feed_id, fiscal_month, count(*) AS n, sum(revenue) AS sum
      FROM profit_facts GROUP BY ALL)
SELECT coalesce(s.feed_id, t.feed_id) AS feed_id,
       coalesce(s.fiscal_month, t.fiscal_month) AS fiscal_month,
       coalesce(s.n, 0) AS stage_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.sum, 0)::DECIMAL(28,2) AS stage_revenue,
       coalesce(t.sum, 0)::DECIMAL(28,2) AS target_revenue,
       CASE WHEN t.n IS NULL THEN 'stage_only'
            WHEN s.n IS NULL THEN 'target_only'
            WHEN s.n = t.n AND stage_revenue = target_revenue THEN 'equal'
            ELSE 'different' END AS verdict
FROM s
FULL JOIN t ON s.feed_id = t.feed_id AND s.fiscal_month IS NOT DISTINCT FROM t.fiscal_month"""
