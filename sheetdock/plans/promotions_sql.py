"""DuckDB reference queries for the target tables loaded by :mod:`sheetdock.plans.promotions`."""

from sheetdock.plans.shared_sql import (
    HAS_ROW_KEY,
    LATEST_VERSIONS,
    ROW_KEY,
    STAGED_ROWS,
    TYPED_ROWS,
    VALUE_COLUMNS,
)

_DB_PREFIX_FILTER = "feed_id IN (SELECT feed_id FROM feeds WHERE db_prefix = 'prd')"

PROMOTE_TO_TARGET = f"""
WITH {STAGED_ROWS}
SELECT * FROM profit_facts
UNION ALL
SELECT *, 'etl' FROM staged_rows WHERE {_DB_PREFIX_FILTER}"""

MONTHLY_MARGIN = f"""
WITH {STAGED_ROWS},
stated AS (
    SELECT feed_id, fiscal_month, revenue, cost, 'staged' AS origin FROM staged_rows
    UNION ALL
    SELECT feed_id, fiscal_month, revenue, cost, 'booked' FROM profit_facts),
months AS (
    SELECT feed_id, date_trunc('month', fiscal_month)::DATE AS month_start, count(*) AS n_rows,
           sum(revenue)::DECIMAL(28,2) AS revenue, sum(cost)::DECIMAL(28,2) AS cost,
           (sum(revenue) - sum(cost))::DECIMAL(29,2) AS margin, origin
    FROM stated WHERE fiscal_month IS NOT NULL AND {_DB_PREFIX_FILTER} GROUP BY ALL)
SELECT *, 'etl' AS loaded_by FROM months
QUALIFY origin = max(origin) OVER (PARTITION BY feed_id, month_start)"""

PROMOTE_REPLACE_MONTHS = f"""
WITH {STAGED_ROWS}
SELECT * FROM profit_facts old WHERE NOT EXISTS (
    SELECT 1 FROM staged_rows new
    WHERE new.feed_id = old.feed_id
      AND date_trunc('month', new.fiscal_month) = date_trunc('month', old.fiscal_month))
UNION ALL
SELECT *, 'etl' FROM staged_rows WHERE fiscal_month IS NOT NULL"""

PROMOTE_UPSERT = f"""
WITH {LATEST_VERSIONS}
SELECT * FROM profit_facts ANTI JOIN latest_statements USING ({ROW_KEY})
UNION ALL
SELECT feed_id, {VALUE_COLUMNS}, 'etl' FROM latest_statements"""

PROMOTE_ROW_HISTORY = f"""
WITH {TYPED_ROWS},
statements AS (
    SELECT * FROM typed_rows WHERE {HAS_ROW_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {ROW_KEY}, read_at ORDER BY run_id DESC, row_no DESC) = 1),
starts AS (
    SELECT * FROM statements
    WINDOW history AS (PARTITION BY {ROW_KEY} ORDER BY read_at)
    QUALIFY row_number() OVER history = 1
         OR revenue IS DISTINCT FROM lag(revenue) OVER history
         OR cost IS DISTINCT FROM lag(cost) OVER history)
SELECT {ROW_KEY}, (row_number() OVER history)::INTEGER AS version_no, revenue, cost,
       read_at AS valid_from, lead(read_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY {ROW_KEY} ORDER BY read_at)"""

PROMOTE_PROFIT_SUMMARY = f"""
WITH {STAGED_ROWS},
detail AS (
    SELECT staged_rows.*, coalesce(nullif(segment, ''), 'unknown') AS segment
    FROM staged_rows LEFT JOIN accounts USING (account_no))
SELECT CASE grouping(country, segment) WHEN 0 THEN 'segment' WHEN 1 THEN 'country' ELSE 'total' END
           AS grain,
       country, segment, count(*) AS n_rows, count(DISTINCT account_no) AS n_accounts,
       coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(cost), 0)::DECIMAL(28,2) AS cost,
       (coalesce(sum(revenue), 0) - coalesce(sum(cost), 0))::DECIMAL(29,2) AS profit
FROM detail GROUP BY ROLLUP (country, segment)"""

CUSTOMER_PROFIT_RANKING = """
WITH customers AS (
    SELECT country, account_no, coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue,
           coalesce(sum(cost), 0)::DECIMAL(28,2) AS cost
    FROM profit_facts WHERE account_no IS NOT NULL GROUP BY ALL)
SELECT country, account_no, account_name, revenue, cost, revenue - cost AS profit,
       row_number() OVER best_first AS rank_no,
       sum(revenue - cost) OVER best_first AS running_profit
FROM customers LEFT JOIN accounts USING (account_no)
WINDOW best_first AS (PARTITION BY country ORDER BY revenue - cost DESC, account_no)"""
