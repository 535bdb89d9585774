"""DuckDB reference queries for the reports in :mod:`sheetdock.plans.runs`."""

from sheetdock.plans.shared_sql import DELIVERIES, RUNS, utc_day

_RUN_DATE = f"strftime({utc_day('started_at')}, '%Y/%m/%d')"
_IS_SUCCESS = "status IN ('success', 'already_processed')"
_LABEL = f"IF({_IS_SUCCESS}, 'Success', 'Failure')"

RUN_AUDIT = f"""
WITH {RUNS}
SELECT run_id, feed_id, upper(env) AS env, {_RUN_DATE} AS run_date,
       IF(status = 'source_missing', NULL, string_split(file_path, '/')[-1]) AS file_name,
       status, {_LABEL} AS label,
       CASE WHEN {_IS_SUCCESS} THEN 0 WHEN status = 'source_missing' THEN 2 ELSE 1 END AS exit_code
FROM runs LEFT JOIN feeds USING (feed_id)"""

RUN_NOTICES = f"""
WITH {RUNS},
listed AS (
    SELECT feed_id, env, unnest(string_split(email_to, ',')) AS piece, 'to' AS role FROM feeds
    UNION ALL
    SELECT feed_id, env, unnest(string_split(email_cc, ',')), 'cc' FROM feeds),
recipients AS (
    SELECT feed_id, env, lower(trim(piece, ' ')) AS recipient, max(role) AS recipient_role
    FROM listed WHERE trim(piece, ' ') <> '' GROUP BY ALL)
SELECT run_id, recipient, recipient_role, status, upper(env) || ' - ' || {_LABEL} AS subject,
       concat_ws(' ',
           CASE status
               WHEN 'success' THEN 'The workbook was loaded.'
               WHEN 'already_processed'
                   THEN 'The workbook is unchanged, so it was not loaded again.'
               WHEN 'source_missing' THEN 'No workbook was found, so nothing was loaded.'
               WHEN 'stage_failed' THEN 'The workbook could not be staged.'
               ELSE 'The workbook was staged, but the target could not be loaded.' END,
           'File: ' || nullif(file_path, '') || '.',
           'Run date: ' || {_RUN_DATE} || '.') AS message
FROM runs JOIN recipients USING (feed_id)"""

FEED_FRESHNESS = f"""
WITH {RUNS}, {DELIVERIES},
history AS (
    SELECT feed_id,
           last(run_id ORDER BY started_at, run_id) AS last_run_id,
           last(status ORDER BY started_at, run_id) AS last_status,
           max(started_at) FILTER (status = 'success') AS last_success_at
    FROM runs GROUP BY 1)
SELECT feed_id, last_run_id, last_status, last_success_at,
       (DATE '2024-01-31' - {utc_day("last_success_at")})::INTEGER AS days_since_success,
       (SELECT count(*) FROM deliveries d
        WHERE d.feed_id = feeds.feed_id AND coalesce(modified_at > last_success_at, true))
           AS waiting_files
FROM feeds LEFT JOIN history USING (feed_id)"""

FAILURE_STREAKS = f"""
WITH {RUNS},
numbered AS (
    SELECT *, count(*) FILTER ({_IS_SUCCESS}) OVER earlier AS good_runs,
           lead(started_at) OVER earlier AS next_start
    FROM runs WINDOW earlier AS (PARTITION BY feed_id ORDER BY started_at, run_id))
SELECT feed_id, first(run_id ORDER BY started_at, run_id) AS first_run_id,
       first(status ORDER BY started_at, run_id) AS first_status, count(*) AS n_runs,
       min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
       last(next_start ORDER BY started_at, run_id) AS recovered_at
FROM numbered WHERE NOT {_IS_SUCCESS} GROUP BY feed_id, good_runs"""

ROW_COUNT_ANOMALIES = f"""
WITH {RUNS},
judged AS (
    SELECT run_id, feed_id, row_count, median(row_count::DOUBLE) OVER recent AS usual_count
    FROM runs WHERE row_count IS NOT NULL
    WINDOW recent AS (
        PARTITION BY feed_id ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent >= 3)
SELECT *, IF(row_count < usual_count / 2, 'low', 'high') AS verdict
FROM judged WHERE row_count < usual_count / 2 OR row_count > usual_count * 2"""

OVERLAPPING_STAGE_RUNS = f"""
WITH {RUNS},
staged AS (
    SELECT run_id, db_prefix, target_table, started_at, ended_at
    FROM runs JOIN feeds USING (feed_id)
    WHERE status NOT IN ('source_missing', 'already_processed') AND ended_at > started_at)
SELECT a.run_id, db_prefix, target_table, count(*) AS n_overlapping
FROM staged a JOIN staged b USING (db_prefix, target_table)
WHERE a.run_id <> b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL"""
