"""DuckDB reference queries for some of the jobs in :mod:`sheetdock.plans.ingestion`.

The remaining jobs parse workbooks, so they have no SQL equivalent.
"""

from sheetdock.plans.shared_sql import DELIVERIES, SUCCESSFUL_DOWNLOADS, RUNS, utc_day

LAND_DOWNLOADS = f"""
WITH {SUCCESSFUL_DOWNLOADS}
SELECT base_path || '/input' AS folder, file_name, download_id, fetched_at,
       octet_length(body) AS length, sha256(body) AS digest,
       count(*) OVER (PARTITION BY base_path, file_name) - 1 AS replaced
FROM good_downloads JOIN feeds USING (feed_id)
QUALIFY row_number() OVER (
    PARTITION BY base_path, file_name ORDER BY fetched_at DESC, download_id DESC) = 1"""

ARCHIVE_RETENTION = f"""
SELECT archive_id, folder, file_name, {utc_day("modified_at")} AS source_date,
       octet_length(content) AS length
FROM archive_files WHERE source_date > DATE '2024-01-31' - 22"""

LANDING_STORAGE = f"""
WITH contents AS (
    SELECT max({utc_day("fetched_at")}) AS day, count(*) AS n, max(length) AS size
    FROM ({LAND_DOWNLOADS}) GROUP BY digest)
SELECT date_trunc('month', day)::DATE AS month, sum(n)::BIGINT AS n_copies, count(*) AS n_contents,
       sum(n * size)::BIGINT AS copy_bytes, sum(size)::BIGINT AS stored_bytes,
       0::BIGINT AS garbage_bytes
FROM contents GROUP BY 1"""

NEXT_UNCONSUMED_FILES = f"""
WITH {DELIVERIES}, {RUNS},
marked AS (
    SELECT feed_id, file_id, file_name, recency,
           EXISTS (SELECT 1 FROM runs
                   WHERE runs.feed_id = deliveries.feed_id AND status = 'success'
                     AND file_path = folder || '/' || file_name AND started_at >= modified_at
           ) AS is_consumed
    FROM deliveries)
SELECT feed_id, count(*) FILTER (is_consumed) AS consumed_files,
       min_by(file_id, recency) FILTER (NOT is_consumed) AS file_id,
       min_by(file_name, recency) FILTER (NOT is_consumed) AS file_name
FROM feeds LEFT JOIN marked USING (feed_id) GROUP BY feed_id"""
