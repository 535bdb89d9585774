"""DuckDB reference queries for the reports in :mod:`sheetdock.plans.deliveries`."""

from sheetdock.plans.shared_sql import (
    ARCHIVED_COPIES,
    DELIVERIES,
    IS_HIDDEN,
    archive_name,
)

LIST_DELIVERIES = f"""
WITH {DELIVERIES}
SELECT feed_id, file_id, folder || '/' || file_name AS path, octet_length(content) AS length,
       modified_at, recency::INTEGER AS recency
FROM deliveries"""

LATEST_DELIVERY = f"""
WITH {DELIVERIES}
SELECT feed_id, file_id, file_name, modified_at,
       count(*) OVER (PARTITION BY feed_id) - 1 AS older_files
FROM deliveries QUALIFY recency = 1"""

NEWEST_FILE_REPORT = f"""
WITH {DELIVERIES}
SELECT feeds.feed_id,
       (SELECT count(*) FROM deliveries d WHERE d.feed_id = feeds.feed_id) AS n_deliveries,
       file_name, octet_length(content) AS length, sha256(content) AS digest
FROM feeds LEFT JOIN deliveries ON deliveries.feed_id = feeds.feed_id AND recency = 1"""

MISSING_SOURCES = f"""
WITH {DELIVERIES}
SELECT feed_id, base_path, file_pattern,
       (SELECT count(*) FROM drop_files WHERE folder = base_path) AS files_in_folder
FROM feeds ANTI JOIN deliveries USING (feed_id)"""

UNCHANGED_SOURCES = f"""
WITH {DELIVERIES}, {ARCHIVED_COPIES}
SELECT feed_id, file_id, archive_id, sha256(content) AS digest
FROM deliveries JOIN archived_copies USING (feed_id, recency, content)
WHERE recency = 1"""

UNCLAIMED_AND_CONTESTED_FILES = f"""
WITH {DELIVERIES},
claims AS (SELECT file_id, count(*) AS n, min(feed_id) AS first_feed_id FROM deliveries GROUP BY 1)
SELECT file_id, folder || '/' || file_name AS path, coalesce(n, 0) AS n_feeds,
       CASE WHEN n > 1 THEN 'contested'
            WHEN folder NOT IN (SELECT base_path FROM feeds) THEN 'no_feed_folder'
            WHEN {IS_HIDDEN} THEN 'hidden'
            WHEN octet_length(content) = 0 THEN 'empty'
            ELSE 'no_pattern' END AS reason,
       first_feed_id
FROM drop_files LEFT JOIN claims USING (file_id)
WHERE n IS DISTINCT FROM 1"""

DUPLICATE_FILE_CONTENTS = """
WITH files AS (
    SELECT folder, folder || '/' || file_name AS path, modified_at, content, false AS is_archived
    FROM drop_files
    UNION ALL
    SELECT folder, folder || '/' || file_name, modified_at, content, true FROM archive_files)
SELECT sha256(content) AS digest, octet_length(content) AS length,
       count(*) FILTER (NOT is_archived) AS drop_copies,
       count(*) FILTER (is_archived) AS archive_copies,
       count(DISTINCT folder) AS n_folders,
       first(path ORDER BY modified_at, path) AS first_path,
       octet_length(content) * (count(*) - 1) AS wasted_bytes
FROM files WHERE octet_length(content) > 0
GROUP BY content HAVING count(*) > 1"""

ARCHIVE_NAME_CLASHES = f"""
WITH {DELIVERIES},
named AS (SELECT *, {archive_name("file_name")} AS archive_name FROM deliveries)
SELECT feed_id, file_id, archive_name, archive_id AS taken_by,
       named.content = held.content AS same_bytes,
       count(*) OVER (PARTITION BY feed_id, archive_name) > 1 AS shared
FROM named LEFT JOIN archive_files held
  ON held.folder = base_path || '/archive' AND held.file_name = archive_name"""

FEED_CONFIG_CHECK = """
WITH known AS (
    SELECT *, string_split(column_list, ',') AS entries,
           (SELECT count(*) FROM stage_columns s WHERE s.target_table = feeds.target_table) AS width
    FROM feeds),
described AS (
    SELECT feed_id,
           IF(env IN ('dev', 'qas', 'prd'), NULL, 'Unknown environment: ' || env) AS bad_env,
           IF(width = 0, 'No staging table: ' || target_table, NULL) AS no_stage_table,
           IF(width > 0 AND NOT list_contains(entries, '*') AND len(entries) <> width,
              len(entries) || ' entries for ' || width || ' columns', NULL) AS width_mismatch,
           'Entry with a dot: [' || [e FOR e IN entries IF contains(e, '.')][1] || ']'
               AS dotted_entry,
           'Empty or padded entry: ['
               || [e FOR e IN entries IF e = '' OR e LIKE ' %' OR e LIKE '% '][1] || ']'
               AS padded_entry,
           IF(load_script = target_table || '.sql', NULL, 'Script not deployed: ' || load_script)
               AS no_script,
           IF(trim(coalesce(email_to, ''), ' ,') = '', 'Nobody gets the notices', NULL)
               AS no_recipient
    FROM known)
UNPIVOT described ON COLUMNS(* EXCLUDE (feed_id)) INTO NAME problem VALUE detail"""

PARSE_LISTING_LINES = r"""
WITH split AS (
    SELECT listing_id, line_no, line_text, regexp_extract(
        line_text,
        '(?s)^[-d][^ ]* +[^ ]+ +[^ ]+ +[^ ]+ +(\d+) +(\d{4}-\d\d-\d\d) +((?:[01]\d|2[0-3]):[0-5]\d)'
            || ' +(/.*)$',
        ['size', 'day', 'time', 'path']) AS field
    FROM listing_lines),
entries AS (
    SELECT listing_id, line_no, field.path AS path, line_text LIKE 'd%' AS is_dir,
           TRY_CAST(field.size AS BIGINT) AS length,
           TRY_CAST(field.day || ' ' || field.time || ':00+00' AS TIMESTAMPTZ) AS modified_at,
           field.day <= '2024-01-09' AS expired
    FROM split WHERE field.day NOT LIKE '0000%')
SELECT *, NOT is_dir AND row_number() OVER (
              PARTITION BY listing_id, is_dir ORDER BY modified_at DESC, path, line_no) = 1
          AS is_newest
FROM entries WHERE length IS NOT NULL AND modified_at IS NOT NULL"""
