"""Named subqueries that the DuckDB statements of the other ``*_sql`` modules share.

Those statements say, in the plainest way, what the jobs return. Tests compare the two.
"""

from __future__ import annotations

VALUE_COLUMNS = "account_no, product_line, fiscal_month, invoices, volume_mt, revenue, cost, is_export, country"
ROW_KEY = "feed_id, account_no, product_line, fiscal_month, country"
HAS_ROW_KEY = " AND ".join(f"{name} IS NOT NULL" for name in ROW_KEY.split(", "))
IS_BLANK = f"concat({VALUE_COLUMNS}, remark) = ''"


def utc_day(instant: str) -> str:
    return f"CAST(make_timestamp(epoch_us({instant})) AS DATE)"


def matches_glob(name: str, pattern: str) -> str:
    escaped = rf"replace(replace(replace({pattern}, '!', '!!'), '%', '!%'), '_', '!_')"
    return f"{name} LIKE replace(replace({escaped}, '*', '%'), '?', '_') ESCAPE '!'"


def archive_name(name: str) -> str:
    return rf"env || '_' || regexp_replace({name}, '\.[^.]*$', '') || '.xlsx'"


def cast_expr(column: str, data_type: str) -> str:
    text = f"trim({column}, ' ')"
    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    double = f"TRY_CAST({text} AS DOUBLE)"
    shape, value = {
        "int": ("[+-]?[0-9]+", f"TRY_CAST({text} AS INTEGER)"),
        "double": (number, f"IF(isfinite({double}), {double}, NULL)"),
        "decimal(18,2)": (number, f"TRY_CAST({text} AS DECIMAL(18,2))"),
        "date": (
            r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
            f"IF({text} LIKE '0000%', NULL, TRY_CAST(left({text}, 10) AS DATE))",
        ),
        "boolean": (
            "(?i)true|t|yes|y|1|false|f|no|n|0",
            f"lower({text}) IN ('true', 't', 'yes', 'y', '1')",
        ),
    }[data_type]
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN {value} END"


IS_HIDDEN = "(file_name[1:2] = '~$' OR file_name[1] IN ('_', '.'))"
_RECENCY = (
    "row_number() OVER (PARTITION BY feed_id ORDER BY modified_at DESC, file_name)"
)

DELIVERIES = f"""deliveries AS (
    SELECT feeds.*, drop_files.*, {_RECENCY} AS recency
    FROM feeds JOIN drop_files ON folder = base_path AND {matches_glob("file_name", "file_pattern")}
    WHERE octet_length(content) > 0 AND NOT {IS_HIDDEN})"""

ARCHIVED_COPIES = f"""archived_copies AS (
    SELECT feed_id, archive_files.*, {_RECENCY} AS recency
    FROM feeds JOIN archive_files
      ON folder = base_path || '/archive' AND {matches_glob("file_name", archive_name("file_pattern"))})"""

SUCCESSFUL_DOWNLOADS = """good_downloads AS (
    SELECT DISTINCT * FROM downloads WHERE http_status = 200 AND octet_length(body) > 0)"""

RUNS = """runs AS (
    SELECT DISTINCT *,
           CASE WHEN file_path IS NULL OR file_path = '' THEN 'source_missing'
                WHEN same_checksum THEN 'already_processed'
                WHEN stage_rc IS NULL OR stage_rc <> 0 THEN 'stage_failed'
                WHEN target_rc IS NULL OR target_rc <> 0 THEN 'target_failed'
                ELSE 'success' END AS status
    FROM run_log)"""

TYPED_ROWS = f"""typed_rows AS (
    SELECT run_id, row_no, feed_id, read_at,
           nullif(account_no, '') AS account_no,
           nullif(product_line, '') AS product_line,
           {cast_expr("fiscal_month", "date")} AS fiscal_month,
           {cast_expr("invoices", "int")} AS invoices,
           {cast_expr("volume_mt", "double")} AS volume_mt,
           {cast_expr("revenue", "decimal(18,2)")} AS revenue,
           {cast_expr("cost", "decimal(18,2)")} AS cost,
           {cast_expr("is_export", "boolean")} AS is_export,
           nullif(country, '') AS country
    FROM (SELECT DISTINCT * FROM sheet_rows WHERE NOT {IS_BLANK}))"""

STAGED_ROWS = f"""{TYPED_ROWS},
latest_runs AS (
    SELECT feed_id, run_id FROM sheet_rows
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY read_at DESC, run_id DESC) = 1),
staged_rows AS (
    SELECT feed_id, {VALUE_COLUMNS} FROM typed_rows JOIN latest_runs USING (feed_id, run_id))"""

LATEST_VERSIONS = f"""{TYPED_ROWS},
latest_statements AS (
    SELECT * FROM typed_rows WHERE {HAS_ROW_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {ROW_KEY} ORDER BY read_at DESC, run_id DESC, row_no DESC) = 1)"""
