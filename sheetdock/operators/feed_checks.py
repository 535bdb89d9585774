"""Feed configuration checks that do not require opening a workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sheetdock.functions import headers
from sheetdock.functions.outcomes import has_deployed_script
from sheetdock.operators.notices import addresses
from sheetdock.operators.sheets import stage_column_count
from sheetdock.sources.layouts import Layouts

ENVIRONMENTS = ("dev", "qas", "prd")

_FIRST_DOTTED_ENTRY_SQL = "get(filter(entries, entry -> contains(entry, '.')), 0)"
_FIRST_PADDED_ENTRY_SQL = (
    "get(filter(entries, entry -> entry = '' OR entry != trim(entry)), 0)"
)

# Maps each problem code to a SQL expression giving an error message, or null if the feed passes.
_VALIDATION_RULES = {
    "bad_env": f"IF(env IN {ENVIRONMENTS}, NULL, concat('Unknown environment: ', env))",
    "no_stage_table": "IF(width IS NULL, concat('No staging table: ', target_table), NULL)",
    "width_mismatch": """
        IF(NOT array_contains(entries, '*') AND size(entries) != width,
           concat(size(entries), ' entries for ', width, ' columns'), NULL)""",
    "dotted_entry": f"concat('Entry with a dot: [', {_FIRST_DOTTED_ENTRY_SQL}, ']')",
    "padded_entry": f"concat('Empty or padded entry: [', {_FIRST_PADDED_ENTRY_SQL}, ']')",
    "no_script": "IF(is_deployed, NULL, concat('Script not deployed: ', load_script))",
    "no_recipient": f"IF(size({addresses('email_to')}) = 0, 'Nobody gets the notices', NULL)",
}


def validate_feeds(feeds: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one row per feed and failed rule, with a ``problem`` code and ``detail`` message."""
    enriched_feeds = feeds.select(
        "*",
        headers.split_column_list().alias("entries"),
        stage_column_count(layouts).alias("width"),
        has_deployed_script().alias("is_deployed"),
    )
    rules_sql = ", ".join(
        f"'{problem}', {detail_sql}"
        for problem, detail_sql in _VALIDATION_RULES.items()
    )
    results = enriched_feeds.selectExpr(
        "feed_id", f"explode(map({rules_sql})) AS (problem, detail)"
    )
    return results.where("detail IS NOT NULL")
