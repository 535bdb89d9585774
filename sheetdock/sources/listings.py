"""Parse captured directory listing output into file records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.functions.convert import convert_column
from sheetdock.scratch import materialize

# Mode, replication, owner, group, size, date, time and path, separated by one or more spaces.
_ENTRY_PATTERN = (
    r"(?s)\A[-d][^ ]*+(?: ++[^ ]++){3} ++[0-9]++ ++[^ ]++ ++[0-9]{2}:[0-9]{2} ++/"
)


def parse_lines(listing_lines: DataFrame) -> DataFrame:
    """Parse each line into ``path``, ``is_dir``, ``length`` and ``modified_at``.

    ``is_entry`` is true if the line describes a file or folder. It is false for totals, warnings and
    truncated lines, and only those keep their ``line_text``. The result is materialized, because a
    downstream filter would otherwise re-parse each line for every field it references.
    """
    fields = f"CASE WHEN line_text RLIKE r'{_ENTRY_PATTERN}' THEN split(line_text, ' +', 8) END"
    parsed = listing_lines.withColumn("fields", F.expr(fields)).selectExpr(
        "listing_id",
        "line_no",
        "line_text",
        "fields[7] AS path",
        "startswith(fields[0], 'd') AS is_dir",
        "try_cast(fields[4] AS bigint) AS length",
        "concat(fields[5], ' ', fields[6], ':00') AS modified_at",
    )
    with_timestamp = parsed.withColumn(
        "modified_at", convert_column("modified_at", "timestamp")
    )
    is_entry = F.expr("length IS NOT NULL AND modified_at IS NOT NULL")
    rejected_text = F.when(~is_entry, F.col("line_text"))
    return materialize(
        with_timestamp.withColumns({"is_entry": is_entry, "line_text": rejected_text})
    )
