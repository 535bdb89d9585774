"""UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

RETENTION_DAYS = 22


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp_col), "month")


def format_run_date(run_date: Column) -> Column:
    """Format a date for audit records and notifications."""
    return F.date_format(run_date, "yyyy/MM/dd")


def retention_cutoff_date(as_of: date, retention_days: int = RETENTION_DAYS) -> date:
    """Return the inclusive cutoff date for purging archived files on ``as_of``."""
    return as_of - timedelta(days=retention_days)
