"""Auditing and monitoring jobs based on the run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.functions.times import utc_day
from sheetdock.operators import deliveries, runs
from sheetdock.operators.notices import notices, recipients
from sheetdock.plans import DEFAULT_RUN_DATE
from sheetdock.plans.dataset import Dataset
from sheetdock.sources.inputs import read_input
from sheetdock.warehouse import Warehouse
from sheetdock.warehouse.tables import MergeTable

_AUDIT_SCHEMA = (
    "run_id bigint, feed_id bigint, env string, run_date string, file_name string, status string,"
    " label string, exit_code int"
)
_OUTBOX_SCHEMA = (
    "run_id bigint, run_date string, recipient string, recipient_role string, status string,"
    " subject string, message string"
)


def _open_monthly_table(warehouse: Warehouse, name: str, columns: str) -> MergeTable:
    """Open a table that deduplicates new runs only against stored runs from the same months."""
    month = F.expr("trunc(CAST(replace(run_date, '/', '-') AS DATE), 'month')")
    return warehouse.dated_table(name, columns, month=month)


def run_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify the logged runs, append the new ones to ``run_audit``, and return that table."""
    data = Dataset(spark, data_dir, warehouse)
    audit = _open_monthly_table(data.warehouse, "run_audit", _AUDIT_SCHEMA)
    audit.append_new(
        runs.build_audit_rows(data.table("run_log"), data.feeds), ["run_id"]
    )
    return audit.read()


def run_notices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Queue a notification for each logged run and recipient in ``run_outbox``. Nothing is sent."""
    data = Dataset(spark, data_dir, warehouse)
    outbox = _open_monthly_table(data.warehouse, "run_outbox", _OUTBOX_SCHEMA)
    feed_recipients = data.feeds.select(
        "feed_id", "env", recipients().alias("recipients")
    )
    runs_with_recipients = runs.format_runs(data.table("run_log")).join(
        feed_recipients, "feed_id"
    )
    outbox.append_new(
        notices(runs_with_recipients, ["run_id", "run_date"]), ["run_id", "recipient"]
    )
    return outbox.read().drop("run_date")


def feed_freshness(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each feed's last run status, days since its last success and files delivered since."""
    data = Dataset(spark, data_dir)
    feeds = runs.add_last_run_info(
        data.table("run_log"), data.feeds.select(*deliveries.WATCH_CONFIG_COLUMNS)
    )
    with_pending_counts = deliveries.count_deliveries_after(
        feeds, data.drop_files.listing(), "last_success_at"
    )
    return with_pending_counts.select(
        "feed_id",
        "last_run_id",
        "last_status",
        "last_success_at",
        F.datediff(F.lit(run_date), utc_day("last_success_at")).alias(
            "days_since_success"
        ),
        "waiting_files",
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's streaks of consecutive failed runs and when the feed recovered."""
    return runs.find_failure_streaks(read_input(spark, data_dir, "run_log"))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose row count is far below or above the feed's recent median."""
    return runs.find_row_count_anomalies(read_input(spark, data_dir, "run_log"))


def overlapping_stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that used the same staging table concurrently and may have lost rows."""
    data = Dataset(spark, data_dir)
    return runs.count_staging_overlaps(data.table("run_log"), data.feeds)


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run duration quantiles per target and outcome, for planning load windows."""
    data = Dataset(spark, data_dir)
    return runs.estimate_duration_quantiles(data.table("run_log"), data.feeds)
