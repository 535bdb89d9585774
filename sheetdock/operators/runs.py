"""Run log analysis: outcomes, failure streaks, row count anomalies, overlaps and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetdock.functions import outcomes
from sheetdock.functions.outcomes import SOURCE_MISSING, SUCCESS
from sheetdock.functions.times import format_run_date, utc_day
from sheetdock.operators.series import (
    RunningSum,
    OrderedGroups,
    next_non_null,
    row_number,
)

RUN_ORDER = ["started_at", "run_id"]
LOAD_WAIT_SECONDS = 24 * 60 * 60
_RUNS_PER_PAGE = 10_000
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def with_status(run_log: DataFrame) -> DataFrame:
    return run_log.withColumn("status", outcomes.run_log_status())


def deduplicate_runs(run_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the run log, keeping ``run_id``, ``feed_id`` and the given columns."""
    return with_status(run_log).select("run_id", "feed_id", *columns).distinct()


def format_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per run with its status, file and date formatted for audits and notices."""
    with_run_date = run_log.withColumn(
        "run_date", format_run_date(utc_day("started_at"))
    )
    return deduplicate_runs(with_run_date, "status", "file_path", "run_date")


def build_audit_rows(run_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build one classified audit row per run. Runs of deleted feeds are kept with null ``env``."""
    environments = feeds.selectExpr("feed_id", "upper(env) AS env")
    file_name_sql = (
        f"IF(status = '{SOURCE_MISSING}', NULL, substring_index(file_path, '/', -1))"
    )
    runs = format_runs(run_log).join(environments, "feed_id", "left")
    return runs.select(
        "run_id",
        "feed_id",
        "env",
        "run_date",
        F.expr(file_name_sql).alias("file_name"),
        "status",
        outcomes.status_label().alias("label"),
        outcomes.exit_code().alias("exit_code"),
    )


def add_last_run_info(run_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each feed's latest run ID and status, and the start time of its last successful run."""
    by_feed = with_status(run_log).groupBy("feed_id")
    latest_runs = by_feed.agg(
        F.expr("max(struct(started_at, run_id, status)) AS last"),
        F.expr(f"max(IF(status = '{SUCCESS}', started_at, NULL)) AS last_success_at"),
    ).selectExpr(
        "feed_id",
        "last.run_id AS last_run_id",
        "last.status AS last_status",
        "last_success_at",
    )
    return feeds.join(latest_runs, "feed_id", "left")


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find each feed's streaks of consecutive failed runs.

    Failures in a streak share the same next non-failed run, so that run is the grouping key.
    """
    runs = deduplicate_runs(run_log, "started_at", "status").withColumn(
        "failed", outcomes.has_failed()
    )
    recovery = next_non_null(F.expr("IF(failed, NULL, struct(started_at, run_id))"))
    ordered_runs = OrderedGroups.of(runs, ["feed_id"], RUN_ORDER).annotate(
        recovery=recovery
    )
    failures = ordered_runs.rows.where("failed")
    streaks = failures.groupBy("feed_id", "recovery").agg(
        F.expr("min(struct(started_at, run_id, status)) AS first"),
        F.expr("count(*) AS n_runs"),
        F.expr("max(started_at) AS last_failed_at"),
    )
    return streaks.selectExpr(
        "feed_id",
        "first.run_id AS first_run_id",
        "first.status AS first_status",
        "n_runs",
        "first.started_at AS first_failed_at",
        "last_failed_at",
        "recovery.started_at AS recovered_at",
    )


def find_row_count_anomalies(
    run_log: DataFrame,
    lookback: int = 10,
    min_history: int = 3,
    page_size: int = _RUNS_PER_PAGE,
) -> DataFrame:
    """Find runs with under half or over twice the median row count of the prior ``lookback`` runs.

    A feed's runs are evaluated in pages, each of which also gets the preceding runs as context.
    """
    runs = deduplicate_runs(
        run_log.where("row_count IS NOT NULL"), "started_at", "row_count"
    )
    numbered = (
        OrderedGroups.of(runs, ["feed_id"], RUN_ORDER)
        .annotate(run_no=row_number())
        .rows
    )
    page_sql = f"run_no div {page_size}"
    paged = numbered.selectExpr(
        "*",
        f"explode(sequence({page_sql}, (run_no + {lookback}) div {page_size})) AS page",
    )
    lookback_window = (
        Window.partitionBy("feed_id", "page")
        .orderBy("run_no")
        .rowsBetween(-lookback, -1)
    )
    with_history = paged.withColumn(
        "recent", F.sort_array(F.collect_list("row_count").over(lookback_window))
    )
    middle_sum_sql = "double(get(recent, (size(recent) - 1) div 2)) + get(recent, size(recent) div 2)"
    with_median = with_history.where(
        f"page = {page_sql} AND size(recent) >= {min_history}"
    ).selectExpr(
        "run_id", "feed_id", "row_count", f"({middle_sum_sql}) / 2 AS usual_count"
    )
    verdict_sql = """CASE WHEN row_count < usual_count / 2 THEN 'low'
                      WHEN row_count > usual_count * 2 THEN 'high' END AS verdict"""
    return with_median.selectExpr("*", verdict_sql).where("verdict IS NOT NULL")


def count_staging_overlaps(run_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count, for each run, the other runs that used the same staging table concurrently.

    A sweep line over each table's start and end events avoids a self-join: a run overlaps all runs
    that start before it ends, minus those that have ended by its start, minus itself.
    """
    table_key = ["db_prefix", "target_table"]
    used_staging = (
        "file_path != '' AND same_checksum IS NOT TRUE AND ended_at > started_at"
    )
    runs = deduplicate_runs(run_log.where(used_staging), "started_at", "ended_at")
    events = runs.join(feeds.select("feed_id", *table_key), "feed_id").selectExpr(
        "run_id",
        *table_key,
        "stack(2, started_at, 1, ended_at, 0) AS (instant, is_start)",
    )
    running_counts = OrderedGroups.of(
        events, table_key, ["instant", "is_start", "run_id"]
    ).annotate(
        started=RunningSum(F.col("is_start")), ended=RunningSum(1 - F.col("is_start"))
    )
    overlap_count = F.expr(
        "sum(IF(is_start = 1, -ended, started)) - 1 AS n_overlapping"
    )
    return (
        running_counts.rows.groupBy("run_id", *table_key)
        .agg(overlap_count)
        .where("n_overlapping > 0")
    )


def estimate_duration_quantiles(run_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 run durations per target and status using mergeable sketches."""
    with_duration = run_log.where("ended_at >= started_at").withColumn(
        "millis", F.expr("(unix_micros(ended_at) - unix_micros(started_at)) div 1000")
    )
    targets = feeds.select("feed_id", "target_table")
    runs = deduplicate_runs(with_duration, "status", "millis").join(targets, "feed_id")
    estimates = runs.groupBy("target_table", "status").agg(
        F.count("*").alias("n_runs"),
        F.percentile_approx("millis", list(_QUANTILES.values()), 10_000).alias(
            "quantiles"
        ),
    )
    return estimates.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
    )


def match_fetches_to_loads(
    fetches: DataFrame, loads: DataFrame, max_wait_seconds: int = LOAD_WAIT_SECONDS
) -> DataFrame:
    """Match each fetch to its feed's next load, if that starts within ``max_wait_seconds``.

    This is a forward as-of join: both inputs are unioned into one timeline per feed, with fetches
    sorted before loads at the same timestamp, and each fetch takes the next load.
    """
    events = fetches.selectExpr(
        "feed_id", "fetched_at AS instant", "download_id"
    ).unionByName(
        loads.selectExpr("feed_id", "started_at AS instant", "run_id"),
        allowMissingColumns=True,
    )
    next_load = next_non_null(
        F.expr("IF(run_id IS NULL, NULL, struct(instant, run_id))")
    )
    order_by = ["instant", F.asc_nulls_first("run_id"), "download_id"]
    fetch_events = (
        OrderedGroups.of(events, ["feed_id"], order_by)
        .annotate(load=next_load)
        .rows.where("run_id IS NULL")
    )
    wait_micros_sql = "(unix_micros(load.instant) - unix_micros(instant))"
    within_max_wait = f"{wait_micros_sql} <= {max_wait_seconds * 1_000_000}"
    return fetch_events.selectExpr(
        "download_id",
        "feed_id",
        "instant AS fetched_at",
        f"IF({within_max_wait}, load.run_id, NULL) AS run_id",
        f"IF({within_max_wait}, {wait_micros_sql} div 1000000, NULL) AS wait_seconds",
    )
