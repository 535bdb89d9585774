"""Streaming jobs that land downloads, detect content changes and measure load latency."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetdock.functions.outcomes import SUCCESS
from sheetdock.functions.times import utc_day, utc_month
from sheetdock.operators import runs
from sheetdock.operators.joins import join_summary
from sheetdock.operators.series import (
    NearestNonNull,
    RunningSum,
    OrderedGroups,
    row_number,
)
from sheetdock.scratch import materialize
from sheetdock.session import run_in_parallel
from sheetdock.streaming.runner import start
from sheetdock.warehouse import Warehouse
from sheetdock.warehouse.landing import Landing, download_problem

_FILE_KEY = ["feed_id", "file_name"]


def _filter_successful(downloads: DataFrame) -> DataFrame:
    return downloads.where(download_problem().isNull())


class LandingStream:
    """Keeps the landing area up to date. A late or failed download never overwrites a newer copy."""

    def __init__(self, warehouse: Warehouse, feeds: DataFrame):
        self.warehouse, self.feeds = warehouse, feeds
        self.landing = Landing(warehouse)

    def start(
        self, downloads: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(downloads, self.warehouse, "landing", self.merge, interval)

    def merge(self, downloads: DataFrame) -> None:
        self.landing.land(downloads, self.feeds)

    def read(self) -> DataFrame:
        return self.landing.copies().drop("length")


class DownloadVersionStream:
    """Assigns a version number to each fetch whose content differs from the file's previous fetch.

    ``download_versions`` stores the digest of every successful fetch, because a late arrival can
    fall between two identical fetches and make the second a new version. Only files in the current
    batch are renumbered. A fetch's version changes only when ``place``, its row number among the
    file's fetches, increases, so changed rows are appended and the highest ``place`` is current.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.versioned_table(
            "download_versions",
            "download_id bigint, feed_id bigint, file_name string, fetched_at timestamp,"
            " digest string, version_no int, place bigint",
            key=["download_id", *_FILE_KEY, "fetched_at", "digest"],
            version="place",
            bucket_by=_FILE_KEY,
        )

    def start(
        self, downloads: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        fetches = _filter_successful(downloads).selectExpr(
            "download_id", *_FILE_KEY, "fetched_at", "sha2(body, 256) AS digest"
        )
        return start(fetches, self.warehouse, "download_versions", self.merge, interval)

    def merge(self, fetches: DataFrame) -> None:
        affected_keys = fetches.select(*_FILE_KEY).distinct()
        stored = self.table.current_near(fetches)
        existing = materialize(
            join_summary(stored, affected_keys, _FILE_KEY, "left_semi")
        )
        all_fetches = (
            existing.drop("version_no", "place").unionByName(fetches).distinct()
        )
        is_new_version = "digest IS DISTINCT FROM before"
        versioned = (
            OrderedGroups.of(all_fetches, _FILE_KEY, ["fetched_at", "download_id"])
            .annotate(before=NearestNonNull(F.col("digest")))
            .annotate(
                changes=RunningSum(F.expr(f"IF({is_new_version}, 1, 0)")),
                place=row_number(),
            )
            .rows.withColumn(
                "version_no", F.expr(f"IF({is_new_version}, int(changes), NULL)")
            )
        )
        self.table.add(versioned.select(*existing.columns).exceptAll(existing))

    def read(self) -> DataFrame:
        """Return the downloads with new or changed content, which are the ones worth loading."""
        versions = self.table.read().where("version_no IS NOT NULL")
        return versions.select("download_id", *_FILE_KEY, "version_no", "digest")


class LoadDelayStream:
    """Matches downloads to runs to measure how soon each fetch was loaded, if at all.

    A stream-stream join would drop late rows and delay unmatched ones. Instead, both sides are
    persisted, in ``download_delays`` and ``successful_runs``, and each micro-batch recomputes the
    matches for the feeds and days it affects.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.delays = warehouse.dated_table(
            "download_delays",
            "download_id bigint, feed_id bigint, fetched_at timestamp, run_id bigint,"
            " wait_seconds bigint",
            month=utc_month("fetched_at"),
        )
        self.loads = warehouse.dated_table(
            "successful_runs",
            "run_id bigint, feed_id bigint, started_at timestamp",
            month=utc_month("started_at"),
        )

    def start(
        self, downloads: DataFrame, run_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        fetches = _filter_successful(downloads).select(
            "download_id", "feed_id", "fetched_at"
        )
        loads = runs.with_status(run_log).where(f"status = '{SUCCESS}'")
        events = fetches.unionByName(
            loads.select("run_id", "feed_id", "started_at"), allowMissingColumns=True
        )
        return start(events, self.warehouse, "download_delays", self.merge, interval)

    def merge(self, events: DataFrame) -> None:
        fetches = events.where("run_id IS NULL").select(
            "download_id", "feed_id", "fetched_at"
        )
        loads = events.where("run_id IS NOT NULL").select(
            "run_id", "feed_id", "started_at"
        )
        # A load can match fetches from the same day or the previous day.
        lookback_start = (
            f"timestamp_seconds(unix_seconds(started_at) - {runs.LOAD_WAIT_SECONDS})"
        )
        timestamps = f"array_compact(array(fetched_at, started_at, {lookback_start}))"
        affected_times = events.selectExpr(
            "feed_id", f"explode({timestamps}) AS fetched_at"
        )
        steps = [
            partial(self.delays.partitions_of, affected_times),
            partial(self.loads.append_new, loads.distinct(), ["run_id"]),
        ]
        months, _ = run_in_parallel(self.warehouse.spark, steps)

        join_keys = ["feed_id", "day"]
        affected_keys = affected_times.select(
            "feed_id", utc_day("fetched_at").alias("day")
        ).distinct()
        stored = self.delays.read(months).withColumn("day", utc_day("fetched_at"))
        to_rematch = join_summary(stored, affected_keys, join_keys, "left_semi").select(
            *fetches.columns
        )
        unchanged = join_summary(stored, affected_keys, join_keys, "left_anti").drop(
            "day"
        )

        load_keys = affected_keys.selectExpr(
            "feed_id", "explode(array(day, date_add(day, 1))) AS day"
        )
        stored_loads = self.loads.read(months | set(map(_next_month, months)))
        candidates = join_summary(
            stored_loads.withColumn("day", utc_day("started_at")),
            load_keys,
            join_keys,
            "left_semi",
        )
        matched = runs.match_fetches_to_loads(
            to_rematch.union(fetches).distinct(), candidates
        )
        self.delays.overwrite_partitions(unchanged.unionByName(matched))

    def read(self) -> DataFrame:
        return self.delays.read().drop("fetched_at")


def _next_month(month: str) -> str:
    return (date.fromisoformat(month) + timedelta(days=31)).replace(day=1).isoformat()
