"""Helpers to build a SparkSession, temporarily override settings and run jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB of compressed workbooks is expensive to decode, so limit partition coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("sheetdock")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A nested block with the same settings is a no-op."""
    current = {key: spark.conf.get(key, None) for key in settings}
    overridden = {
        key: original for key, original in current.items() if original != settings[key]
    }
    for key in overridden:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, original in overridden.items():
            if original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Writes to different tables are separate jobs, and running small ones sequentially would
    underutilize the cluster. Each job inherits the caller's job group, scheduler pool and tags.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(len(jobs), MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]
