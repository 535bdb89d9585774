"""Daily counts of run outcomes, updated incrementally as runs are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetdock.functions.times import utc_day
from sheetdock.operators import runs
from sheetdock.session import session_settings
from sheetdock.streaming.runner import start
from sheetdock.warehouse import Warehouse

_GROUP_KEY = ["run_day", "env", "status"]
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class RunOutcomeStream:
    """Counts runs and rows read per day, environment and status, in ``run_outcomes``.

    Runs are deduplicated with the RocksDB state store, which keeps state on disk rather than in
    memory. Each batch is pre-aggregated by feed before the join to feeds, to avoid skew from feeds
    with many runs. Each total stores the ID of the last batch applied, so replays are idempotent.
    """

    def __init__(self, warehouse: Warehouse, feeds: DataFrame):
        self.warehouse, self.feeds = warehouse, feeds
        self.table = warehouse.dated_table(
            "run_outcomes",
            "run_day date, env string, status string, n_runs bigint, rows_read bigint,"
            " batch_no bigint",
            month=F.trunc("run_day", "month"),
        )

    def start(self, run_log: DataFrame, interval: str | None = None) -> StreamingQuery:
        logged_runs = runs.with_status(run_log).select(
            "run_id",
            "feed_id",
            utc_day("started_at").alias("run_day"),
            "status",
            "row_count",
        )
        new_runs = logged_runs.dropDuplicates(["run_id"])
        # The state uses the same partition count as keyed tables, and it too is fixed at creation.
        state_conf = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": str(self.warehouse.bucket_count()),
        }
        with session_settings(self.warehouse.spark, state_conf):
            return start(
                new_runs,
                self.warehouse,
                "run_outcomes",
                self.merge,
                interval,
                "batch_no",
            )

    def merge(self, new_runs: DataFrame) -> None:
        feed_counts = new_runs.groupBy("feed_id", "run_day", "status", "batch_no").agg(
            F.expr("count(*) AS n_runs"),
            F.expr("coalesce(sum(row_count), 0) AS rows_read"),
        )
        environments = self.feeds.selectExpr("feed_id", "upper(env) AS env")
        batch_counts = feed_counts.join(environments, "feed_id", "left").fillna(
            "UNKNOWN", ["env"]
        )

        def merge_counts(stored_df: DataFrame) -> DataFrame:
            # On a replay, stored totals that carry this batch's ID already include its counts.
            combined_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
                batch_counts.drop("feed_id").withColumn("is_stored", F.lit(False))
            )
            is_replay = "max(IF(is_stored, batch_no, -1)) = max(batch_no)"
            totals = (
                F.expr(
                    f"IF({is_replay}, sum(IF(is_stored, {name}, 0)), sum({name})) AS {name}"
                )
                for name in ("n_runs", "rows_read")
            )
            return combined_df.groupBy(*_GROUP_KEY).agg(
                *totals, F.max("batch_no").alias("batch_no")
            )

        self.table.rewrite(new_runs, merge_counts)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_no")
