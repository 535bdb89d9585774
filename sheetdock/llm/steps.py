"""Intermediate tables for multi-step jobs, written to shared storage to survive executor loss."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetdock.scratch import resolve_hadoop_path, new_scratch_folder, new_scoped_folder
from sheetdock.session import session_settings

STEP_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers can't spill to disk, so keep Arrow batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet and read it back, truncating lineage and giving it a known size."""
    spark = df.sparkSession
    with session_settings(spark, STEP_SPARK_CONF):
        df.write.parquet(path, mode=mode, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_result(df: DataFrame) -> DataFrame:
    """Materialize a result for the caller. It is kept until the enclosing scratch scope exits."""
    return write_table(df, new_scoped_folder(df.sparkSession, "result"))


class Steps:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own_folders: list[str] = []

    def __enter__(self) -> Steps:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._own_folders:
            file_system, path = resolve_hadoop_path(self.spark, folder)
            file_system.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        self._own_folders.append(new_scratch_folder(self.spark, "step"))
        return write_table(df, self._own_folders[-1])

    def store_numbered(self, df: DataFrame, id_col: str) -> DataFrame:
        """Store ``df`` with a unique id per row. Materializing it keeps the ids stable."""
        return self.store(df.withColumn(id_col, F.monotonically_increasing_id()))

    def running_total(
        self,
        df: DataFrame,
        value_col: str,
        order_by: Sequence[str | Column],
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``total``, the inclusive cumulative sum of ``value_col`` within each ``per`` group.

        Rows are range-partitioned. Each partition computes a local cumulative sum and adds the
        totals of the preceding partitions, so no group has to fit in one task. The ``per`` columns
        must not contain nulls.
        """
        partitioned = df.repartitionByRange(*per, *order_by)
        with_partition_id = self.store(
            partitioned.withColumn("slice", F.spark_partition_id())
        )
        group_cols = [*per, "slice"]
        preceding_window = Window.partitionBy(*per).orderBy("slice")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        partition_offsets = (
            with_partition_id.groupBy(*group_cols)
            .agg(F.sum(value_col).alias("in_slice"))
            .select(
                *group_cols,
                F.coalesce(F.sum("in_slice").over(preceding_window), F.lit(0)).alias(
                    "carried"
                ),
            )
        )
        running_window = Window.partitionBy(*group_cols).orderBy(*order_by)
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # Hash partitioning on the id would give some tasks several partitions and others none.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            with_partition_id.repartitionById(n_partitions, "slice")
            .withColumn("total", F.sum(value_col).over(running_window))
            .join(partition_offsets, group_cols)
            .select(*df.columns, (F.col("total") + F.col("carried")).alias("total"))
        )


def sum_column(df: DataFrame, column: str | Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def bucket_count(spark: SparkSession, total_size: float, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total_size``, with at least two per core."""
    return max(
        math.ceil(total_size / bucket_size), 2 * spark.sparkContext.defaultParallelism
    )
