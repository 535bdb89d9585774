"""Catalog table writes built on native Spark inserts."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetdock.functions.sql import literal, quoted
from sheetdock.scratch import materialize, scratch_scope
from sheetdock.session import session_settings
from sheetdock.warehouse.buckets import BucketSpec
from sheetdock.warehouse.locations import StorageDescriptor, standby_table

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def static_partition_overwrite(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use static mode, where an overwrite replaces the entire partitioned table."""
    if spark.conf.get(_OVERWRITE_MODE_KEY).upper() == "STATIC":
        return nullcontext()
    return session_settings(spark, {_OVERWRITE_MODE_KEY: "STATIC"})


def dynamic_partition_overwrite(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use dynamic mode, where an overwrite replaces only the partitions written to."""
    settings = {
        _OVERWRITE_MODE_KEY: "DYNAMIC",
        "hive.exec.dynamic.partition.mode": "nonstrict",
    }
    return session_settings(spark, settings)


@dataclass(frozen=True)
class Table:
    """An existing catalog table. Inserts resolve columns by position, not by name.

    ``home`` is the table's warehouse directory, if the table was opened through a warehouse.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    home: str | None = None

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> Table:
        """Look up a table in the catalog. It must already exist; a load never creates it."""
        if not spark.catalog.tableExists(name):
            raise LookupError(f"The table {name} doesn't exist.")
        columns = spark.catalog.listColumns(name)
        return cls(
            spark, name, tuple(column.name for column in columns if column.isPartition)
        )

    @cached_property
    def columns(self) -> list[str]:
        return self.read().columns

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        self.insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, preserving the existing rows on failure.

        Spark truncates a table before computing its new rows, so a non-empty table is written to
        its standby location (see :mod:`sheetdock.warehouse.locations`). A table with a custom
        location or catalog-managed partitions can't be relocated. In that case, the new rows are
        fully materialized in scratch space before the table is modified.
        """
        df = self._by_position(df)
        with (
            static_partition_overwrite(self.spark)
            if self.partition_by
            else nullcontext()
        ):
            if self.read().isEmpty():
                self.insert(df, overwrite=True)
            elif (storage := StorageDescriptor.of(self.spark, self.name)).can_move(
                self.home
            ):
                with standby_table(self.spark, storage) as standby:
                    replace(self, name=standby).insert(df, overwrite=True)
            else:
                with scratch_scope(self.spark):
                    self.insert(materialize(df), overwrite=True)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that have rows in ``df``."""
        if not self.partition_by:
            self.overwrite(df)
            return
        with dynamic_partition_overwrite(self.spark):
            self.insert(df, overwrite=True)

    def _by_position(self, df: DataFrame) -> DataFrame:
        expected_count = len(self.columns)
        actual_count = len(df.columns)
        if actual_count != expected_count:
            raise ValueError(
                f"{self.name} has {expected_count} columns, not {actual_count}."
            )
        return df.toDF(*self.columns)

    def insert(self, df: DataFrame, overwrite: bool, rebalance: bool = True) -> None:
        df = self._by_position(df)
        if self.partition_by and rebalance:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", *map(F.col, map(quoted, self.partition_by)))
        df.write.insertInto(self.name, overwrite)

    def partitions(self, **filters: str) -> list[tuple[str, ...]]:
        """List partition values from the catalog as strings, optionally limited by ``filters``."""
        values = ", ".join(
            f"{column} = {literal(value)}" for column, value in filters.items()
        )
        partition_clause = f" PARTITION ({values})" if filters else ""
        specs = self.spark.sql(
            f"SHOW PARTITIONS {self.name}{partition_clause}"
        ).collect()
        return [
            tuple(unquote(segment.partition("=")[2]) for segment in spec.split("/"))
            for (spec,) in specs
        ]

    def drop_partitions(self, partitions: Iterable[Sequence[str]]) -> None:
        """Drop the given partitions and delete their data files."""
        spec_pairs = (
            zip(self.partition_by, map(literal, values)) for values in partitions
        )
        specs = [
            f"PARTITION ({', '.join(map(' = '.join, pairs))})" for pairs in spec_pairs
        ]
        if not specs:
            return
        if self.spark.catalog.getTable(self.name).tableType != "MANAGED":
            # Dropping an external table's partition leaves its files behind, so empty it first.
            nulls = ", ".join(["NULL"] * (len(self.columns) - len(self.partition_by)))
            for spec in specs:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {spec} SELECT {nulls} WHERE false"
                )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)} PURGE"
        )
        self.spark.catalog.refreshTable(self.name)


class HiddenPartitioning(NamedTuple):
    """A partition column that is computed from a row's key and hidden from readers."""

    column: str
    data_type: str
    value: Column


@dataclass(frozen=True)
class MergeTable:
    """A Parquet table that is updated by key, rewriting only the affected partitions.

    Inserts resolve columns by name. New files are fully written before they replace a partition,
    and every method except ``append`` is safe to retry after a failure. Only partition values are
    collected to the driver. Inputs are evaluated more than once, so they should be cheap to
    compute or materialized.
    """

    table: Table
    partitioning: HiddenPartitioning

    @property
    def name(self) -> str:
        return self.table.name

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        df = self.table.read()
        if partitions is not None:
            column, data_type, _ = self.partitioning
            values = ", ".join(
                f"CAST({literal(value)} AS {data_type})" for value in partitions
            )
            df = df.where(f"{column} IN ({values})" if values else "false")
        return df.drop(self.partitioning.column)

    def partitions(self) -> set[str]:
        return {value for (value,) in self.table.partitions()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the keys in ``df`` map to."""
        return {
            value for (value,) in df.select(self._partition_text()).distinct().collect()
        }

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        self.table.insert(self._placed(df), overwrite=False, rebalance=rebalance)

    def fill_once(self, df: DataFrame) -> None:
        """Run the initial load if the table is empty; otherwise do nothing."""
        if not self.partitions():
            self.overwrite_partitions(df)

    def overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the affected partitions. Disable ``rebalance`` to write without a shuffle."""
        self.table.insert(self._placed(df), overwrite=True, rebalance=rebalance)

    def stored_near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows from the partitions that the given keys map to."""
        return self.read(self.partitions_of(keys_df) if self.partitions() else ())

    def absent(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return df.join(
            self.stored_near(df).select(*key_cols), list(key_cols), "left_anti"
        )

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows with new keys, so reruns are idempotent."""
        self.append(self.absent(df, key_cols))

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the keys' partitions with ``transform``, which must not leave any empty."""
        self.overwrite_partitions(transform(self.stored_near(keys_df)))

    def delete(
        self,
        partitions: Collection[str],
        mark_deleted: Callable[[DataFrame], DataFrame],
        rewrite_threshold: float = 0,
    ) -> None:
        """Delete the rows in ``partitions`` for which ``mark_deleted`` sets ``is_deleted`` to true.

        A partition is dropped if all its rows are marked. Otherwise, it is rewritten only if the
        fraction of marked rows exceeds ``rewrite_threshold``.
        """
        if not partitions:
            return
        by_partition = mark_deleted(self.read(partitions)).groupBy(
            self._partition_text()
        )
        ratios = by_partition.agg(F.expr("avg(int(is_deleted))")).collect()
        if to_rewrite := [
            value for value, ratio in ratios if rewrite_threshold < ratio < 1
        ]:
            self.overwrite_partitions(
                mark_deleted(self.read(to_rewrite)).where("NOT is_deleted")
            )
        self.clear(value for value, ratio in ratios if ratio == 1)

    def clear(self, partitions: Iterable[str]) -> None:
        self.table.drop_partitions(zip(partitions))

    @property
    def _columns(self) -> list[str]:
        return [name for name in self.table.columns if name != self.partitioning.column]

    def _partition(self) -> Column:
        return self.partitioning.value

    def _partition_text(self) -> Column:
        return self._partition().cast("string")

    def _placed(self, df: DataFrame, partition_expr: Column | None = None) -> DataFrame:
        partition_expr = self._partition() if partition_expr is None else partition_expr
        return df.selectExpr(*map(quoted, self._columns)).select("*", partition_expr)


@dataclass(frozen=True)
class BucketedTable(MergeTable):
    """A table partitioned by hash bucket (see :mod:`sheetdock.warehouse.buckets`)."""

    buckets: BucketSpec

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read buckets and their descendants, so no rows are missed during an incomplete split."""
        if partitions is None:
            return super().read()
        requested = set(map(int, partitions))
        return super().read(map(str, requested | self._inside(requested)))

    def key_counts(
        self, partitions: Iterable[str], key_cols: Sequence[str]
    ) -> dict[str, int]:
        """Estimate the distinct key count per target bucket for the rows in ``partitions``."""
        by_bucket = self.read(partitions).groupBy(self._partition_text())
        return dict(
            by_bucket.agg(F.approx_count_distinct(F.xxhash64(*key_cols))).collect()
        )

    def split(self, depths: Mapping[str, int], df: DataFrame) -> None:
        """Rewrite buckets from their rows in ``df``, splitting each ``2 ** depths[bucket]`` ways.

        Child buckets are fully written before their parent is dropped, so readers must tolerate
        duplicate rows.
        """
        sources = set(map(int, depths))
        new_splits = set().union(
            *(self.buckets.to_split(b, depths[str(b)]) for b in sources)
        )
        all_splits = self._split() | new_splits
        self.table.insert(
            self._placed(df, self.buckets.of_row(all_splits)), overwrite=True
        )
        self.clear(
            str(bucket)
            for bucket in sources | self._inside(sources)
            if bucket in all_splits
            or not all_splits.issuperset(self.buckets.around(bucket))
        )

    def _inside(self, ancestors: set[int]) -> set[int]:
        existing = map(int, self.partitions()) if ancestors else ()
        return {b for b in existing if not ancestors.isdisjoint(self.buckets.around(b))}

    def _split(self) -> set[int]:
        populated = set(map(int, self.partitions()))
        # A new catalog rediscovers the empty directory of a split bucket as a partition.
        if ancestors := populated & {
            a for bucket in populated for a in self.buckets.around(bucket)
        }:
            bucket = F.col(self.partitioning.column)
            non_empty_df = (
                self.table.read()
                .where(bucket.isin(ancestors))
                .select(bucket)
                .distinct()
            )
            populated -= ancestors - {value for (value,) in non_empty_df.collect()}
        return self.buckets.split_among(populated)

    def _partition(self) -> Column:
        return self.buckets.of_row(self._split())


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one current row per key. Upserts write only the changed rows.

    New versions are appended to ``stored`` and reads select the highest ``version`` per key, so
    appends are idempotent. A bucket is compacted to its current rows after ``crowded`` writes. If
    it has more than ``rows_per_bucket`` current rows, compaction also splits it, so the cost of a
    lookup or a compaction doesn't grow with the table.
    """

    stored: BucketedTable
    key: Sequence[str]
    version: str
    crowded: int = 32
    rows_per_bucket: int = 8_000_000

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(F.expr(self.version).desc())
        ranked_df = self.stored.read(partitions).withColumn(
            "_age", F.row_number().over(window)
        )
        return ranked_df.where("_age = 1").drop("_age")

    def current_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows from the buckets that the given keys map to."""
        return self.read(
            self.stored.partitions_of(keys_df) if self.stored.partitions() else ()
        )

    def add(self, versions: DataFrame) -> set[str]:
        """Append row versions, compact where needed, and return the compacted buckets."""
        is_initial_load = not self.stored.partitions()
        self.stored.append(versions)
        to_compact = set() if is_initial_load else self.crowded_buckets()
        self.compact(to_compact)
        return to_compact

    def crowded_buckets(self) -> set[str]:
        """Return the buckets that have reached the compaction threshold.

        Files from the same write share a UUID in their names, so the number of distinct UUIDs is
        the number of writes since the last compaction.
        """
        spark = self.stored.table.spark
        bucket_col = self.stored.partitioning.column
        path = re.sub(
            r"[\\*?\[\]{}]",
            r"\\\g<0>",
            StorageDescriptor.of(spark, self.stored.name).folder,
        )
        files_df = (
            spark.read.format("binaryFile")
            .load(path, recursiveFileLookup=True)
            .select(
                F.regexp_extract("path", f"/{bucket_col}=([^/]+)/[^/]+$", 1).alias(
                    "bucket"
                ),
                F.regexp_extract("path", "/part-[0-9]+-([^/]{36})[^/]*$", 1).alias(
                    "write"
                ),
            )
        )
        counts_df = files_df.distinct().groupBy("bucket").count()
        return {
            value
            for value, _ in counts_df.where(F.col("count") >= self.crowded).collect()
        }

    def compact(self, buckets: Collection[str]) -> None:
        if buckets:
            key_counts = self.stored.key_counts(buckets, self.key)
            depths = {
                b: (n // self.rows_per_bucket).bit_length()
                for b, n in key_counts.items()
            }
            self.stored.split(depths, self.read(key_counts))
