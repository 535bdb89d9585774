"""Manage catalog databases whose Parquet tables are stored under one root folder."""

from __future__ import annotations

import hashlib
import logging
import math
import re
import uuid
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from sheetdock.functions.sql import literal, quoted
from sheetdock.scratch import resolve_hadoop_path, new_scratch_folder
from sheetdock.session import run_in_parallel
from sheetdock.warehouse.buckets import MAX_BUCKETS, BucketSpec
from sheetdock.warehouse.locations import resolve_current_folder
from sheetdock.warehouse.tables import (
    BucketedTable,
    MergeTable,
    HiddenPartitioning,
    Table,
    VersionedTable,
)

log = logging.getLogger(__name__)

_BUCKET_COLUMN_PREFIX = "bucket_of_"
# A bucket starts at about 100 MB, which leaves room for the table to grow 30x.
_INITIAL_ROWS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 8


def to_identifier(text: str) -> str:
    """Convert text to a valid catalog identifier.

    Catalogs are case-insensitive, so a hash suffix keeps names like ``PRD`` and ``prd`` distinct.
    """
    if len(text) <= 64 and re.fullmatch("[a-z0-9]+(_[a-z0-9]+)*", text):
        return text
    slug = re.sub("[^a-z0-9]", "", text.lower())[:32]
    return f"x{slug}__{hashlib.sha256(text.encode()).hexdigest()[:12]}"


class Warehouse:
    """Provides access to tables, creating them on first use.

    Staging and target tables use one database per prefix, ``<db_prefix>_<name>``. All other tables
    use the database ``<name>``. Tables already registered in the catalog keep their location.
    Without a persistent metastore, tables are recovered from their folders under ``root``.

    ``buckets`` is the initial number of hash partitions for new keyed tables. By default, it is
    derived from the table's initial row count, or is one per core if that is unknown, as in a
    stream. Versioned tables and the targets of :mod:`sheetdock.warehouse.layers` split their
    buckets as they grow. For other tables, choose a count that keeps a bucket at a few gigabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "sheets",
        buckets: int | None = None,
    ):
        file_system, path = resolve_hadoop_path(spark, root)
        self.spark = spark
        self.root = file_system.makeQualified(path).toString()
        self.name = to_identifier(name)
        self.buckets = buckets
        self._databases: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, for a trial or ad hoc run."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}",
        )

    def database(self, db_prefix: str | None = None) -> str:
        database = (
            self.name
            if db_prefix is None
            else f"{to_identifier(db_prefix)}_{self.name}"
        )
        if database not in self._databases:
            location = literal(f"{self.root}/{database}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            self._databases.add(database)
        return database

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        db_prefix: str | None = None,
        dynamic_overwrite: bool = False,
        full_refresh: bool = False,
    ) -> Table:
        """Get or create a table with the given DDL schema. Partition columns move to the end.

        With ``full_refresh``, the catalog doesn't track the table's partitions, so a single
        location change replaces them all.
        """
        full_name, default_location = self._locate(name, db_prefix)
        if not self.spark.catalog.tableExists(full_name):
            location = resolve_current_folder(self.spark, default_location)
            file_system, path = resolve_hadoop_path(self.spark, location)
            has_files = file_system.exists(path)
            clauses = [
                f"CREATE TABLE IF NOT EXISTS {full_name} ({schema}) USING parquet"
            ]
            if dynamic_overwrite:
                clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            if partition_by:
                clauses.append(
                    f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
                )
            if has_files or location != default_location:
                clauses.append(f"LOCATION {literal(location)}")
            if partition_by and full_refresh:
                self._without_partition_lists.sql(" ".join(clauses))
            else:
                self.spark.sql(" ".join(clauses))
                if partition_by and has_files:
                    self.spark.catalog.recoverPartitions(full_name)
        return Table(self.spark, full_name, tuple(partition_by), default_location)

    @cached_property
    def _without_partition_lists(self) -> SparkSession:
        """A session with partition management off, isolated so concurrent jobs are unaffected."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        return session

    def merge_table(
        self,
        name: str,
        schema: str,
        partitioning: HiddenPartitioning,
        db_prefix: str | None = None,
    ) -> MergeTable:
        """Get or create a table updated by key and partitioned by a value the key determines."""
        schema = f"{schema}, {partitioning.column} {partitioning.data_type}"
        table = self.table(name, schema, [partitioning.column], db_prefix, True)
        return MergeTable(table, partitioning)

    def dated_table(self, name: str, schema: str, **partition: Column) -> MergeTable:
        """Get or create a table partitioned by one date expression, such as ``month=...``."""
        [(column, date_expr)] = partition.items()
        return self.merge_table(
            name, schema, HiddenPartitioning(column, "date", date_expr)
        )

    def bucket_count(self, first_rows: DataFrame | None = None) -> int:
        """Return the bucket count for a new table of roughly the size of ``first_rows``."""
        if self.buckets or first_rows is None:
            return self.buckets or self.spark.sparkContext.defaultParallelism
        num_buckets = math.ceil(first_rows.count() / _INITIAL_ROWS_PER_BUCKET)
        return min(max(num_buckets, _MIN_BUCKETS), MAX_BUCKETS)

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        db_prefix: str | None = None,
        first_rows: DataFrame | None = None,
    ) -> BucketedTable:
        """Get or create a table that is hash-partitioned into buckets by ``key``.

        ``first_rows`` is only counted to size a new table; it is not written.
        """
        num_buckets = self._stored_buckets(name, db_prefix) or self.bucket_count(
            first_rows
        )
        spec = BucketSpec(f"xxhash64({', '.join(key)})", num_buckets)
        partitioning = HiddenPartitioning(
            f"{_BUCKET_COLUMN_PREFIX}{num_buckets}", "int", spec.of_row()
        )
        table = self.merge_table(name, schema, partitioning, db_prefix).table
        return BucketedTable(table, partitioning, spec)

    def versioned_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        version: str,
        bucket_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Get or create the table ``<name>_versions`` and the view ``<name>``.

        The table is bucketed by its key or a subset of it. The view returns the latest row per
        key, which is the one with the highest value of the SQL expression ``version``.
        """
        table = self.keyed_table(f"{name}_versions", schema, bucket_by or key)
        columns = ", ".join(map(quoted, table.read().columns))
        rank = (
            f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {version} DESC)"
        )
        self.view(
            name,
            f"SELECT {columns} FROM (SELECT *, {rank} AS _age FROM {table.name}) WHERE _age = 1",
        )
        return VersionedTable(table, key, version)

    def view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.table_name(name)} AS {query}")

    def publish(
        self, name: str, df: DataFrame, db_prefix: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the table as a DataFrame."""
        schema = ", ".join(
            f"{quoted(column)} {data_type}" for column, data_type in df.dtypes
        )
        table = self.table(name, schema, db_prefix=db_prefix)
        table.overwrite(df)
        log.info("Wrote %s", table.name)
        return table.read()

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several tables in parallel."""
        writes = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, writes)))

    def read(self, name: str, db_prefix: str | None = None) -> DataFrame:
        """Read a table that was opened in this session or is registered in the metastore."""
        return self.spark.table(self.table_name(name, db_prefix))

    def table_name(self, name: str, db_prefix: str | None = None) -> str:
        """Return a table's qualified name in the catalog."""
        return self._locate(name, db_prefix)[0]

    def folder(self, name: str, db_prefix: str | None = None) -> str:
        """Return a table's default location, whether or not the table exists."""
        return self._locate(name, db_prefix)[1]

    def _locate(self, name: str, db_prefix: str | None) -> tuple[str, str]:
        database = self.database(db_prefix)
        name = to_identifier(name)
        return f"{database}.{name}", f"{self.root}/{database}/{name}"

    def _stored_buckets(self, name: str, db_prefix: str | None) -> int | None:
        """Return an existing table's initial bucket count, or None if not found.

        The count is encoded in the partition column's name, so it persists with the data.
        """
        full_name, location = self._locate(name, db_prefix)
        if self.spark.catalog.tableExists(full_name):
            names = self.spark.table(full_name).columns
        else:
            file_system, path = resolve_hadoop_path(self.spark, location)
            entries = file_system.listStatus(path) if file_system.exists(path) else []
            names = (entry.getPath().getName() for entry in entries)
        matches = (re.match(rf"{_BUCKET_COLUMN_PREFIX}(\d+)", name) for name in names)
        return next((int(match[1]) for match in matches if match), None)
