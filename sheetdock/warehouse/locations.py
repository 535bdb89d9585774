"""Overwrite a table atomically by writing to a standby folder and swapping locations.

A table alternates between two folders, ``<folder>`` and ``<folder>.second``. The inactive one backs
the table ``<name>__standby``, so new rows are written by a regular insert, with its validation and
in the table's format. The two tables then swap locations. A failed write never affects the current
data, and in-flight queries can finish because the old files are retained until the next overwrite.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from sheetdock.functions.sql import literal, quoted
from sheetdock.scratch import resolve_hadoop_path
from sheetdock.warehouse.records import write_text

_FORMATS = ("parquet", "orc", "json", "csv")
_SECONDARY_SUFFIX = ".second"
# The pointer file records the active folder for non-persistent catalogs. An empty file means the
# primary folder, so even a partially written pointer resolves to one of two complete folders.
_POINTER_SUFFIX = ".current"


def resolve_current_folder(spark: SparkSession, primary_folder: str) -> str:
    """Return the active data folder of the table that was created in ``primary_folder``."""
    file_system, pointer = resolve_hadoop_path(spark, primary_folder + _POINTER_SUFFIX)
    is_secondary = (
        file_system.exists(pointer) and file_system.getFileStatus(pointer).getLen() > 0
    )
    return primary_folder + _SECONDARY_SUFFIX * is_secondary


class StorageDescriptor(NamedTuple):
    """A table's storage metadata from the catalog."""

    database: str
    table: str
    folder: str
    is_managed: bool
    is_one_folder: bool
    """Whether ``folder`` alone locates the data; catalog-tracked partitions have their own paths."""

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> StorageDescriptor:
        [(metadata_json,)] = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
        metadata = json.loads(metadata_json)
        is_file_source = (
            metadata["catalog_name"] == "spark_catalog"
            and metadata.get("provider") in _FORMATS
        )
        return cls(
            ".".join(map(quoted, metadata["namespace"])),
            metadata["table_name"],
            metadata.get("location", ""),
            metadata["type"] == "MANAGED",
            is_file_source and "partition_provider" not in metadata,
        )

    def can_move(self, default_location: str | None) -> bool:
        """Return whether the table can be relocated, given its default warehouse location."""
        return self.is_one_folder and (
            self.is_managed
            or self.folder.removesuffix(_SECONDARY_SUFFIX) == default_location
        )


@contextmanager
def standby_table(spark: SparkSession, storage: StorageDescriptor) -> Iterator[str]:
    """Yield the name of a standby table to overwrite, then swap it in if the block succeeds."""
    name, standby = (
        f"{storage.database}.{quoted(storage.table + s)}" for s in ("", "__standby")
    )
    primary = storage.folder.removesuffix(_SECONDARY_SUFFIX)
    standby_folder = primary + _SECONDARY_SUFFIX * (storage.folder == primary)
    if spark.catalog.tableExists(standby):
        existing = StorageDescriptor.of(spark, standby)
        if existing.is_managed or existing.folder not in (
            storage.folder,
            standby_folder,
        ):
            raise ValueError(
                f"{name} can't be replaced, as {standby} is someone else's table."
            )
        spark.sql(f"DROP TABLE {standby}")
    spark.sql(f"CREATE TABLE {standby} LIKE {name} LOCATION {literal(standby_folder)}")
    yield standby
    write_text(
        spark,
        primary + _POINTER_SUFFIX,
        standby_folder.removeprefix(primary),
        overwrite=True,
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(standby_folder)}")
    spark.sql(f"ALTER TABLE {standby} SET LOCATION {literal(storage.folder)}")
