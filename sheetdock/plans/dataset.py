"""The inputs of a job and the warehouse it writes to."""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sheetdock.sources.files import FileTable
from sheetdock.sources.inputs import read_input
from sheetdock.sources.layouts import (
    CUSTOMER_PROFIT,
    Layouts,
    StageLayout,
    stage_layouts,
)
from sheetdock.warehouse import Warehouse


class Dataset:
    """The input tables in one directory. Tables and the warehouse are initialized lazily."""

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._warehouse = warehouse
        self._lock = threading.Lock()

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def warehouse(self) -> Warehouse:
        with self._lock:
            self._warehouse = self._warehouse or Warehouse.scratch(self.spark)
        return self._warehouse

    @cached_property
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    def feeds_of(self, *targets: str) -> DataFrame:
        return self.feeds.where(self.feeds.target_table.isin(*targets))

    @cached_property
    def layouts(self) -> Layouts:
        return stage_layouts(self.table("stage_columns"))

    @property
    def profit_layout(self) -> StageLayout:
        return self.layouts[CUSTOMER_PROFIT.target]

    @cached_property
    def drop_files(self) -> FileTable:
        return FileTable(self.table("drop_files"))

    @cached_property
    def archive_files(self) -> FileTable:
        return FileTable.of_archive(self.table("archive_files"))

    @property
    def listings_with_digests(self) -> tuple[DataFrame, DataFrame]:
        """Return the listings of pending and archived files, including content digests."""
        return self.drop_files.listing(digests=True), self.archive_files.listing(
            digests=True
        )
