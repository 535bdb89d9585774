"""Quarantine table holding copies of deliveries that can't be loaded, with the failure reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sheetdock.functions.times import utc_month
from sheetdock.operators.sheets import SHEET_KEY
from sheetdock.sources.files import FileStore
from sheetdock.warehouse.catalog import Warehouse

_QUARANTINE_SCHEMA = (
    "feed_id bigint, file_id bigint, folder string, file_name string, modified_at timestamp,"
    " fault string, missing_entry string, detail string, content binary"
)


class Quarantine:
    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.dated_table(
            "quarantine", _QUARANTINE_SCHEMA, month=utc_month("modified_at")
        )

    def add(self, store: FileStore, faults: DataFrame) -> None:
        """Copy files that failed validation into the quarantine, once per feed and file."""
        self.table.append(store.fetch(self.table.absent(faults, SHEET_KEY)))

    def read(self) -> DataFrame:
        return self.table.read()
