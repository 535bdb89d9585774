"""Streaming jobs that update a profit target table from workbooks or logged rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheetdock.functions.outcomes import has_deployed_script
from sheetdock.functions.sql import quoted
from sheetdock.functions.times import utc_month
from sheetdock.operators import deliveries, logged_rows, profit, sheets
from sheetdock.operators.logged_rows import HAS_ROW_KEY, ROW_KEY
from sheetdock.operators.sheets import LOAD_SETTINGS, SHEET_KEY
from sheetdock.scratch import materialize
from sheetdock.session import run_in_parallel
from sheetdock.sources.files import FileTable
from sheetdock.sources.layouts import CUSTOMER_PROFIT, StageLayout
from sheetdock.streaming.runner import start
from sheetdock.warehouse import Warehouse
from sheetdock.warehouse.catalog import to_identifier
from sheetdock.warehouse.quarantine import Quarantine


class WorkbookStream:
    """Loads one target from incoming files, using the latest loadable file for each feed.

    A file's rows are appended to ``live_<target>_rows``. The file is then recorded as its feed's
    current file in ``live_<target>_files``, which switches the view ``live_<target>`` to its rows,
    even if it has none. An interrupted batch is safe to retry. Rows from superseded files are
    removed during bucket compaction. Files that can't be loaded are quarantined.
    """

    def __init__(self, warehouse: Warehouse, feeds: DataFrame, layout: StageLayout):
        self.warehouse = warehouse
        self.layout = layout
        self._layouts = {layout.target: layout}
        is_eligible = (feeds.target_table == layout.target) & has_deployed_script()
        self.feeds = feeds.where(is_eligible).select(*LOAD_SETTINGS)
        self.quarantine = Quarantine(warehouse)
        self.name = f"live_{layout.target}"
        columns = ["feed_id", "row_no", "file_id", *map(quoted, layout.names)]
        self.rows = warehouse.keyed_table(
            f"{self.name}_rows",
            f"feed_id bigint, row_no int, file_id bigint, {layout.ddl}",
            ["feed_id"],
        )
        self.loaded_files = warehouse.versioned_table(
            f"{self.name}_files",
            "feed_id bigint, file_id bigint, file_name string, modified_at timestamp, turn bigint",
            ["feed_id"],
            "turn",
        )
        join_clause = (
            f"{warehouse.table_name(f'{self.name}_files')} USING (feed_id, file_id)"
        )
        warehouse.view(
            self.name,
            f"SELECT {', '.join(columns)} FROM {self.rows.name} SEMI JOIN {join_clause}",
        )

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        incoming_df = deliveries.filter_deliverable_files(
            FileTable(files).with_length()
        )
        return start(
            incoming_df, self.warehouse, to_identifier(self.name), self.merge, interval
        )

    def merge(self, files: DataFrame) -> None:
        store = FileTable(files)
        deliveries_df = materialize(deliveries.get_all_deliveries(self.feeds, store))
        headers = materialize(
            sheets.validate_sheet_headers(store, deliveries_df, self._layouts)
        )
        faults = headers.where("fault IS NOT NULL")
        tasks = [
            partial(self._load, store, headers),
            partial(self.quarantine.add, store, faults),
        ]
        run_in_parallel(self.warehouse.spark, tasks)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def _load(self, store: FileTable, headers: DataFrame) -> None:
        """Decode and load only the files that supersede their feed's current file."""
        sort_key = deliveries.newest_first_sort_key()
        candidates = sheets.get_latest_loadable_files(headers).withColumn(
            "age", sort_key
        )
        current_df = self.loaded_files.current_near(headers)
        newer_files = materialize(
            candidates.join(
                current_df.select("feed_id", "turn", sort_key.alias("current_age")),
                "feed_id",
                "left",
            )
            .where("current_age IS NULL OR age < current_age")
            .selectExpr(*headers.columns, "coalesce(turn, 0) + 1 AS turn")
        )
        decoded_sheets = sheets.decode_validated_sheets(
            store, newer_files, self._layouts
        )
        rows = materialize(sheets.build_staging_rows(decoded_sheets, self.layout))
        self.rows.append_new(rows, [*SHEET_KEY, "row_no"])
        self.loaded_files.stored.append(newer_files)

        if to_compact := self.loaded_files.crowded_buckets():
            # Keep rows in their root buckets, since the view would show duplicates during a split.
            buckets = {
                str(self.rows.buckets.outermost(int(bucket))) for bucket in to_compact
            }
            files = self.loaded_files.read(buckets).select(*SHEET_KEY)
            self.rows.overwrite_partitions(
                self.rows.read(buckets).join(files, SHEET_KEY, "left_semi")
            )
            self.loaded_files.compact(to_compact)


class UpsertStream:
    """Cleans, casts and upserts logged rows into ``live_profit_facts``, one row per key.

    Writes are append-only. Each row stores its read time and the view returns the latest version,
    so a late-arriving run never overrides newer data. Rows with an incomplete key are written to
    ``live_rows_without_key``.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        lineage_ddl = "run_id bigint, read_at timestamp, row_no int"
        schema = f"feed_id bigint, {CUSTOMER_PROFIT.ddl}, {lineage_ddl}"
        version = f"struct({', '.join(profit.VERSION_ORDER)})"
        self.target = warehouse.versioned_table(
            "live_profit_facts", schema, ROW_KEY, version
        )
        self.rejects = warehouse.dated_table(
            "live_rows_without_key", schema, month=utc_month("read_at")
        )

    def start(
        self, sheet_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        typed_df = logged_rows.cast_rows(sheet_rows)
        return start(
            typed_df, self.warehouse, "live_profit_facts", self.merge, interval
        )

    def merge(self, df: DataFrame) -> None:
        valid_df = df.where(HAS_ROW_KEY)
        rejected_df = df.where(f"NOT ({HAS_ROW_KEY})").distinct()
        latest_df = profit.get_latest_per_key(valid_df, ROW_KEY, profit.VERSION_ORDER)
        tasks = [
            partial(self.target.add, latest_df),
            partial(self.rejects.append_new, rejected_df, ["run_id", "row_no"]),
        ]
        run_in_parallel(self.warehouse.spark, tasks)

    def read(self) -> DataFrame:
        return self.target.read().drop("row_no")
