"""Staging loads for workbooks, and target loads that further transform the staged rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.functions import names
from sheetdock.functions.outcomes import SOURCE_MISSING
from sheetdock.functions.sql import literal, quoted
from sheetdock.functions.times import utc_day
from sheetdock.operators import changes, cleaning, deliveries, profit, sheets
from sheetdock.operators.sheets import LOAD_SETTINGS, SHEET_KEY
from sheetdock.plans.dataset import Dataset
from sheetdock.scratch import materialize, scratch_scope
from sheetdock.session import run_in_parallel
from sheetdock.sources.files import FileStore, FileTable
from sheetdock.sources.layouts import LINEAGE_SCHEMA, Layouts, StageColumn, StageLayout
from sheetdock.sources.scan import LOAD_REGION, Region
from sheetdock.sources.spreadsheet import read_sheet
from sheetdock.warehouse import Warehouse, staging
from sheetdock.warehouse.destinations import Destination, Failures, destinations
from sheetdock.warehouse.staging import StageTable
from sheetdock.warehouse.tables import Table

DEFAULT_RESTORE_DAY = date(2024, 1, 20)


def stage_sheet(
    files: FileTable,
    sheet_name: str,
    column_list: str | Sequence[str],
    table_name: str,
    cell_range: str | Region = LOAD_REGION,
) -> int:
    """Load one sheet from the given workbooks into an existing table and return the row count.

    The listed columns are mapped to the table schema by position and cast to its types. The table
    is overwritten even if the input is empty; partitioned tables use dynamic partition overwrite.
    File, column and table errors are raised before the table is modified.
    """
    table = Table.existing(files.files.sparkSession, table_name)
    layout = StageLayout(
        table_name, tuple(StageColumn(*c) for c in table.read().dtypes)
    )
    entries = cleaning.parse_column_list(column_list)
    with scratch_scope(table.spark):
        sheet_df = read_sheet(
            files, sheet_name, cell_range, [e for e in entries if e != "*"]
        )
        selected_df = cleaning.select_columns(
            cleaning.strip_header_dots(sheet_df), entries
        )
        table.overwrite_partitions(cleaning.cast_by_position(selected_df, layout))
        return sheet_df.count()


def stage_feeds(
    warehouse: Warehouse,
    layouts: Layouts,
    feeds: DataFrame,
    store: FileStore,
    region: Region = LOAD_REGION,
) -> dict[Destination, StageTable]:
    """Overwrite staging tables with each feed's latest workbook and return the loaded tables.

    A feed defines the files, sheet, column list, database prefix and target. ``stage_report`` gets
    one row per feed: the row count and the number of non-empty ``cells_outside`` the region, or
    the failed file and its error. Tables with no loadable workbook are truncated.
    """
    with scratch_scope(warehouse.spark):
        settings = feeds.select(*LOAD_SETTINGS, "db_prefix")
        latest_deliveries = materialize(
            deliveries.get_latest_deliveries(settings, store)
        )
        files = staging.fetch(store, latest_deliveries.where("file_id IS NOT NULL"))
        decoded = staging.decode(layouts, files, region)
        outcomes = sheets.summarize_sheet_outcomes(
            decoded.select("feed_id", *staging.OUTCOME)
        )
        report = latest_deliveries.join(outcomes, "feed_id", "left").select(
            *SHEET_KEY,
            names.file_path().alias("file_path"),
            "row_count",
            "cells_outside",
            F.expr(f"IF(file_id IS NULL, '{SOURCE_MISSING}', fault) AS fault"),
            "detail",
        )

        def overwrite_all() -> Failures:
            all_tables = staging.tables_of(feeds, layouts)
            return staging.overwrite_stages(warehouse, layouts, decoded, all_tables)

        steps = [
            overwrite_all,
            partial(destinations, decoded.where("fault IS NULL")),
            partial(warehouse.publish, "stage_report", report),
        ]
        failures, loaded, _ = run_in_parallel(warehouse.spark, steps)
    if failures:
        raise RuntimeError(f"These staging tables could not be written: {failures}")
    return {
        dest: StageTable(warehouse, dest.db_prefix, layouts[dest.target_table])
        for dest in loaded
    }


def _stage_targets(data: Dataset, *targets: str) -> list[DataFrame]:
    """Stage the targets' feeds and read back each target's rows, unioned across databases."""
    tables = stage_feeds(
        data.warehouse, data.layouts, data.feeds_of(*targets), data.drop_files
    )

    def read_staged_rows(target: str) -> DataFrame:
        staged_dfs = [
            table.read().withColumn("db_prefix", F.lit(dest.db_prefix))
            for dest, table in tables.items()
            if dest.target_table == target
        ]
        if not staged_dfs:
            schema = f"{LINEAGE_SCHEMA}, {data.layouts[target].ddl}, db_prefix string"
            return data.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, staged_dfs)

    return [read_staged_rows(target) for target in targets]


def sheet_to_stage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each profit feed's latest workbook and return the staged rows."""
    data = Dataset(spark, data_dir, warehouse)
    [staged] = _stage_targets(data, data.profit_layout.target)
    return staged.drop("file_id", "db_prefix")


def stage_all_targets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage all targets in one run and profile each column of the loaded tables."""
    data = Dataset(spark, data_dir, warehouse)
    tables = stage_feeds(data.warehouse, data.layouts, data.feeds, data.drop_files)
    column_key = ["db_prefix", "target_table", "column_name"]

    def unpivot_table(dest: Destination) -> DataFrame:
        layout = data.layouts[dest.target_table]
        pairs = ", ".join(
            f"{literal(c.name)}, {_canonical_text_sql(c)}" for c in layout.columns
        )
        stack_expr = f"stack({len(layout.columns)}, {pairs}) AS (column_name, value)"
        return tables[dest].read().selectExpr(*map(literal, dest), stack_expr, "1 AS n")

    # Add a placeholder row per column so tables loaded from header-only sheets are profiled too.
    all_columns = [
        (*dest, name)
        for dest in tables
        for name in data.layouts[dest.target_table].names
    ]
    placeholders = spark.range(0, 1, numPartitions=1).selectExpr(
        f"""inline(CAST(array({", ".join(f"({', '.join(map(literal, c))})" for c in all_columns)})
            AS array<struct<db_prefix: string, target_table: string, column_name: string>>))""",
        "string(NULL) AS value",
        "0 AS n",
    )
    all_values = reduce(DataFrame.union, map(unpivot_table, tables), placeholders)
    frequencies = all_values.groupBy(*column_key, "value").agg(F.sum("n").alias("n"))
    return frequencies.groupBy(*column_key).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value IS NULL, 0, n)) AS n_filled"),
        F.expr("count(value) AS n_distinct"),
    )


def _canonical_text_sql(column: StageColumn) -> str:
    """Return SQL that casts a column to strings that are equal if and only if the values are."""
    name = quoted(column.name)
    # Adding zero normalizes -0.0 to 0.0; epoch microseconds are unambiguous across DST changes.
    expr_by_type = {
        "double": f"{name} + 0d",
        "float": f"{name} + 0d",
        "timestamp": f"unix_micros({name})",
    }
    return f"string({expr_by_type.get(column.data_type, name)})"


def promote_plan_unpivot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the plan sheets, unpivot their month columns and publish one row per month."""
    data = Dataset(spark, data_dir, warehouse)
    [staged] = _stage_targets(data, "volume_plan")
    return data.warehouse.publish(
        "monthly_volume_plan", profit.unpivot_monthly_plan(staged)
    )


def promote_overhead_allocation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage overhead and profit sheets, and allocate each country's monthly overhead by revenue."""
    data = Dataset(spark, data_dir, warehouse)
    overhead, revenue = _stage_targets(data, "overhead_cost", data.profit_layout.target)
    allocated = profit.allocate_overhead(overhead, revenue)
    return data.warehouse.publish("allocated_overhead", allocated)


def backfill_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill ``profit_history`` from all pending profit workbooks, with row-level lineage.

    Consecutive byte-identical files are deduplicated and already loaded rows are skipped.
    Files that can't be loaded are listed in ``backfill_rejects``.
    """
    data = Dataset(spark, data_dir, warehouse)
    layout = data.profit_layout
    store = data.drop_files
    schema = f"{LINEAGE_SCHEMA}, delivered_on date, {layout.ddl}"
    watches = deliveries.build_drop_folder_watches(
        data.feeds_of(layout.target).select(*LOAD_SETTINGS)
    )
    with scratch_scope(spark):
        listing = deliveries.filter_deliverable_files(store.listing(digests=True))
        selected_files = materialize(deliveries.matches(watches, listing))
        validated = materialize(
            sheets.validate_for_load(
                sheets.read_sheets(store, selected_files), data.layouts
            )
        )
        headers = sheets.get_sheet_headers(validated)
        history = data.warehouse.keyed_table(
            "profit_history",
            schema,
            SHEET_KEY,
            first_rows=sheets.build_staging_rows(validated, layout),
        )

        def load_new_rows() -> None:
            loadable = headers.where("fault IS NULL")
            files = loadable.select(*SHEET_KEY, "file_name", "modified_at", "digest")
            deduplicated = validated.join(
                changes.drop_consecutive_duplicates(files).select(*SHEET_KEY),
                SHEET_KEY,
                "left_semi",
            )
            with_delivery_date = deduplicated.withColumn(
                "delivered_on", utc_day("modified_at")
            )
            rows = sheets.build_staging_rows(
                with_delivery_date, layout, [*SHEET_KEY, "delivered_on"]
            )
            row_key = [*SHEET_KEY, "row_no"]
            history.append(
                rows.join(
                    history.stored_near(headers).select(*row_key), row_key, "left_anti"
                )
            )

        rejects = headers.where("fault IS NOT NULL").select(
            *SHEET_KEY, "fault", "detail"
        )
        publish_rejects = partial(data.warehouse.publish, "backfill_rejects", rejects)
        run_in_parallel(spark, [load_new_rows, publish_rejects])
    return history.read()


def restore_from_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    day: date = DEFAULT_RESTORE_DAY,
) -> DataFrame:
    """Restore the profit target as of ``day`` from the archive into ``restored_profit``.

    Uses each feed's latest loadable copy on or before that day, skipping corrupt copies. Feeds
    with no loadable copy are listed in ``unrestored_feeds``. The archive is not modified.
    """
    data = Dataset(spark, data_dir, warehouse)
    layout = data.profit_layout
    store = data.archive_files
    feeds = data.feeds_of(layout.target).select(*LOAD_SETTINGS, "env")
    archived_files = store.listing().where(utc_day("modified_at") <= day).drop("length")
    with scratch_scope(spark):
        selected_files = materialize(
            deliveries.matches(deliveries.build_archive_watches(feeds), archived_files)
        )
        validated = materialize(
            sheets.validate_sheet_headers(store, selected_files, data.layouts)
        )
        latest_files = materialize(sheets.get_latest_loadable_files(validated))
        latest_sheets = sheets.decode_validated_sheets(
            store, latest_files, data.layouts
        )
        rows = sheets.build_staging_rows(latest_sheets, layout).selectExpr(
            "feed_id", "row_no", "file_id AS archive_id", *map(quoted, layout.names)
        )
        restore_status = validated.groupBy("feed_id").agg(
            F.expr("bool_or(fault IS NULL) AS is_restored")
        )
        unrestored = (
            feeds.join(restore_status, "feed_id", "left")
            .where("is_restored IS NOT TRUE")
            .selectExpr(
                "feed_id",
                "IF(is_restored IS NULL, 'no_copy', 'none_loadable') AS reason",
            )
        )
        published = data.warehouse.publish_all(
            restored_profit=rows, unrestored_feeds=unrestored
        )
    return published["restored_profit"]
