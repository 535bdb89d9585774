"""Cleaning and data quality checks for logged profit rows before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetdock.operators import logged_rows, profit
from sheetdock.plans.dataset import Dataset
from sheetdock.sources.inputs import read_input
from sheetdock.warehouse import Warehouse


def clean_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty strings in the logged rows to null and drop blank rows."""
    return logged_rows.clean_rows(read_input(spark, data_dir, "sheet_rows"))


def cast_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast logged rows to the staging schema. Invalid values become null; their rows are kept."""
    return logged_rows.cast_and_deduplicate(
        read_input(spark, data_dir, "sheet_rows")
    ).drop("feed_id")


def cast_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write values that fail to cast to ``cast_rejects`` so the sender can correct them."""
    data = Dataset(spark, data_dir, warehouse)
    rejects = logged_rows.find_cast_failures(data.table("sheet_rows"))
    return data.warehouse.publish("cast_rejects", rejects)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's text columns for completeness, cardinality, padding and length."""
    return logged_rows.profile_columns(read_input(spark, data_dir, "sheet_rows"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, per month and overall."""
    return logged_rows.estimate_cardinalities(read_input(spark, data_dir, "sheet_rows"))


def duplicate_stage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a sheet and report whether their values conflict."""
    return logged_rows.find_duplicate_keys(read_input(spark, data_dir, "sheet_rows"))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's actual row count with the count in the run log."""
    data = Dataset(spark, data_dir)
    return logged_rows.compare_counts_with_run_log(
        data.table("sheet_rows"), data.table("run_log")
    )


def reconcile_stage_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's latest run with the target by month to find unapplied changes."""
    data = Dataset(spark, data_dir)
    staged = logged_rows.get_latest_run_rows(data.table("sheet_rows"))
    return profit.reconcile_totals(staged, data.table("profit_facts"))
