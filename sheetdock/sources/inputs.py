"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FILE_SCHEMA = "folder string, file_name string, modified_at timestamp, content binary"

SCHEMAS = {
    # Configuration for each recurring load.
    "feeds": (
        "feed_id bigint, env string, db_prefix string, base_path string, file_pattern string,"
        " sheet_name string, column_list string, target_table string, load_script string,"
        " email_to string, email_cc string"
    ),
    # Column definitions for each target's staging table.
    "stage_columns": (
        "target_table string, ordinal int, column_name string, data_type string,"
        " is_partition boolean"
    ),
    # Pending files in the feeds' drop folders, and files archived by previous loads.
    "drop_files": f"file_id bigint, {_FILE_SCHEMA}",
    "archive_files": f"archive_id bigint, {_FILE_SCHEMA}",
    # HTTP responses from the remote document store.
    "downloads": (
        "download_id bigint, feed_id bigint, file_name string, remote_url string,"
        " fetched_at timestamp, http_status int, body binary"
    ),
    # Captured output of folder listings.
    "listing_lines": "listing_id bigint, line_no int, line_text string",
    # Step results and return codes from previous runs.
    "run_log": (
        "run_id bigint, feed_id bigint, started_at timestamp, ended_at timestamp, os_user string,"
        " file_path string, same_checksum boolean, row_count bigint, stage_rc int, target_rc int"
    ),
    # Raw customer-profit rows from previous runs, before cleaning.
    "sheet_rows": (
        "run_id bigint, row_no int, feed_id bigint, read_at timestamp, account_no string,"
        " product_line string, fiscal_month string, invoices string, volume_mt string,"
        " revenue string, cost string, is_export string, country string, remark string"
    ),
    # Snapshot of the customer-profit target before the next load.
    "profit_facts": (
        "feed_id bigint, account_no string, product_line string, fiscal_month date, invoices int,"
        " volume_mt double, revenue decimal(18,2), cost decimal(18,2), is_export boolean,"
        " country string, loaded_by string"
    ),
    # Customer master data.
    "accounts": "account_no string, account_name string, segment string, home_country string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read input table ``name`` from Parquet, or from a path ending in ``.csv`` or ``.json``."""
    reader = spark.read.schema(SCHEMAS[name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return (
        reader.json(path, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )


def read_input_stream(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: str | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of input table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)
