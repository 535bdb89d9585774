"""Clean, cast and validate the customer-profit rows that earlier runs logged as text.

The log may contain duplicates with the same ``run_id`` and ``row_no``; these always count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.functions.convert import conversion_fails_sql
from sheetdock.functions.times import utc_month
from sheetdock.operators import cleaning
from sheetdock.operators.joins import join_summary
from sheetdock.sources.layouts import CUSTOMER_PROFIT

LINEAGE_COLUMNS = ["run_id", "row_no", "feed_id", "read_at"]
VALUE_COLUMNS = CUSTOMER_PROFIT.names
TEXT_COLUMNS = [*VALUE_COLUMNS, "remark"]
# The business key of a row, and the measures recorded for that key.
ROW_KEY = ["feed_id", "account_no", "product_line", "fiscal_month", "country"]
MEASURE_COLUMNS = [name for name in VALUE_COLUMNS if name not in ROW_KEY]
HAS_ROW_KEY = " AND ".join(f"{name} IS NOT NULL" for name in ROW_KEY)

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def clean_rows(sheet_rows: DataFrame) -> DataFrame:
    """Drop blank rows, convert empty strings to null and deduplicate."""
    non_blank_rows = cleaning.drop_blank_rows(sheet_rows, TEXT_COLUMNS)
    return (
        cleaning.empty_to_null(non_blank_rows, TEXT_COLUMNS).drop("read_at").distinct()
    )


def cast_rows(sheet_rows: DataFrame) -> DataFrame:
    """Cast non-blank rows to their staging types. This is stateless and needs no shuffle."""
    non_blank_rows = cleaning.drop_blank_rows(sheet_rows, TEXT_COLUMNS).select(
        *LINEAGE_COLUMNS, *VALUE_COLUMNS
    )
    return cleaning.cast_by_position(
        non_blank_rows, CUSTOMER_PROFIT, carry=LINEAGE_COLUMNS
    )


def cast_and_deduplicate(sheet_rows: DataFrame) -> DataFrame:
    """Cast non-blank rows to their staging types and deduplicate them."""
    return cast_rows(sheet_rows).drop("read_at").distinct()


def get_latest_run_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the typed rows of each feed's latest run, or none if all of its rows are blank."""
    latest_runs = sheet_rows.groupBy("feed_id").agg(
        F.expr("max(struct(read_at, run_id)).run_id AS run_id")
    )
    return cast_and_deduplicate(
        sheet_rows.join(latest_runs, ["feed_id", "run_id"], "left_semi")
    )


def find_cast_failures(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per value that casting would turn into null. Only failures are shuffled."""
    typed_columns = [c for c in CUSTOMER_PROFIT.columns if c.data_type != "string"]
    id_columns = ["run_id", "row_no", "feed_id"]
    failure_exprs = (
        f"IF({conversion_fails_sql(name, dtype)}, {name}, NULL) {name}"
        for name, dtype, _ in typed_columns
    )
    failed_values = sheet_rows.selectExpr(*id_columns, *failure_exprs)
    stack_args = ", ".join(
        f"'{name}', '{dtype}', {name}" for name, dtype, _ in typed_columns
    )
    unpivoted = failed_values.selectExpr(
        *id_columns,
        f"stack({len(typed_columns)}, {stack_args}) AS (column_name, data_type, raw_text)",
    )
    return (
        unpivoted.where("raw_text IS NOT NULL")
        .select("run_id", "row_no", "column_name", "feed_id", "data_type", "raw_text")
        .distinct()
    )


def find_duplicate_keys(sheet_rows: DataFrame) -> DataFrame:
    """Find row keys that are duplicated within a run and count their distinct variants.

    Duplicates are rare, so a first pass over only the key hashes selects the candidate rows.
    """
    key_columns = ["run_id", *ROW_KEY]
    rows = (
        cast_rows(sheet_rows)
        .where(HAS_ROW_KEY)
        .withColumn("hash", F.xxhash64(*key_columns))
    )
    hash_summary = rows.groupBy("hash").agg(
        F.expr("min(row_no) < max(row_no) AS is_repeated")
    )
    variants = (
        join_summary(rows, hash_summary.where("is_repeated"), ["hash"], "left_semi")
        .select(*key_columns, *MEASURE_COLUMNS, "row_no")
        .distinct()
        .groupBy(*key_columns, *MEASURE_COLUMNS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(row_no) AS first_row_no"),
            F.expr("max(row_no) AS last_row_no"),
        )
    )
    return (
        variants.groupBy(*key_columns)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_variants"),
            F.expr("min(first_row_no) AS first_row_no"),
            F.expr("max(last_row_no) AS last_row_no"),
        )
        .where("n_rows > 1")
    )


def profile_columns(sheet_rows: DataFrame) -> DataFrame:
    """Profile each feed's text columns: completeness, cardinality, padding, length and mode."""
    column_key = ["feed_id", "column_name"]
    frequencies = (
        clean_rows(sheet_rows)
        .unpivot("feed_id", TEXT_COLUMNS, "column_name", "value")
        .groupBy(*column_key, "value")
        .agg(F.count("*").alias("n"))
    )
    stats = frequencies.groupBy(*column_key).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value IS NULL, 0, n)) AS n_filled"),
        F.expr("count(value) AS n_distinct"),
        F.expr("sum(IF(value != trim(value), n, 0)) AS n_padded"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(
            "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return stats.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
    )


def estimate_cardinalities(sheet_rows: DataFrame) -> DataFrame:
    """Estimate each value column's distinct count per month and overall (null ``read_month``).

    One pass builds a HyperLogLog sketch per month and column; the overall estimate merges them.
    """
    sketches = sheet_rows.groupBy(utc_month("read_at").alias("month")).agg(
        *(
            F.expr(f"hll_sketch_agg(nullif({n}, ''), {_HLL_LG_CONFIG_K}) AS {n}")
            for n in VALUE_COLUMNS
        )
    )
    column_sketches = sketches.unpivot("month", VALUE_COLUMNS, "column_name", "sketch")
    period_sketches = column_sketches.selectExpr(
        "*", "explode(array(month, NULL)) AS read_month"
    )
    # Ensure that every column gets an overall row, even if the log is empty.
    all_columns = sheet_rows.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(VALUE_COLUMNS)).alias("column_name")
    )
    return (
        period_sketches.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name", "read_month")
        .agg(
            F.expr(
                "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS approx_distinct"
            )
        )
    )


def compare_counts_with_run_log(sheet_rows: DataFrame, run_log: DataFrame) -> DataFrame:
    """Reconcile each run's stored row count with the count reported in the run log."""
    rows = sheet_rows.select(
        "run_id", "row_no", cleaning.is_blank(TEXT_COLUMNS).alias("is_blank")
    )
    by_run = rows.distinct().groupBy("run_id")
    actual_counts = by_run.agg(
        F.expr("count_if(NOT is_blank) AS found_rows"),
        F.expr("count_if(is_blank) AS blank_rows"),
    )
    logged_counts = run_log.groupBy("run_id").agg(
        F.max("row_count").alias("logged_rows")
    )
    return actual_counts.join(logged_counts, "run_id", "left").selectExpr(
        "*",
        """CASE WHEN logged_rows IS NULL THEN 'not_logged'
                WHEN found_rows < logged_rows THEN 'short'
                WHEN found_rows = logged_rows THEN 'equal'
                ELSE 'over' END AS verdict""",
    )
