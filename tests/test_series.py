"""Check that sliced windows match native Spark windows and spread large groups across tasks."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetdock.operators import runs
from sheetdock.operators.series import (
    NearestNonNull,
    RunningSum,
    OrderedGroups,
    next_non_null,
    row_number,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: 50% one hot key, 10% null keys, and long runs of null values."""
    return spark.range(0, 20_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 997) END AS key",
        "id",
        "IF(id BETWEEN 3000 AND 17000 OR id % 3 = 0, NULL, id % 7) AS value",
    )


def annotate_with_series(df):
    value = F.col("value")
    return OrderedGroups.of(df, ["key"], ["id"]).annotate(
        number=row_number(),
        total=RunningSum(value),
        rest=RunningSum(value, backwards=True),
        before=NearestNonNull(value),
        after=next_non_null(value),
    )


def annotate_with_windows(df):
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("id")) for order in (F.asc, F.desc)
    )
    amount = F.coalesce("value", F.lit(0))
    preceding_frame = (Window.unboundedPreceding, -1)
    return df.select(
        "*",
        F.row_number().over(asc_window),
        F.sum(amount).over(asc_window),
        F.sum(amount).over(desc_window),
        F.last("value", True).over(asc_window.rowsBetween(*preceding_frame)),
        F.last("value", True).over(desc_window.rowsBetween(*preceding_frame)),
    )


def test_measures_match_native_window_functions(rows):
    assert_same_rows(
        annotate_with_series(rows).rows, collect_rows(annotate_with_windows(rows))
    )


def test_hot_key_is_distributed_across_slices(rows):
    sizes = (
        OrderedGroups.of(rows, ["key"], ["id"])
        .sliced.where("key = 'hot'")
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in collect_rows(sizes)) < 4000


def test_measures_exclude_filtered_out_rows(rows):
    filtered = (
        OrderedGroups.of(rows, ["key"], ["id"])
        .where("value = 3")
        .annotate(number=row_number())
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        filtered.rows, collect_rows(rows.where("value = 3").select("*", row_num))
    )


def test_task_retries_do_not_change_results(rows):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("This failure is made up for the test.")
            yield batch.slice(100)

    flaky_df = rows.mapInArrow(fail_first_attempt, rows.schema)
    assert_same_rows(
        annotate_with_series(flaky_df).rows, collect_rows(annotate_with_windows(rows))
    )


@pytest.mark.parametrize("page_size", [1, 7])
def test_row_count_anomalies_are_independent_of_page_size(
    spark, awkward_dir, page_size
):
    run_log = spark.read.parquet(f"{awkward_dir}/run_log.parquet")
    single_page_rows = collect_rows(runs.find_row_count_anomalies(run_log))
    assert single_page_rows
    assert_same_rows(
        runs.find_row_count_anomalies(run_log, page_size=page_size), single_page_rows
    )
