"""Check that physical plans scale, with auto-broadcast disabled to simulate very large tables."""

import inspect
import re

import pytest

from sheetdock import FileTable, FolderTree
from sheetdock.operators import deliveries, profit, sheets
from sheetdock.operators.bloom import BloomFilter
from sheetdock.operators.joins import join_summary
from sheetdock.operators.logged_rows import cast_rows
from sheetdock.plans import logged_rows, workbooks
from sheetdock.plans.registry import JOBS
from sheetdock.session import session_settings
from sheetdock.sources.inputs import read_input
from tests.books import build_workbook
from tests.compare import collect_rows

REPORT_JOBS = [
    job for job in JOBS.values() if "warehouse" not in inspect.signature(job).parameters
]


@pytest.fixture(autouse=True)
def large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))


@pytest.mark.parametrize("report", REPORT_JOBS, ids=lambda report: report.__name__)
def test_reports_avoid_cross_joins_and_single_partition_stages(
    spark, awkward_dir, report
):
    plan = get_executed_plan(report(spark, awkward_dir))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
        "Limit ",
    ):
        assert operator not in plan.replace("WindowGroupLimit", "")


@pytest.mark.parametrize(
    "report",
    [
        workbooks.xlsx_cell_range,
        workbooks.xlsx_header_schema,
        workbooks.xlsx_text_cells,
    ],
)
def test_decoded_rows_are_not_shuffled(spark, awkward_dir, report):
    post_scan_plan, _ = get_executed_plan(report(spark, awkward_dir)).split(
        "MapInArrow"
    )
    assert "Exchange" not in post_scan_plan


def test_folder_listing_does_not_read_file_content(spark, tmp_path):
    [read_schema] = get_read_schemas(
        FileTable.from_path(spark, str(tmp_path)).listing()
    )
    assert "content" not in read_schema


def test_cardinality_estimates_prune_unused_columns(spark, awkward_dir):
    [read_schema] = get_read_schemas(
        logged_rows.approx_column_cardinality(spark, awkward_dir)
    )
    assert "remark" not in read_schema and "run_id" not in read_schema


def find_file_content_shuffles(df) -> list[str]:
    """Return the plan subtree of each exchange that carries binary file content."""

    def walk(node):
        yield node
        children = node.children()
        for i in range(children.size()):
            yield from walk(children.apply(i))

    nodes = walk(df._jdf.queryExecution().executedPlan().initialPlan())
    exchanges = (node for node in nodes if "Exchange" in node.nodeName())
    return [
        node.toString()
        for node in exchanges
        if "binary" in node.schema().catalogString()
    ]


def test_file_content_is_filtered_first_and_shuffled_at_most_once(
    spark, awkward_dir, tmp_path
):
    feeds = read_input(spark, awkward_dir, "feeds")
    store = FileTable(read_input(spark, awkward_dir, "drop_files"))
    [shuffle] = find_file_content_shuffles(sheets.read_latest_sheets(feeds, store))
    assert "BroadcastHashJoin [_block" in shuffle
    assert (
        find_file_content_shuffles(
            sheets.read_latest_sheets(feeds, FolderTree(str(tmp_path)))
        )
        == []
    )


def test_bloom_filter_has_low_false_positive_rate_at_ten_million_keys(spark):
    keys_df = spark.range(0, 30_000_000, 3)
    filtered_df = BloomFilter.of(keys_df, "id", 10_000_000).sieve(
        spark.range(3_000_000), "id"
    )
    counts = dict(collect_rows(filtered_df.groupBy(filtered_df.id % 3 == 0).count()))
    assert counts[True] == 1_000_000 and counts[False] < 0.005 * 2_000_000


def test_patterns_with_only_infix_literal_prune_candidate_files(spark):
    watches = spark.range(300).selectExpr(
        "'/in' AS folder", "concat('*_', id, '_*?x*') AS pattern"
    )
    files = spark.range(3000).selectExpr(
        "'/in' AS folder",
        "concat(id, '_', id % 300, '_', id % 300, '_.xlsx') AS file_name",
    )
    assert deliveries.candidates(watches, files).count() == 3000
    assert deliveries.matches(watches, files).count() == 3000


def test_version_history_scans_input_once(spark, awkward_dir):
    plan = get_executed_plan(
        profit.build_version_history(
            cast_rows(read_input(spark, awkward_dir, "sheet_rows"))
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") <= 2


def test_patterns_without_literal_prefix_are_matched_across_partitions(spark):
    watches = spark.range(20).selectExpr(
        "'/in' AS folder", "concat('*_', id, '_*') AS pattern"
    )
    files = spark.range(2000).selectExpr(
        "'/in' AS folder", "concat(id, '_', id % 20, '_') AS file_name"
    )
    partition_ids = deliveries.matches(watches, files).selectExpr(
        "spark_partition_id() AS task"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [
            size for _, size in collect_rows(partition_ids.groupBy("task").count())
        ]
    assert sum(sizes) == 2000 and max(sizes) < 800


def test_file_selection_does_not_shuffle_content(spark, awkward_dir):
    store = FileTable(read_input(spark, awkward_dir, "drop_files"))
    latest_df = deliveries.get_latest_deliveries(
        read_input(spark, awkward_dir, "feeds"), store
    )
    lines = get_executed_plan(latest_df).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert shuffle_inputs and not any(
        re.search(r"[\[ ]content#", line) for line in shuffle_inputs
    )


def test_file_shared_by_all_feeds_is_decoded_across_partitions(spark, table):
    store = FileTable(
        table(
            "file_id bigint, content binary", [(1, build_workbook({"Data": [["a"]]}))]
        )
    )
    selected_df = spark.range(2000).selectExpr(
        "id AS feed_id", "1L AS file_id", "'Data' AS sheet_name"
    )
    partition_ids = sheets.read_sheets(store, selected_df).selectExpr(
        "spark_partition_id() AS task"
    )
    sizes = [size for _, size in collect_rows(partition_ids.groupBy("task").count())]
    assert (
        sum(sizes) == 2000
        and max(sizes) < 1.5 * 2000 / spark.sparkContext.defaultParallelism
    )


def test_join_summary_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_settings):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)
