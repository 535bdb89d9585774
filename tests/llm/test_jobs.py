"""What holds for the jobs as a whole: their plans, their scratch tables and their command."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sheetdock.llm import jobs, token_counts
from sheetdock.llm.__main__ import main
from sheetdock.llm.steps import Steps
from sheetdock.llm.token_shards import TokenShards
from sheetdock.session import session_settings
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

BUILT_IN_ONLY_JOBS = [
    jobs.quality_rules,
    jobs.decontamination,
    jobs.personal_data_spans,
    jobs.source_mix,
]


@pytest.mark.parametrize("job", BUILT_IN_ONLY_JOBS, ids=lambda job: job.__name__)
def test_no_step_runs_python_or_crosses_tables(spark, monkeypatch, job):
    written, write = [], DataFrameWriter.parquet

    def recording(writer, *args, **options):
        written.append(writer._df)
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    written.append(job(spark, get_sample_dir()))
    for frame in written:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", plan
        )


def test_steps_are_removed_also_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), Steps(spark) as steps:
        [file] = steps.store(spark.range(1, numPartitions=1)).inputFiles()
        folder = Path(file.removeprefix("file:")).parent
        assert folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        raise ZeroDivisionError
    assert not folder.exists()


def test_a_running_total_spreads_one_large_group(spark):
    rows = spark.range(6000).selectExpr(
        "id", "IF(id < 5000, 0, id % 3 + 1) AS group", "1 AS one"
    )
    as_if_large = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, as_if_large), Steps(spark) as steps:
        totals = steps.running_total(rows, "one", ["id"], per=["group"])
        tasks = totals.groupBy(F.spark_partition_id()).count().collect()
        expected = rows.selectExpr(
            "id", "sum(one) OVER (PARTITION BY group ORDER BY id)"
        )
        assert collect_row_counts(totals, "id", "total") == collect_row_counts(expected)
    assert max(task["count"] for task in tasks) < 3000


def test_tasks_that_fail_once_change_nothing(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    docs = documents(
        spark, [(i, generate_text(i, 30)) for i in range(50)] + make_edge_case_rows()
    ).select("doc_id", "text")
    flaky = docs.mapInArrow(fail_first_attempt, docs.schema)
    calm, retried = (
        TokenShards.write(
            rows, jobs.load_training_encoding(), str(tmp_path / name)
        ).documents(False)
        for name, rows in {"calm": docs, "retried": flaky}.items()
    )
    assert collect_row_counts(calm) == collect_row_counts(retried)


def test_the_command_writes_the_result_and_the_ledger(spark, tmp_path):
    main(
        [
            "quality_rules",
            get_sample_dir(),
            f"{tmp_path}/out",
            "--ledger",
            f"{tmp_path}/ledger",
        ]
    )
    result, entries, ablations = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("out", "ledger/entries", "ledger/ablations")
    )
    assert result.count() == entries.count() == len(read_sample_rows())
    alone = (
        result.where("NOT kept AND failed_rules NOT LIKE '%,%'")
        .groupBy("failed_rules")
        .count()
    )
    assert collect_row_counts(
        ablations.where("in_policy AND n_decided > 0"), "rule", "n_decided"
    ) == collect_row_counts(alone)


def test_a_second_count_with_the_same_cache_encodes_nothing(
    spark, tmp_path, monkeypatch
):
    def count(out: str):
        main(
            [
                "cached_token_counts",
                get_sample_dir(),
                out,
                "--cache",
                f"{tmp_path}/cache",
            ]
        )
        return collect_row_counts(spark.read.parquet(out))

    first = count(f"{tmp_path}/first")
    monkeypatch.delattr(token_counts, "_encode")
    assert count(f"{tmp_path}/second") == first
