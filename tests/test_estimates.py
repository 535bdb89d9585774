"""Check that approximate aggregates and model predictions meet their accuracy bounds."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from types import SimpleNamespace

from pyspark.sql import functions as F

from sheetdock.operators import header_mapping, logged_rows, runs
from sheetdock.plans.logged_rows import approx_column_cardinality
from sheetdock.plans.runs import approx_run_durations
from sheetdock.plans.workbooks import learn_header_mapping, propose_column_lists
from sheetdock.sources.inputs import read_input
from tests.compare import assert_same_rows, collect_rows


def test_cardinalities_are_within_five_percent(spark, data_dir, world_of):
    distinct_values = {(name, None): set() for name in logged_rows.VALUE_COLUMNS}
    for row in world_of(data_dir).sheet_rows:
        for name in logged_rows.VALUE_COLUMNS:
            for month in (None, row.read_at.date().replace(day=1)):
                distinct_values.setdefault((name, month), set()).add(getattr(row, name))
    estimates = collect_rows(approx_column_cardinality(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(distinct_values.keys())
    for name, month, estimate in estimates:
        exact = len(distinct_values[name, month] - {None, ""})
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_duration_quantiles_are_within_one_percent_rank_error(
    spark, data_dir, world_of
):
    reference = world_of(data_dir)
    targets = {feed.feed_id: feed.target_table for feed in reference.feeds}
    run_log = read_input(spark, data_dir, "run_log")
    statuses = dict(collect_rows(runs.with_status(run_log).select("run_id", "status")))
    durations = defaultdict(list)
    for run in {run.run_id: run for run in reference.run_log}.values():
        if run.feed_id in targets and run.ended_at and run.ended_at >= run.started_at:
            duration_ms = (
                (run.ended_at - run.started_at) // run.ended_at.resolution // 1000
            )
            durations[targets[run.feed_id], statuses[run.run_id]].append(duration_ms)

    estimates = collect_rows(approx_run_durations(spark, data_dir))
    expected_counts = [(*group, len(values)) for group, values in durations.items()]
    assert sorted(row[:3] for row in estimates) == sorted(expected_counts)
    for target, status, n_runs, *quantiles in estimates:
        sorted_durations = sorted(durations[target, status])
        for q, duration_ms in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert duration_ms in sorted_durations
            assert bisect_right(sorted_durations, duration_ms) >= (q - 0.01) * n_runs
            assert bisect_left(sorted_durations, duration_ms) <= (q + 0.01) * n_runs


def test_header_mapping_matches_or_beats_lookup_baseline(
    spark, data_dir, world_of, warehouse
):
    reference = world_of(data_dir)
    label_counts, held_out = defaultdict(Counter), {}
    for feed in reference.feeds:
        entries = feed.column_list.split(",")
        columns = reference.columns(feed.target_table)
        if "*" not in entries and len(entries) == len(columns):
            for entry, column in zip(entries, columns):
                key = (feed.target_table, entry.lower())
                if feed.feed_id % 5:
                    label_counts[key][column.column_name] += 1
                else:
                    held_out[
                        feed.feed_id, column.ordinal, entry, column.column_name
                    ] = key
    most_common = {
        key: min(counts, key=lambda c: (-counts[c], c))
        for key, counts in label_counts.items()
    }
    baseline_correct = sum(
        most_common.get(key) == example[-1] for example, key in held_out.items()
    )

    predictions = learn_header_mapping(spark, data_dir, warehouse)
    assert_same_rows(predictions.drop("predicted"), held_out)
    n_correct = predictions.where("predicted = actual").count()
    assert n_correct >= baseline_correct
    if held_out:
        overall_accuracy = warehouse.read("header_mapping_accuracy").where(
            "target_table IS NULL"
        )
        assert_same_rows(
            overall_accuracy, [(None, len(held_out), n_correct / len(held_out))]
        )


def test_unseen_header_is_mapped_by_its_tokens(table):
    labelled = [
        ("Revenue FY23", "revenue"),
        ("Cost FY23", "cost"),
        ("Total cost", "cost"),
    ]
    train_df = table(
        "target_table string, entry string, actual string",
        [("t", *pair) for pair in labelled],
    )
    test_df = table(
        "target_table string, entry string", [("t", "NET REVENUE"), ("other", "Cost")]
    )
    predictions = header_mapping.predict(header_mapping.train(train_df), test_df)
    assert_same_rows(
        predictions.select("entry", "predicted", "level"),
        [("NET REVENUE", "revenue", 1), ("Cost", None, None)],
    )


def test_proposed_column_list_makes_workbook_loadable(spark, data_dir, world_of):
    reference = world_of(data_dir)
    mismatched_feeds = {
        feed.feed_id: (feed, file)
        for feed, file, _ in reference.sheets(newest_only=True)
        if reference.columns(feed.target_table)
        and reference.fault(feed, file.content) in ("missing_column", "width_mismatch")
    }
    proposals = propose_column_lists(spark, data_dir).collect()
    assert sorted(row.feed_id for row in proposals) == sorted(mismatched_feeds)
    for row in proposals:
        feed, file = mismatched_feeds[row.feed_id]
        assert (row.proposed_list is None) == bool(row.unmatched)
        if row.proposed_list:
            corrected_feed = SimpleNamespace(
                **vars(feed) | {"column_list": row.proposed_list}
            )
            assert reference.fault(corrected_feed, file.content) is None


def test_proposals_recover_held_out_column_lists(spark, tmp_path):
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    for name in ("drop_files", "stage_columns"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    feeds = read_input(spark, sample_dir, "feeds")
    masked_list = F.expr("IF(feed_id % 4 = 0, 'forgotten', column_list)")
    feeds.withColumn("column_list", masked_list).write.parquet(
        str(tmp_path / "feeds.parquet")
    )

    proposals = propose_column_lists(spark, str(tmp_path)).where("feed_id % 4 = 0")
    joined_df = feeds.selectExpr("feed_id", "lower(column_list) AS listed").join(
        proposals, "feed_id"
    )
    comparison_df = joined_df.where("listed != '*'").selectExpr(
        "lower(proposed_list) <=> listed"
    )
    matches = [is_match for (is_match,) in collect_rows(comparison_df)]
    assert len(matches) > 100 and sum(matches) > 0.9 * len(matches)
