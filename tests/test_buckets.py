"""Tests for bucket splitting in versioned tables. Failures are simulated."""

import shutil
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetdock import Warehouse
from sheetdock.streaming.profit import WorkbookStream
from sheetdock.warehouse.buckets import MAX_BUCKETS, BucketSpec
from sheetdock.warehouse.tables import MergeTable, VersionedTable
from tests.compare import assert_same_rows
from tests.feeds import SALES, feed, make_delivery_file


def make_bucketed_table(warehouse: Warehouse, **options) -> VersionedTable:
    warehouse.buckets = 3
    versioned = warehouse.versioned_table(
        "things", "id bigint, turn int", ["id"], "turn"
    )
    return replace(versioned, **{"crowded": 2, "rows_per_bucket": 200} | options)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Copy the data files to a new warehouse that has no catalog entries for them."""
    copy = Warehouse.scratch(warehouse.spark)
    shutil.copytree(
        *(f"{w.root}/{w.name}".removeprefix("file:") for w in (warehouse, copy))
    )
    return copy


def count_rows_per_bucket(versioned: VersionedTable) -> dict[int, int]:
    stored = versioned.stored
    return dict(
        stored.table.read().groupBy(stored.partitioning.column).count().collect()
    )


@pytest.fixture
def rows(spark):
    return lambda start, end, version: spark.range(start, end).selectExpr(
        "id", f"{version} AS turn"
    )


def test_buckets_split_when_table_grows_100x(warehouse, rows):
    versioned = make_bucketed_table(warehouse)
    stale_handle = make_bucketed_table(warehouse)
    versioned.add(rows(0, 30, 0))
    versioned.add(rows(20, 3000, 1))
    assert (
        len(count_rows_per_bucket(versioned)) == 24
        and max(count_rows_per_bucket(versioned).values()) < 200
    )

    files = set(versioned.read().inputFiles())
    stale_handle.add(rows(7, 8, 2))
    assert len(files - set(versioned.read().inputFiles())) == 1
    assert len(count_rows_per_bucket(versioned)) == 24
    expected = [(n, 2 if n == 7 else int(n >= 20)) for n in range(3000)]
    assert_same_rows(warehouse.read("things"), expected)
    bucket_rows = versioned.current_near(rows(7, 8, 0)).collect()
    assert (7, 2) in bucket_rows and len(bucket_rows) < 200


def test_only_compacted_bucket_splits_and_split_persists_in_new_catalog(
    warehouse, rows
):
    make_bucketed_table(warehouse).add(rows(0, 900, 0))
    warehouse = reopen_warehouse(warehouse)
    make_bucketed_table(warehouse).add(rows(7, 8, 1))
    versioned = make_bucketed_table(reopen_warehouse(warehouse), crowded=9)
    counts_after_split = count_rows_per_bucket(versioned)
    versioned.add(rows(7, 8, 2))
    assert (
        len(counts_after_split) == 4
        and count_rows_per_bucket(versioned).keys() == counts_after_split.keys()
    )
    assert_same_rows(versioned.read(), [(n, 2 * (n == 7)) for n in range(900)])


@pytest.mark.parametrize("rows_per_bucket", [50, 1000])
def test_interrupted_split_preserves_rows(
    warehouse, rows, monkeypatch, rows_per_bucket
):
    versioned = make_bucketed_table(warehouse)
    versioned.add(rows(0, 900, 0))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(MergeTable, "clear")
        versioned.add(rows(0, 450, 1))
    assert_same_rows(warehouse.read("things"), [(n, int(n < 450)) for n in range(900)])

    # Simulate a partial cleanup that removed only some of the old buckets' files.
    versioned.stored.overwrite_partitions(rows(0, 30, 0))
    versioned.compact(["3"])
    assert (800, 0) in versioned.current_near(rows(800, 801, 0)).collect()
    versioned = make_bucketed_table(warehouse, rows_per_bucket=rows_per_bucket)
    versioned.add(rows(0, 100, 2))
    expected = [(n, (n < 450) + (n < 100)) for n in range(900)]
    assert_same_rows(versioned.current_near(rows(0, 900, 0)), expected)
    assert sum(count_rows_per_bucket(versioned).values()) == 900


def test_superseded_workbooks_are_removed_after_feed_buckets_split(warehouse, table):
    warehouse.buckets = 1
    job = WorkbookStream(warehouse, table("feeds", [feed(n) for n in range(6)]), SALES)
    job.loaded_files = replace(job.loaded_files, crowded=1, rows_per_bucket=3)
    job.merge(table("drop_files", [make_delivery_file(n, n, 20, n) for n in range(6)]))
    assert len(count_rows_per_bucket(job.loaded_files)) > 1
    job.merge(table("drop_files", [make_delivery_file(9, 0, 21, 6)]))
    assert_same_rows(job.rows.read().select("n"), zip(range(1, 7)))


@settings(deadline=None, max_examples=30)
@given(st.integers(1, 100), st.integers(0, 5000), st.integers(0, 20))
def test_split_stays_within_parent_bucket_and_max_buckets(
    initial_count, bucket, doublings
):
    spec = BucketSpec("id", initial_count)
    for descendant in spec.to_split(bucket, doublings) - {bucket}:
        assert bucket in spec.around(descendant)
        assert spec.around(descendant)[0] == spec.outermost(bucket)
        assert initial_count << (spec.level(descendant) + 1) <= MAX_BUCKETS
