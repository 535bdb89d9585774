"""Tests for streaming jobs with late, duplicate and replayed input. All data is synthetic.

Each batch is processed by a new job instance. The last checkpoint commit is then deleted once,
so Spark replays that batch as it would after a failure between writing and committing.
"""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pytest

from sheetdock.operators import logged_rows
from sheetdock.sources.inputs import read_input_stream
from sheetdock.streaming.downloads import (
    DownloadVersionStream,
    LandingStream,
    LoadDelayStream,
)
from sheetdock.streaming.profit import UpsertStream, WorkbookStream
from sheetdock.streaming.runs import RunOutcomeStream
from tests.compare import assert_same_rows
from tests.feeds import SALES, feed, make_delivery_file

START_TIME = datetime(2024, 1, 31, 12, tzinfo=UTC)


def hours_after_start(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def make_download_row(
    download_id: int, hours: float, body: bytes, status: int = 200
) -> tuple:
    return (
        download_id,
        1,
        "a.xlsx",
        "https://example.com/a",
        hours_after_start(hours),
        status,
        body,
    )


def make_run_log_row(
    run_id: int, hours: float, feed_id: int = 1, target_rc: int = 0
) -> tuple:
    return (
        run_id,
        feed_id,
        hours_after_start(hours),
        None,
        "ann",
        "/in/a.xlsx",
        False,
        10,
        0,
        target_rc,
    )


def make_sheet_row(run_id: int, hours: float, account_no: str, revenue: str) -> tuple:
    values = (account_no, "Wire", "2024-01-01", "1", "1", revenue, "1", "y", "IN", None)
    return run_id, 2, 1, hours_after_start(hours), *values


@pytest.fixture
def serve(spark, table, warehouse, tmp_path):
    def run_with_replay(job_factory, *batches: dict[str, list[tuple]]):
        def run_once():
            job = job_factory()
            streams = [
                read_input_stream(spark, str(tmp_path / name), name)
                for name in batches[0]
            ]
            job.start(*streams).awaitTermination()
            return job

        for batch in batches:
            for name, rows in batch.items():
                table(name, rows).coalesce(1).write.parquet(
                    str(tmp_path / name), mode="append"
                )
            run_once()
        [commits_dir] = Path(warehouse.root.removeprefix("file:")).glob(
            "*_streams/*/commits"
        )
        last_batch_id = str(len(batches) - 1)
        for commit_file in (last_batch_id, f".{last_batch_id}.crc"):
            (commits_dir / commit_file).unlink()
        job = run_once()
        assert (commits_dir / last_batch_id).exists()
        return job

    return run_with_replay


def test_late_or_failed_download_does_not_overwrite_newer_file(serve, warehouse, table):
    job = serve(
        lambda: LandingStream(warehouse, table("feeds", [feed(1)])),
        {"downloads": [make_download_row(1, 0, b"A"), make_download_row(3, 2, b"C")]},
        {
            "downloads": [
                make_download_row(2, 1, b"B"),
                make_download_row(4, 3, b"busy", 503),
                make_download_row(1, 0, b"A"),
            ]
        },
    )
    assert_same_rows(
        job.read(),
        [("/in/1/input", "a.xlsx", 3, hours_after_start(2), sha256(b"C").hexdigest())],
    )
    assert_same_rows(job.landing.read().select("content"), [(b"C",)])
    assert_same_rows(job.landing.with_replaced().select("replaced"), [(2,)])
    assert_same_rows(
        job.landing.rejected().select("download_id", "outcome"), [(4, "http_503")]
    )


def test_late_download_recomputes_version_history(serve, warehouse):
    job = serve(
        lambda: DownloadVersionStream(warehouse),
        {
            "downloads": [
                make_download_row(1, 0, b"A"),
                make_download_row(3, 2, b"A"),
                make_download_row(5, 4, b"C"),
            ]
        },
        {
            "downloads": [
                make_download_row(2, 1, b"B"),
                make_download_row(4, 3, b"C"),
                make_download_row(1, 0, b"A"),
            ]
        },
    )
    versions = job.read().select("download_id", "version_no")
    assert_same_rows(versions, [(1, 1), (2, 2), (3, 3), (4, 4)])


def test_late_run_becomes_first_load_across_month_boundary(serve, warehouse):
    downloads = [
        make_download_row(1, 0, b"A"),
        make_download_row(2, 30, b"A"),
        make_download_row(3, 100, b"A"),
    ]
    job = serve(
        lambda: LoadDelayStream(warehouse),
        {
            "downloads": downloads,
            "run_log": [make_run_log_row(1, 24), make_run_log_row(2, 1, target_rc=1)],
        },
        {
            "downloads": downloads[:1],
            "run_log": [make_run_log_row(3, 13), make_run_log_row(4, 54)],
        },
    )
    assert_same_rows(
        job.read(), [(1, 1, 3, 13 * 3600), (2, 1, 4, 24 * 3600), (3, 1, None, None)]
    )


def test_duplicate_runs_are_counted_once(serve, warehouse, table):
    job = serve(
        lambda: RunOutcomeStream(warehouse, table("feeds", [feed(1)])),
        {"run_log": [make_run_log_row(1, 0), make_run_log_row(2, 12, feed_id=9)]},
        {"run_log": [make_run_log_row(1, 0), make_run_log_row(3, -12)]},
    )
    known_feed_row = (date(2024, 1, 31), "PRD", "success", 2, 20)
    assert_same_rows(
        job.read(), [known_feed_row, (date(2024, 2, 1), "UNKNOWN", "success", 1, 10)]
    )


def test_upsert_of_late_run_does_not_overwrite_newer_values(serve, warehouse):
    second_batch = [
        make_sheet_row(1, 0, "A", "5"),
        make_sheet_row(4, 2, "B", "2"),
        make_sheet_row(5, 2, "", "3"),
    ]
    job = serve(
        lambda: UpsertStream(warehouse),
        {
            "sheet_rows": [
                make_sheet_row(2, 1, "A", "n/a"),
                make_sheet_row(3, 1, "B", "1"),
            ]
        },
        {"sheet_rows": second_batch},
    )
    assert_same_rows(
        job.read().select("account_no", "revenue"), [("A", None), ("B", 2)]
    )
    assert_same_rows(job.rejects.read().select("run_id"), [(5,)])


def test_output_reflects_latest_loadable_workbook_even_if_empty(
    serve, warehouse, table
):
    corrupt_file = make_delivery_file(12, 1, 21, content=b"cut")
    job = serve(
        lambda: WorkbookStream(
            warehouse, table("feeds", [feed(1), feed(2), feed(3)]), SALES
        ),
        {
            "drop_files": [
                make_delivery_file(11, 1, 20, 1),
                make_delivery_file(22, 2, 21),
                make_delivery_file(31, 3, 20, 3),
            ]
        },
        {
            "drop_files": [
                corrupt_file,
                make_delivery_file(21, 2, 20, 2),
                make_delivery_file(32, 3, 21, 4, 4),
            ]
        },
    )
    assert_same_rows(job.read().select("feed_id", "n"), [(1, 1), (3, 4), (3, 4)])
    assert_same_rows(
        job.quarantine.read().select("file_id", "fault"), [(12, "unreadable")]
    )


def test_small_batch_across_many_feeds_does_not_rewrite_data_files(warehouse, table):
    feeds = table("feeds", [feed(n) for n in range(20)])
    landing = LandingStream(warehouse, feeds)
    upsert = UpsertStream(warehouse)

    def merge_and_list_files(batch_id: int) -> set[Path]:
        downloads = [
            (100 * batch_id + n, n, *make_download_row(0, batch_id, b"A")[2:])
            for n in range(20)
        ]
        landing.merge(table("downloads", downloads))
        sheet_rows = [
            make_sheet_row(100 * batch_id + n, batch_id, f"A{n}", str(batch_id))
            for n in range(20)
        ]
        upsert.merge(logged_rows.cast_rows(table("sheet_rows", sheet_rows)))
        return set(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))

    assert merge_and_list_files(1) < merge_and_list_files(2)
    assert_same_rows(
        warehouse.read("landing").select("download_id"), zip(range(200, 220))
    )
    assert_same_rows(warehouse.read("live_profit_facts").select("revenue"), [(2,)] * 20)


def test_compaction_removes_rows_of_superseded_workbooks(warehouse, table):
    job = WorkbookStream(warehouse, table("feeds", [feed(1)]), SALES)
    job.loaded_files = replace(job.loaded_files, crowded=2)
    for n in (1, 2):
        job.merge(table("drop_files", [make_delivery_file(n, 1, 20 + n, n)]))
    assert_same_rows(job.rows.read().select("n"), [(2,)])
    assert_same_rows(job.read().select("n"), [(2,)])
