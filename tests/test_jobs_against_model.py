"""Compare the output of workbook jobs with the pure Python reference model."""

import pytest

from sheetdock.plans import staged_loads, workbooks
from tests import expected
from tests.compare import assert_same_rows, collect_rows


def test_overhead_allocation_matches_exact_fractions(spark, data_dir, world_of):
    rows = collect_rows(staged_loads.promote_overhead_allocation(spark, data_dir))
    exact = {
        row[:-1]: row[-1]
        for row in expected.promote_overhead_allocation(world_of(data_dir))
    }
    assert len(rows) == len(exact)
    assert {row[:-1]: row[-1] for row in rows} == pytest.approx(exact, rel=1e-12)


def test_invalid_files_are_quarantined_with_content(
    spark, data_dir, world_of, warehouse
):
    reference = world_of(data_dir)
    faults = workbooks.quarantine_workbooks(spark, data_dir, warehouse)
    assert_same_rows(faults.drop("detail"), expected.quarantine_workbooks(reference))
    files_by_id = {file.file_id: file for file in reference.drop_files}
    for row in warehouse.read("quarantine").collect():
        assert row.content == files_by_id[row.file_id].content
        assert files_by_id[row.file_id].file_name in row.detail


def test_displayed_text_covers_every_visible_cell(spark, data_dir, world_of):
    cells = workbooks.xlsx_displayed_text(spark, data_dir)
    non_null_cells = cells.where("cell_text IS NOT NULL AND displayed_text IS NOT NULL")
    assert_same_rows(
        non_null_cells.select("feed_id", "file_id", "row_no", "col_no", "cell_text"),
        (
            (feed.feed_id, file.file_id, *position, text)
            for feed, file, sheet in world_of(data_dir).sheets()
            for position, text in sheet.region.items()
        ),
    )
