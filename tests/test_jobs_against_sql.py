"""Compare job output with the equivalent SQL query run in DuckDB."""

import pytest

from sheetdock.plans import (
    deliveries,
    deliveries_sql,
    logged_rows,
    runs,
)
from sheetdock.plans.dataset import Dataset
from tests.compare import assert_matches_sql


def test_latest_file_report_matches_sql(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    report = deliveries.build_latest_file_report(dataset.feeds, dataset.drop_files)
    assert_matches_sql(report, deliveries_sql.NEWEST_FILE_REPORT, data_dir)
