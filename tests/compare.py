"""Helpers for comparing results as multisets: row order is ignored, but duplicates count."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as instants independent of the session time zone."""
    return _to_tuples(df.toArrow())


def _normalize_value(value, precision: int):
    if isinstance(value, float):
        return float(f"{value:.{precision}g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(
    actual_df: DataFrame, expected_rows: Iterable[tuple], precision: int = 17
) -> None:
    actual, expected = (
        Counter(
            tuple(_normalize_value(value, precision) for value in row) for row in rows
        )
        for rows in (collect_rows(actual_df), expected_rows)
    )
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} extra rows, such as {str(sorted(extra, key=str)[:3])[:900]}\n"
        f"{len(missing)} missing rows, such as {str(sorted(missing, key=str)[:3])[:900]}"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, _to_tuples(expected))
