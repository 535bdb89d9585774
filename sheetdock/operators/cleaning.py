"""Cleaning and type casting for string DataFrames with one column per sheet column.

Order matters: convert empty strings to null, drop blank rows, and only then select columns. A row
whose only values are in unselected columns is therefore kept as an all-null row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.functions.convert import conversion_sql
from sheetdock.functions.sql import quoted
from sheetdock.sources.layouts import StageLayout

# Source file and row number. These columns are never cleaned and are excluded from ``*``.
LINEAGE_COLUMNS = ("_file_id", "_row_no")


def _resolve_sheet_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    return (
        [name for name in df.columns if name not in LINEAGE_COLUMNS]
        if columns is None
        else [*columns]
    )


def strip_header_dots(df: DataFrame) -> DataFrame:
    """Remove dots from column names, raising if the results collide case-insensitively."""
    names = [name.replace(".", "") for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Without dots these column names occur twice: {duplicates}")
    return df.toDF(*names)


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert empty strings to null. Values are not trimmed, so whitespace is preserved."""
    text_columns = set(_resolve_sheet_columns(df, columns))
    return df.selectExpr(
        *(
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if name in text_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def is_blank(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given string columns are null or empty."""
    non_empty_sql = ", ".join(f"{quoted(name)} != ''" for name in columns)
    return F.expr(
        f"NOT coalesce(greatest(false, false, {non_empty_sql}), false)"
        if non_empty_sql
        else "true"
    )


def drop_blank_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every sheet column is null or empty."""
    return df.where(~is_blank(_resolve_sheet_columns(df, columns)))


def parse_column_list(column_list: str | Sequence[str]) -> list[str]:
    """Split a string on commas, without trimming. Pass a list if names contain commas."""
    return column_list.split(",") if isinstance(column_list, str) else list(column_list)


def select_columns(df: DataFrame, column_list: str | Sequence[str]) -> DataFrame:
    """Select columns in list order, case-insensitively; ``*`` expands to all sheet columns."""
    columns_by_lower_name = {name.lower(): name for name in df.columns}
    selected = []
    for entry in parse_column_list(column_list):
        if entry == "*":
            selected += _resolve_sheet_columns(df)
        elif entry.lower() in columns_by_lower_name:
            selected.append(columns_by_lower_name[entry.lower()])
        else:
            raise ValueError(
                f"There is no column {entry!r} among {_resolve_sheet_columns(df)}."
            )
    return df.selectExpr(*map(quoted, selected))


def cast_by_position(
    df: DataFrame, layout: StageLayout, carry: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast columns to the layout's schema by position, passing ``carry`` through.

    Values that cannot be cast become null; their rows are kept.
    """
    names = [
        name if name in carry else f"_text_{i}" for i, name in enumerate(df.columns)
    ]
    text_columns = [name for name in names if name not in carry]
    if len(text_columns) != len(layout.columns):
        raise ValueError(
            f"{layout.target} has {len(layout.columns)} columns, not {len(text_columns)}."
        )
    return df.toDF(*names).selectExpr(
        *carry,
        *(
            f"{conversion_sql(source, column.data_type)} AS {quoted(column.name)}"
            for source, column in zip(text_columns, layout.columns)
        ),
    )
