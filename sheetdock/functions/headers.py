"""Expressions for sheet headers and column selection. Headers are arrays of cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header_names(header_col: str = "header") -> Column:
    """Derive column names from a header, removing dots and using ``_c<index>`` for null cells."""
    return F.expr(
        f"transform({header_col}, (text, i) -> coalesce(replace(text, '.', ''), concat('_c', i)))"
    )


def lowercase_names(names_col: str) -> Column:
    return F.expr(f"transform({names_col}, name -> lower(name))")


def duplicate_names(keys_col: str) -> Column:
    """Return the names that duplicate an earlier column name."""
    return F.expr(
        f"filter({keys_col}, (name, i) -> array_position({keys_col}, name) <= i)"
    )


def split_column_list(column_list: str = "column_list") -> Column:
    """Split a column list on commas, without trimming whitespace."""
    return F.expr(f"split({column_list}, ',', -1)")


def resolve_column_selection(entries_col: str, names_col: str, keys_col: str) -> Column:
    """Resolve a column list to an array of ``(entry, col_no)`` structs, preserving list order.

    ``keys_col`` holds the lowercased names from ``names_col``. The entry ``*`` selects all columns;
    an unmatched entry has a null ``col_no``.
    """
    all_columns = (
        f"transform({names_col}, (name, i) -> struct(name AS entry, i + 1 AS col_no))"
    )
    position = f"nullif(CAST(array_position({keys_col}, lower(entry)) AS INT), 0)"
    named_column = f"array(struct(entry AS entry, {position} AS col_no))"
    return F.expr(
        f"flatten(transform({entries_col}, entry -> IF(entry = '*', {all_columns}, {named_column})))"
    )


def cell_address(row_no: str = "row_no", col_no: str = "col_no") -> Column:
    """Return a cell's address in A1 notation, such as ``AB12``."""
    letters = ", ".join(
        f"IF({col_no} > {offset}, char(65 + ({col_no} - {offset} - 1) div {place_value} % 26), '')"
        for offset, place_value in ((26 + 26 * 26, 26 * 26), (26, 26), (0, 1))
    )
    return F.expr(f"concat({letters}, {row_no})")
