"""Strict casts from cell text to column types; invalid values become null.

Spark's built-in casts are too lenient for manually entered data (``2024`` as a date, ``1d`` or
``NaN`` as a double), so every cast first validates the format of its input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetdock.functions.sql import quoted

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
_DATE_OR_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")


def _regex_guard_sql(text_expr: str, pattern: str, value_expr: str) -> str:
    return rf"CASE WHEN {text_expr} RLIKE r'\A{pattern}\z' THEN {value_expr} END"


def conversion_sql(text_expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression ``text_expr`` to ``data_type``.

    Strings are unchanged, except that empty strings become null. For all other types the input is
    trimmed first. Decimals round half away from zero, and timestamps are parsed as UTC.
    """
    base_type = re.match(r"\s*([a-z_]*)", data_type.lower()).group(1)
    if base_type in ("string", "varchar", "char"):
        return f"nullif({text_expr}, '')"
    text_expr = f"trim({text_expr})"
    cast = f"try_cast({text_expr} AS {data_type})"
    if base_type in ("tinyint", "smallint", "int", "integer", "bigint", "long"):
        return _regex_guard_sql(text_expr, _INTEGER_PATTERN, cast)
    if base_type in ("float", "double"):
        finite_cast = f"IF(abs({cast}) < double('inf'), {cast}, NULL)"
        return _regex_guard_sql(text_expr, _NUMBER_PATTERN, finite_cast)
    if base_type == "decimal":
        # Short-circuit tiny values to zero; rounding 1e-999999999 as a decimal is extremely slow.
        scientific_cast = f"IF(abs(try_cast({text_expr} AS double)) < 1e-39, CAST(0 AS {data_type}), {cast})"
        plain_cast = _regex_guard_sql(text_expr, _DECIMAL_PATTERN, cast)
        return f"coalesce({plain_cast}, {_regex_guard_sql(text_expr, _NUMBER_PATTERN, scientific_cast)})"
    if base_type == "boolean":
        lowered = f"lower({text_expr})"
        return f"CASE WHEN {lowered} IN {_TRUE_VALUES} THEN true WHEN {lowered} IN {_FALSE_VALUES} THEN false END"
    if base_type in ("date", "timestamp_ntz"):
        return _regex_guard_sql(text_expr, _DATE_OR_TIMESTAMP_PATTERN, cast)
    if base_type == "timestamp":
        utc_text = (
            f"concat({text_expr}, IF(length({text_expr}) = 10, ' 00:00:00Z', 'Z'))"
        )
        return _regex_guard_sql(
            text_expr, _DATE_OR_TIMESTAMP_PATTERN, f"try_cast({utc_text} AS timestamp)"
        )
    raise ValueError(f"Cell text can't be converted to {data_type}.")


def convert_column(column: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``, preserving its name."""
    return F.expr(f"{conversion_sql(quoted(column), data_type)} AS {quoted(column)}")


def conversion_fails_sql(text_expr: str, data_type: str) -> str:
    """Build a SQL predicate that is true when a non-empty string fails to cast to ``data_type``."""
    return f"coalesce({text_expr} != '', false) AND ({conversion_sql(text_expr, data_type)}) IS NULL"
