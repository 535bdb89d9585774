"""Quoting and escaping for SQL identifiers and literals."""

from __future__ import annotations

from datetime import date


def quoted(name: str) -> str:
    """Backtick-quote an identifier so that dots and spaces in header names are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | date) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
