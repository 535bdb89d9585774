"""File name expressions for glob patterns, hidden files and archive names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subdirectories of a feed's base path.
LANDING_FOLDER = "/input"
ARCHIVE_FOLDER = "/archive"


def file_path(folder_col: str = "folder", name_col: str = "file_name") -> Column:
    return F.expr(f"concat({folder_col}, '/', {name_col})")


def subfolder_path(subfolder: str, base_path_col: str = "base_path") -> Column:
    return F.concat(base_path_col, F.lit(subfolder))


def is_hidden(name_col: str = "file_name") -> Column:
    """Return whether the name belongs to a lock file, marker file or hidden file."""
    return F.expr(f"left({name_col}, 2) = '~$' OR left({name_col}, 1) IN ('_', '.')")


def archive_name(name_col: str = "file_name", env_col: str = "env") -> Column:
    """The name a file is archived under: ``a.v2.xls`` in ``dev`` gives ``dev_a.v2.xlsx``."""
    return F.expr(
        rf"concat({env_col}, '_', regexp_replace({name_col}, r'\.[^.]*\z', ''), '.xlsx')"
    )


def glob_to_regex(pattern: str) -> Column:
    """Convert a glob pattern to a regex. Only ``*`` and ``?`` are treated as wildcards."""
    escaped = rf"regexp_replace({pattern}, r'[\p{{Punct}}&&[^*?]]', r'\\$0')"
    regex_body = rf"regexp_replace(replace({escaped}, '?', '.'), r'\*+', '.*')"
    return F.expr(rf"concat(r'(?s)\A', {regex_body}, r'\z')")


def literal_head(pattern: str) -> Column:
    """Return the literal prefix of a glob pattern, before its first wildcard."""
    return F.expr(f"substring_index(replace({pattern}, '?', '*'), '*', 1)")


def literal_tail(pattern: str) -> Column:
    """Return the literal suffix of a glob pattern, after its last wildcard."""
    return F.expr(f"substring_index(replace({pattern}, '?', '*'), '*', -1)")


def literal_core(pattern: str) -> Column:
    """Return the longest literal between two wildcards, which every matching name must contain."""
    inner_literals = f"regexp_extract_all({pattern}, '(?<=[*?])[^*?]+(?=[*?])', 0)"
    return F.expr(
        f"nvl(array_max(transform({inner_literals}, text -> (length(text), text))).text, '')"
    )
