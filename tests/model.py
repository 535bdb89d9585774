"""Unoptimized reference model of workbooks and feeds that shares no code with the library.

Workbooks are loaded fully into dicts of cells, and all other logic uses plain loops over lists.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction
from functools import cache, cached_property
from types import SimpleNamespace
from xml.dom import minidom

import numpy as np
import pyarrow.parquet as pq

LAST_ROW, LAST_COL = 20_000, 286


@dataclass
class ParsedSheet:
    name: str
    visibility: str
    cells: dict[tuple[int, int], str] = field(default_factory=dict)
    problems: list[tuple[int, int, str, bool]] = field(default_factory=list)

    @cached_property
    def region(self) -> dict[tuple[int, int], str]:
        return {
            (r, c): v
            for (r, c), v in self.cells.items()
            if r <= LAST_ROW and c <= LAST_COL
        }

    @cached_property
    def header(self) -> list[str | None]:
        width = max((c for r, c in self.region if r == 1), default=0)
        return [self.region.get((1, c)) for c in range(1, width + 1)]

    @cached_property
    def names(self) -> list[str]:
        return [
            f"_c{i}" if h is None else h.replace(".", "")
            for i, h in enumerate(self.header)
        ]

    @cached_property
    def keys(self) -> list[str]:
        return [name.lower() for name in self.names]

    @cached_property
    def data_rows(self) -> dict[int, list[str | None]]:
        width = len(self.header)
        row_numbers = sorted({r for r, c in self.region if r > 1 and c <= width})
        return {
            r: [self.region.get((r, c)) for c in range(1, width + 1)]
            for r in row_numbers
        }


def _find_children(node, name):
    return [child for child in node.childNodes if child.localName == name]


def _find_descendants(node, name):
    return node.getElementsByTagNameNS("*", name)


def _extract_text(node) -> str:
    text = "".join(child.data for child in node.childNodes)
    return re.sub("_x([0-9a-fA-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def _string(item) -> str:
    return "".join(
        _extract_text(t)
        for t in _find_descendants(item, "t")
        if t.parentNode.localName != "rPh"
    )


def _parse_sheets(content: bytes) -> list[ParsedSheet]:
    package = zipfile.ZipFile(io.BytesIO(content))
    xml = {name: minidom.parseString(package.read(name)) for name in package.namelist()}
    workbook = xml["xl/workbook.xml"]
    targets = {
        rel.getAttribute("Id"): posixpath.join("/xl", rel.getAttribute("Target"))[1:]
        for rel in _find_descendants(xml["xl/_rels/workbook.xml.rels"], "Relationship")
    }
    table = xml.get("xl/sharedStrings.xml")
    shared_strings = (
        [_string(item) for item in _find_descendants(table, "si")] if table else []
    )
    format_codes = {
        int(f.getAttribute("numFmtId")): f.getAttribute("formatCode")
        for f in _find_descendants(xml["xl/styles.xml"], "numFmt")
    }
    is_date_style = []
    for style in _find_children(
        _find_descendants(xml["xl/styles.xml"], "cellXfs")[0], "xf"
    ):
        format_id = int(style.getAttribute("numFmtId"))
        stripped_code = re.sub(
            r'"[^"]*"|\[.*?\]|\\.', "", format_codes.get(format_id, "")
        ).lower()
        is_date_style.append(
            14 <= format_id <= 22
            or 45 <= format_id <= 47
            or bool(set(stripped_code) & set("ymdhs"))
        )
    is_1904 = (
        _find_descendants(workbook, "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    def format_cell_value(cell, cell_type: str, raw_value: str | None) -> str | None:
        if cell_type == "inlineStr":
            return "".join(map(_string, _find_children(cell, "is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type in ("s", "b", "str"):
            lookup = {"s": shared_strings, "b": ["FALSE", "TRUE"]}
            return (
                raw_value if cell_type == "str" else lookup[cell_type][int(raw_value)]
            )
        if is_date_style[int(cell.getAttribute("s") or 0)]:
            timestamp = epoch + timedelta(seconds=round(Fraction(raw_value) * 86400))
            return str(
                timestamp.date()
                if timestamp.time() == datetime.min.time()
                else timestamp
            )
        return np.format_float_positional(float(raw_value), trim="-")

    sheets = []
    for sheet_node in _find_descendants(workbook, "sheet"):
        sheet = ParsedSheet(
            sheet_node.getAttribute("name"),
            sheet_node.getAttribute("state") or "visible",
        )
        row_no = 0
        for row in _find_descendants(
            xml[targets[sheet_node.getAttribute("r:id")]], "row"
        ):
            row_no = int(row.getAttribute("r") or row_no + 1)
            col_no = 0
            for cell in _find_children(row, "c"):
                digits = [
                    ord(char) - 64 for char in cell.getAttribute("r") if char.isalpha()
                ]
                col_no = (
                    sum(d * 26**i for i, d in enumerate(digits[::-1])) or col_no + 1
                )
                cell_type, has_formula = cell.getAttribute("t"), bool(
                    _find_children(cell, "f")
                )
                raw_value = next(map(_extract_text, _find_children(cell, "v")), None)
                if text := format_cell_value(cell, cell_type, raw_value):
                    sheet.cells[row_no, col_no] = text
                elif cell_type == "e" and raw_value:
                    sheet.problems.append((row_no, col_no, raw_value, has_formula))
                elif has_formula and (raw_value is None or cell_type != "str"):
                    sheet.problems.append((row_no, col_no, "no_result", True))
        sheets.append(sheet)
    return sheets


@cache
def tabs_of(content: bytes) -> list[ParsedSheet] | None:
    """Return the parsed sheets, or None if the content is not a valid workbook."""
    try:
        return _parse_sheets(content)
    except Exception:
        return None


def find_sheet(content: bytes, name: str) -> ParsedSheet | None:
    return next((sheet for sheet in tabs_of(content) or [] if sheet.name == name), None)


def convert(text: str | None, data_type: str):
    if not text or data_type == "string":
        return text or None
    text = text.strip(" ")
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    if data_type in ("int", "bigint"):
        bound = 2 ** (31 if data_type == "int" else 63)
        is_integer = re.fullmatch("[+-]?[0-9]+", text)
        return int(text) if is_integer and -bound <= int(text) < bound else None
    if data_type == "double":
        return float(text) if is_number and math.isfinite(float(text)) else None
    if data_type == "decimal(18,2)":
        try:
            value = (
                Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_number
                else None
            )
        except InvalidOperation:
            return None
        return value if value is not None and abs(value) < 10**16 else None
    if data_type == "boolean":
        true_values = dict.fromkeys("true t yes y 1".split(), True)
        return (true_values | dict.fromkeys("false f no n 0".split(), False)).get(
            text.lower()
        )
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        return None
    try:
        timestamp = datetime(*map(int, re.findall(r"\d+", text)), tzinfo=UTC)
    except ValueError:
        return None
    return timestamp.date() if data_type == "date" else timestamp


def matches_pattern(name: str, pattern: str) -> bool:
    if not pattern:
        return not name
    if pattern[0] == "*":
        return any(matches_pattern(name[i:], pattern[1:]) for i in range(len(name) + 1))
    return (
        bool(name)
        and pattern[0] in ("?", name[0])
        and matches_pattern(name[1:], pattern[1:])
    )


def build_archive_name(feed, name: str) -> str:
    return f"{feed.env}_{name.rsplit('.', 1)[0]}.xlsx"


def is_deployed(feed) -> bool:
    return feed.load_script == f"{feed.target_table}.sql"


def sort_newest_first(files: list) -> list:
    by_name = sorted(files, key=lambda file: file.file_name)
    return sorted(by_name, key=lambda file: file.modified_at, reverse=True)


def resolve_selected_columns(feed, sheet: ParsedSheet) -> list[tuple[str, int | None]]:
    selected_columns = []
    for entry in feed.column_list.split(","):
        if entry == "*":
            selected_columns += [
                (name, col_no) for col_no, name in enumerate(sheet.names, 1)
            ]
        else:
            key = entry.lower()
            selected_columns.append(
                (entry, sheet.keys.index(key) + 1 if key in sheet.keys else None)
            )
    return selected_columns


class ReferenceModel:
    """Expose the input tables in a data directory as lists of rows."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def __getattr__(self, table: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()
        setattr(self, table, [SimpleNamespace(**row) for row in rows])
        return getattr(self, table)

    def feeds_of(self, target_table: str) -> list:
        return [feed for feed in self.feeds if feed.target_table == target_table]

    def columns(self, target_table: str) -> list:
        target_columns = [
            column
            for column in self.stage_columns
            if column.target_table == target_table
        ]
        return sorted(target_columns, key=lambda column: column.ordinal)

    def deliveries(self, feed) -> list:
        return sort_newest_first(
            file
            for file in self.drop_files
            if file.folder == feed.base_path
            and file.content
            and not file.file_name.startswith(("~$", "_", "."))
            and matches_pattern(file.file_name, feed.file_pattern)
        )

    def archived(self, feed) -> list:
        return sort_newest_first(
            file
            for file in self.archive_files
            if file.folder == f"{feed.base_path}/archive"
            and matches_pattern(
                file.file_name, build_archive_name(feed, feed.file_pattern)
            )
        )

    def sheets(self, newest_only: bool = False):
        """Yield (feed, file, sheet) for each delivered file that contains the feed's sheet."""
        for feed in self.feeds:
            for file in self.deliveries(feed)[: 1 if newest_only else None]:
                if sheet := find_sheet(file.content, feed.sheet_name):
                    yield feed, file, sheet

    def fault(self, feed, content: bytes) -> str | None:
        if tabs_of(content) is None:
            return "unreadable"
        sheet = find_sheet(content, feed.sheet_name)
        if sheet is None:
            return "no_sheet"
        if len(set(sheet.keys)) < len(sheet.keys):
            return "header_collision"
        if any(col_no is None for _, col_no in resolve_selected_columns(feed, sheet)):
            return "missing_column"
        if not self.columns(feed.target_table):
            return "no_stage_table"
        if len(resolve_selected_columns(feed, sheet)) != len(
            self.columns(feed.target_table)
        ):
            return "width_mismatch"
        return None

    def loadable(self, feed, files: list) -> list:
        return [file for file in files if not self.fault(feed, file.content)]

    def staged(self, feed, content: bytes) -> dict[int, tuple]:
        sheet = find_sheet(content, feed.sheet_name)
        column_mapping = list(
            zip(resolve_selected_columns(feed, sheet), self.columns(feed.target_table))
        )
        return {
            row_no: tuple(
                convert(cells[col_no - 1], c.data_type)
                for (_, col_no), c in column_mapping
            )
            for row_no, cells in sheet.data_rows.items()
        }

    def newest_staged(self, target_table: str):
        """Yield (feed, staged rows) for each of the table's feeds whose latest file is loadable."""
        for feed in self.feeds_of(target_table):
            for file in self.loadable(feed, self.deliveries(feed)[:1]):
                yield feed, self.staged(feed, file.content)

    def outcome(self, feed, content: bytes | None) -> tuple[str, int, int | None]:
        """Return the expected status, exit code and row count for a run that loads this file."""
        if content is None:
            return "source_missing", 2, None
        if self.fault(feed, content):
            return "stage_failed", 1, None
        row_count = len(find_sheet(content, feed.sheet_name).data_rows)
        return (
            ("success", 0, row_count)
            if is_deployed(feed)
            else ("target_failed", 1, row_count)
        )

    def runs(self):
        """Yield each feed with its latest delivered file (or None) and the expected run outcome."""
        for feed in self.feeds:
            file = next(iter(self.deliveries(feed)), None)
            yield feed, file, *self.outcome(feed, file and file.content)
