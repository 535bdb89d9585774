"""Executor side of the sheet scan: decode the bytes of an .xlsx file into blocks of cells.

This module only decodes. Headers, blank rows, column lists and types are handled by Spark
expressions over its output. It is pickled by value for executors, so any sheetdock module it
imports must be too.
"""

from __future__ import annotations

import gc
import io
import math
import posixpath
import re
import struct
import zipfile
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import groupby, pairwise
from urllib.parse import unquote
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa

from sheetdock.sources.packed import CompressedList

# Rows are buffered until the whole file is validated. If a file's XML exceeds this size, rows and
# shared strings are compressed in memory.
HELD_BYTES = 16 << 20
# Approximate sizes of a block (one Spark row) and of a batch of blocks.
BLOCK_BYTES = 256 << 10
BATCH_BYTES = 2 << 20
_CHUNK_BYTES = 32 << 10
_COMPRESSION_METHODS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(45, 48)])
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile("[ymdhs]", re.IGNORECASE)
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Bounds = tuple[int, int, int, int]
# A row number and its non-empty cells, keyed by column number within the region.
Row = tuple[int, dict]
_EMPTY_BOUNDS = (1, 1, 0, 0)


def column_number(letters: str) -> int:
    """Convert column letters to a column number: A is 1, JZ is 286."""
    if not re.fullmatch(r"\$?[A-Za-z]{1,3}\$?", letters):
        raise ValueError(f"{letters!r} is not a column")
    reversed_letters = reversed(letters.strip("$").upper())
    return sum((ord(char) - 64) * 26**i for i, char in enumerate(reversed_letters))


def _unescape(text: str) -> str:
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _format_number(stored: str) -> str | None:
    number = float(stored)
    if number.is_integer() and -1e15 < number < 1e15:
        return str(int(number))
    text = repr(number)
    if "e" in text:
        return format(Decimal(text), "f")
    return text.removesuffix(".0") if math.isfinite(number) else None


def _format_timestamp(origin: datetime, days: float) -> str:
    timestamp = origin + timedelta(seconds=math.floor(days * 86400 + 0.5))
    return timestamp.replace(tzinfo=None).isoformat(" ").removesuffix(" 00:00:00")


def _format_serial_date(stored: str, is_1904: bool) -> str | None:
    serial = float(stored)
    if not 0 <= serial < (2957003 if is_1904 else 2958465) + 0.99999:
        return _format_number(stored)
    if is_1904:
        return _format_timestamp(datetime(1904, 1, 1), serial)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    return _format_timestamp(datetime(1899, 12, 30 if serial >= 61 else 31), serial)


def _parse_sections(xml: bytes) -> dict[str, Element]:
    return {
        child.tag.rpartition("}")[2]: child for child in ElementTree.fromstring(xml)
    }


def _parse_relationships(xml: bytes, folder: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID to its type and target part."""
    rels = {}
    for rel in ElementTree.fromstring(xml):
        target = posixpath.normpath(
            posixpath.join("/", folder, unquote(rel.attrib["Target"]))
        )
        rel_type = rel.attrib["Type"].rpartition("/")[2]
        rels[rel.attrib["Id"]] = (rel_type, target.lstrip("/").lower())
    return rels


def _parse_styles(xml: bytes) -> tuple[dict[str, tuple[int, str | None]], set[str]]:
    """Return each style's number format (with no code if built in) and the set of date styles."""
    sections = _parse_sections(xml)
    codes = {
        int(f.attrib["numFmtId"]): f.get("formatCode")
        for f in sections.get("numFmts", ())
    }
    ids = [int(style.get("numFmtId", "0")) for style in sections.get("cellXfs", ())]
    if not all(0 <= id_ < 2**31 for id_ in ids):
        raise ValueError("a style has an impossible number format")
    formats = {str(style): (id_, codes.get(id_)) for style, id_ in enumerate(ids)}

    def is_date(format_id: int, code: str | None) -> bool:
        if code is None:
            return format_id in _DATE_FORMAT_IDS
        return bool(_DATE_LETTERS.search(_FORMAT_LITERALS.sub("", code)))

    return formats, {
        style for style, number_format in formats.items() if is_date(*number_format)
    }


class _RootReached(Exception):
    """No document type can follow."""


def _create_prolog_parser(part: str) -> expat.XMLParserType:
    """A parser that refuses a document type, whose entities could blow a small file up."""

    def reject_doctype(*_declaration):
        raise ValueError(f"the part {part} declares a document type")

    def stop_at_root(*_element):
        raise _RootReached

    parser = expat.ParserCreate()
    parser.StartDoctypeDeclHandler, parser.StartElementHandler = (
        reject_doctype,
        stop_at_root,
    )
    return parser


def _get_cell_texts(cells: dict, detailed: bool) -> dict[int, str]:
    return (
        {col_no: cell[0] for col_no, cell in cells.items() if cell[0]}
        if detailed
        else cells
    )


def _sort_and_merge_rows(rows: Sequence[Row]) -> Iterable[Row]:
    """Sort and merge rows by row number, since a file may store them unordered or in fragments."""
    row_nos = array("q", (row_no for row_no, _ in rows))
    if all(a < b for a, b in pairwise(row_nos)):
        return rows
    sorted_indices = sorted(range(len(row_nos)), key=row_nos.__getitem__)
    return (
        (row_no, {col_no: cell for i in indices for col_no, cell in rows[i][1].items()})
        for row_no, indices in groupby(sorted_indices, row_nos.__getitem__)
    )


class ParseCache:
    """Per-task cache shared across files, since deliveries repeat the same templates and dates."""

    def __init__(self):
        self.links = lru_cache(maxsize=64)(_parse_relationships)
        self.styles = lru_cache(maxsize=8)(_parse_styles)
        self.date_text = lru_cache(maxsize=4096)(_format_serial_date)
        self.column_numbers: dict[str, int] = {}


class Workbook:
    """An open .xlsx package. Parts are decompressed and parsed lazily, in chunks."""

    def __init__(self, content: bytes, cache: ParseCache):
        self._memo = cache
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._parts = {
            unquote(part.filename).lower(): part for part in self._zip.infolist()
        }
        if any(
            part.compress_type not in _COMPRESSION_METHODS
            for part in self._parts.values()
        ):
            raise ValueError("a part is neither stored nor deflated")
        self._unverified = set(self._parts)
        self._room = HELD_BYTES
        self._outside = 0

        workbook_part = dict(cache.links(self._whole("_rels/.rels"), "").values())[
            "officeDocument"
        ]
        folder, name = posixpath.split(workbook_part)
        rels = cache.links(
            self._whole(posixpath.join(folder, "_rels", f"{name}.rels")), folder
        )
        sections = _parse_sections(self._whole(workbook_part))
        namespace = sections["sheets"].tag.removesuffix("sheets")
        self._v, self._is, self._t, self._r, self._f = (
            namespace + name for name in ("v", "is", "t", "r", "f")
        )
        self.tabs = []
        for tab_no, sheet in enumerate(sections["sheets"], 1):
            [rel_id] = (value for key, value in sheet.items() if key.endswith("}id"))
            part = rels[rel_id][1]
            if part not in self._parts:
                raise ValueError(f"the part {part} is missing")
            name = _unescape(sheet.attrib["name"])
            self.tabs.append((tab_no, name, sheet.get("state", "visible"), part))
        self._is_1904 = sections.get("workbookPr", {}).get("date1904") in ("1", "true")

        parts_by_type = dict(rels.values())
        self._strings = []
        if part := parts_by_type.get("sharedStrings"):
            self._strings = self._held(
                part, map(self._string, self._elements(part, "*"))
            )
        styles = (
            self._whole(parts_by_type["styles"])
            if "styles" in parts_by_type
            else b"<none/>"
        )
        self._formats, self._date_styles = cache.styles(styles)

    def _held(self, part: str, items: Iterable) -> Sequence:
        self._room -= self._parts[part].file_size
        return list(items) if self._room >= 0 else CompressedList(items)

    def _chunks(self, part: str) -> Iterator[bytes]:
        prolog_parser = (
            _create_prolog_parser(part) if part.endswith((".xml", ".rels")) else None
        )
        with self._zip.open(self._parts[part]) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                if prolog_parser:
                    try:
                        prolog_parser.Parse(chunk)
                    except _RootReached:
                        prolog_parser = None
                yield chunk

    def _whole(self, part: str) -> bytes:
        self._unverified.discard(part)
        return b"".join(self._chunks(part))

    def _elements(self, part: str, parent_path: str) -> Iterator[Element]:
        """Stream the children of the element at ``parent_path``, buffering about one chunk."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        for chunk_no, chunk in enumerate(self._chunks(part)):
            if chunk_no and (parent := document.find(parent_path)) is not None:
                parsed_children = parent[:-1]
                del parent[:-1]
                yield from parsed_children
            parser.feed(chunk)
        parser.close()
        self._unverified.discard(part)
        if (parent := document.find(parent_path)) is not None:
            yield from parent

    def _string(self, item: Element) -> str | None:
        text = ""
        for child in item:
            tag = child.tag
            run = (
                child.text
                if tag == self._t
                else tag == self._r and child.findtext(self._t)
            )
            if run:
                text += _unescape(run) if "_x" in run else run
        return text or None

    def text(self, cell: Element) -> str | None:
        """Return a cell's text, or None for errors, empty strings and formulas without a result."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._is)
            return None if item is None else self._string(item)
        stored = cell.findtext(self._v)
        if not stored:
            return None
        if cell_type == "n":
            if cell.get("s", "0") in self._date_styles:
                return self._memo.date_text(stored, self._is_1904)
            return _format_number(stored)
        if cell_type == "s":
            return self._strings[int(stored)]
        if cell_type == "b":
            return "TRUE" if stored.strip() in ("1", "true") else "FALSE"
        if cell_type == "d":
            timestamp = datetime.fromisoformat(stored)
            return _format_timestamp(
                timestamp.replace(microsecond=0), timestamp.microsecond / 864e8
            )
        return None if cell_type == "e" else _unescape(stored)

    def details(self, cell: Element) -> tuple | None:
        """Return a cell as (text, number, format_id, format_code, error, has_formula, has_result)."""
        cell_type = cell.get("t", "n")
        stored = cell.findtext(self._v)
        text = self.text(cell)
        error = stored if cell_type == "e" and stored else None
        has_formula = cell.find(self._f) is not None
        if text is None and error is None and not has_formula:
            return None
        has_string = (cell_type == "str" and stored is not None) or cell.find(
            self._is
        ) is not None
        number = float(stored) if cell_type == "n" and stored else None
        number_format = self._formats.get(cell.get("s", "0"), (0, None))
        return (
            text,
            number,
            *number_format,
            error,
            has_formula,
            bool(stored) or has_string,
        )

    def _rows(self, part: str, bounds: Bounds, detailed: bool = False) -> Iterator[Row]:
        """Yield the non-empty rows of a region in file order.

        Cells outside it are validated too, so whether a file is readable never depends on the region.
        """
        first_row, first_col, last_row, last_col = bounds
        read_cell = self.details if detailed else self.text
        col_no_cache = self._memo.column_numbers
        row_no, col_offset = 0, first_col - 1
        for row in self._elements(part, "*/{*}sheetData"):
            row_ref = row.get("r") or (len(row) and row[0].get("r", "").upper())
            row_no = (
                int(row_ref.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ$"))
                if row_ref
                else row_no + 1
            )
            end_col = last_col if first_row <= row_no <= last_row else 0
            cells, col_no = {}, 0
            for cell in row:
                if address := cell.get("r"):
                    letters = address.rstrip("0123456789")
                    if (col_no := col_no_cache.get(letters)) is None:
                        col_no = col_no_cache[letters] = column_number(letters)
                else:
                    col_no += 1
                if first_col <= col_no <= end_col:
                    if (value := read_cell(cell)) is not None:
                        cells[col_no - col_offset] = value
                elif cell.get("t", "n") != "n":
                    self._outside += self.text(cell) is not None
                elif stored := cell.findtext(self._v):
                    self._outside += math.isfinite(float(stored))
            if cells:
                yield row_no, cells

    def sheet(
        self, part: str, bounds: Bounds, detailed: bool
    ) -> tuple[Iterable[Row], int]:
        """Parse a sheet once. Return the region's sorted rows and the count of cells outside it."""
        self._outside = 0
        return (
            _sort_and_merge_rows(self._held(part, self._rows(part, bounds, detailed))),
            self._outside,
        )

    def verify(self) -> None:
        """Validate the unread parts. A file is readable only if no sheet or part is corrupt."""
        for *_, part in self.tabs:
            if part in self._unverified:
                self.sheet(part, _EMPTY_BOUNDS, detailed=False)
        for part in self._unverified:
            parser = expat.ParserCreate() if part.endswith((".xml", ".rels")) else None
            for chunk in self._chunks(part):
                if parser:
                    parser.Parse(chunk)
            if parser:
                parser.Parse(b"", True)


def iter_blocks(
    content: bytes | None,
    sheet_name: str | None,
    bounds: Bounds,
    detailed: bool,
    cache: ParseCache,
    faults: bool = True,
) -> Iterator[tuple[int, dict]]:
    """Yield ``(size, block)`` for each block of one file.

    A file that is corrupt or lacks the sheet yields one fault block, or none if ``faults`` is false.
    """
    empty_block = {"sheet_name": sheet_name, "header": [], "block_no": 0, "rows": []}
    # Parsing allocates many objects without reference cycles, so cyclic GC is pure overhead.
    gc.disable()
    try:
        workbook = Workbook(content or b"", cache)
        tabs = [tab for tab in workbook.tabs if sheet_name in (None, tab[1])]
        tabs = tabs if sheet_name is None else tabs[:1]
        sheets = [(tab, *workbook.sheet(tab[3], bounds, detailed)) for tab in tabs]
        if sheets or faults:
            workbook.verify()
        fault = {
            "fault": "no_sheet",
            "reason": f"it has {[tab[1] for tab in workbook.tabs]}",
        }
    except _CORRUPT_FILE_ERRORS as error:
        sheets, fault = [], {
            "fault": "unreadable",
            "reason": f"{type(error).__name__}: {error}",
        }
    finally:
        gc.enable()
    if faults and not sheets:
        yield 0, empty_block | fault

    for (tab_no, name, visibility, _), rows, outside_count in sheets:
        tab = {
            "sheet_name": name,
            "tab_no": tab_no,
            "visibility": visibility,
            "header": [],
        }
        tab["cells_outside"] = outside_count
        block, size, block_no = [], 0, 0
        for row in rows:
            texts = _get_cell_texts(row[1], detailed)
            if row[0] == bounds[0]:
                tab["header"] = list(
                    map(texts.get, range(1, max(texts, default=0) + 1))
                )
            if size >= BLOCK_BYTES:
                yield size, tab | {"block_no": block_no, "rows": block}
                block, size, block_no = [], 0, block_no + 1
            block.append(row)
            size += 16 * len(row[1]) + len("".join(texts.values()))
        yield size, tab | {"block_no": block_no, "rows": block}


def decode(
    batches: Iterable[pa.RecordBatch],
    block_schema: pa.Schema,
    bounds: Bounds,
    detailed: bool,
    faults: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Replace ``sheet_name`` and ``content`` with blocks, repeating the other columns per block."""
    cache = ParseCache()

    def build_batch(
        files: pa.RecordBatch, file_indices: list[int], blocks: list[dict]
    ) -> pa.RecordBatch:
        passthrough = files.drop_columns(["sheet_name", "content"]).take(file_indices)
        decoded = pa.RecordBatch.from_pylist(blocks, block_schema)
        names = passthrough.schema.names + block_schema.names
        return pa.record_batch(passthrough.columns + decoded.columns, names)

    for files in batches:
        file_indices, blocks, pending_bytes = [], [], 0
        for i, (content, name) in enumerate(zip(files["content"], files["sheet_name"])):
            file_blocks = iter_blocks(
                content.as_py(), name.as_py(), bounds, detailed, cache, faults
            )
            for size, block in file_blocks:
                file_indices.append(i)
                blocks.append(block)
                pending_bytes += size + 256
                if pending_bytes >= BATCH_BYTES:
                    yield build_batch(files, file_indices, blocks)
                    file_indices, blocks, pending_bytes = [], [], 0
        if blocks:
            yield build_batch(files, file_indices, blocks)
