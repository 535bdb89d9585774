"""Tests for XLSX parsing, using hand-written XML. The corrupt files are synthetic."""

import io
import random
import re
import tracemalloc
import zipfile
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetdock.sources import xlsx
from sheetdock.sources.scan import LOAD_REGION, WHOLE_SHEET, Region
from tests.books import (
    MAIN_NS,
    FormattedCell,
    RawXmlCell,
    build_workbook,
    zip_parts,
    build_workbook_parts,
)


def blocks(content, sheet="Data", region=WHOLE_SHEET, detailed=False) -> list[dict]:
    return [
        b
        for _, b in xlsx.iter_blocks(
            content, sheet, tuple(region), detailed, xlsx.ParseCache()
        )
    ]


def read_cell_grid(content, region=WHOLE_SHEET) -> dict[int, list]:
    decoded = blocks(content, region=region)
    assert "fault" not in decoded[0], decoded[0]
    rows = (row for block in decoded for row in block["rows"])
    return {
        row_no: [cells.get(i + 1) for i in range(max(cells))] for row_no, cells in rows
    }


def read_cell_text(cell, **options) -> str | None:
    return read_cell_grid(build_workbook({"Data": [[cell, "end"]]}, **options))[1][0]


def make_inline_string_cell(xml: str) -> RawXmlCell:
    return RawXmlCell('t="inlineStr"', f"<is>{xml}</is>")


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("007", "007"),
        ("  padded\n", "  padded\n"),
        ("", None),
        ("<a & b>", "<a & b>"),
        ("line_x000D_break", "line\rbreak"),
        ("_x005F_x0041_", "_x0041_"),
        ("_xD83D__xDE00_", "😀"),
        (
            make_inline_string_cell(
                "<r><rPr><b/></rPr><t>Net </t></r><r><t>sales</t></r>"
            ),
            "Net sales",
        ),
        (
            make_inline_string_cell(
                '<t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh>'
            ),
            "東京",
        ),
        (True, "TRUE"),
        (False, "FALSE"),
        (12.0, "12"),
        (-0.0, "0"),
        (0.1 + 0.2, "0.30000000000000004"),
        (RawXmlCell("", "<v>206.13999999999999</v>"), "206.14"),
        (RawXmlCell("", "<v>1.5E-7</v>"), "0.00000015"),
        (1e15, "1000000000000000"),
        (1e23, "1" + "0" * 23),
        (FormattedCell(0.25, "0.0%"), "0.25"),
        (FormattedCell(3, '0" days"'), "3"),
        (FormattedCell(3, "[Red]0\\d"), "3"),
        (FormattedCell(45322, 14), "2024-01-31"),
        (FormattedCell(45322.5, "dd/mm/yy"), "2024-01-31 12:00:00"),
        (FormattedCell(45322.999999, 22), "2024-02-01"),
        (FormattedCell(59, 14), "1900-02-28"),
        (FormattedCell(61, 14), "1900-03-01"),
        (FormattedCell(-1, 14), "-1"),
        (FormattedCell("45322", 14), "45322"),
        (RawXmlCell('t="d"', "<v>2024-01-31T08:30:00.6</v>"), "2024-01-31 08:30:01"),
        (RawXmlCell("", "<f>1+1</f><v>2</v>"), "2"),
        (RawXmlCell('t="str"', "<f>A2</f><v>text</v>"), "text"),
        (RawXmlCell("", "<f>A2</f>"), None),
        (RawXmlCell('t="e"', "<v>#N/A</v>"), None),
        (RawXmlCell('s="0"'), None),
    ],
)
def test_cell_text(cell, text):
    assert read_cell_text(cell) == read_cell_text(cell, shared=True) == text


def test_1900_and_1904_date_systems_decode_to_same_date():
    assert read_cell_text(FormattedCell(43860, 14), date1904=True) == read_cell_text(
        FormattedCell(45322, 14)
    )


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_numbers_use_shortest_round_trip_decimal_without_exponent(number):
    text = read_cell_text(number)
    assert re.fullmatch(r"-?\d+(\.\d*[1-9])?", text)
    assert Decimal(text) == Decimal(repr(number))


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(1, 40), st.integers(1, 800)),
        st.text(
            st.characters(codec="utf-8", exclude_categories=["C"]), min_size=1
        ).filter(lambda text: "_x" not in text),
    ),
    st.booleans(),
)
def test_text_round_trip(cells, shared):
    rows: dict[int, dict] = {}
    for (row_no, col_no), text in cells.items():
        rows.setdefault(row_no, {})[col_no] = text
    decoded = read_cell_grid(build_workbook({"Data": rows}, shared=shared))
    assert cells == {
        (row_no, col_no): text
        for row_no, texts in decoded.items()
        for col_no, text in enumerate(texts, 1)
        if text is not None
    }


def test_missing_coordinates_are_inferred_from_previous_row_or_cell():
    xml = """<row><c><v>1</v></c><c r="C1"><v>3</v></c><c><v>4</v></c></row>
             <row r="5"><c/><c><v>2</v></c></row>
             <row><c r="B6"><v>2</v></c><c r="A6"><v>1</v></c></row>"""
    assert read_cell_grid(build_workbook({"Data": xml})) == {
        1: ["1", None, "3", "4"],
        5: [None, "2"],
        6: ["1", "2"],
    }


def test_namespace_prefixes_are_ignored():
    parts = build_workbook_parts({"Data": [["a", 1]]})
    sheet_xml = re.sub(r"<(/?)(\w)", r"<\1x:\2", parts["xl/worksheets/sheet1.xml"])
    prefixed_parts = parts | {
        "xl/worksheets/sheet1.xml": sheet_xml.replace("xmlns=", "xmlns:x=")
    }
    assert read_cell_grid(zip_parts(prefixed_parts)) == {1: ["a", "1"]}


def test_sheet_lookup_matches_exact_name_regardless_of_position():
    content = build_workbook(
        {"data": [["decoy"]], "Data": [["real"]], "Data ": [["padded"]]}
    )
    assert read_cell_grid(content) == {1: ["real"]}
    assert blocks(content, "DATA")[0]["fault"] == "no_sheet"


def test_all_sheets_are_returned_in_order_with_visibility():
    content = build_workbook({"A": [], "B": [["b"]]}, states={"B": "veryHidden"})
    sheets = [
        (b["tab_no"], b["sheet_name"], b["visibility"]) for b in blocks(content, None)
    ]
    assert sheets == [(1, "A", "visible"), (2, "B", "veryHidden")]


def test_region_upper_bounds_are_inclusive():
    content = build_workbook(
        {"Data": {1: {286: "in", 287: "out"}, 20_000: ["in"], 20_001: ["out"]}}
    )
    assert read_cell_grid(content, LOAD_REGION) == {
        1: [None] * 285 + ["in"],
        20_000: ["in"],
    }


def test_header_and_column_numbers_start_at_region_top_left():
    content = build_workbook(
        {"Data": [["x"] * 4, ["x", "b", None, "x"], ["x", None, "c"], ["x"] * 4]}
    )
    [block] = blocks(content, region=Region.parse("C3:B2"))
    assert block["header"] == ["b"] and block["rows"] == [(2, {1: "b"}), (3, {2: "c"})]


@pytest.mark.parametrize(
    "cell_range", ["A1", "A0:B2", "A:B", "A1:B2:C3", "'Data'!A1:B2"]
)
def test_malformed_cell_range_is_rejected(cell_range):
    with pytest.raises(ValueError, match="not a cell range"):
        Region.parse(cell_range)


def test_large_sheet_is_split_into_blocks_that_each_include_header():
    rows = [["n", "remark"], *([n, "r" * 900] for n in range(1000))]
    decoded = blocks(build_workbook({"Data": rows}, shared=True))
    assert [block["block_no"] for block in decoded] == [0, 1, 2, 3]
    assert all(block["header"] == ["n", "remark"] for block in decoded)
    assert [row_no for block in decoded for row_no, _ in block["rows"]] == list(
        range(1, 1002)
    )


def test_detailed_mode_distinguishes_errors_from_text_and_missing_from_empty_results():
    cells = [
        "#N/A",
        RawXmlCell('t="e"', "<v>#N/A</v>"),
        RawXmlCell("", "<f>A1</f>"),
        RawXmlCell('t="str"', "<f/><v/>"),
    ]
    [(_, details)] = blocks(build_workbook({"Data": [cells]}), detailed=True)[0]["rows"]
    assert [(text, *rest) for text, _, _, _, *rest in details.values()] == [
        ("#N/A", None, False, True),
        (None, "#N/A", False, True),
        (None, None, True, False),
        (None, None, True, True),
    ]


def make_corrupt_files() -> dict[str, bytes | None]:
    valid_parts = build_workbook_parts(
        {"Data": [["a"], [1]], "Other": [["b"]]}, shared=True
    )
    valid_content = zip_parts(valid_parts)
    zip_entry = zipfile.ZipFile(io.BytesIO(valid_content)).getinfo(
        "xl/worksheets/sheet1.xml"
    )
    other_sheet_offset = zip_entry.header_offset + 30 + len(zip_entry.filename) + 20
    corrupt_content = bytearray(valid_content)
    corrupt_content[other_sheet_offset] ^= 0xFF
    doctype_xml = f'<!DOCTYPE s [<!ENTITY a "aaaa">]><sst xmlns="{MAIN_NS}"><si><t>&a;</t></si></sst>'
    return {
        "absent": None,
        "web page": b"<html>Please sign in</html>",
        "cut short": valid_content[:-30],
        "other archive": zip_parts({"readme.txt": "hello"}),
        "flipped byte in another tab": bytes(corrupt_content),
        "broken XML in another tab": zip_parts(
            valid_parts | {"xl/worksheets/sheet1.xml": "<worksheet>"}
        ),
        "missing tab": zip_parts(
            {k: v for k, v in valid_parts.items() if not k.endswith("sheet1.xml")}
        ),
        "missing string": zip_parts(
            valid_parts | {"xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}"/>'}
        ),
        "document type": zip_parts(valid_parts | {"xl/sharedStrings.xml": doctype_xml}),
        "late document type": zip_parts(
            valid_parts
            | {"xl/sharedStrings.xml": f"<!--{'x' * 99_000}-->{doctype_xml}"}
        ),
        "missing string in a late row": build_workbook(
            {"Data": [["a"], [1], [RawXmlCell('t="s"', "<v>9</v>")]]}
        ),
        "bad number in another tab": build_workbook(
            {"Data": [["a"]], "Other": [[RawXmlCell("", "<v>x</v>")]]}
        ),
        "impossible row": build_workbook({"Data": '<row r="x1x"/>'}),
    }


@pytest.mark.parametrize("damage", make_corrupt_files())
@pytest.mark.parametrize("region", [LOAD_REGION, LOAD_REGION.header_only])
def test_corrupt_file_yields_one_fault_and_no_rows(damage, region):
    [block] = blocks(make_corrupt_files()[damage], region=region)
    assert block["fault"] == "unreadable" and block["rows"] == []


def measure_peak_memory(content: bytes, n_cells: int) -> int:
    tracemalloc.start()
    decoded = xlsx.iter_blocks(
        content, "Data", tuple(WHOLE_SHEET), False, xlsx.ParseCache()
    )
    assert (
        sum(len(cells) for _, block in decoded for _, cells in block["rows"]) == n_cells
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return peak_bytes


def test_peak_memory_is_independent_of_column_position():
    first_col_workbook, last_col_workbook = (
        build_workbook({"Data": [{col_no: n} for n in range(2000)]})
        for col_no in (1, 16_384)
    )
    assert (
        measure_peak_memory(last_col_workbook, 2000)
        < 1.2 * measure_peak_memory(first_col_workbook, 2000)
        < xlsx.HELD_BYTES / 4
    )


def test_large_file_compresses_buffered_rows_and_shared_strings(monkeypatch):
    monkeypatch.setattr(xlsx, "HELD_BYTES", 1 << 20)
    content = build_workbook(
        {"Data": [[f"remark {n} " * 100] for n in range(30_000)]}, shared=True
    )
    assert measure_peak_memory(content, 30_000) < 30_000 * 1200 / 3


def test_large_sheet_with_unsorted_rows_is_parsed_once(monkeypatch):
    opened_parts = []
    original_open = zipfile.ZipFile.open
    row_numbers = [*range(2, 3000), 1]
    rows = (f'<row r="{n}"><c r="XFD{n}"><v>1</v></c></row>' for n in row_numbers)
    content = build_workbook({"Data": "".join(rows)})

    def spy_open(archive, part):
        opened_parts.append(part.filename)
        return original_open(archive, part)

    monkeypatch.setattr(xlsx, "HELD_BYTES", 1000)
    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    [block] = blocks(content)
    assert block["rows"] == [(n, {16_384: "1"}) for n in sorted(row_numbers)]
    assert len(opened_parts) == len(set(opened_parts))


@pytest.mark.parametrize("held_bytes", [0, 100, 1 << 20])
def test_rows_are_sorted_regardless_of_buffer_size(monkeypatch, held_bytes):
    monkeypatch.setattr(xlsx, "HELD_BYTES", held_bytes)
    cells = [(row_no, col_letter) for row_no in range(1, 30) for col_letter in "AB"]
    random.Random(1).shuffle(cells)
    shuffled_xml = "".join(
        f'<row r="{n}"><c r="{col_letter}{n}"><v>{n}</v></c></row>'
        for n, col_letter in cells
    )
    for sheet in (shuffled_xml, [[n, n] for n in range(1, 30)]):
        [block] = blocks(build_workbook({"Data": sheet}))
        assert block["header"] == ["1", "1"]
        assert block["rows"] == [(n, {1: str(n), 2: str(n)}) for n in range(1, 30)]
    [block] = blocks(
        build_workbook({"Data": shuffled_xml + '<row r="40"><c><v>x</v></c></row>'})
    )
    assert block["fault"] == "unreadable" and block["rows"] == []


def test_decode_does_not_raise_on_fuzzed_files():
    rng = random.Random(5)
    cells = [
        "a",
        1.5,
        True,
        FormattedCell(45322, 14),
        RawXmlCell('t="d"', "<v>2024-01-31T08:30:00</v>"),
    ]
    valid_parts = build_workbook_parts(
        {
            "Data": [
                cells,
                [FormattedCell(2, "0.0"), make_inline_string_cell("<r><t>b</t></r>")],
            ]
        },
        shared=True,
    )
    valid_content = zip_parts(valid_parts)

    def mutate_byte() -> bytes:
        offset = rng.randrange(len(valid_content))
        return (
            valid_content[:offset]
            + bytes([rng.choice([0, 12, 14, 255])])
            + valid_content[offset + 1 :]
        )

    def mutate_xml_token() -> bytes:
        part_name = rng.choice(list(valid_parts))
        matches = list(
            re.finditer(
                r'(?<==")[^"]*|(?<=>)[^<]+|(?<= )\w+(?==)', valid_parts[part_name]
            )
        )
        if not matches:
            return valid_content
        start, end = rng.choice(matches).span()
        replacement = rng.choice(
            ["", "x", "-1", "9" * 30, "1e999", "nan", "A0", "s", "d", "_xD800_"]
        )
        return zip_parts(
            valid_parts
            | {
                part_name: valid_parts[part_name][:start]
                + replacement
                + valid_parts[part_name][end:]
            }
        )

    contents = [
        mutate() for mutate in (mutate_byte, mutate_xml_token) for _ in range(1500)
    ]
    file_batch = pa.record_batch(
        [range(len(contents)), pa.nulls(len(contents), pa.string()), contents],
        ["file_id", "sheet_name", "content"],
    )
    cell_type = pa.struct(
        {
            "text": pa.string(),
            "number": pa.float64(),
            "format_id": pa.int32(),
            "format_code": pa.string(),
            "error": pa.string(),
            "has_formula": pa.bool_(),
            "has_result": pa.bool_(),
        }
    )
    row_type = pa.struct(
        {"row_no": pa.int32(), "cells": pa.map_(pa.int32(), cell_type)}
    )
    schema = pa.schema(
        {"sheet_name": pa.string(), "reason": pa.string(), "rows": pa.list_(row_type)}
    )
    decoded = pa.Table.from_batches(
        xlsx.decode([file_batch], schema, tuple(WHOLE_SHEET), True)
    )
    assert set(decoded["file_id"].to_pylist()) == set(range(len(contents)))
