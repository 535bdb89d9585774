"""Tests for column expressions: type conversion, file names, headers, dates and displayed text."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from sheetdock.functions import headers, names
from sheetdock.functions.convert import conversion_sql, convert_column
from sheetdock.functions.display import with_displayed_text
from sheetdock.functions.sql import literal, quoted
from sheetdock.functions.times import utc_day
from sheetdock.operators import deliveries, inspection
from sheetdock.sources.scan import scan_blocks
from tests.awkward import SAMPLE_TEXTS
from tests.books import FormattedCell, RawXmlCell, build_workbook, letters
from tests.compare import assert_same_rows, collect_rows
from tests.model import convert, matches_pattern

CONVERSION_CASES = {
    "string": {" a ": " a ", "": None, "NULL": "NULL"},
    "int": {
        " +7 ": 7,
        "007": 7,
        "1.5": None,
        "2147483648": None,
        "7\n": None,
        "１２": None,
    },
    "double": {
        "5.": 5.0,
        "1e3": 1000.0,
        "1e400": None,
        "NaN": None,
        "1d": None,
        "1,5": None,
    },
    "decimal(18,2)": {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "1e-999999999": Decimal(0),
        "1e999999999": None,
        "9999999999999999.995": None,
    },
    "boolean": {" Y ": True, "0": False, "2": None, "yes\n": None},
    "date": {
        "2024-02-29 23:59:59": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
    },
    "timestamp": {
        "2024-01-31": datetime(2024, 1, 31, tzinfo=UTC),
        "2024-01-31 24:00:00": None,
    },
}


@pytest.mark.parametrize("data_type", CONVERSION_CASES)
def test_known_conversions(table, data_type):
    input_df = table("text string", [(text,) for text in CONVERSION_CASES[data_type]])
    converted_df = input_df.select("text", convert_column("text", data_type))
    assert dict(collect_rows(converted_df)) == CONVERSION_CASES[data_type]


def test_fuzzed_text_conversions_match_reference_model(table):
    rng = random.Random(7)
    seeds = sorted({text for texts in SAMPLE_TEXTS.values() for text in texts})

    def mutate(text: str) -> str:
        pos = rng.randint(0, len(text))
        return (
            text[:pos] + rng.choice("0159.-+eE :,T\t") + text[pos + rng.randint(0, 1) :]
        )

    texts = {*seeds, *(mutate(rng.choice(seeds)) for _ in range(5000))}
    types = [*CONVERSION_CASES, "bigint"]
    converted_df = table("text string", [(text,) for text in texts]).selectExpr(
        "text", *(conversion_sql("text", data_type) for data_type in types)
    )
    assert_same_rows(
        converted_df, ((text, *(convert(text, t) for t in types)) for text in texts)
    )


def test_conversion_rejects_unsupported_type():
    with pytest.raises(ValueError, match="array<int>"):
        conversion_sql("text", "array<int>")


def test_glob_matching_agrees_with_reference_model(table):
    rng = random.Random(3)

    def generate_strings(alphabet: str, count: int) -> set[str]:
        return {
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(count)
        }

    literals = "aA.[]+\\$😀\n"
    patterns = generate_strings(literals + "**??", 300) | {""}
    file_names = generate_strings(literals + "*", 300)
    watches = table(
        "folder string, pattern string", [("/in", pattern) for pattern in patterns]
    )
    listing = table(
        "folder string, file_name string",
        [(folder, name) for name in file_names for folder in ("/in", "/in/sub")],
    )
    assert_same_rows(
        deliveries.matches(watches, listing).select("pattern", "file_name"),
        (
            (pattern, name)
            for pattern, name in product(patterns, file_names)
            if matches_pattern(name, pattern)
        ),
    )


def test_archive_names(table):
    expected = {"a.v2.xls": "dev_a.v2.xlsx", "b": "dev_b.xlsx", "c.": "dev_c.xlsx"}
    files = table("file_name string, env string", [(name, "dev") for name in expected])
    assert (
        dict(collect_rows(files.select("file_name", names.archive_name()))) == expected
    )


def test_column_list_ignores_case_and_dots_in_headers(table):
    header = ["No.", None, "A"]
    column_list = "a,NO, a,No.,*"
    sheet = table("header array<string>, column_list string", [(header, column_list)])
    selection = (
        sheet.withColumns(
            {"names": headers.header_names(), "entries": headers.split_column_list()}
        )
        .withColumn("keys", headers.lowercase_names("names"))
        .select(F.inline(headers.resolve_column_selection("entries", "names", "keys")))
    )
    unmatched = [(" a", None), ("No.", None)]
    all_columns = [("No", 1), ("_c1", 2), ("A", 3)]
    assert collect_rows(selection) == [("a", 3), ("NO", 1), *unmatched, *all_columns]


def test_cell_address_covers_all_excel_columns(spark):
    cells = spark.range(1, 16_385).selectExpr("id AS col_no", "12 AS row_no")
    addresses = cells.select("col_no", headers.cell_address())
    assert_same_rows(addresses, ((n, f"{letters(n)}12") for n in range(1, 16_385)))


def test_utc_day_returns_utc_date(table):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 1, 10, tzinfo=UTC),
    ]
    days = table("t timestamp", [(ts,) for ts in timestamps]).select(utc_day("t"))
    assert_same_rows(days, [(date(1969, 12, 31),), (date(2024, 1, 10),)])


def test_sql_identifiers_and_literals_are_escaped(spark):
    text = "a.b `c` 'd' \\n -- ;"
    result_df = spark.range(1).selectExpr(f"{literal(text)} AS {quoted(text)}")
    assert result_df.columns == [text] and collect_rows(result_df) == [(text,)]


DISPLAYED_TEXT_CASES = [
    (1234.5, "1234.5"),
    (1 / 3, "0.333333333"),
    (123456789012, "1.23457E+11"),
    (-2, "-2"),
    (True, "TRUE"),
    (RawXmlCell('t="e"', "<v>#N/A</v>"), "#N/A"),
    (FormattedCell(2.5, 1), "3"),
    (FormattedCell(1.005, 2), "1.01"),
    (FormattedCell(-0.001, 2), "0.00"),
    (FormattedCell(-1234567.891, 4), "-1,234,567.89"),
    (FormattedCell(0.0625, 10), "6.25%"),
    (FormattedCell(12345.678, 11), "1.23E+04"),
    (FormattedCell(-1234, 37), "(1,234)"),
    (FormattedCell(42, "00000"), "00042"),
    (FormattedCell(1234.56, '#,##0.0" mt"'), "1,234.6 mt"),
    (FormattedCell(2_500_000, '0.0,,"M"'), "2.5M"),
    (FormattedCell(9.5, "[$€-407]0.00"), "€9.50"),
    (FormattedCell(0, '0;-0;"none"'), "none"),
    (FormattedCell("due", '0;0;0;"("@")"'), "(due)"),
    (FormattedCell(45322, 14), "1/31/2024"),
    (FormattedCell(45322, 17), "Jan-24"),
    (FormattedCell(45322.75, 18), "6:00 PM"),
    (FormattedCell(45322.5625, "yyyy\\-mm\\-dd hh:mm"), "2024-01-31 13:30"),
    (FormattedCell(45322, "dddd, d mmmm"), "Wednesday, 31 January"),
    (FormattedCell(1.5, 46), "36:00:00"),
    (FormattedCell(412345678, "0#########"), "0412345678"),
    (FormattedCell(412345678, "#,##0.#0"), "412,345,678.00"),
    (FormattedCell(123456789, "000-00-0000"), "123-45-6789"),
    (FormattedCell(6789, "000-00-0000"), "000-00-6789"),
    (FormattedCell(15551234567, "(000) 000-0000"), "(1555) 123-4567"),
    (FormattedCell(45322, "mmmmm"), "J"),
    (FormattedCell(45322.75, "h:mm A/P"), "6:00 P"),
]
UNSUPPORTED_FORMAT_CELLS = [
    FormattedCell(61.7 / 86400, 47),
    FormattedCell(-1.5, 12),
    FormattedCell(1500, '[>=1000]0.0,"K";0'),
]


def collect_displayed_text(table, cells: list) -> list:
    content = build_workbook({"Data": [[cell] for cell in cells]})
    files = table(
        "file_id bigint, sheet_name string, content binary", [(1, "Data", content)]
    )
    cells = inspection.extract_filled_cells(scan_blocks(files, detailed=True), [])
    return with_displayed_text(cells).orderBy("row_no").collect()


def test_displayed_text(table):
    rows = collect_displayed_text(table, [cell for cell, _ in DISPLAYED_TEXT_CASES])
    assert [row.displayed_text for row in rows] == [
        text for _, text in DISPLAYED_TEXT_CASES
    ]
    assert all(row.is_supported for row in rows)


def test_unsupported_formats_are_flagged(table):
    for row in collect_displayed_text(table, UNSUPPORTED_FORMAT_CELLS):
        assert not row.is_supported and row.displayed_text == row.cell.text


def test_fuzzed_format_codes_do_not_fail_job(table):
    rng = random.Random(3)
    tokens = [
        *"0000####??..,,%;@eE+-/:ymdhs'\"[]\\_* $",
        "E+00",
        "[h]",
        "AM/PM",
        "General",
    ]
    values = [0, 1.5, -45322.75, 45322.75, 1e-300, 1e308, "text"]
    codes = ("".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(4000))
    cells = [FormattedCell(rng.choice(values), code) for code in codes]
    rows = collect_displayed_text(table, cells)
    assert len(rows) == len(cells) and all(
        row.displayed_text is not None for row in rows
    )
