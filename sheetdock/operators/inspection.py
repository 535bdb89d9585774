"""Workbook inspection: rows, cells, headers, tabs, and data that a load would drop.

Each operator takes the blocks of a sheet scan. Counts are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.functions import headers
from sheetdock.functions.convert import conversion_sql, conversion_fails_sql
from sheetdock.functions.sql import literal, quoted
from sheetdock.operators.sheets import (
    SHEET_KEY,
    filter_data_rows,
    with_header_names,
    with_column_selection,
)
from sheetdock.sources.layouts import Layouts
from sheetdock.sources.scan import LOAD_REGION, Region

# Candidate types for column type inference, most specific first.
CANDIDATE_TYPES = ("bigint", "double", "timestamp", "boolean")


def extract_text_rows(blocks: DataFrame) -> DataFrame:
    """Return the data rows as string arrays, padded or truncated to the header width."""
    rows = filter_data_rows(blocks).selectExpr(
        *SHEET_KEY, "size(header) AS width", "inline(rows)"
    )
    cells_sql = """IF(map_keys(cells) = sequence(1, width), map_values(cells),
                  transform(sequence(1, width), col_no -> cells[col_no]))"""
    return rows.selectExpr(*SHEET_KEY, "row_no", f"{cells_sql} AS cells")


def extract_range_rows(
    blocks: DataFrame,
    region: Region,
    column_names: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return a region's non-empty rows after its first row, using the given column names."""
    if len(column_names) != region.width:
        raise ValueError(
            f"The range has {region.width} columns, but {len(column_names)} are named."
        )
    rows = blocks.selectExpr(*passthrough_columns, "inline(rows)").where(
        f"row_no > {region.first_row}"
    )
    columns = (
        f"cells[{col_no}] AS {quoted(name)}"
        for col_no, name in enumerate(column_names, 1)
    )
    return rows.selectExpr(*passthrough_columns, "row_no", *columns)


def extract_filled_cells(
    blocks: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty ``cell``, with its ``row_no`` and ``col_no``."""
    rows = blocks.selectExpr(*passthrough_columns, "inline(rows)")
    return rows.selectExpr(
        *passthrough_columns, "row_no", "explode(cells) AS (col_no, cell)"
    )


def count_sheet_rows(blocks: DataFrame) -> DataFrame:
    """Count each sheet's data rows and header columns. Both are null for unreadable sheets."""
    by_sheet = filter_data_rows(blocks).groupBy(*SHEET_KEY)
    return by_sheet.agg(
        F.expr("sum(IF(fault IS NULL, n_rows, NULL)) AS row_count"),
        F.expr("max(IF(fault IS NULL, size(header), NULL)) AS n_columns"),
    )


def extract_header_columns(blocks: DataFrame) -> DataFrame:
    """Return one row per header column with its raw text, column name and name collision flag."""
    sheet_headers = with_header_names(blocks.where("block_no = 0"))
    columns = sheet_headers.withColumn(
        "repeated", headers.duplicate_names("name_keys")
    ).selectExpr(
        *SHEET_KEY,
        "repeated",
        "posexplode(arrays_zip(header, names, name_keys)) AS (i, c)",
    )
    return columns.selectExpr(
        *SHEET_KEY,
        "i + 1 AS col_no",
        "c.header AS raw_name",
        "c.names AS column_name",
        "array_contains(repeated, c.name_keys) AS collides",
    )


def resolve_column_entries(blocks: DataFrame, stage_columns: DataFrame) -> DataFrame:
    """Map each entry of a feed's column list to its source sheet column and staging column."""
    sheet_headers = with_column_selection(
        blocks.where("block_no = 0 AND fault IS NULL")
    )
    entries = (
        sheet_headers.where(F.size(headers.duplicate_names("name_keys")) == 0)
        .selectExpr("feed_id", "target_table", "posexplode(selection) AS (i, pick)")
        .selectExpr("feed_id", "target_table", "i + 1 AS ordinal", "pick.*")
    )
    target_columns = stage_columns.selectExpr(
        "target_table", "ordinal", "column_name AS stage_column"
    )
    return entries.join(target_columns, ["target_table", "ordinal"], "left").select(
        "feed_id", "ordinal", "entry", "col_no", "stage_column"
    )


def compute_tab_extents(blocks: DataFrame) -> DataFrame:
    """Return each tab's non-empty cell count and its last non-empty row and column."""
    tab_key = ["file_id", "tab_no", "sheet_name", "visibility"]
    rows = blocks.selectExpr(*tab_key, "inline_outer(rows)")
    return rows.groupBy(*tab_key).agg(
        F.expr("coalesce(sum(array_size(map_keys(cells))), 0) AS filled_cells"),
        F.expr("coalesce(max(row_no), 0) AS last_row"),
        F.expr("coalesce(max(array_max(map_keys(cells))), 0) AS last_col"),
    )


def cells_outside(blocks: DataFrame, region: Region = LOAD_REGION) -> DataFrame:
    """Count the non-empty cells that a load of ``region`` would skip.

    Skipped cells are below the region, to its right, or inside it but past the last header column.
    ``blocks`` must cover whole sheets, and the region must start at A1.
    """
    header_width_sql = f"""aggregate(
        transform(slice(header, 1, {region.last_col}), (text, i) -> IF(text IS NULL, 0, i + 1)),
        0, (widest, col_no) -> greatest(widest, col_no))"""
    rows = blocks.selectExpr(
        *SHEET_KEY, f"{header_width_sql} AS width", "rows"
    ).selectExpr(*SHEET_KEY, "width", "inline(rows)")
    is_below = f"row_no > {region.last_row}"

    def count_cells_sql(condition: str) -> str:
        return f"size(filter(map_keys(cells), col_no -> {condition}))"

    right_count_sql = count_cells_sql(f"col_no > {region.last_col}")
    headerless_count_sql = count_cells_sql(
        f"col_no > width AND col_no <= {region.last_col}"
    )
    overflow_rows = rows.where(f"{is_below} OR array_max(map_keys(cells)) > width")
    return overflow_rows.groupBy(*SHEET_KEY).agg(
        F.expr(f"sum(IF({is_below}, size(cells), 0)) AS cells_below"),
        F.expr(f"sum(IF({is_below}, 0, {right_count_sql})) AS cells_right"),
        F.expr(f"sum(IF({is_below}, 0, {headerless_count_sql})) AS cells_unheaded"),
        F.expr(f"count_if({is_below}) AS rows_below"),
    )


def find_error_cells(detailed_blocks: DataFrame) -> DataFrame:
    """Find error values and formulas with no cached result, both of which load as null."""
    cells = extract_filled_cells(detailed_blocks, SHEET_KEY).where(
        "cell.error IS NOT NULL OR (cell.has_formula AND NOT cell.has_result)"
    )
    return cells.select(
        *SHEET_KEY,
        headers.cell_address().alias("cell_ref"),
        F.expr("coalesce(cell.error, 'no_result') AS problem"),
        "cell.has_formula",
    )


def find_unconvertible_cells(
    validated_blocks: DataFrame, layouts: Layouts
) -> DataFrame:
    """Find cells in loadable sheets that cannot be converted to their staging column's type."""
    typed_columns = [
        (target, i, column)
        for target, layout in layouts.items()
        for i, column in enumerate(layout.columns)
        if column.data_type != "string"
    ]
    mappings_sql = ", ".join(
        f"IF(target_table = {literal(target)},"
        f" ({literal(column.name)}, {literal(column.data_type)}, col_nos[{i}]), NULL)"
        for target, i, column in typed_columns
    )
    mappings_type = "array<struct<column_name: string, data_type: string, col_no: int>>"
    sheets = validated_blocks.where("fault IS NULL").selectExpr(
        *SHEET_KEY,
        f"array_compact(CAST(array({mappings_sql}) AS {mappings_type})) AS places",
        "rows",
    )
    cells = (
        sheets.selectExpr(*SHEET_KEY, "places", "inline(rows)")
        .selectExpr(*SHEET_KEY, "row_no", "cells", "inline(places)")
        .withColumn("raw_text", F.expr("cells[col_no]"))
    )
    is_unconvertible = " OR ".join(
        f"(data_type = {literal(data_type)} AND {conversion_fails_sql('raw_text', data_type)})"
        for data_type in sorted({column.data_type for _, _, column in typed_columns})
    )
    return cells.where(is_unconvertible or "false").select(
        *SHEET_KEY,
        headers.cell_address().alias("cell_ref"),
        "column_name",
        "data_type",
        "raw_text",
    )


def suggested_types(blocks: DataFrame, min_percent: int = 90) -> DataFrame:
    """Infer each column's type as the first candidate matching ``min_percent`` of its values."""
    named_blocks = with_header_names(filter_data_rows(blocks))
    # Transpose each block so that every column appears once, including columns with no values.
    transpose_sql = """transform(names, (name, i) -> struct(
        i + 1 AS col_no, name AS column_name, transform(rows, r -> r.cells[i + 1]) AS texts))"""
    column_key = ["feed_id", "col_no", "column_name"]
    values = named_blocks.selectExpr("feed_id", f"inline({transpose_sql})").selectExpr(
        *column_key, "explode_outer(texts) AS text"
    )
    counts = values.groupBy(*column_key).agg(
        F.expr("count(text) AS n_filled"),
        *(
            F.expr(f"count({conversion_sql('text', t)}) AS fit_{t}")
            for t in CANDIDATE_TYPES
        ),
    )
    when_clauses = " ".join(
        f"WHEN fit_{t} * 100 >= n_filled * {min_percent} THEN ('{t}' AS type, fit_{t} AS n_fit)"
        for t in CANDIDATE_TYPES
    )
    best_type_sql = f"""CASE WHEN n_filled = 0 THEN NULL {when_clauses}
                    ELSE ('string' AS type, n_filled AS n_fit) END"""
    return counts.withColumn("best", F.expr(best_type_sql)).selectExpr(
        *column_key,
        "n_filled",
        "best.type AS suggested_type",
        "coalesce(n_filled - best.n_fit, 0) AS n_unfit",
    )
