"""Turn selected files into typed rows: read each feed's sheet, validate it and select its columns.

These operators work on the blocks of :mod:`sheetdock.sources.scan`. Each block includes its header
and its feed's settings, so nothing here shuffles sheet rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetdock.functions import headers, names
from sheetdock.functions.convert import convert_column
from sheetdock.functions.sql import literal, quoted
from sheetdock.operators.deliveries import (
    WATCH_CONFIG_COLUMNS,
    get_all_deliveries,
    get_latest_deliveries,
    newest_first_sort_key,
)
from sheetdock.scratch import materialize
from sheetdock.sources.files import FileStore, FileTable
from sheetdock.sources.layouts import Layouts, StageLayout
from sheetdock.sources.scan import (
    LOAD_REGION,
    NO_SHEET,
    UNREADABLE,
    Region,
    scan_blocks,
)

SHEET_SETTINGS = [*WATCH_CONFIG_COLUMNS, "sheet_name"]
LOAD_SETTINGS = [*SHEET_SETTINGS, "column_list", "target_table"]
SHEET_KEY = ["feed_id", "file_id"]
_MATCH_ONLY_COLUMNS = ("base_path", "file_pattern", "pattern", "n_files")
_BLOCK_COLUMNS = ("block_no", "rows", "n_rows", "col_nos")


def read_sheets(
    store: FileStore,
    selected_files: DataFrame,
    region: Region = LOAD_REGION,
    detailed: bool = False,
) -> DataFrame:
    """Read the sheet named by ``sheet_name`` from each selected file as blocks.

    ``selected_files`` is read twice, so it should be materialized.
    """
    return scan_blocks(
        store.fetch(selected_files.drop(*_MATCH_ONLY_COLUMNS)), region, detailed
    )


def read_delivered_sheets(
    feeds: DataFrame,
    store: FileStore,
    region: Region = LOAD_REGION,
    detailed: bool = False,
) -> DataFrame:
    """Read each feed's sheet from all of its deliveries as blocks."""
    return read_sheets(
        store, materialize(get_all_deliveries(feeds, store)), region, detailed
    )


def read_latest_sheets(
    feeds: DataFrame,
    store: FileStore,
    region: Region = LOAD_REGION,
    detailed: bool = False,
) -> DataFrame:
    """Read each feed's sheet from its latest delivery as blocks."""
    latest_files = get_latest_deliveries(feeds, store).where("file_id IS NOT NULL")
    return read_sheets(store, materialize(latest_files), region, detailed)


def read_all_workbooks(
    table: FileTable, region: Region, sheet_name: str | None = None
) -> DataFrame:
    """Read the named tab, or all tabs by default, from every readable file as blocks."""
    sheet_name_column = F.lit(sheet_name).cast("string").alias("sheet_name")
    files = table.files.select("file_id", sheet_name_column, "content")
    return scan_blocks(table.spread(files, "file_id"), region, faults=False)


def filter_data_rows(
    blocks: DataFrame, header_row: int = LOAD_REGION.first_row
) -> DataFrame:
    """Keep rows below the header that have a value in a header column; count them as ``n_rows``."""
    is_data_row = (
        f"r.row_no > {header_row} AND array_min(map_keys(r.cells)) <= size(header)"
    )
    filtered = blocks.withColumn("rows", F.expr(f"filter(rows, r -> {is_data_row})"))
    return filtered.withColumn("n_rows", F.size("rows"))


def with_header_names(blocks: DataFrame) -> DataFrame:
    """Add the header's column ``names`` and, for matching, their lower-cased ``name_keys``."""
    named_blocks = blocks.withColumn("names", headers.header_names())
    return named_blocks.withColumn("name_keys", headers.lowercase_names("names"))


def with_column_selection(blocks: DataFrame) -> DataFrame:
    """Resolve the feed's column list against the header and add the result as ``selection``."""
    with_entries = with_header_names(blocks).withColumn(
        "entries", headers.split_column_list()
    )
    return with_entries.withColumn(
        "selection", headers.resolve_column_selection("entries", "names", "name_keys")
    )


def stage_column_count(layouts: Layouts) -> Column:
    """Return the column count of a feed's staging table, or null if its target has none."""
    when_clauses = "".join(
        f" WHEN target_table = {literal(target)} THEN {len(layout.columns)}"
        for target, layout in layouts.items()
    )
    return F.expr(f"CASE{when_clauses} END" if when_clauses else "CAST(NULL AS INT)")


def scan_error_message() -> Column:
    """Build the error message for a scan failure, prefixed with the file path."""
    return F.concat(
        names.file_path(),
        F.expr(f"""
            CASE fault WHEN '{UNREADABLE}' THEN concat(' is no intact workbook (', reason, ')')
                       WHEN '{NO_SHEET}' THEN concat(' has no tab "', sheet_name, '"; ', reason)
            END"""),
    )


def validate_sheets(blocks: DataFrame, layouts: Layouts) -> DataFrame:
    """Validate that each sheet can be loaded for its feed.

    ``fault`` is the first error code, or null for a valid sheet; ``detail`` is the error message
    and ``missing_entry`` is the first column list entry with no matching column. ``col_nos`` lists
    the source sheet columns in staging table order.
    """
    resolved = with_column_selection(blocks).select(
        "*",
        stage_column_count(layouts).alias("width"),
        F.get(headers.duplicate_names("name_keys"), 0).alias("doubled"),
        F.expr(
            "get(filter(selection, pick -> pick.col_no IS NULL), 0).entry AS unmatched"
        ),
        scan_error_message().alias("scan_detail"),
    )
    validated = resolved.withColumn(
        "fault",
        F.expr("""
            CASE WHEN fault IS NOT NULL THEN fault
                 WHEN doubled IS NOT NULL THEN 'header_collision'
                 WHEN unmatched IS NOT NULL THEN 'missing_column'
                 WHEN width IS NULL THEN 'no_stage_table'
                 WHEN width != size(selection) THEN 'width_mismatch' END"""),
    )
    error_message = F.expr("""
        CASE fault
            WHEN 'header_collision' THEN concat(' has the header name "', doubled, '" twice')
            WHEN 'missing_column' THEN concat(' has no column "', unmatched, '"')
            WHEN 'no_stage_table' THEN concat(' is for ', target_table, ', which has no table')
            WHEN 'width_mismatch' THEN concat(' gives ', size(selection), ' columns, not ', width)
        END""")
    scan_only_columns = ("tab_no", "visibility", "reason", "header")
    return validated.select(
        *(name for name in blocks.columns if name not in scan_only_columns),
        F.coalesce("scan_detail", F.concat(names.file_path(), error_message)).alias(
            "detail"
        ),
        F.expr("IF(fault = 'missing_column', unmatched, NULL) AS missing_entry"),
        F.expr("selection.col_no AS col_nos"),
    )


def validate_for_load(
    blocks: DataFrame, layouts: Layouts, region: Region = LOAD_REGION
) -> DataFrame:
    """Filter a region's blocks to their data rows and validate them against their feeds."""
    return validate_sheets(filter_data_rows(blocks, region.first_row), layouts)


def validate_sheet_headers(
    store: FileStore, selected_files: DataFrame, layouts: Layouts
) -> DataFrame:
    """Validate the selected sheets as a load would, but emit only headers from the scan tasks."""
    return get_sheet_headers(
        validate_sheets(
            read_sheets(store, selected_files, LOAD_REGION.header_only), layouts
        )
    )


def overflow_message(region: Region) -> Column:
    """Build the message reporting a sheet's ``cells_outside`` count, or null if there are none."""
    message = F.format_string(
        f"%d filled cells outside {region} were not read", "cells_outside"
    )
    return F.when(F.col("cells_outside") > 0, message)


def summarize_sheet_outcomes(validated_blocks: DataFrame) -> DataFrame:
    """Aggregate blocks to one row per feed and file, with a ``row_count`` for loadable sheets."""
    sheet_columns = [
        name for name in validated_blocks.columns if name not in _BLOCK_COLUMNS
    ]
    row_counts = validated_blocks.groupBy(*sheet_columns).agg(
        F.sum("n_rows").alias("row_count")
    )
    return row_counts.withColumn(
        "row_count", F.expr("IF(fault IS NULL, row_count, NULL)")
    )


def get_sheet_headers(validated_blocks: DataFrame) -> DataFrame:
    """Return one row of sheet metadata per feed and file, without the sheet's data rows."""
    return validated_blocks.where("block_no = 0").drop(*_BLOCK_COLUMNS)


def get_latest_loadable_files(sheet_headers: DataFrame, count: int = 1) -> DataFrame:
    """Return each feed's ``count`` latest loadable files, ranked newest first in ``recency``.

    Spark also applies the limit before the shuffle, so feeds with many files do not cause skew.
    """
    recency_window = Window.partitionBy("feed_id").orderBy(newest_first_sort_key())
    ranked = sheet_headers.where("fault IS NULL").withColumn(
        "recency", F.row_number().over(recency_window)
    )
    return ranked.where(f"recency <= {count}")


def decode_validated_sheets(
    store: FileStore, sheet_headers: DataFrame, layouts: Layouts
) -> DataFrame:
    """Read validated blocks for a subset of the sheets from :func:`validate_sheet_headers`.

    ``sheet_headers`` is read twice.
    """
    selected_files = sheet_headers.drop(
        "fault", "detail", "missing_entry", "cells_outside"
    )
    return validate_for_load(read_sheets(store, selected_files), layouts)


def build_staging_rows(
    validated_blocks: DataFrame,
    layout: StageLayout,
    passthrough_columns: Sequence[str] = tuple(SHEET_KEY),
) -> DataFrame:
    """Select the listed columns from the data rows of loadable sheets and cast them by position.

    The result has the ``passthrough_columns``, ``row_no`` and the layout's columns.
    """
    rows = validated_blocks.where("fault IS NULL").selectExpr(
        *passthrough_columns, "col_nos", "inline(rows)"
    )
    text_rows = rows.selectExpr(
        *passthrough_columns,
        "row_no",
        *(
            f"cells[col_nos[{i}]] AS {quoted(name)}"
            for i, name in enumerate(layout.names)
        ),
    )
    return text_rows.select(
        *passthrough_columns,
        "row_no",
        *(convert_column(column.name, column.data_type) for column in layout.columns),
    )
