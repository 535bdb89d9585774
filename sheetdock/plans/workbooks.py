"""Read delivered workbooks and report on their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.functions.display import with_displayed_text
from sheetdock.operators import changes, deliveries, header_mapping, inspection, sheets
from sheetdock.operators.sheets import LOAD_SETTINGS, SHEET_KEY, SHEET_SETTINGS
from sheetdock.plans.dataset import Dataset
from sheetdock.scratch import materialize, scratch_scope
from sheetdock.sources.scan import LOAD_REGION, WHOLE_SHEET, Region
from sheetdock.warehouse import Warehouse
from sheetdock.warehouse.quarantine import Quarantine


def _read_delivered_sheets(
    data: Dataset, region: Region = LOAD_REGION, detailed: bool = False
) -> DataFrame:
    feeds = data.feeds.select(*SHEET_SETTINGS)
    return sheets.read_delivered_sheets(feeds, data.drop_files, region, detailed)


def _read_latest_sheets(
    data: Dataset, region: Region = LOAD_REGION, detailed: bool = False
) -> DataFrame:
    feeds = data.feeds.select(*LOAD_SETTINGS)
    return sheets.read_latest_sheets(feeds, data.drop_files, region, detailed)


def _validate_deliveries(data: Dataset, feeds: DataFrame) -> DataFrame:
    delivered_files = deliveries.get_all_deliveries(
        feeds.select(*LOAD_SETTINGS), data.drop_files
    )
    return sheets.validate_sheet_headers(
        data.drop_files, materialize(delivered_files), data.layouts
    )


def xlsx_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the data rows of every delivered sheet as string arrays, regardless of schema.

    Unreadable workbooks and missing sheets are reported by file name in ``unread_workbooks``.
    """
    data = Dataset(spark, data_dir, warehouse)
    scanned = _read_delivered_sheets(data).withColumn(
        "detail", sheets.scan_error_message()
    )
    blocks = materialize(
        scanned.select(*SHEET_KEY, "file_name", "fault", "detail", "header", "rows")
    )
    read_failures = blocks.where("fault IS NOT NULL").drop("header", "rows")
    data.warehouse.publish("unread_workbooks", read_failures)
    return inspection.extract_text_rows(blocks)


def xlsx_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of every sheet in every readable file as text."""
    blocks = sheets.read_all_workbooks(Dataset(spark, data_dir).drop_files, WHOLE_SHEET)
    cells = inspection.extract_filled_cells(blocks, ["file_id", "sheet_name"])
    return cells.withColumnRenamed("cell", "cell_text")


def xlsx_displayed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted and raw text of the cells in every delivered sheet.

    Loads use the raw text because ``1,234.5 mt`` or ``Jan-24`` can't be cast reliably. Use this
    to compare loaded values with what the sender saw. ``is_supported`` is false for the few
    unsupported number formats, such as fractions; those cells fall back to their raw text.
    """
    cells = inspection.extract_filled_cells(
        _read_delivered_sheets(Dataset(spark, data_dir), detailed=True), SHEET_KEY
    )
    visible_cells = cells.where("cell.text IS NOT NULL OR cell.error IS NOT NULL")
    display_columns = ["number_format", "displayed_text", "is_supported"]
    return with_displayed_text(visible_cells).selectExpr(
        *SHEET_KEY, "row_no", "col_no", "cell.text AS cell_text", *display_columns
    )


def xlsx_sheet_select(
    spark: SparkSession, data_dir: str, sheet_name: str = "Rates"
) -> DataFrame:
    """Read exchange rates from the named sheet of every workbook that contains it."""
    region = LOAD_REGION._replace(last_col=3)
    blocks = sheets.read_all_workbooks(
        Dataset(spark, data_dir).drop_files, region, sheet_name
    )
    return inspection.extract_range_rows(
        blocks, region, ["currency", "valid_from", "rate"], ["file_id"]
    )


def xlsx_cell_range(
    spark: SparkSession, data_dir: str, cell_range: str = "B1:D51"
) -> DataFrame:
    """Read a range of each delivered sheet as ``col_<letter>`` columns, skipping its first row."""
    region = Region.parse(cell_range)
    columns = [f"col_{letters.lower()}" for letters in region.column_letters]
    blocks = _read_delivered_sheets(Dataset(spark, data_dir), region)
    return inspection.extract_range_rows(blocks, region, columns, SHEET_KEY)


def xlsx_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered sheet's column names, with and without dots, and flag collisions."""
    return inspection.extract_header_columns(
        _read_delivered_sheets(Dataset(spark, data_dir), LOAD_REGION.header_only)
    )


def sheet_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data rows and columns of every delivered sheet."""
    return inspection.count_sheet_rows(_read_delivered_sheets(Dataset(spark, data_dir)))


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets of all readable files with their visibility and actual used range."""
    blocks = sheets.read_all_workbooks(Dataset(spark, data_dir).drop_files, WHOLE_SHEET)
    return inspection.compute_tab_extents(blocks)


def range_overflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered sheets with data outside the load region or the header's columns."""
    return inspection.cells_outside(
        _read_delivered_sheets(Dataset(spark, data_dir), WHOLE_SHEET)
    )


def formula_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error cells and uncalculated formulas that the next load would convert to null."""
    return inspection.find_error_cells(
        _read_latest_sheets(Dataset(spark, data_dir), detailed=True)
    )


def workbook_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that can't be cast to their column type and would be null in the next load.

    Includes each cell's address so the sender can correct the workbook before it is loaded.
    """
    data = Dataset(spark, data_dir)
    return inspection.find_unconvertible_cells(
        sheets.validate_for_load(_read_latest_sheets(data), data.layouts), data.layouts
    )


def resolve_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each column list entry to its source sheet column and target staging column."""
    data = Dataset(spark, data_dir)
    headers = _read_latest_sheets(data, LOAD_REGION.header_only)
    return inspection.resolve_column_entries(headers, data.table("stage_columns"))


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a staging type from the values of every column in each feed's latest sheet."""
    return inspection.suggested_types(_read_latest_sheets(Dataset(spark, data_dir)))


def quarantine_workbooks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate every delivery against its feed and copy unloadable files to ``quarantine``.

    The source files are left in place.
    """
    data = Dataset(spark, data_dir, warehouse)
    quarantine = Quarantine(data.warehouse)
    with scratch_scope(spark):
        validated = _validate_deliveries(data, data.feeds)
        quarantine.add(
            data.drop_files, materialize(validated.where("fault IS NOT NULL"))
        )
    return quarantine.read().select(*SHEET_KEY, "fault", "missing_entry", "detail")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or moved between consecutive deliveries of a feed."""
    return changes.diff_headers(
        _read_delivered_sheets(Dataset(spark, data_dir), LOAD_REGION.header_only)
    )


def resaved_unchanged_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cells of each feed's latest delivery with its latest archived copy.

    Re-saving a workbook changes its bytes, so comparing checksums is not enough.
    """
    data = Dataset(spark, data_dir)
    file_pairs = deliveries.with_latest_archived(
        data.feeds, *data.listings_with_digests
    ).select(*SHEET_KEY, "archive_id", "sheet_name", "digest", "archived_digest")
    return changes.diff_cells(
        materialize(file_pairs), data.drop_files, data.archive_files
    )


def delivery_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit rows added or removed by each feed's latest loadable workbook."""
    data = Dataset(spark, data_dir)
    headers = _validate_deliveries(data, data.feeds_of(data.profit_layout.target))
    return changes.diff_rows(data.drop_files, headers, data.profit_layout)


def learn_header_mapping(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a model that maps header names to staging columns, and predict on held-out feeds.

    Feeds whose id is a multiple of ``hold_out_every`` are excluded from training. Prediction
    accuracy on those feeds is written to ``header_mapping_accuracy``.
    """
    data = Dataset(spark, data_dir, warehouse)
    examples = header_mapping.build_labelled_entries(data.feeds, data.layouts)
    is_held_out = F.col("feed_id") % hold_out_every == 0
    model = header_mapping.train(examples.where(~is_held_out))
    predictions = data.warehouse.publish(
        "header_predictions", header_mapping.predict(model, examples.where(is_held_out))
    )
    data.warehouse.publish(
        "header_mapping_accuracy", header_mapping.compute_accuracy(predictions)
    )
    return predictions.select("feed_id", "ordinal", "entry", "actual", "predicted")


def propose_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a column list for each feed whose latest workbook doesn't match its current list.

    The header mapping is trained on feeds whose lists do match. Proposals are for manual
    review; no feed is modified.
    """
    data = Dataset(spark, data_dir)
    blocks = sheets.with_header_names(
        _read_latest_sheets(data, LOAD_REGION.header_only)
    )
    headers = materialize(
        sheets.validate_sheets(blocks, data.layouts).select(
            *SHEET_KEY, "target_table", "column_list", "fault", "names"
        )
    )
    examples = header_mapping.build_labelled_entries(
        headers.where("fault IS NULL"), data.layouts
    )
    mismatched_headers = headers.where(
        F.col("fault").isin("missing_column", "width_mismatch")
        & F.col("target_table").isin(*data.layouts)
    )
    model = header_mapping.train(examples)
    proposals = header_mapping.proposed_lists(model, mismatched_headers, data.layouts)
    return proposals.select(
        *SHEET_KEY, "fault", "column_list", "proposed_list", "unmatched"
    )
