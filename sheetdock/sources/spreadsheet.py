"""Read a named sheet from multiple workbooks into a DataFrame of string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.functions import headers
from sheetdock.functions.names import file_path
from sheetdock.functions.sql import quoted
from sheetdock.operators.deliveries import filter_deliverable_files
from sheetdock.operators.sheets import (
    filter_data_rows,
    scan_error_message,
    with_header_names,
)
from sheetdock.scratch import materialize, new_scratch_folder
from sheetdock.sources.files import FileTable
from sheetdock.sources.scan import LOAD_REGION, WHOLE_SHEET, Region, scan_blocks

_MAX_ERRORS_SHOWN = 20


class WorkbookError(ValueError):
    """Raised when workbooks can't be read as requested. The message lists one per line. If there are
    too many, its last line is the path of a Parquet table with the full list."""


def read_sheet(
    table: FileTable,
    sheet_name: str,
    cell_range: str | Region = LOAD_REGION,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return the data rows of a sheet across all files, with one string column per header name.

    The range applies to each workbook, and its first row is the header. Workbooks are aligned by
    header name, ignoring dots and case. A column missing from a workbook is null in its rows, unless
    it is in ``required``. Required names are given without dots and must be in every workbook.

    ``_file_id`` and ``_row_no`` record each row's lineage. Lock files and empty files are skipped.
    All files are decoded eagerly, so an invalid one raises :class:`WorkbookError` before anything
    is overwritten.
    """
    region = Region.parse(cell_range) if isinstance(cell_range, str) else cell_range
    files = filter_deliverable_files(table.with_length()).select(
        "file_id",
        "folder",
        "file_name",
        F.lit(sheet_name).alias("sheet_name"),
        "content",
    )
    scanned = scan_blocks(table.spread(files, "file_id"), region)
    blocks = materialize(with_header_names(filter_data_rows(scanned, region.first_row)))
    first_blocks = blocks.where("block_no = 0")
    _raise_on_invalid_files(first_blocks, required)

    columns = _get_columns_by_key(first_blocks) or {
        name.lower(): name for name in required
    }
    indexed_rows = blocks.withColumn(
        "keys", F.lit(list(columns)).cast("array<string>")
    ).selectExpr(
        "file_id",
        "transform(keys, key -> CAST(array_position(name_keys, key) AS INT)) AS col_nos",
        "inline(rows)",
    )
    return indexed_rows.selectExpr(
        *(
            f"cells[col_nos[{i}]] AS {quoted(name)}"
            for i, name in enumerate(columns.values())
        ),
        "file_id AS _file_id",
        "row_no AS _row_no",
    )


def _get_columns_by_key(first_blocks: DataFrame) -> dict[str, str]:
    """Map each normalized header key to one column name, in sheet order. Collects only metadata."""
    name_variants = first_blocks.selectExpr(
        "posexplode(arrays_zip(name_keys, header, names)) AS (col_no, c)"
    )
    columns = (
        name_variants.groupBy(F.col("c.name_keys").alias("key"))
        .agg(
            F.expr("min(col_no) AS col_no"),
            F.expr("min(coalesce(c.header, c.names)) AS name"),
        )
        .orderBy("col_no", "key")
        .take(WHOLE_SHEET.width + 1)
    )
    if len(columns) > WHOLE_SHEET.width:
        raise WorkbookError(
            "The workbooks have more different header names than fit in a sheet."
        )
    return {column.key: column.name for column in columns}


def _raise_on_invalid_files(first_blocks: DataFrame, required: Sequence[str]) -> None:
    missing_col = F.expr(
        "get(filter(required, name -> NOT array_contains(name_keys, lower(name))), 0)"
    )
    error = F.expr("""coalesce(concat(' has the header name "', doubled, '" twice'),
                               concat(' has no column "', lacking, '"'))""")
    errors_df = (
        first_blocks.withColumn("required", F.lit(list(required)).cast("array<string>"))
        .withColumns(
            {
                "doubled": F.get(headers.duplicate_names("name_keys"), 0),
                "lacking": missing_col,
            }
        )
        .select(
            F.coalesce(scan_error_message(), F.concat(file_path(), error)).alias(
                "problem"
            )
        )
        .where("problem IS NOT NULL")
    )
    lines = [
        message
        for (message,) in errors_df.orderBy("problem").take(_MAX_ERRORS_SHOWN + 1)
    ]
    if len(lines) > _MAX_ERRORS_SHOWN:
        folder = new_scratch_folder(first_blocks.sparkSession, "problems")
        errors_df.write.parquet(folder)
        lines[-1:] = ["There are more. This table lists them all:", folder]
    if lines:
        raise WorkbookError("\n".join(lines))
