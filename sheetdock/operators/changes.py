"""Header-, cell- and row-level change detection between a feed's workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.operators import sheets
from sheetdock.operators.deliveries import newest_first_sort_key
from sheetdock.operators.series import OrderedGroups, next_non_null
from sheetdock.operators.sheets import SHEET_KEY
from sheetdock.scratch import materialize
from sheetdock.sources.files import FileStore
from sheetdock.sources.layouts import StageLayout


def diff_headers(blocks: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved between consecutive readable deliveries."""
    sheet_headers = sheets.with_header_names(
        blocks.where("block_no = 0 AND fault IS NULL")
    ).select(*SHEET_KEY, "file_name", "modified_at", "name_keys")
    changed_headers = (
        OrderedGroups.of(
            materialize(sheet_headers), ["feed_id"], [newest_first_sort_key()]
        )
        .annotate(older=next_non_null(F.struct("file_id", "name_keys")))
        .rows.where("older.name_keys != name_keys")
    )
    positions_sql = """transform(array_union(name_keys, older.name_keys), name -> struct(
        name AS column_name,
        nullif(CAST(array_position(older.name_keys, name) AS INT), 0) AS old_col,
        nullif(CAST(array_position(name_keys, name) AS INT), 0) AS new_col))"""
    positions = changed_headers.selectExpr(
        *SHEET_KEY, "older.file_id AS previous_file_id", f"inline({positions_sql})"
    )
    return positions.where("old_col IS DISTINCT FROM new_col").selectExpr(
        *SHEET_KEY,
        "column_name",
        "previous_file_id",
        """CASE WHEN old_col IS NULL THEN 'added'
                WHEN new_col IS NULL THEN 'removed'
                ELSE 'moved' END AS change""",
        "old_col",
        "new_col",
    )


def diff_cells(
    file_pairs: DataFrame, store: FileStore, archive_store: FileStore
) -> DataFrame:
    """Compare each feed's delivery (``file_id``) to its archived copy (``archive_id``) by cell.

    Files with matching digests are not opened. ``file_pairs`` is evaluated several times.
    """
    changed_pairs = file_pairs.where("digest != archived_digest")

    def read_rows(file_store: FileStore, id_column: str, is_new: bool) -> DataFrame:
        selected_files = changed_pairs.selectExpr(
            "feed_id", "sheet_name", f"{id_column} AS file_id"
        )
        return sheets.read_sheets(file_store, selected_files).selectExpr(
            "feed_id", f"{is_new} AS is_new", "fault", "inline_outer(rows)"
        )

    rows = read_rows(store, "file_id", True).union(
        read_rows(archive_store, "archive_id", False)
    )
    aligned = rows.groupBy("feed_id", "row_no").agg(
        F.expr("count(fault) AS faults"),
        F.expr("coalesce(first(IF(is_new, cells, NULL), true), map()) AS new_cells"),
        F.expr("coalesce(first(IF(is_new, NULL, cells), true), map()) AS old_cells"),
    )
    equal_flags_sql = (
        "map_values(map_zip_with(new_cells, old_cells, (col_no, a, b) -> a <=> b))"
    )
    mismatches_sql = f"array_remove({equal_flags_sql}, true)"
    diff_counts = aligned.groupBy("feed_id").agg(
        F.expr("sum(faults) AS faults"),
        F.expr(f"sum(size({mismatches_sql})) AS differences"),
    )
    return file_pairs.join(diff_counts, "feed_id", "left").selectExpr(
        *SHEET_KEY,
        "archive_id",
        """CASE WHEN digest = archived_digest THEN 'same_bytes'
                WHEN faults > 0 THEN 'not_comparable'
                WHEN differences = 0 THEN 'same_cells'
                ELSE 'changed' END AS verdict""",
        "IF(faults > 0, NULL, coalesce(differences, 0)) AS changed_cells",
    )


def diff_rows(
    store: FileStore, sheet_headers: DataFrame, layout: StageLayout
) -> DataFrame:
    """Return rows whose occurrence counts differ between each feed's two latest loadable files.

    Of the validated sheets in ``sheet_headers``, only those two per feed are decoded.
    """
    latest_files = sheets.get_latest_loadable_files(sheet_headers, 2).withColumn(
        "is_new", F.expr("recency = 1")
    )
    paired_files = latest_files.withColumn(
        "n_files", F.expr("count(*) OVER (PARTITION BY feed_id)")
    )
    paired_files = materialize(paired_files.where("n_files = 2"))
    decoded = sheets.decode_validated_sheets(
        store, paired_files, {layout.target: layout}
    )
    rows = sheets.build_staging_rows(decoded, layout, ["feed_id", "is_new"])
    return (
        rows.groupBy("feed_id", *layout.names)
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
        .where("old_count != new_count")
    )


def drop_consecutive_duplicates(files: DataFrame) -> DataFrame:
    """Drop files with the same ``digest`` as the feed's previous file; A, B, A keeps all three."""
    groups = OrderedGroups.of(files, ["feed_id"], [newest_first_sort_key()])
    with_previous = groups.annotate(older_digest=next_non_null(F.col("digest"))).rows
    return with_previous.where("digest IS DISTINCT FROM older_digest").drop(
        "older_digest"
    )
