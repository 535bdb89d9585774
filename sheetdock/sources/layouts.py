"""Column layouts of staging tables."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sheetdock.functions.sql import quoted

# Multiple feeds can share a staging table, so each row starts with lineage columns.
LINEAGE_NAMES = ["feed_id", "file_id", "row_no"]
LINEAGE_SCHEMA = "feed_id bigint, file_id bigint, row_no int"
# Suffix of the derived partition column used in place of a string column.
FOLDER_COLUMN = "_folder"


class StageColumn(NamedTuple):
    name: str
    data_type: str
    is_partition: bool = False


@dataclass(frozen=True)
class StageLayout:
    """The columns of one target table, to which a feed's column list is mapped by position.

    Staging tables created by a load also have the lineage columns; caller-created tables may not.
    """

    target: str
    columns: tuple[StageColumn, ...]
    has_lineage: bool = True

    @classmethod
    def of_table(cls, spark: SparkSession, table_name: str, target: str) -> StageLayout:
        """Read the layout of an existing staging table from the catalog."""
        if not spark.catalog.tableExists(table_name):
            raise LookupError(f"The table {table_name} doesn't exist.")
        catalog_columns = spark.catalog.listColumns(table_name)
        columns = tuple(
            StageColumn(c.name, c.dataType, c.isPartition) for c in catalog_columns
        )
        lineage_cols = columns[: len(LINEAGE_NAMES)]
        data_cols = columns[len(LINEAGE_NAMES) :]
        if [column.name for column in lineage_cols] == LINEAGE_NAMES:
            partitions = {column.name for column in data_cols if column.is_partition}
            derived_names = partitions & {
                column.name + FOLDER_COLUMN for column in data_cols
            }
            layout_cols = (
                c._replace(
                    is_partition=bool({c.name, c.name + FOLDER_COLUMN} & partitions)
                )
                for c in data_cols
            )
            return cls(
                target,
                tuple(
                    column for column in layout_cols if column.name not in derived_names
                ),
            )
        return cls(target, columns, has_lineage=False)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def partition_names(self) -> list[str]:
        return [column.name for column in self.columns if column.is_partition]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(column.name)} {column.data_type}" for column in self.columns
        )


Layouts = dict[str, StageLayout]

CUSTOMER_PROFIT = StageLayout(
    "customer_profit",
    (
        StageColumn("account_no", "string"),
        StageColumn("product_line", "string"),
        StageColumn("fiscal_month", "date"),
        StageColumn("invoices", "int"),
        StageColumn("volume_mt", "double"),
        StageColumn("revenue", "decimal(18,2)"),
        StageColumn("cost", "decimal(18,2)"),
        StageColumn("is_export", "boolean"),
        StageColumn("country", "string", is_partition=True),
    ),
)


def stage_layouts(stage_columns: DataFrame) -> Layouts:
    """Collect table layouts by target. The input is schema metadata only, one row per column."""
    rows = sorted(
        set(stage_columns.collect()), key=lambda row: (row.target_table, row.ordinal)
    )
    return {
        target: StageLayout(
            target,
            tuple(
                StageColumn(c.column_name, c.data_type, c.is_partition) for c in columns
            ),
        )
        for target, columns in groupby(rows, key=lambda row: row.target_table)
    }
