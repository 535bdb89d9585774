"""Load order workbooks from a folder and join them to the warehouse's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.plans.staged_loads import stage_sheet
from sheetdock.sources.files import FileTable
from sheetdock.warehouse import Warehouse

ORDER_PATTERN = "orders_*.xlsx"
ORDER_SHEET = "Order Lines"
ORDER_COLUMN_LIST = "Order No,Cust Key,Total Amt"
_STAGE_SCHEMA = "order_key bigint, cust_key bigint, amount decimal(18,2)"


def load_nation_revenue(
    warehouse: Warehouse, folder: str, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Stage the order workbooks in ``folder`` and aggregate them into ``nation_revenue``.

    Orders with no matching customer or nation are dropped. Orders are pre-aggregated per customer,
    so a customer with many orders doesn't skew the join.
    """
    staging_table = warehouse.table("orders_stage", _STAGE_SCHEMA)
    workbooks = FileTable.from_path(warehouse.spark, folder, ORDER_PATTERN)
    stage_sheet(workbooks, ORDER_SHEET, ORDER_COLUMN_LIST, staging_table.name)

    def aggregate_by(df: DataFrame, key: str) -> DataFrame:
        revenue = F.sum("revenue").cast("decimal(28,2)")
        return df.groupBy(key).agg(
            F.sum("n_orders").alias("n_orders"), revenue.alias("revenue")
        )

    orders = staging_table.read().selectExpr(
        "cust_key AS c_custkey", "1 AS n_orders", "amount AS revenue"
    )
    per_customer = aggregate_by(orders, "c_custkey").join(customer, "c_custkey")
    per_nation = aggregate_by(per_customer, "c_nationkey")
    with_nation_name = per_nation.join(nation, F.expr("c_nationkey = n_nationkey"))
    return warehouse.publish("nation_revenue", aggregate_by(with_nation_name, "n_name"))
