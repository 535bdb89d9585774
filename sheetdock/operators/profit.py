"""Transformations between staging and the profit, plan and overhead targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetdock.functions.times import utc_month
from sheetdock.operators.joins import join_summary
from sheetdock.operators.logged_rows import ROW_KEY
from sheetdock.operators.series import RunningSum, OrderedGroups, row_number

# Sort order for the versions of a key, from oldest to latest.
VERSION_ORDER = ["read_at", "run_id", "row_no"]
PLAN_MONTHS = [f"m{month:02}" for month in range(1, 13)]
_MONEY_TYPE = "decimal(28,2)"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, pre-aggregating before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def build_version_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revenue and cost per row key, with validity intervals.

    A key has one snapshot per read time, so its history is small enough for a window partition.
    """
    records = df.select(
        *ROW_KEY, *VERSION_ORDER, F.struct("revenue", "cost").alias("amounts")
    )
    snapshots = get_latest_per_key(records, [*ROW_KEY, "read_at"], VERSION_ORDER)
    key_window = Window.partitionBy(*ROW_KEY).orderBy("read_at")
    history = (
        snapshots.withColumn("before", F.lag("amounts").over(key_window))
        .where("amounts IS DISTINCT FROM before")
        .withColumn("version_no", F.row_number().over(key_window))
        .withColumn("valid_to", F.lead("read_at").over(key_window))
    )
    return history.selectExpr(
        *ROW_KEY,
        "version_no",
        "amounts.*",
        "read_at AS valid_from",
        "valid_to",
    )


def enrich_with_customers(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join the customer master data. A missing or empty ``segment`` becomes ``unknown``."""
    master = accounts.selectExpr(
        "account_no", "account_name", "segment", "true AS in_master"
    )
    return staged.join(master, "account_no", "left").selectExpr(
        *staged.columns,
        "account_name",
        "coalesce(nullif(segment, ''), 'unknown') AS segment",
        "in_master IS NOT NULL AS in_master",
    )


def find_unmatched_accounts(detail: DataFrame) -> DataFrame:
    """Return the account numbers missing from the customer master, with their row counts."""
    unmatched = detail.where("NOT in_master AND account_no IS NOT NULL")
    return unmatched.groupBy("account_no").agg(F.count("*").alias("n_rows"))


def summarize_profit(detail: DataFrame) -> DataFrame:
    """Roll up profit by country and segment, by country, and overall, labeled by ``grain``."""
    account_totals = detail.groupBy("country", "segment", "account_no").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("sum(cost) AS cost"),
    )
    aggregates = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("count(DISTINCT account_no) AS n_accounts"),
        F.expr(f"CAST(coalesce(sum(revenue), 0) AS {_MONEY_TYPE}) AS revenue"),
        F.expr(f"CAST(coalesce(sum(cost), 0) AS {_MONEY_TYPE}) AS cost"),
    ]
    subtotals = account_totals.groupingSets(
        [["country", "segment"], ["country"]], "country", "segment"
    ).agg(
        F.expr("IF(grouping(segment) = 1, 'country', 'segment') AS grain"), *aggregates
    )
    # Aggregate separately: a grouping set would return no total row for an empty staging table.
    grand_total = account_totals.agg(F.lit("total").alias("grain"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "grain", "* EXCEPT (grain)", "revenue - cost AS profit"
    )


def rank_customers(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank each country's customers by descending profit and add a running total of profit.

    Rows without an account are excluded, and null countries form their own group. Ties are broken
    by account number. Customers missing from the master have a null name; null amounts count as 0.
    """
    totals = (
        F.expr(f"CAST(nvl(sum({n}), 0) AS {_MONEY_TYPE}) AS {n}")
        for n in ("revenue", "cost")
    )
    customers = (
        facts.where("account_no IS NOT NULL")
        .groupBy("country", "account_no")
        .agg(*totals)
    )
    enriched = customers.join(accounts, "account_no", "left").selectExpr(
        "country",
        "account_no",
        "account_name",
        "revenue",
        "cost",
        "revenue - cost AS profit",
    )
    ranked = OrderedGroups.of(
        enriched, ["country"], [F.desc("profit"), "account_no"]
    ).annotate(rank_no=row_number(), running_profit=RunningSum(F.col("profit")))
    return ranked.rows.withColumn(
        "running_profit", F.col("running_profit").cast("decimal(38,2)")
    )


def reconcile_totals(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Compare row counts and revenue between staging and target, per feed and month."""
    columns = ["feed_id", "fiscal_month", "revenue"]
    combined = staged.selectExpr(*columns, "true AS is_staged").union(
        target.selectExpr(*columns, "false")
    )

    def sum_revenue_sql(condition: str) -> str:
        return f"CAST(coalesce(sum(revenue) FILTER (WHERE {condition}), 0) AS {_MONEY_TYPE})"

    totals = combined.groupBy("feed_id", "fiscal_month").agg(
        F.expr("count_if(is_staged) AS stage_rows"),
        F.expr("count_if(NOT is_staged) AS target_rows"),
        F.expr(f"{sum_revenue_sql('is_staged')} AS stage_revenue"),
        F.expr(f"{sum_revenue_sql('NOT is_staged')} AS target_revenue"),
    )
    return totals.selectExpr(
        "*",
        """CASE WHEN target_rows = 0 THEN 'stage_only'
                WHEN stage_rows = 0 THEN 'target_only'
                WHEN stage_rows = target_rows AND stage_revenue = target_revenue THEN 'equal'
                ELSE 'different' END AS verdict""",
    )


def unpivot_monthly_plan(staged: DataFrame) -> DataFrame:
    """Unpivot the plan's month columns into one row per month, dropping null volumes."""
    months = staged.selectExpr(
        "*", f"posexplode(array({', '.join(PLAN_MONTHS)})) AS (i, volume)"
    )
    return months.where("volume IS NOT NULL").selectExpr(
        "feed_id", "row_no", "i + 1 AS month_no", "account_no", "plan_year", "volume"
    )


def allocate_overhead(overhead: DataFrame, profit: DataFrame) -> DataFrame:
    """Allocate each cost pool's overhead to its accounts in proportion to their positive revenue.

    A pool is keyed by ``db_prefix``, country and month. If it has no accounts with positive
    revenue, its overhead goes to a row with a null account. Both inputs are read more than once.
    """
    pool_key = ["db_prefix", "country", "month_start"]
    pool_costs = (
        overhead.where(
            "country IS NOT NULL AND posted_at IS NOT NULL AND amount IS NOT NULL"
        )
        .withColumn("month_start", utc_month("posted_at"))
        .groupBy(*pool_key)
        .agg(F.sum("amount").alias("overhead"))
    )
    account_revenue = (
        profit.where(
            "country IS NOT NULL AND fiscal_month IS NOT NULL AND account_no IS NOT NULL"
        )
        .withColumn("month_start", F.trunc("fiscal_month", "month"))
        .groupBy(*pool_key, "account_no")
        .agg(F.sum("revenue").cast(_MONEY_TYPE).alias("revenue"))
        .where("revenue > 0")
    )
    pools = pool_costs.join(
        account_revenue.groupBy(*pool_key).agg(F.sum("revenue").alias("total")),
        pool_key,
        "left",
    )
    allocated = join_summary(account_revenue, pools, pool_key).selectExpr(
        *pool_key,
        "account_no",
        "revenue",
        "double(overhead) * double(revenue) / double(total) AS allocated",
    )
    unallocated = pools.where("total IS NULL").selectExpr(
        *pool_key, "double(overhead) AS allocated"
    )
    return allocated.unionByName(unallocated, allowMissingColumns=True)
