"""Load strategies for profit targets: append, replace by month, upsert, history and summary."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.operators import logged_rows, profit
from sheetdock.operators.joins import join_summary
from sheetdock.operators.logged_rows import HAS_ROW_KEY, ROW_KEY, VALUE_COLUMNS
from sheetdock.plans import DEFAULT_DB_PREFIX, DEFAULT_USER
from sheetdock.plans.dataset import Dataset
from sheetdock.scratch import materialize, scratch_scope
from sheetdock.session import run_in_parallel
from sheetdock.sources.inputs import SCHEMAS
from sheetdock.warehouse import Warehouse
from sheetdock.warehouse.layers import LayeredTable
from sheetdock.warehouse.scripts import (
    run_script,
    build_script_variables,
    temporary_views,
)
from sheetdock.warehouse.tables import Table

_MARGIN_SCHEMA = "feed_id bigint, month_start date, n_rows bigint, revenue decimal(28,2), cost decimal(28,2)"


def overwrite_staging_table(sheet_rows: DataFrame, table_name: str) -> DataFrame:
    """Overwrite an existing table by column position with the latest runs' feed IDs and values."""
    table = Table.existing(sheet_rows.sparkSession, table_name)
    table.overwrite(
        logged_rows.get_latest_run_rows(sheet_rows).select("feed_id", *VALUE_COLUMNS)
    )
    return table.read()


def overwrite_country_partitions(
    sheet_rows: DataFrame, table_name: str, countries: Collection[str | None]
) -> DataFrame:
    """Load the latest runs' rows for ``countries`` into an existing table partitioned by country.

    Only partitions that receive rows are overwritten. ``None`` selects rows with a null country.
    """
    table = Table.existing(sheet_rows.sparkSession, table_name)
    country_filter = F.col("country").isin(
        [country for country in countries if country is not None]
    )
    if None in countries:
        country_filter |= F.col("country").isNull()
    rows = logged_rows.get_latest_run_rows(sheet_rows).where(country_filter)
    table.overwrite_partitions(rows.select("feed_id", *VALUE_COLUMNS))
    return table.read()


def _read_script(name: str) -> str:
    return (
        files(__package__)
        .joinpath("scripts")
        .joinpath(f"{name}.sql")
        .read_text("utf-8")
    )


def _stage_latest_runs(data: Dataset, db_prefix: str = DEFAULT_DB_PREFIX) -> DataFrame:
    """Overwrite the staging table with the typed rows of each feed's latest run and return it."""
    rows = logged_rows.get_latest_run_rows(data.table("sheet_rows"))
    return data.warehouse.publish("profit_facts_stage", rows, db_prefix)


def _open_profit_facts(data: Dataset) -> LayeredTable:
    """Open the ``profit_facts`` target, seeding it with the existing facts in a new warehouse."""
    schema = SCHEMAS["profit_facts"]
    target = LayeredTable.open(
        data.warehouse, "profit_facts", schema, ROW_KEY, DEFAULT_DB_PREFIX
    )
    target.fill_once(data.table("profit_facts"))
    return target


def _to_target_rows(rows: DataFrame, user: str) -> DataFrame:
    return rows.select("feed_id", *VALUE_COLUMNS, F.lit(user).alias("loaded_by"))


def promote_to_target(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    db_prefix: str = DEFAULT_DB_PREFIX,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Stage the latest runs, then append one database's rows to ``profit_ledger`` using SQL.

    The load is append-only and not idempotent: every call appends the rows again. If staging
    fails, the SQL script does not run.
    """
    data = Dataset(spark, data_dir, warehouse)
    ledger = data.warehouse.table(
        "profit_ledger", SCHEMAS["profit_facts"], db_prefix=db_prefix
    )

    def seed_ledger() -> None:
        if ledger.read().isEmpty():
            ledger.append(data.table("profit_facts"))

    staged, _ = run_in_parallel(
        spark, [partial(_stage_latest_runs, data, db_prefix), seed_ledger]
    )
    with temporary_views(stage=staged, feeds=data.feeds) as views:
        variables = (
            build_script_variables(db_prefix, user) | views | {"target": ledger.name}
        )
        run_script(spark, _read_script("append_staged_profit"), variables)
    return ledger.read()


def run_caller_sql(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    db_prefix: str = DEFAULT_DB_PREFIX,
    user: str = DEFAULT_USER,
    script: str | None = None,
) -> DataFrame:
    """Stage the latest runs, run a caller-supplied SQL script and return ``monthly_margin``.

    The script can reference ``target_db_prefix``, ``psid`` (the user), ``database`` and the views
    ``stage``, ``facts`` and ``feeds``. The first failing statement stops the script and raises
    ``ScriptError``. The default script overrides each feed's booked monthly margins with the
    staged ones.
    """
    data = Dataset(spark, data_dir, warehouse)
    staged = _stage_latest_runs(data, db_prefix)
    for name in ("booked_margin", "staged_margin"):
        data.warehouse.table(name, _MARGIN_SCHEMA, db_prefix=db_prefix)
    schema = f"{_MARGIN_SCHEMA}, margin decimal(29,2), origin string, loaded_by string"
    result = data.warehouse.table("monthly_margin", schema, db_prefix=db_prefix)
    with temporary_views(
        stage=staged, facts=data.table("profit_facts"), feeds=data.feeds
    ) as views:
        database = {"database": data.warehouse.database(db_prefix)}
        variables = build_script_variables(db_prefix, user) | views | database
        run_script(spark, script or _read_script("monthly_margin"), variables)
    return result.read()


def promote_replace_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Replace only the months of ``profit_facts`` that appear in each feed's latest run.

    Staged rows with a null month are written to ``rows_without_month``.
    """
    data = Dataset(spark, data_dir, warehouse)
    staged, target = run_in_parallel(
        spark, [partial(_stage_latest_runs, data), partial(_open_profit_facts, data)]
    )
    valid_rows = staged.where("fiscal_month IS NOT NULL")
    month = F.trunc("fiscal_month", "month").alias("month")
    months = valid_rows.select("feed_id", month).distinct()

    existing_keys = target.stored_near(valid_rows).select(*ROW_KEY, month)
    keys_to_delete = join_summary(
        existing_keys, months, months.columns, "left_semi"
    ).distinct()
    replace_months = partial(
        target.replace, keys_to_delete, _to_target_rows(valid_rows, user)
    )
    rejects = staged.where("fiscal_month IS NULL")
    run_in_parallel(
        spark,
        [
            replace_months,
            partial(data.warehouse.publish, "rows_without_month", rejects),
        ],
    )
    return target.read()


def promote_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    user: str = DEFAULT_USER,
) -> DataFrame:
    """Upsert all logged rows into ``profit_facts``, keeping the latest record for each key.

    Rows with a null key column are written to ``rows_without_key``. ``merged_keys`` records
    whether each key was inserted or updated.
    """
    data = Dataset(spark, data_dir, warehouse)
    rows = logged_rows.cast_rows(data.table("sheet_rows"))
    latest = profit.get_latest_per_key(
        rows.where(HAS_ROW_KEY), ROW_KEY, profit.VERSION_ORDER
    )
    rejects = rows.where(f"NOT ({HAS_ROW_KEY})").distinct()
    with scratch_scope(spark):
        setup_tasks = [
            partial(materialize, _to_target_rows(latest, user)),
            partial(_open_profit_facts, data),
            partial(data.warehouse.publish, "rows_without_key", rejects),
        ]
        upsert_rows, target, _ = run_in_parallel(spark, setup_tasks)
        keys = upsert_rows.select(*ROW_KEY)
        existing_counts = (
            target.stored_near(keys)
            .groupBy(*ROW_KEY)
            .agg(F.count("*").alias("replaced_rows"))
        )
        actions = keys.join(existing_counts, ROW_KEY, "left").selectExpr(
            *ROW_KEY,
            "IF(replaced_rows IS NULL, 'inserted', 'updated') AS action",
            "coalesce(replaced_rows, 0) AS replaced_rows",
        )
        publish_actions = partial(data.warehouse.publish, "merged_keys", actions)
        run_in_parallel(
            spark, [publish_actions, partial(target.replace, keys, upsert_rows)]
        )
    return target.read()


def promote_row_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each key's revenue and cost to ``profit_versions``."""
    data = Dataset(spark, data_dir, warehouse)
    rows = logged_rows.cast_rows(data.table("sheet_rows")).where(HAS_ROW_KEY)
    return data.warehouse.publish("profit_versions", profit.build_version_history(rows))


def promote_profit_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Populate several targets from one staging load and return the summary.

    ``profit_detail`` holds the staged rows enriched with customer data, ``profit_summary`` a
    profit rollup by country and segment, and ``unmatched_accounts`` the account numbers missing
    from the customer master.
    """
    data = Dataset(spark, data_dir, warehouse)
    enriched = profit.enrich_with_customers(
        _stage_latest_runs(data), data.table("accounts")
    )
    detail = data.warehouse.publish("profit_detail", enriched)
    published = data.warehouse.publish_all(
        profit_summary=profit.summarize_profit(detail),
        unmatched_accounts=profit.find_unmatched_accounts(detail),
    )
    return published["profit_summary"]


def customer_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's customers by their profit in the target, with a running total.

    The running total rises over profitable customers and falls over unprofitable ones.
    """
    data = Dataset(spark, data_dir)
    return profit.rank_customers(data.table("profit_facts"), data.table("accounts"))
