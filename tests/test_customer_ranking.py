"""Compare the customer profit ranking with a pure Python reference implementation."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate

from sheetdock.operators.profit import rank_customers
from tests.compare import assert_same_rows

FACTS_SCHEMA = (
    "country string, account_no string, revenue decimal(18,2), cost decimal(18,2)"
)
ACCOUNTS_SCHEMA = "account_no string, account_name string"


def compute_expected_ranking(facts, account_names):
    totals_by_country = defaultdict(dict)
    for country, account_no, revenue, cost in facts:
        if account_no is not None:
            total_revenue, total_cost = totals_by_country[country].get(
                account_no, (0, 0)
            )
            totals_by_country[country][account_no] = total_revenue + (
                revenue or 0
            ), total_cost + (cost or 0)
    for country, totals in totals_by_country.items():
        rows = sorted(
            (cost - revenue, account, revenue, cost)
            for account, (revenue, cost) in totals.items()
        )
        running_profit = accumulate(-loss for loss, *_ in rows)
        for rank_no, (loss, account, revenue, cost) in enumerate(rows, 1):
            yield country, account, account_names.get(
                account
            ), revenue, cost, -loss, rank_no, next(running_profit)


def test_ranking_handles_ties_losses_and_unknown_customers_across_partitions(table):
    rng = random.Random(1)
    amounts = [
        None,
        *map(Decimal, ["0", "0.01", "-2.50", "2.50", "9999999999999999.99"]),
    ]
    accounts = [None, "", "é", "😀", "￿", "007", "7", "a", "B", *map(str, range(900))]
    countries = ["IN"] * 8 + ["in", "", None]
    facts = [
        tuple(map(rng.choice, [countries, accounts, amounts, amounts]))
        for _ in range(4000)
    ]
    facts += [("JP", account, None, None) for account in accounts[:9]] + facts[:50]
    account_names = {account: f"Customer {account}" for account in accounts[1::2]}
    ranked_df = rank_customers(
        table(FACTS_SCHEMA, facts), table(ACCOUNTS_SCHEMA, list(account_names.items()))
    )
    assert_same_rows(ranked_df, compute_expected_ranking(facts, account_names))
    assert ranked_df.dtypes[3:] == [
        ("revenue", "decimal(28,2)"),
        ("cost", "decimal(28,2)"),
        ("profit", "decimal(29,2)"),
        ("rank_no", "bigint"),
        ("running_profit", "decimal(38,2)"),
    ]
