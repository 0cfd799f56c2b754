"""Margin drivers on a small made-up ledger with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerscope.operators import drivers

SCHEMA = "customer string, month date, segment string, account_group string, line_item string, entry_type string, amount_usd decimal(18,2)"


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        ("A", dt.date(2025, 3, 1), "Retail", "ONSITE", "Fees", "Revenue", 100),
        ("A", dt.date(2025, 3, 9), "retail.", "Direct Expense", "Travel", "Cost", 20),
        ("A", dt.date(2025, 4, 1), "Retail", "ONSITE", "Fees", "Revenue", 200),
        ("A", dt.date(2025, 4, 1), "RETAIL", "Direct Expense", "Travel", "Cost", 90),
        ("A", dt.date(2025, 4, 2), "Retail", "Indirect Expense", "Rent", "Cost", 30),
        ("A", dt.date(2025, 4, 3), "Retail", "direct  expense ", "Travel", "cost", 7),
        ("A", dt.date(2025, 6, 1), "Retail", "Direct Expense", "Travel", "Cost", 500),  # no revenue: no margin, so no drop
    ]
    return spark.createDataFrame([(*r[:-1], Decimal(r[-1])) for r in rows], SCHEMA)


def test_cost_mix(ledger):
    got = {(r["fiscal_year"], r["account_group"]): (float(r["cost"]), r["cost_pct"], r["margin_points"]) for r in drivers.customer_cost_mix(ledger).collect()}
    assert got == {
        (2025, "Direct Expense"): (20.0, 100.0, 20.0),
        (2026, "Direct Expense"): (590.0, pytest.approx(590 / 620 * 100), pytest.approx(295.0)),
        (2026, "Indirect Expense"): (30.0, pytest.approx(30 / 620 * 100), pytest.approx(15.0)),
    }


def test_margin_drop_drivers(ledger):
    got = [(r["month"].month, r["rank"], r["line_item"], float(r["cost_change"]), r["cm_pct"], r["prev_cm_pct"]) for r in drivers.margin_drop_drivers(ledger).orderBy("rank").collect()]
    assert got == [(4, 1, "Travel", 70.0, pytest.approx(40.0), pytest.approx(80.0)), (4, 2, "Rent", 30.0, pytest.approx(40.0), pytest.approx(80.0))]


def test_misspelt_accounts(ledger):
    got = {(r["column_name"], r["value"], r["known_text"], r["postings"], float(r["amount_usd"])) for r in drivers.misspelt_accounts(ledger).collect()}
    assert got == {("account_group", "direct  expense ", "Direct Expense", 1, 7.0), ("entry_type", "cost", "Cost", 1, 7.0)}
