"""Hand-worked ledgers: nulls, zero and negative revenue, ties, gaps and
boundaries. The values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import margin as M
from ledgerscope.operators import trend as T
from ledgerscope.operators import variance as V
from ledgerscope.operators.cleaning import clean_postings
from ledgerscope.operators.numbering import number_rows

SCHEMA = (
    "posting_id bigint, month date, customer string, du string, bu string, segment string, entry_type string, "
    "account_group string, line_item string, amount_usd decimal(18,2), amount_inr decimal(18,2), wbs_id string, "
    "project_id string, contract_id string, sales_region string, posted_at timestamp_ntz"
)


def row(pid, month, customer, group, amount, line="Billing", etype="Revenue", du="DU1", bu="BU1", segment="Retail"):
    m = dt.date.fromisoformat(month) if month else None
    a = D(amount) if amount is not None else None
    return (pid, m, customer, du, bu, segment, etype, group, line, a, a, "001", "002", "C1", "NA",
            dt.datetime(2025, 1, 1, 10, 0))


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        row(1, "2024-05-01", "A", "ONSITE", "100.00"),
        row(2, "2024-05-01", "A", "Direct Expense", "40.00", etype="Cost"),
        row(2, "2024-05-01", "A", "Direct Expense", "40.00", etype="Cost"),  # exact repeat: counts once
        row(3, "2024-06-15", "B", "OFFSHORE", "-50.00"),  # negative revenue
        row(4, "2024-06-15", "B", "OWN OVERHEADS", "10.00", etype="Cost"),
        row(5, "2024-07-01", "C", "OFFSHORE", "0.00"),  # zero revenue: dropped
        row(6, "2024-07-01", "C", "OWN OVERHEADS", "5.00", etype="Cost"),
        row(7, "2024-07-01", None, "ONSITE", "999.00"),  # null customer: no group
        row(8, None, "A", "ONSITE", "1000.00"),  # null month: dropped by cleaning
        row(9, "2025-04-01", "A", "ONSITE", "77.00"),  # outside FY2025
        row(10, "2024-08-01", "D", "ONSITE", "100.00"),
        row(11, "2024-08-01", "D", "Direct Expense", "40.00", etype="Cost"),  # ties with A at 60%
        row(12, "2024-08-01", "E", "ONSITE", None),  # null amount ignored
        row(13, "2024-08-01", "E", "INDIRECT REVENUE", "10.00"),
        row(14, "2024-09-01", "A", "onsite", "500.00"),  # other case: no class
    ]
    return clean_postings(spark.createDataFrame(rows, SCHEMA))


def test_cleaning_drops_repeats_and_null_months(ledger):
    assert ledger.count() == 15 - 2


def test_margin_values_and_tie_order(ledger):
    out = M.customer_margin(ledger, "2024-04-01", "2025-03-31", op="greater_than", lower_pct=30).collect()
    assert [(r.s_no, r.customer) for r in out] == [(1, "E"), (2, "A"), (3, "D")]
    a = [r for r in out if r.customer == "A"][0]
    assert a.revenue == D("100.00") and a.cost == D("40.00") and a.cm_pct == pytest.approx(60.0)


def test_negative_revenue_uses_absolute_value(ledger):
    rows = {r.customer: r for r in M.margin_totals(ledger, ["customer"]).collect()}
    assert rows["B"].cm_pct == pytest.approx((-50 - 10) / 50 * 100)
    assert "C" not in rows and None not in rows


def test_less_than_sorts_ascending(ledger):
    out = M.customer_margin(ledger, "2024-04-01", "2025-03-31", op="less_than", lower_pct=30).collect()
    assert [r.customer for r in out] == ["B"]


def test_missing_bound_keeps_all_rows(ledger):
    out = M.customer_margin(ledger, "2024-04-01", "2025-03-31", op="between", lower_pct=10).collect()
    assert [r.customer for r in out] == ["E", "A", "D", "B"]


def test_histogram_edges(spark):
    df = spark.createDataFrame(
        [("a", -500.0), ("b", -100.0), ("c", -85.0), ("d", 199.99), ("e", 200.0), ("f", 1e9)], "customer string, cm_pct double"
    )
    bins = {r.bin: r.customers for r in M.margin_histogram(df).collect()}
    assert len(bins) == 20
    assert bins[1] == 2 and bins[2] == 1 and bins[20] == 3 and sum(bins.values()) == 6


def test_cost_drivers_fused_equals_joined(ledger, spark):
    cur, base = ("2024-08-01", "2024-08-31"), ("2024-05-01", "2024-05-31")
    fused = {r.line_item: r.cost_change for r in V.cost_drivers(ledger, cur, base).collect()}
    costs = ledger.filter(F.col("entry_type") == "Cost")
    a = costs.filter(F.col("month").between(*cur)).groupBy("line_item").agg(F.sum("amount_usd").alias("c"))
    b = costs.filter(F.col("month").between(*base)).groupBy("line_item").agg(F.sum("amount_usd").alias("b"))
    joined = a.join(b, "line_item", "full").fillna(0).select("line_item", (F.col("c") - F.col("b")).alias("d"))
    expected = {r.line_item: r.d for r in joined.collect() if r.d > 0}
    assert fused == expected


def test_cb_variation_empty_period_is_null(spark):
    rows = [row(1, "2024-05-01", "A", "OWN OVERHEADS", "10.00", line="C&B Cost Onsite", etype="Cost")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = V.cb_variation(df, ("2024-05-01", "2024-05-31"), ("2024-06-01", "2024-06-30")).collect()[0]
    assert out.period1_cost == D("10.00") and out.period2_cost is None and out.variation is None
    st = {r.line: r for r in V.variation_statement(df, ("2024-05-01", "2024-05-31"), ("2024-06-01", "2024-06-30"), "May", "June").collect()}
    assert st[2].note == "N/A (No data for June)" and st[3].note == "N/A (No data for June)" and st[1].note is None


def test_gap_fill_preserves_totals_and_months_add_up(ledger):
    monthly = T.amount_trend(ledger, "month", "account", fill=True, min_periods=1)
    observed = T.amount_trend(ledger, "month", "account", fill=False, min_periods=1)
    total = lambda df: df.agg(F.sum("amount")).collect()[0][0]
    assert total(monthly) == total(observed)
    yearly = T.amount_trend(ledger, "year", "account", fill=False, min_periods=1)
    assert total(yearly) == total(observed)
    a = [r for r in monthly.collect() if r.member == "A"]
    assert len(a) == 12  # May 2024 to April 2025, gaps filled
    assert all(r.change_pct == 0.0 for r in a if r.prev_amount in (None, 0))


def test_min_periods_drops_single_period_members(ledger):
    out = T.amount_trend(ledger, "month", "account", fill=True, min_periods=2)
    assert {r.member for r in out.collect()} == {"A"}


def test_numbering_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("u"))
    out = number_rows(df, [F.col("k").desc(), F.col("u").asc()], partitions=7).orderBy("s_no").collect()
    assert [r.s_no for r in out] == list(range(1, 5001))
    keys = [(-r.k, r.u) for r in out]
    assert keys == sorted(keys)


def test_cb_quarterly_variation_spans_empty_quarters(spark):
    rows = [
        row(1, "2024-05-01", "A", "OWN OVERHEADS", "10.00", line="C&B Cost Onsite", etype="Cost"),
        row(2, "2024-11-01", "A", "OWN OVERHEADS", "30.00", line="C&B Cost Offshore", etype="Cost"),
        row(3, "2025-01-01", "A", "ONSITE", "5.00"),
        row(4, "2025-04-01", "A", "OWN OVERHEADS", "0.00", line="C&B Cost Offshore", etype="Cost"),
    ]
    out = {(r.fiscal_year, r.fiscal_quarter): r for r in V.cb_quarterly_variation(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(out) == [(2025, 2), (2025, 3), (2025, 4), (2026, 1)]
    assert (out[(2025, 2)].period1_cost, out[(2025, 2)].period2_cost, out[(2025, 2)].direction) == (D("10.00"), None, "unavailable")
    assert (out[(2025, 3)].period1_cost, out[(2025, 3)].period2_cost) == (None, D("30.00"))
    assert (out[(2025, 4)].period1_cost, out[(2025, 4)].period2_cost) == (D("30.00"), None)
    assert (out[(2026, 1)].period1_cost, out[(2026, 1)].period2_cost) == (None, D("0.00"))
