"""One test per behaviour decision of the reports, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerscope.operators import margin as M
from ledgerscope.operators import trend as T
from ledgerscope.operators import variance as V

SCHEMA = (
    "posting_id bigint, month date, customer string, du string, bu string, segment string, entry_type string, "
    "account_group string, line_item string, amount_usd decimal(18,2), amount_inr decimal(18,2), wbs_id string, "
    "project_id string, contract_id string, sales_region string, posted_at timestamp_ntz"
)


def row(pid, month, group, amount, line="Billing", etype="Revenue", segment="Retail", customer="A"):
    return (pid, dt.date.fromisoformat(month), customer, "DU1", "BU1", segment, etype, group, line,
            D(amount), D(amount), "1", "2", "C1", "NA", dt.datetime(2025, 1, 1))


def test_zero_revenue_rules(spark):
    # Margin drops the customer; the C&B ratio shows 0; trends show 0 change.
    rows = [row(1, "2024-05-01", "ONSITE", "0.00"), row(2, "2024-05-01", "OWN OVERHEADS", "5.00", "C&B Cost Onsite", "Cost"),
            row(3, "2024-06-01", "ONSITE", "4.00")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert M.margin_totals(df.filter("month < '2024-06-01'"), ["customer"]).count() == 0
    may = [r for r in V.cb_revenue_ratio(df, numbered=False).collect() if r.month == dt.date(2024, 5, 1)][0]
    assert may.revenue == 0 and may.cb_pct == 0.0
    june = [r for r in T.amount_trend(df, "month", revenue_only=True, min_periods=1).collect() if r.period.month == 6][0]
    assert june.prev_amount == 0 and june.change_pct == 0.0


def test_trend_counts_costs_unless_revenue_only(spark):
    rows = [row(1, "2024-05-01", "ONSITE", "10.00"), row(2, "2024-05-01", "OWN OVERHEADS", "3.00", "Travel", "Cost")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert T.amount_trend(df, "month", min_periods=1).first().amount == D("13.00")
    assert T.amount_trend(df, "month", min_periods=1, revenue_only=True).first().amount == D("10.00")


def test_variation_subtracts_in_given_order(spark):
    rows = [row(1, "2024-05-01", "X", "10.00", "C&B Cost Onsite", "Cost"), row(2, "2024-06-01", "X", "4.00", "C&B Cost Offshore", "Cost")]
    df = spark.createDataFrame(rows, SCHEMA)
    later_first = V.cb_variation(df, ("2024-06-01", "2024-06-30"), ("2024-05-01", "2024-05-31")).first()
    assert later_first.variation == D("6.00") and later_first.variation_pct == pytest.approx(150.0)


def test_segment_is_a_literal_substring_and_null_never_matches(spark):
    rows = [row(1, "2024-06-01", "X", "5.00", "Travel", "Cost", segment="Retail"),
            row(2, "2024-06-01", "X", "7.00", "Hotel", "Cost", segment=None),
            row(3, "2024-06-01", "X", "9.00", "Meals", "Cost", segment="R.tail")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = V.cost_drivers(df, ("2024-06-01", "2024-06-30"), ("2024-05-01", "2024-05-31"), "R.tail").collect()
    # '.' is removed by normalisation on both sides, so 'R.tail' matches 'rtail' only.
    assert [r.line_item for r in out] == ["Meals"]
    out = V.cost_drivers(df, ("2024-06-01", "2024-06-30"), ("2024-05-01", "2024-05-31"), "nan").collect()
    assert out == []


def test_bad_arguments_raise(spark):
    df = spark.createDataFrame([row(1, "2024-06-01", "ONSITE", "1.00")], SCHEMA)
    with pytest.raises(ValueError):
        M.customer_margin(df, op="above")
    with pytest.raises(ValueError):
        T.amount_trend(df, "week")
    with pytest.raises(ValueError):
        T.amount_trend(df, "month", dimension="region")
    with pytest.raises(ValueError):
        V.cost_drivers_all_months(df, grain="year")
