"""Column functions: normalisation, parsing and display formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.functions import (
    fiscal_quarter,
    fiscal_year,
    format_compact,
    format_currency,
    format_percent,
    normalize_segment,
    parse_display_number,
    parse_rate,
)


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "raw,norm",
    [("Media and Technology", "media & technology"), ("MEDIA  & technology", "media & technology"),
     ("Plant Enggr.", "plant engineering"), (" Energy & Utilities. ", "energy & utilities"), ("Retail .", "retail "), (None, None)],
)
def test_normalize_segment(spark, raw, norm):
    assert one(spark, normalize_segment, raw, "string") == norm


@pytest.mark.parametrize(
    "raw,rate",
    [("30%", 0.3), (" 30 % ", 0.3), ("30.5%", 0.305), ("0.30", 0.3), ("30", 30.0), ("TBD", None), ("null", None), ("", None), (None, None)],
)
def test_parse_rate(spark, raw, rate):
    got = one(spark, parse_rate, raw, "string")
    assert got == (pytest.approx(rate) if rate is not None else None)


@pytest.mark.parametrize(
    "value,text",
    [("1250000.00", "$1.25M"), ("500000.00", "$500.00K"), ("-1250000.00", "$-1.25M"), ("999.99", "$999.99"),
     ("1005.00", "$1.00K"), ("1015.00", "$1.02K"), ("2345678901.00", "$2,345.68M"), ("0.00", "$0.00")],
)
def test_format_compact(spark, value, text):
    assert one(spark, format_compact, Decimal(value), "decimal(28,2)") == text


def test_currency_and_percent(spark):
    assert one(spark, format_currency, Decimal("-1234.5"), "decimal(28,2)") == "$-1,234.50"
    assert one(spark, format_percent, 1234.5, "double") == "1,234.50%"
    assert one(spark, format_percent, None, "double") == "N/A"


def test_display_round_trip(spark):
    assert one(spark, lambda c: parse_display_number(c, "$,"), "$-1,234.50", "string") == Decimal("-1234.5")
    assert one(spark, lambda c: parse_display_number(c, ",%"), "1,234.50%", "string") == Decimal("1234.5")
    assert one(spark, lambda c: parse_display_number(c, ",%"), "N/A", "string") is None


@pytest.mark.parametrize(
    "day,fy,fq", [("2024-05-10", 2025, 1), ("2025-02-01", 2025, 4), ("2024-04-01", 2025, 1), ("2024-03-31", 2024, 4), ("2024-12-31", 2025, 3)]
)
def test_fiscal_calendar(spark, day, fy, fq):
    d = dt.date.fromisoformat(day)
    assert one(spark, fiscal_year, d, "date") == fy
    assert one(spark, fiscal_quarter, d, "date") == fq


def test_percent_variants_and_scrub(spark):
    from ledgerscope.functions.numbers import scrub_nonfinite

    assert one(spark, lambda c: format_percent(c, signed=True), 5.0, "double") == "+5.00%"
    assert one(spark, lambda c: format_percent(c, signed=True), -5.0, "double") == "-5.00%"
    assert one(spark, lambda c: format_percent(c, grouped=False), 1234.5, "double") == "1234.50%"
    assert one(spark, scrub_nonfinite, float("inf"), "double") is None
    assert one(spark, lambda c: scrub_nonfinite(c, fill_zero=True), float("nan"), "double") == 0.0
    assert one(spark, scrub_nonfinite, 2.5, "double") == 2.5


def test_display_layouts(spark, sf_small):
    from ledgerscope.operators.present import cb_ratio_display, cb_ratio_long, cost_drivers_display
    from ledgerscope.plans import variance_reports as VR

    shown = cost_drivers_display(VR.cost_drivers_report(spark, sf_small), "July 2025", "June 2025")
    assert shown.columns == ["S.No", "Group Description", "Cost in July 2025", "Cost in June 2025",
                             "Cost Change (July 2025 vs June 2025)"]
    ratio = VR.cb_revenue_ratio_report(spark, sf_small)
    assert cb_ratio_display(ratio).columns == ["S.No", "Month", "Total Revenue", "Total C&B Cost", "C&B % of Revenue"]
    assert cb_ratio_long(ratio).count() == 2 * ratio.count()
