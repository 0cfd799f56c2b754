"""Period labels resolved by hand, for an as-of date in each quarter."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerscope.operators.periods import comparison_periods, period_label_text, resolve_periods

D = dt.date.fromisoformat

CASES = [
    ("FY25 Q4", "2025-05-24", "2025-01-01", "2025-03-31"),
    ("fy 2026 q1", None, "2025-04-01", "2025-06-30"),
    ("FY2025Q1", None, "2024-04-01", "2024-06-30"),
    ("financial  year 2022 qtr 3", None, "2021-10-01", "2021-12-31"),
    ("2025 Q2", None, "2025-04-01", "2025-06-30"),
    ("Q3 2024", None, "2024-07-01", "2024-09-30"),
    ("April 2025", None, "2025-04-01", "2025-04-30"),
    ("Apr 2025", None, "2025-04-01", "2025-04-30"),
    ("2025 apr", None, "2025-04-01", "2025-04-30"),
    ("Apr 25", None, "2025-04-01", "2025-04-30"),
    ("Feb 24", None, "2024-02-01", "2024-02-29"),
    ("March to May 2023", None, "2023-03-01", "2023-05-31"),
    ("December to December 2022", None, "2022-12-01", "2022-12-31"),
    ("2024", None, "2024-01-01", "2024-12-31"),
    (" THIS  month ", "2024-02-10", "2024-02-01", "2024-02-29"),
    ("last month", "2024-01-15", "2023-12-01", "2023-12-31"),
    ("previous month", "2024-03-31", "2024-02-01", "2024-02-29"),
    ("next month", "2024-12-05", "2025-01-01", "2025-01-31"),
    ("this quarter", "2024-05-16", "2024-04-01", "2024-06-30"),
    ("current quarter", "2024-11-06", "2024-10-01", "2024-12-31"),
    ("last quarter", "2024-02-23", "2023-10-01", "2023-12-31"),
    ("last quarter", "2024-05-01", "2024-01-01", "2024-03-31"),
    ("quarter before last", "2024-08-18", "2024-01-01", "2024-03-31"),
    ("quarter before last", "2024-02-03", "2023-07-01", "2023-09-30"),
    ("this year", "2024-10-30", "2024-01-01", "2024-12-31"),
    ("last year", "2025-06-09", "2024-01-01", "2024-12-31"),
    ("last 12 months", "2022-09-24", "2021-09-01", "2022-08-31"),
]

UNRESOLVED = [
    ("31 Feb 2024", "2024-01-01"),
    ("sometime in spring", "2024-01-01"),
    ("soon", "2024-01-01"),
    ("", "2024-01-01"),
    ("last month", None),
    ("FY25 Q5", None),
    ("May to March 2024", None),
]


@pytest.fixture(scope="module")
def resolved(spark):
    rows = [(i, lab, D(a) if a else None) for i, (lab, a, _, _) in enumerate(CASES)]
    rows += [(1000 + i, lab, D(a) if a else None) for i, (lab, a) in enumerate(UNRESOLVED)]
    df = spark.createDataFrame(rows, "request_id bigint, label string, as_of date")
    return {r.request_id: r for r in resolve_periods(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_resolves(resolved, i):
    _, _, start, end = CASES[i]
    assert (resolved[i].start, resolved[i].end) == (D(start), D(end))


@pytest.mark.parametrize("i", range(len(UNRESOLVED)), ids=[c[0] or "empty" for c in UNRESOLVED])
def test_unresolved(resolved, i):
    r = resolved[1000 + i]
    assert r.start is None and r.end is None


def test_comparison_sides(spark):
    df = spark.createDataFrame([(1, D("2025-04-01"), D("2025-06-30")), (2, D("2024-02-01"), D("2024-02-29"))],
                               "request_id bigint, start date, end date")
    out = {r.request_id: r for r in comparison_periods(df).collect()}
    assert (out[1].prior_start, out[1].prior_end) == (D("2025-01-01"), D("2025-03-31"))
    assert (out[1].next_start, out[1].next_end) == (D("2025-07-01"), D("2025-09-30"))
    assert (out[2].prior_start, out[2].next_end) == (D("2024-01-01"), D("2024-03-31"))


def test_label_text(spark):
    df = spark.createDataFrame([(D("2025-04-01"),), (D("2025-02-01"),)], "month date")
    out = {r.month: r for r in period_label_text(df).collect()}
    assert out[D("2025-04-01")].month_name == "April 2025"
    assert out[D("2025-04-01")].quarter_name == "Q2 2025"
    assert out[D("2025-04-01")].fiscal_span == "FY26 Q1 (Apr 2025-Jun 2025)"
    assert out[D("2025-02-01")].fiscal_span == "FY25 Q4 (Jan 2025-Mar 2025)"
