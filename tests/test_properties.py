"""Property tests: generated inputs checked against plain-Python versions of
the same rules. Each property runs one Spark job over all generated cases."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscope.functions import normalize_segment, parse_rate
from ledgerscope.operators.trend import change_series

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

segment_text = st.lists(
    st.sampled_from(["Media", "and", "AND", "&", "Technology", ".", "Plant", "Enggr", "enggr.", " ", "  ", "\t", "Ünïcode"]),
    max_size=8,
).map(lambda parts: "".join(parts))


def py_normalize(s):
    s = re.sub(r"\s+", " ", s.lower()).strip()
    return s.replace(" and ", " & ").replace(".", "").replace("enggr", "engineering")


@SETTINGS
@given(st.lists(segment_text, min_size=1, max_size=30))
def test_normalize_segment_matches_rules_and_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.n for r in df.select(normalize_segment("s").alias("n")).collect()]
    for text, n in zip(texts, got):
        assert n == py_normalize(text)
    variants = spark.createDataFrame([(t.upper(),) for t in texts] + [("  " + t.replace(" ", "   ") + " ",) for t in texts], "s string")
    again = [r.n for r in variants.select(normalize_segment("s").alias("n")).collect()]
    assert again == [py_normalize(t.upper()) for t in texts] + [py_normalize(t) for t in texts]


rate_text = st.one_of(
    st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False).map(str),
    st.decimals(min_value=0, max_value=100, places=1, allow_nan=False).map(lambda d: f" {d} % "),
    st.sampled_from(["TBD", "null", "", "  ", "%", "1,5", "abc%"]),
)


def py_rate(text):
    t = text.strip()
    if t.endswith("%"):
        body = t[:-1].strip()
        return float(Decimal(body)) / 100 if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", body) else None
    return float(Decimal(t)) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


@SETTINGS
@given(st.lists(rate_text, min_size=1, max_size=30))
def test_parse_rate_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.r for r in df.select(parse_rate("s").alias("r")).collect()]
    for text, r in zip(texts, got):
        want = py_rate(text)
        assert (r is None and want is None) or abs(r - want) <= 1e-12 * max(1.0, abs(want))


series_strategy = st.dictionaries(
    st.sampled_from(["m1", "m2", "m3"]),
    st.dictionaries(st.integers(min_value=0, max_value=30), st.integers(min_value=-500, max_value=500), min_size=1, max_size=12),
    min_size=1,
)


def py_series(members, fill, min_periods):
    out = {}
    for member, points in members.items():
        idx = sorted(points)
        periods = list(range(idx[0], idx[-1] + 1)) if fill else idx
        if len(periods) < min_periods:
            continue
        prev = None
        for p in periods:
            amount = points.get(p, 0)
            change = 0.0 if prev in (None, 0) else (amount - prev) / prev * 100
            out[(member, p)] = (amount, prev, change)
            prev = amount
    return out


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


@SETTINGS
@given(series_strategy, st.booleans(), st.integers(min_value=1, max_value=3))
def test_change_series_matches_brute_force(spark, members, fill, min_periods):
    rows = [("month", m, month(i), Decimal(a)) for m, pts in members.items() for i, a in pts.items()]
    df = spark.createDataFrame(rows, "grain string, member string, period date, amount decimal(28,2)")
    got = {
        (r.member, (r.period.year - 2020) * 12 + r.period.month - 1): (
            int(r.amount), None if r.prev_amount is None else int(r.prev_amount), r.change_pct
        )
        for r in change_series(df, fill, min_periods).collect()
    }
    want = py_series(members, fill, min_periods)
    assert set(got) == set(want)
    for k, (a, p, c) in want.items():
        ga, gp, gc = got[k]
        assert (ga, gp) == (a, p) and abs(gc - c) <= 1e-9 * max(1.0, abs(c))


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def _add_months(d, n):
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def _span(start, months):
    return start, _add_months(start, months) - dt.timedelta(days=1)


@st.composite
def labelled_period(draw):
    """(label text, as_of, expected start and end or None)."""
    year = draw(st.integers(min_value=2001, max_value=2098))
    q = draw(st.integers(min_value=1, max_value=4))
    mi = draw(st.integers(min_value=0, max_value=11))
    as_of = draw(st.dates(min_value=dt.date(2001, 1, 1), max_value=dt.date(2098, 12, 31)))
    name = draw(st.sampled_from([MONTHS[mi], MONTHS[mi][:3]]))
    fy_start = dt.date(year - 1, 4, 1)
    this_m, this_q = as_of.replace(day=1), dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    mj = draw(st.integers(min_value=mi, max_value=11))
    kind = draw(st.sampled_from(range(16)))
    cases = [
        (f"FY{year % 100:02d} Q{q}", _span(_add_months(fy_start, 3 * (q - 1)), 3)),
        (f"fy {year} q{q}", _span(_add_months(fy_start, 3 * (q - 1)), 3)),
        (f"financial year {year} qtr {q}", _span(_add_months(fy_start, 3 * (q - 1)), 3)),
        (f"{year} Q{q}", _span(dt.date(year, 3 * q - 2, 1), 3)),
        (f"Q{q} {year}", _span(dt.date(year, 3 * q - 2, 1), 3)),
        (f"{name} {year}", _span(dt.date(year, mi + 1, 1), 1)),
        (f"{year} {name}", _span(dt.date(year, mi + 1, 1), 1)),
        (f"{name} {year % 100:02d}", _span(dt.date(2000 + year % 100, mi + 1, 1), 1)),
        (f"{MONTHS[mi]} to {MONTHS[mj]} {year}", _span(dt.date(year, mi + 1, 1), mj - mi + 1)),
        (f"{year}", _span(dt.date(year, 1, 1), 12)),
        ("last month", _span(_add_months(this_m, -1), 1)),
        ("next month", _span(_add_months(this_m, 1), 1)),
        ("quarter before last", _span(_add_months(this_q, -6), 3)),
        ("last quarter", _span(_add_months(this_q, -3), 3)),
        ("last year", _span(dt.date(as_of.year - 1, 1, 1), 12)),
        ("last 12 months", _span(_add_months(this_m, -12), 12)),
    ]
    text, span = cases[kind]
    text = draw(st.sampled_from([text, text.upper(), text.title()]))
    pad = draw(st.sampled_from(["", " ", "  "]))
    text = pad + text.replace(" ", draw(st.sampled_from([" ", "  "]))) + pad
    return text, as_of, span


@SETTINGS
@given(st.lists(labelled_period(), min_size=1, max_size=40))
def test_resolve_periods_matches_calendar_rules(spark, cases):
    from ledgerscope.operators.periods import resolve_periods

    df = spark.createDataFrame([(i, t, a) for i, (t, a, _) in enumerate(cases)], "request_id bigint, label string, as_of date")
    got = {r.request_id: (r.start, r.end) for r in resolve_periods(df).collect()}
    for i, (text, _, span) in enumerate(cases):
        assert got[i] == span, text


edge_values = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.sampled_from([-100.0 + 15 * k for k in range(21)] + [-100.0000001, 199.9999999, 200.0000001]),
)


@SETTINGS
@given(st.lists(edge_values, min_size=1, max_size=60))
def test_histogram_bins_match_edges(spark, values):
    from ledgerscope.operators.margin import margin_histogram

    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "customer string, cm_pct double")
    got = {r.bin: r.customers for r in margin_histogram(df).collect()}
    want = {k: 0 for k in range(1, 21)}
    for v in values:
        c = min(max(v, -100.0), 200.0)
        k = 20 if c == 200.0 else next(k for k in range(1, 21) if -100.0 + 15 * (k - 1) <= c < -100.0 + 15 * k)
        want[k] += 1
    assert got == want
