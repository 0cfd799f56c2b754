"""Period labels and the fiscal calendar as table operators.

`resolve_periods` turns a column of period labels (a reporting schedule, a
request log) into first and last dates, with relative labels read against a
per-row as-of date. Everything is a native CASE over regular expressions, so
a table of any size resolves in parallel.

Accepted labels, case-insensitive, white space trimmed and collapsed:

* fiscal quarters: 'FY25 Q4', 'fy 2026 q1', 'FY2025Q4', 'financial year 2025 qtr 4'
* calendar quarters: '2025 Q2', 'Q3 2024'
* months: 'April 2025', 'Apr 2025', '2025 apr', 'Apr 25'
* month ranges: 'March to May 2023'
* calendar years: '2024'
* relative to as_of: this/current month, last/previous month, next month,
  this/current quarter, last quarter, quarter before last, this year,
  last year, last 12 months (the 12 whole months before as_of's month)

Two-digit years mean 20yy. Anything else, and relative labels without an
as_of, give null bounds. Every resolved period spans whole calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.dates import fiscal_quarter, fiscal_quarter_start, fiscal_year
from ledgerscope.functions.text import collapse_spaces
from ledgerscope.schema import CB_LINE_ITEMS, SUM_MONEY

# English month names, full and three-letter, with their month numbers.
MONTH_NUMBERS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

_MONTH = "(" + "|".join(sorted(MONTH_NUMBERS, key=len, reverse=True)) + ")"
_FY_QUARTER = r"^fy ?([0-9]{4}|[0-9]{2}) ?q ?([1-4])$"
_FINANCIAL_QUARTER = r"^financial year ([0-9]{4}) qtr ([1-4])$"
_YEAR_QUARTER = r"^([0-9]{4}) ?q([1-4])$"
_QUARTER_YEAR = r"^q([1-4]) ?([0-9]{4})$"
_MONTH_YEAR = "^" + _MONTH + r" ([0-9]{4}|[0-9]{2})$"
_YEAR_MONTH = r"^([0-9]{4}) " + _MONTH + "$"
_MONTH_RANGE = "^" + _MONTH + " to " + _MONTH + r" ([0-9]{4})$"
_YEAR = r"^([0-9]{4})$"

def _month_number(name: Column) -> Column:
    month_map = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(month_map, name)


def _year(text: Column) -> Column:
    y = text.try_cast("int")
    return F.when(F.length(text) == 2, y + 2000).otherwise(y)


def trailing_period(as_of: Column | str, months: Column | int) -> tuple[Column, Column]:
    """First and last day of the whole calendar months, so many of them, before the month of as_of."""
    this_month = F.trunc(as_of, "month")
    return F.add_months(this_month, -F.lit(months) if isinstance(months, int) else -months), F.date_sub(this_month, 1)


def resolve_periods(df: DataFrame, label: str = "label", as_of: str = "as_of") -> DataFrame:
    """Add `start` and `end` (inclusive dates) resolved from `label`."""
    t = collapse_spaces(F.col(label))
    a = F.col(as_of)
    rx = lambda p, i: F.regexp_extract(t, p, i)

    fyq_start = fiscal_quarter_start(_year(rx(_FY_QUARTER, 1)), rx(_FY_QUARTER, 2).try_cast("int"))
    finq_start = fiscal_quarter_start(rx(_FINANCIAL_QUARTER, 1).try_cast("int"), rx(_FINANCIAL_QUARTER, 2).try_cast("int"))
    yq_start = F.make_date(rx(_YEAR_QUARTER, 1).try_cast("int"), rx(_YEAR_QUARTER, 2).try_cast("int") * 3 - 2, F.lit(1))
    qy_start = F.make_date(rx(_QUARTER_YEAR, 2).try_cast("int"), rx(_QUARTER_YEAR, 1).try_cast("int") * 3 - 2, F.lit(1))
    my_start = F.make_date(_year(rx(_MONTH_YEAR, 2)), _month_number(rx(_MONTH_YEAR, 1)), F.lit(1))
    ym_start = F.make_date(rx(_YEAR_MONTH, 1).try_cast("int"), _month_number(rx(_YEAR_MONTH, 2)), F.lit(1))
    range_year = rx(_MONTH_RANGE, 3).try_cast("int")
    range_from = _month_number(rx(_MONTH_RANGE, 1))
    range_to = _month_number(rx(_MONTH_RANGE, 2))
    year_start = F.make_date(rx(_YEAR, 1).try_cast("int"), F.lit(1), F.lit(1))
    this_month = F.trunc(a, "month")
    this_quarter = F.trunc(a, "quarter")
    this_year = F.trunc(a, "year")

    # (condition, first day, number of whole months)
    cases: list[tuple[Column, Column, Column | int]] = [
        (t.rlike(_FY_QUARTER), fyq_start, 3),
        (t.rlike(_FINANCIAL_QUARTER), finq_start, 3),
        (t.rlike(_YEAR_QUARTER), yq_start, 3),
        (t.rlike(_QUARTER_YEAR), qy_start, 3),
        (t.rlike(_MONTH_YEAR), my_start, 1),
        (t.rlike(_YEAR_MONTH), ym_start, 1),
        (
            t.rlike(_MONTH_RANGE) & (range_from <= range_to),
            F.make_date(range_year, range_from, F.lit(1)),
            range_to - range_from + 1,
        ),
        (t.rlike(_YEAR), year_start, 12),
        (t.isin("this month", "current month"), this_month, 1),
        (t.isin("last month", "previous month"), F.add_months(this_month, -1), 1),
        (t == "next month", F.add_months(this_month, 1), 1),
        (t.isin("this quarter", "current quarter"), this_quarter, 3),
        (t == "last quarter", F.add_months(this_quarter, -3), 3),
        (t == "quarter before last", F.add_months(this_quarter, -6), 3),
        (t == "this year", this_year, 12),
        (t == "last year", F.add_months(this_year, -12), 12),
        (t == "last 12 months", trailing_period(a, 12)[0], 12),
    ]
    start = F.lit(None).cast("date")
    months = F.lit(None).try_cast("int")
    for cond, first, n in reversed(cases):
        start = F.when(cond, first).otherwise(start)
        months = F.when(cond, F.lit(n) if isinstance(n, int) else n).otherwise(months)
    end = F.last_day(F.add_months(start, months - 1))
    return df.withColumn("start", start).withColumn("end", F.when(start.isNotNull(), end))


def comparison_periods(resolved: DataFrame) -> DataFrame:
    """Equally long periods just before and just after each resolved period.

    A period of n whole months gives prior = the n months before start and
    next = the n months after end.
    """
    n = F.months_between(F.date_add("end", 1), "start").cast("int")
    return resolved.filter(F.col("start").isNotNull()).select(
        "*",
        F.add_months("start", -n).alias("prior_start"),
        F.date_sub("start", 1).alias("prior_end"),
        F.date_add("end", 1).alias("next_start"),
        F.last_day(F.add_months("end", n)).alias("next_end"),
    )


def period_totals(ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """C&B row count and cost of every resolved period; periods may overlap.

    The ledger is reduced to one row per month (C&B rows and cost), a table
    bounded by the calendar, not by the data, so it is broadcast. Each period
    is expanded into its months and joined on the month start: no range join
    and no comparison of every period with every posting.
    """
    monthly = (
        ledger.filter(F.col("line_item").isin(CB_LINE_ITEMS))
        .groupBy(F.trunc("month", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount_usd").alias("_cost"))
    )
    periods = resolved.filter(F.col("start").isNotNull()).select(
        "request_id", "start", "end",
        F.explode(F.sequence("start", F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    joined = periods.join(F.broadcast(monthly), "m", "left")
    totals = joined.groupBy("request_id", "start", "end").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("cb_rows"), F.sum("_cost").alias("_cost")
    )
    return totals.select(
        "request_id", "start", "end", "cb_rows",
        F.when(F.col("cb_rows") > 0, F.coalesce("_cost", F.lit(0))).cast(SUM_MONEY).alias("cb_cost"),
    )


def fiscal_calendar(df: DataFrame, col: str = "month") -> DataFrame:
    """Tag rows with fiscal_year, fiscal_quarter and the quarter's first and last day."""
    qs = F.trunc(col, "quarter")
    return df.withColumns(
        {
            "fiscal_year": fiscal_year(col),
            "fiscal_quarter": fiscal_quarter(col),
            "quarter_start": qs,
            "quarter_end": F.last_day(F.add_months(qs, 2)),
        }
    )


def period_label_text(months: DataFrame, col: str = "month") -> DataFrame:
    """Display names of month starts: 'April 2025', 'Q2 2025' and
    'FY26 Q1 (Apr 2025-Jun 2025)'."""
    m = F.col(col)
    fy, fq = fiscal_year(m), fiscal_quarter(m)
    qs = F.trunc(m, "quarter")
    span = F.concat(
        F.lit("FY"), F.lpad((fy % 100).cast("string"), 2, "0"), F.lit(" Q"), fq.cast("string"),
        F.lit(" ("), F.date_format(qs, "MMM yyyy"), F.lit("-"), F.date_format(F.add_months(qs, 2), "MMM yyyy"), F.lit(")"),
    )
    return months.select(
        m.alias("month"),
        F.date_format(m, "MMMM yyyy").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(m).cast("string"), F.lit(" "), F.year(m).cast("string")).alias("quarter_name"),
        span.alias("fiscal_span"),
    )
