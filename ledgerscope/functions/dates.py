"""Date parsing and the April-to-March fiscal calendar.

Fiscal years run April to March and are named for the calendar year they end
in: FY2025 is 2024-04-01 to 2025-03-31 and its Q1 is April to June 2024.
Fiscal quarters coincide with calendar quarters, shifted in numbering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("month", "quarter", "year")

# Day-first date texts accepted in ledger extracts: d-M-yyyy, d/M/yyyy and
# yyyy-MM-dd, each optionally followed by a space and a time of day.
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?"
_DAY_FIRST_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})" + _TIME + "$"
_DAY_FIRST_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + "$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + "$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(y: Column, m: Column, d: Column) -> Column:
    # try_to_date gives null for impossible dates such as 31 February.
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def parse_day_first_date(c: Column | str) -> Column:
    """Day-first date text to a date; impossible dates and other text give null."""
    c = _col(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(c, pattern, idx)

    return (
        F.when(
            c.rlike(_DAY_FIRST_DASH),
            _ymd(part(_DAY_FIRST_DASH, 3), part(_DAY_FIRST_DASH, 2), part(_DAY_FIRST_DASH, 1)),
        )
        .when(
            c.rlike(_DAY_FIRST_SLASH),
            _ymd(part(_DAY_FIRST_SLASH, 3), part(_DAY_FIRST_SLASH, 2), part(_DAY_FIRST_SLASH, 1)),
        )
        .when(c.rlike(_ISO), _ymd(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3)))
    )


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the calendar month, quarter or year containing a date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return F.trunc(_col(c), grain)


def fiscal_year(c: Column | str) -> Column:
    """Fiscal year (April to March) named by the year it ends in, as an int."""
    return F.year(F.add_months(_col(c), 9)).cast("int")


def fiscal_quarter(c: Column | str) -> Column:
    """Fiscal quarter 1-4; April to June is Q1."""
    return F.quarter(F.add_months(_col(c), 9)).cast("int")


def fiscal_quarter_start(fy: Column | str, fq: Column | str) -> Column:
    """First day of fiscal quarter fq of fiscal year fy."""
    fy, fq = _col(fy), _col(fq)
    return F.add_months(F.make_date(fy - 1, F.lit(4), F.lit(1)), (fq - 1) * 3)


def fiscal_year_bounds(fy: int) -> tuple[str, str]:
    """ISO first and last day of fiscal year fy, for use as literals."""
    return f"{fy - 1}-04-01", f"{fy}-03-31"
