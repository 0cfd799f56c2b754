"""Numeric parsing and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.schema import EXACT_MONEY

# A plain signed decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c: Column | str, dtype=EXACT_MONEY) -> Column:
    """Text holding a plain signed decimal number to an exact decimal.

    Thousands separators, blanks, dashes and any other text give null, as
    does a number too large for the type.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(dtype))


def parse_rate(c: Column | str) -> Column:
    """A hand-typed rate to a double.

    The text is trimmed; a trailing '%' divides the (trimmed) number before it
    by 100, so '30%' and ' 30 % ' give 0.3. A bare number is returned
    unchanged ('0.30' gives 0.3, '30' gives 30.0). Empty or non-numeric text
    gives null.
    """
    t = F.trim(_col(c))
    pct = t.endswith("%")
    number_text = F.when(pct, F.trim(F.regexp_replace(t, "%$", ""))).otherwise(t)
    value = F.when(number_text.rlike(PLAIN_DECIMAL), number_text.try_cast("decimal(38,18)"))
    return F.when(pct, value.cast("double") / F.lit(100.0)).otherwise(value.cast("double"))


def margin_ratio(revenue: Column | str, cost: Column | str) -> Column:
    """Contribution margin ratio (revenue - cost) / |revenue| as a double.

    The difference is exact; the division is in double. Null when revenue is 0.
    """
    revenue, cost = _col(revenue), _col(cost)
    return F.try_divide((revenue - cost).cast("double"), F.abs(revenue).cast("double"))


def change_pct(amount: Column | str, prev: Column | str) -> Column:
    """Percent change (amount - prev) / prev * 100; 0 when prev is null or 0."""
    amount, prev = _col(amount), _col(prev)
    return F.coalesce(
        F.try_divide((amount - prev).cast("double"), prev.cast("double")) * F.lit(100.0),
        F.lit(0.0),
    )


def variation_pct(variation: Column | str, base: Column | str) -> Column:
    """variation / base * 100; null when either is null or base is 0."""
    variation, base = _col(variation), _col(base)
    return F.try_divide(variation.cast("double"), base.cast("double")) * F.lit(100.0)


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100; 0 when whole is 0."""
    part, whole = _col(part), _col(whole)
    return F.coalesce(
        F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), F.lit(0.0)
    )


def scrub_nonfinite(c: Column | str, fill_zero: bool = False) -> Column:
    """NaN and infinities to null; with fill_zero, those and null to 0.

    Money is decimal and divisions use try_divide, so reports produce no
    non-finite values; this cleans double columns from other sources.
    """
    c = _col(c)
    finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return F.coalesce(finite, F.lit(0.0)) if fill_zero else finite
