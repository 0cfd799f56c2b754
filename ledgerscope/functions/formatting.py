"""Display formats for report tables, and reading them back.

Formatting is the last step of a report; every computation runs on numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.functions.numbers import parse_plain_decimal
from ledgerscope.schema import EXACT_MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _grouped_2dp(x: Column) -> Column:
    """x with comma thousands separators and 2 decimals, half to even."""
    return F.format_number(F.bround(x.cast("decimal(38,10)"), 2), 2)


def format_currency(c: Column | str) -> Column:
    """'$1,234.50'; a negative reads '$-1,234.50'; null stays null."""
    return F.concat(F.lit("$"), _grouped_2dp(_col(c)))


def format_percent(c: Column | str, missing: str = "N/A", signed: bool = False, grouped: bool = True) -> Column:
    """'1,234.50%'; null as `missing`.

    signed=True puts '+' before positive values ('+5.00%'); grouped=False
    drops the thousands separators ('1234.50%').
    """
    c = _col(c)
    text = F.format_number(c.cast("double"), 2)
    if not grouped:
        text = F.replace(text, F.lit(","), F.lit(""))
    if signed:
        text = F.when(c > 0, F.concat(F.lit("+"), text)).otherwise(text)
    return F.when(c.isNull(), F.lit(missing)).otherwise(F.concat(text, F.lit("%")))


def format_compact(c: Column | str) -> Column:
    """Compact money for dashboard tiles.

    '$1.25M' from one million in magnitude, '$500.00K' from one thousand,
    otherwise '$12.34'. The sign follows the '$'. Rounding is half to even on
    the exact value. Null stays null.
    """
    x = _col(c).cast("decimal(38,10)")
    mag = F.abs(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(mag >= 1_000_000, F.concat(F.lit("$"), _grouped_2dp(x / F.lit(1_000_000)), F.lit("M")))
        .when(mag >= 1_000, F.concat(F.lit("$"), _grouped_2dp(x / F.lit(1_000)), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), _grouped_2dp(x)))
    )


def parse_display_number(c: Column | str, strip: str = "$,%", dtype=EXACT_MONEY) -> Column:
    """Number from display text, after removing the characters in `strip`.

    The value is not rescaled: '12.50%' gives 12.5. Text that is not a plain
    number after removal gives null.
    """
    cleaned = F.regexp_replace(_col(c), "[" + "".join("\\" + ch for ch in strip) + "]", "")
    return parse_plain_decimal(cleaned, dtype)
