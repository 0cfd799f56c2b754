"""Column expressions: text, numbers, dates, fiscal calendar and display formats.

Every function returns a native Spark Column, so it stays inside whole-stage
code generation; none is a Python UDF.
"""

from ledgerscope.functions.dates import (
    fiscal_quarter,
    fiscal_quarter_start,
    fiscal_year,
    parse_day_first_date,
    period_start,
)
from ledgerscope.functions.formatting import (
    format_compact,
    format_currency,
    format_percent,
    parse_display_number,
)
from ledgerscope.functions.numbers import (
    change_pct,
    margin_ratio,
    parse_plain_decimal,
    parse_rate,
    share_pct,
)
from ledgerscope.functions.text import normalize_segment

__all__ = [
    "change_pct",
    "fiscal_quarter",
    "fiscal_quarter_start",
    "fiscal_year",
    "format_compact",
    "format_currency",
    "format_percent",
    "margin_ratio",
    "normalize_segment",
    "parse_day_first_date",
    "parse_display_number",
    "parse_plain_decimal",
    "parse_rate",
    "period_start",
    "share_pct",
]
