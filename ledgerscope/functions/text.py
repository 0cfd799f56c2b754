"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_segment(c: Column | str) -> Column:
    """Canonical spelling of an industry segment, used to match segments.

    In order: lower-case, collapse every run of white space to one space,
    trim, ' and ' to ' & ', drop every '.', 'enggr' to 'engineering'. A space
    beside a stray dot stays: 'Retail .' gives 'retail '. Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(c)
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.trim(s)
    s = F.replace(s, F.lit(" and "), F.lit(" & "))
    s = F.replace(s, F.lit("."), F.lit(""))
    return F.replace(s, F.lit("enggr"), F.lit("engineering"))


def collapse_spaces(c: Column) -> Column:
    """Lower-case, trim and collapse runs of white space to one space."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))
