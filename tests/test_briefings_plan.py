"""Briefings deal out the sums of a month once, not once for each period."""

from __future__ import annotations

import re

from ledgerscope.plans import period_reports


def test_sums_are_shuffled_before_they_are_repeated_for_periods(spark, sf_small):
    plan = period_reports.period_briefings(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer#\d+, ", plan)
    assert not re.search(r"hashpartitioning\(start#\d+, end#\d+, customer", plan)
