"""What lies behind a margin: cost mixes, the lines that pushed it down, and money the reports miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.dates import fiscal_year
from ledgerscope.functions.numbers import margin_ratio, variation_pct
from ledgerscope.functions.text import normalize_segment
from ledgerscope.operators.periods import comparison_periods, period_totals, resolve_periods
from ledgerscope.operators.variance import cost_drivers_all_months
from ledgerscope.schema import CB_LINE_ITEMS, COST_ENTRY_TYPE, MARGIN_COST_GROUPS, REVENUE_GROUPS, SUM_MONEY

# The exact texts that reports look for, by column.
KNOWN_TEXTS = {
    "account_group": REVENUE_GROUPS + MARGIN_COST_GROUPS,
    "line_item": CB_LINE_ITEMS,
    "entry_type": [COST_ENTRY_TYPE],
}


def _sum0(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_MONEY)


def customer_cost_mix(ledger: DataFrame) -> DataFrame:
    """Cost of every customer, fiscal year and account group.

    cost_pct is the group's share of the customer's cost that year;
    margin_points the share of revenue it takes, null without revenue. The
    window runs over one row per customer, year and account group.
    """
    rows = ledger.filter(F.col("customer").isNotNull() & F.col("account_group").isin(REVENUE_GROUPS + MARGIN_COST_GROUPS))
    per_group = rows.groupBy("customer", fiscal_year("month").alias("fiscal_year"), "account_group").agg(_sum0("amount_usd").alias("cost"))
    is_cost = F.col("account_group").isin(MARGIN_COST_GROUPS)
    year = Window.partitionBy("customer", "fiscal_year")
    totals = per_group.withColumns(
        {"_total": F.sum(F.when(is_cost, F.col("cost"))).over(year), "_revenue": F.sum(F.when(~is_cost, F.col("cost"))).over(year)}
    )
    return totals.filter(is_cost).select(
        "customer",
        "fiscal_year",
        "account_group",
        "cost",
        variation_pct("cost", "_total").alias("cost_pct"),
        variation_pct("cost", F.abs("_revenue")).alias("margin_points"),
    )


def margin_drop_drivers(ledger: DataFrame) -> DataFrame:
    """The cost lines that rose in each segment and month whose margin fell, largest rise first.

    A margin can only fall against that of the month just before; months
    without revenue have none.
    """
    is_revenue = F.col("account_group").isin(REVENUE_GROUPS)
    rows = ledger.filter(F.col("segment").isNotNull() & F.col("account_group").isin(REVENUE_GROUPS + MARGIN_COST_GROUPS))
    monthly = rows.groupBy(normalize_segment("segment").alias("segment"), F.trunc("month", "month").alias("month")).agg(
        _sum0(F.when(is_revenue, F.col("amount_usd"))).alias("revenue"), _sum0(F.when(~is_revenue, F.col("amount_usd"))).alias("cost")
    )
    in_order = Window.partitionBy("segment").orderBy("month")
    before = F.lag("month").over(in_order) == F.add_months("month", -1)
    margins = monthly.withColumn("cm_pct", margin_ratio("revenue", "cost") * F.lit(100.0))
    drops = margins.withColumn("prev_cm_pct", F.when(before, F.lag("cm_pct").over(in_order))).filter("cm_pct < prev_cm_pct")
    rises = cost_drivers_all_months(ledger).select("segment", "month", "line_item", "cost_change")
    rank = F.row_number().over(Window.partitionBy("segment", "month").orderBy(F.desc("cost_change"), "line_item"))
    return rises.join(drops, ["segment", "month"]).select("segment", "month", rank.alias("rank"), "line_item", "cost_change", "cm_pct", "prev_cm_pct")


def misspelt_accounts(ledger: DataFrame) -> DataFrame:
    """Values that equal a text the reports look for only when case and extra white space are ignored.

    The ledger is summed by its few combinations of spellings first.
    """
    fold = lambda c: F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    known = lambda name: F.element_at(F.create_map(*[F.lit(t) for k in KNOWN_TEXTS[name] for t in (k.lower(), k)]), fold(F.col(name)))
    combined = ledger.groupBy(*KNOWN_TEXTS).agg(F.count(F.lit(1)).alias("n"), _sum0("amount_usd").alias("amount"))
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), known(c).alias("known_text")) for c in KNOWN_TEXTS]
    values = combined.select("n", "amount", F.inline(F.array(*columns))).filter("known_text != value")
    return values.groupBy("column_name", "value", "known_text").agg(F.sum("n").alias("postings"), F.sum("amount").cast(SUM_MONEY).alias("amount_usd"))


def cb_requested_comparisons(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Compensation and benefits cost of each requested period against the equally long one after it.

    A blank label asks for last quarter against this quarter, as of the
    request's date. Requests whose label has no meaning are left out. A
    period without such cost rows has a null cost.
    """
    blank = F.col("label").rlike(r"(?U)^\s*$")
    asked = resolve_periods(requests.withColumn("label", F.when(blank, "last quarter").otherwise(F.col("label"))))
    periods = comparison_periods(asked.select("request_id", "start", "end"))
    sides = F.array(F.struct("start", "end"), F.struct(F.col("next_start").alias("start"), F.col("next_end").alias("end")))
    totals = period_totals(ledger, periods.select("request_id", F.inline(sides)))
    side = F.struct("start", "end", "cb_cost")
    both = totals.groupBy("request_id").agg(F.min(side).alias("a"), F.max(side).alias("b"))
    variation = (F.col("b.cb_cost") - F.col("a.cb_cost")).cast(SUM_MONEY)
    return both.select(
        "request_id",
        F.col("a.start").alias("period1_start"),
        F.col("a.end").alias("period1_end"),
        F.col("b.start").alias("period2_start"),
        F.col("b.end").alias("period2_end"),
        F.col("a.cb_cost").alias("period1_cost"),
        F.col("b.cb_cost").alias("period2_cost"),
        variation.alias("variation"),
        variation_pct(variation, F.col("a.cb_cost")).alias("variation_pct"),
    )
