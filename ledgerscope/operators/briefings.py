"""The standard questions about a period, answered for many periods at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.numbers import change_pct, share_pct, variation_pct
from ledgerscope.operators.margin import kpi_columns, margin_totals
from ledgerscope.operators.variance import is_cb, is_revenue
from ledgerscope.schema import COST_ENTRY_TYPE, MARGIN_COST_GROUPS, REVENUE_GROUPS, SUM_MONEY
from ledgerscope.sources.tables import checkpointed


def _sum0(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_MONEY)


def period_briefings(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Margins, compensation and benefits (C&B), total and top cost driver of every requested period.

    `periods` is the result of `comparison_periods`. The ledger is read once and
    summed twice in that pass: by month and customer for the margins, and by
    month and cost line for the company's figures. Both sums are kept. Periods are whole months, so each is spread over its months
    and joined on them. Requests for the same period share its figures: the work
    depends on how many periods the calendar has, not on how often they are asked for.

    A period without postings has 0 customers, costs and amounts, and null where
    there is nothing to average, compare or name.
    """
    periods = checkpointed(periods)  # labels are resolved once, not wherever a bound is used
    names = ["entry_type", "account_group", "line_item"]
    rows = ledger.select(F.trunc("month", "month").alias("m"), "customer", *names, "amount_usd")
    group = F.col("account_group")
    # Margins tell only revenue from cost, so one name stands for all groups of a class.
    kind = F.when(group.isin(REVENUE_GROUPS), REVENUE_GROUPS[0]).when(group.isin(MARGIN_COST_GROUPS), MARGIN_COST_GROUPS[0])
    keys = ["m", "customer", "kind", *names]
    sums = checkpointed(
        rows.withColumn("kind", kind)
        .groupingSets([["m", "customer", "kind"], ["m", *names]], *keys)
        .agg(F.sum("amount_usd").cast(SUM_MONEY).alias("amount"), F.grouping("customer").alias("company"))
        .filter("company = 1 or (customer is not null and kind is not null)")
    )
    monthly = sums.filter("company = 1").select("m", *names, "amount")
    by_customer = sums.filter("company = 0").select("m", "customer", F.col("kind").alias("account_group"), "amount")

    period = ["start", "end"]
    months = lambda first, last: F.sequence(first, F.trunc(last, "month"), F.expr("interval 1 month"))
    sides = F.array(
        F.struct(F.lit(True).alias("current"), months("start", "end").alias("months")),
        F.struct(F.lit(False).alias("current"), months("prior_start", "prior_end").alias("months")),
    )
    distinct = periods.select("start", "end", "prior_start", "prior_end").distinct()
    spread = distinct.select(*period, F.inline(sides)).select(*period, "current", F.explode("months").alias("m"))
    current, before = F.col("current"), ~F.col("current")

    # Every month counts in many periods: its sums are dealt out by customer before they are repeated for each period.
    asked = F.broadcast(spread.filter(current))  # bounded by the calendar
    margins = margin_totals(by_customer.repartition("customer").join(asked, "m"), [*period, "customer"], "amount")
    customers = margins.groupBy(*period).agg(*kpi_columns())

    company = monthly.groupBy("m").agg(
        F.sum("amount").alias("amount"),
        F.sum(F.when(is_revenue(), F.col("amount"))).alias("revenue"),
        F.sum(F.when(is_cb(), F.col("amount"))).alias("cb"),
        F.count_if(is_cb()).alias("cb_rows"),
    )
    # Without C&B postings a period has no cost to compare; with some that sum to nothing it has 0.
    cb_cost = lambda side: F.when(F.sum(F.when(side, F.col("cb_rows"))) > 0, _sum0(F.when(side, F.col("cb"))))
    totals = spread.join(company, "m").groupBy(*period).agg(
        cb_cost(current).alias("cb"),
        cb_cost(before).alias("prior_cb"),
        F.sum(F.when(current, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(current, F.col("amount"))).alias("amount"),
        F.sum(F.when(before, F.col("amount"))).alias("prior_amount"),
    )

    costs = monthly.filter((F.col("entry_type") == COST_ENTRY_TYPE) & F.col("line_item").isNotNull())
    lines = spread.join(costs.groupBy("m", "line_item").agg(F.sum("amount").alias("cost")), "m").groupBy(*period, "line_item")
    change = (_sum0(F.when(current, F.col("cost"))) - _sum0(F.when(before, F.col("cost")))).cast(SUM_MONEY)
    rises = lines.agg(change.alias("change")).filter("change > 0")
    drivers = rises.groupBy(*period).agg(F.min_by(F.struct("line_item", "change"), F.struct(-F.col("change"), "line_item")).alias("top"))

    zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    figures = distinct.select(*period).join(customers, period, "left").join(totals, period, "left").join(drivers, period, "left")
    briefings = figures.select(
        *period,
        zero("customers", "bigint"),
        zero("total_revenue", "decimal(38,2)"),
        zero("total_cost", "decimal(38,2)"),
        "mean_cm_pct",
        F.coalesce("cb", F.lit(0)).cast(SUM_MONEY).alias("cb_cost"),
        share_pct(F.coalesce("cb", F.lit(0)), F.coalesce("revenue", F.lit(0))).alias("cb_pct"),
        variation_pct(F.col("cb") - F.col("prior_cb"), "prior_cb").alias("cb_variation_pct"),
        zero("amount", SUM_MONEY),
        change_pct(F.coalesce("amount", F.lit(0)), "prior_amount").alias("amount_change_pct"),
        F.col("top.line_item").alias("top_driver"),
        F.col("top.change").alias("top_driver_change"),
    )
    return periods.select("request_id", *period).join(briefings, period).select("request_id", *briefings.columns)
