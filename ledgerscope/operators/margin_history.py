"""How margins move: over trailing months, from year to year, and as late postings come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.dates import fiscal_quarter, fiscal_year
from ledgerscope.functions.numbers import margin_ratio
from ledgerscope.schema import MARGIN_COST_GROUPS, REVENUE_GROUPS, SUM_MONEY


def _amounts() -> list[Column]:
    """Revenue and cost of a group of postings."""
    total = lambda groups: F.coalesce(F.sum(F.when(F.col("account_group").isin(groups), F.col("amount_usd"))), F.lit(0)).cast(SUM_MONEY)
    return [total(REVENUE_GROUPS).alias("revenue"), total(MARGIN_COST_GROUPS).alias("cost")]


def _percent(revenue: Column | str, cost: Column | str) -> Column:
    """The margin in percent, null without revenue."""
    revenue, cost = (F.col(c) if isinstance(c, str) else c for c in (revenue, cost))
    return F.when(revenue != 0, margin_ratio(revenue, cost) * F.lit(100.0))


def trailing_margins(ledger: DataFrame, months: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Revenue and margin of every customer over the last months, for every month from their first to their last.

    Postings are summed by customer and month first. A month without any lies
    between two that have some, so each row brings along the empty months that
    follow it, and one window over a customer's few months does the rest.
    """
    monthly = ledger.filter("customer is not null").groupBy("customer", F.trunc("month", "month").alias("month")).agg(*_amounts())
    in_order = Window.partitionBy("customer").orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    every = monthly.withColumn("own", F.col("month")).withColumn("last", last)
    every = every.select("customer", "own", "revenue", "cost", F.explode(F.expr("sequence(own, last, interval 1 month)")).alias("month"))
    booked = lambda c: F.when(F.col("month") == F.col("own"), F.col(c)).otherwise(0)
    sums = {f"{c}_{n}m": F.sum(booked(c)).over(in_order.rowsBetween(1 - n, 0)).cast(SUM_MONEY) for c in ("revenue", "cost") for n in months}
    percents = [_percent(f"revenue_{n}m", f"cost_{n}m").alias(f"cm_pct_{n}m") for n in months]
    return every.select("customer", "month", *[total.alias(name) for name, total in sums.items()]).select(
        "customer", "month", *[f"revenue_{n}m" for n in months], *percents
    )


def restated_margins(ledger: DataFrame) -> DataFrame:
    """Each customer's quarterly margin as it was known after every month in which something was booked for it."""
    keys = ["customer", "fiscal_year", "fiscal_quarter"]
    tagged = ledger.filter("customer is not null").withColumns(
        {"fiscal_year": fiscal_year("month"), "fiscal_quarter": fiscal_quarter("month"), "booked_month": F.trunc("posted_at", "month")}
    )
    booked = tagged.groupBy(*keys, "booked_month").agg(F.count(F.lit(1)).alias("postings"), *_amounts())
    in_order = Window.partitionBy(*keys).orderBy("booked_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = booked.withColumns({c: F.sum(c).over(so_far).cast(SUM_MONEY) for c in ("revenue", "cost")})
    known = known.withColumn("cm_pct", _percent("revenue", "cost"))
    return known.select(*keys, "booked_month", "postings", "revenue", "cost", "cm_pct", F.lag("cm_pct").over(in_order).alias("prev_cm_pct"))


def margin_bridge(ledger: DataFrame) -> DataFrame:
    """The percentage points that every customer added to or took from the company's margin, by fiscal year.

    A customer's points compare what they earned beyond last year's average
    cost of revenue with the same figure of last year, so all points of a year
    add up to the change of the margin. A year needs revenue in it and before.
    """
    counted = ledger.filter(F.col("customer").isNotNull() & F.col("account_group").isin(REVENUE_GROUPS + MARGIN_COST_GROUPS))
    yearly = counted.groupBy("customer", fiscal_year("month").alias("year")).agg(*_amounts())
    # Each year's figures count once as its own and once as the year before.
    none = F.lit(0).cast(SUM_MONEY)
    own = F.struct(F.col("year").alias("fiscal_year"), "revenue", "cost", none.alias("prev_revenue"), none.alias("prev_cost"))
    before = F.struct((F.col("year") + 1).alias("fiscal_year"), none.alias("revenue"), none.alias("cost"), F.col("revenue").alias("prev_revenue"), F.col("cost").alias("prev_cost"))
    figures = ["revenue", "cost", "prev_revenue", "prev_cost"]
    sides = yearly.select("customer", F.inline(F.array(own, before)))
    rows = sides.groupBy("fiscal_year", "customer").agg(*[F.sum(c).cast(SUM_MONEY).alias(c) for c in figures])
    totals = sides.groupBy(F.col("fiscal_year").alias("y")).agg(*[F.sum(c).cast("double").alias(f"all_{c}") for c in figures])
    joined = rows.join(totals.filter("all_revenue > 0 and all_prev_revenue > 0"), F.col("fiscal_year") == F.col("y"))
    k = F.col("all_prev_cost") / F.col("all_prev_revenue")
    earned = lambda prefix: (k * F.col(f"{prefix}revenue").cast("double") - F.col(f"{prefix}cost").cast("double")) / F.col(f"all_{prefix}revenue")
    return joined.select("fiscal_year", "customer", *figures, (F.lit(100.0) * (earned("") - earned("prev_"))).alias("margin_points"))
