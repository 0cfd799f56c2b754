"""Contribution margin (CM) by customer, unit and fiscal period.

CM ratio = (revenue - cost) / |revenue|, where revenue and cost are sums of
amount_usd over the revenue and margin-cost account classes. Members whose
revenue is 0 are dropped. Every aggregate here is a hash aggregate with a
map-side partial step, so a customer holding a large share of the rows is
reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.dates import fiscal_quarter, fiscal_year
from ledgerscope.functions.numbers import margin_ratio, parse_rate
from ledgerscope.operators.numbering import number_rows
from ledgerscope.schema import MARGIN_COST_GROUPS, REVENUE_GROUPS, SUM_MONEY

MARGIN_OPS = ("none", "greater_than", "less_than", "between", "equals")


def filter_period(df: DataFrame, start: str | None, end: str | None, col: str = "month") -> DataFrame:
    """Inclusive date range; no filter unless both bounds are given."""
    if start is None or end is None:
        return df
    return df.filter(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _sum_money(cond: Column, amount: str = "amount_usd") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).cast(SUM_MONEY)


def margin_totals(ledger: DataFrame, keys: list[Column | str], amount: str = "amount_usd") -> DataFrame:
    """Revenue, cost, ratio and cm_pct per key, members with revenue 0 dropped.

    `amount` is the money column summed: amount_usd, or amount_inr for the
    local-currency view. Rows of neither account class cannot change a kept
    member's figures, so they are filtered out before the aggregate, at the
    scan.
    """
    group = F.col("account_group")
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    rows = ledger.filter(group.isin(REVENUE_GROUPS + MARGIN_COST_GROUPS))
    for k in key_cols:
        rows = rows.filter(k.isNotNull())
    totals = rows.groupBy(*key_cols).agg(
        _sum_money(group.isin(REVENUE_GROUPS), amount).alias("revenue"),
        _sum_money(group.isin(MARGIN_COST_GROUPS), amount).alias("cost"),
    )
    ratio = margin_ratio("revenue", "cost")
    return (
        totals.filter(F.col("revenue") != 0)
        .withColumn("ratio", ratio)
        .withColumn("cm_pct", F.col("ratio") * F.lit(100.0))
    )


def customer_margin(
    ledger: DataFrame,
    start: str | None = None,
    end: str | None = None,
    op: str = "none",
    lower_pct: float | None = None,
    upper_pct: float | None = None,
    tolerance: float = 1e-4,
    numbered: bool = True,
    amount: str = "amount_usd",
) -> DataFrame:
    """Customers by contribution margin over an optional period, thresholded.

    op: 'greater_than' keeps cm_pct > lower_pct; 'less_than' cm_pct <
    lower_pct; 'between' lower_pct <= cm_pct <= upper_pct; 'equals' keeps
    |ratio - lower_pct / 100| <= tolerance; 'none' keeps all. A missing bound
    disables the threshold but keeps the sort direction: ascending for
    less_than and equals, otherwise descending; ties by customer. s_no numbers
    the sorted rows from 1.

    Columns: s_no, customer, revenue, cost, cm_pct.
    """
    if op not in MARGIN_OPS:
        raise ValueError(f"op must be one of {MARGIN_OPS}, got {op!r}")
    df = margin_totals(filter_period(ledger, start, end), ["customer"], amount)
    pct, ratio = F.col("cm_pct"), F.col("ratio")
    if op == "greater_than" and lower_pct is not None:
        df = df.filter(pct > F.lit(float(lower_pct)))
    elif op == "less_than" and lower_pct is not None:
        df = df.filter(pct < F.lit(float(lower_pct)))
    elif op == "between" and lower_pct is not None and upper_pct is not None:
        df = df.filter(pct.between(F.lit(float(lower_pct)), F.lit(float(upper_pct))))
    elif op == "equals" and lower_pct is not None:
        df = df.filter(F.abs(ratio - F.lit(float(lower_pct) / 100.0)) <= F.lit(tolerance))
    ascending = op in ("less_than", "equals")
    order = [pct.asc() if ascending else pct.desc(), F.col("customer").asc()]
    df = df.select("customer", "revenue", "cost", "cm_pct")
    if not numbered:
        return df
    return number_rows(df, order).select("s_no", "customer", "revenue", "cost", "cm_pct")


def kpi_columns() -> list[Column]:
    """Customer count, total revenue and cost, unweighted mean cm_pct of a group of margins."""
    return [
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("cost").cast("decimal(38,2)").alias("total_cost"),
        F.avg("cm_pct").alias("mean_cm_pct"),
    ]


def margin_kpis(margins: DataFrame) -> DataFrame:
    """Customer count, total revenue and cost, unweighted mean cm_pct."""
    return margins.agg(*kpi_columns())


HISTOGRAM_LOW, HISTOGRAM_HIGH, HISTOGRAM_BINS = -100.0, 200.0, 20


def margin_histogram(margins: DataFrame) -> DataFrame:
    """Customers per cm_pct bin after clipping to [-100, 200].

    Twenty bins of width 15; bin k holds -100 + 15(k-1) <= v < -100 + 15k, and
    200 falls in bin 20. Bins are found by comparison with exact edges, and
    every bin is returned, empty or not.
    """
    width = (HISTOGRAM_HIGH - HISTOGRAM_LOW) / HISTOGRAM_BINS
    v = F.least(F.greatest(F.col("cm_pct"), F.lit(HISTOGRAM_LOW)), F.lit(HISTOGRAM_HIGH))
    above = [F.when(v >= F.lit(HISTOGRAM_LOW + width * k), 1).otherwise(0) for k in range(1, HISTOGRAM_BINS)]
    binned = margins.filter(F.col("cm_pct").isNotNull()).select(
        (F.lit(1) + sum(above[1:], above[0])).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    spark = margins.sparkSession
    bins = spark.range(1, HISTOGRAM_BINS + 1).select(F.col("id").cast("int").alias("bin"))
    low = F.lit(HISTOGRAM_LOW) + (F.col("bin") - 1).cast("double") * F.lit(width)
    return (
        bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            low.alias("bin_low"),
            (low + F.lit(width)).alias("bin_high"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        )
    )


def top_performers(margins: DataFrame, threshold_pct: float = 30.0, k: int = 10) -> DataFrame:
    """The k highest cm_pct strictly above the threshold, ranked 1..k.

    The limit is a distributed top-k; only k rows are numbered.
    """
    top = (
        margins.filter(F.col("cm_pct") > F.lit(float(threshold_pct)))
        .orderBy(F.col("cm_pct").desc(), F.col("customer").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("cm_pct").desc(), F.col("customer").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer", "cm_pct")


def margin_band(margins: DataFrame, target_pct: float = 30.0) -> DataFrame:
    """Band each customer: above_target, moderate (> 30), negative or other."""
    pct = F.col("cm_pct")
    band = (
        F.when(pct > F.lit(float(target_pct)), "above_target")
        .when(pct > F.lit(30.0), "moderate")
        .when(pct < F.lit(0.0), "negative")
        .otherwise("other")
    )
    return margins.select("customer", "cm_pct", band.alias("band"))


def customer_margin_quarterly(ledger: DataFrame) -> DataFrame:
    """Contribution margin of every customer in every fiscal quarter."""
    keyed = ledger.withColumns(
        {"fiscal_year": fiscal_year("month"), "fiscal_quarter": fiscal_quarter("month")}
    )
    return margin_totals(keyed, ["customer", "fiscal_year", "fiscal_quarter"]).select(
        "customer", "fiscal_year", "fiscal_quarter", "revenue", "cost", "cm_pct"
    )


def latest_targets(targets: DataFrame) -> DataFrame:
    """Each customer's latest margin target (by set_at, then target_id) as a rate."""
    latest = targets.groupBy("customer").agg(
        F.max_by("target_rate", F.struct("set_at", "target_id")).alias("target_rate")
    )
    return latest.select("customer", parse_rate("target_rate").alias("rate"))


def customers_below_target(margins: DataFrame, targets: DataFrame) -> DataFrame:
    """Customers whose margin ratio falls short of their latest target rate.

    Both sides are keyed by customer and hold one row per customer; the join
    is planned at run time (broadcast while a side is small).
    """
    rates = latest_targets(targets).filter(F.col("rate").isNotNull())
    return (
        margins.select("customer", "ratio")
        .join(rates, "customer")
        .filter(F.col("ratio") < F.col("rate"))
        .select("customer", "rate", "ratio", (F.col("rate") - F.col("ratio")).alias("gap"))
    )


def unit_margin(ledger: DataFrame) -> DataFrame:
    """Contribution margin per delivery unit and per business unit.

    One grouping-sets aggregate covers both dimensions in a single pass.
    """
    group = F.col("account_group")
    rows = ledger.filter(group.isin(REVENUE_GROUPS + MARGIN_COST_GROUPS))
    totals = rows.groupingSets([["du"], ["bu"]], "du", "bu").agg(
        _sum_money(group.isin(REVENUE_GROUPS)).alias("revenue"),
        _sum_money(group.isin(MARGIN_COST_GROUPS)).alias("cost"),
        F.grouping_id().alias("_gid"),
    )
    dimension = F.when(F.col("_gid") == 1, "du").otherwise("bu")
    member = F.when(F.col("_gid") == 1, F.col("du")).otherwise(F.col("bu"))
    return (
        totals.select(dimension.alias("dimension"), member.alias("member"), "revenue", "cost")
        .filter(F.col("member").isNotNull() & (F.col("revenue") != 0))
        .withColumn("cm_pct", margin_ratio("revenue", "cost") * F.lit(100.0))
    )


def approx_margin_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of customer cm_pct per fiscal year.

    percentile_approx returns values of the input with rank error at most
    n / accuracy; its sketches merge map-side, so no year is gathered whole.
    """
    keyed = ledger.withColumn("fiscal_year", fiscal_year("month"))
    margins = margin_totals(keyed, ["fiscal_year", "customer"])
    q = F.percentile_approx("cm_pct", [0.1, 0.5, 0.9], accuracy)
    return (
        margins.groupBy("fiscal_year")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
        .select(
            "fiscal_year",
            "customers",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def unit_margin_trend(ledger: DataFrame, dimension: str = "du") -> DataFrame:
    """Contribution margin of every unit per fiscal quarter, with the change
    in percentage points against the unit's previous quarter with revenue.

    One aggregate per (unit, quarter), then a window per unit over its
    quarters (one row per quarter, so a unit never gathers postings).
    Columns: member, fiscal_year, fiscal_quarter, revenue, cost, cm_pct,
    prev_cm_pct (null for the unit's first quarter), change_pts.
    """
    if dimension not in ("du", "bu"):
        raise ValueError(f"dimension must be 'du' or 'bu', got {dimension!r}")
    keyed = ledger.withColumn("_q", F.trunc("month", "quarter"))
    totals = margin_totals(keyed, [F.col(dimension).alias("member"), "_q"])
    previous = F.lag("cm_pct").over(Window.partitionBy("member").orderBy("_q"))
    return totals.select(
        "member",
        fiscal_year("_q").alias("fiscal_year"),
        fiscal_quarter("_q").alias("fiscal_quarter"),
        "revenue",
        "cost",
        "cm_pct",
        previous.alias("prev_cm_pct"),
    ).withColumn("change_pts", F.col("cm_pct") - F.col("prev_cm_pct"))
