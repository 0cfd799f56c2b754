"""Period-over-period cost comparisons and cost-to-revenue ratios.

Two-period comparisons are one conditional aggregate over the rows of either
period instead of two aggregates and an outer join: the scan is filtered to
the union of both periods, each group sums each side, and a side without rows
sums to 0 (or to null where a report says "no data").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.dates import fiscal_quarter, fiscal_year
from ledgerscope.functions.numbers import share_pct, variation_pct
from ledgerscope.functions.text import normalize_segment
from ledgerscope.operators.numbering import number_rows
from ledgerscope.schema import CB_LINE_ITEMS, COST_ENTRY_TYPE, REVENUE_GROUPS, SUM_MONEY

Period = tuple[str, str]


def _in(period: Period, col: str = "month") -> Column:
    start, end = period
    return F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def _sum0(cond: Column, amount: str = "amount_usd") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).cast(SUM_MONEY)


def is_cb() -> Column:
    """Compensation and benefits (C&B) cost rows."""
    return F.col("line_item").isin(CB_LINE_ITEMS)


def is_revenue() -> Column:
    """Revenue rows by account class."""
    return F.col("account_group").isin(REVENUE_GROUPS)


def filter_segment(df: DataFrame, segment: str | None) -> DataFrame:
    """Rows whose normalised segment contains the normalised `segment`
    as a literal substring; no filter for an empty segment. Null never matches."""
    if segment is None or segment.strip() == "":
        return df
    return df.filter(normalize_segment("segment").contains(normalize_segment(F.lit(segment))))


def cost_drivers(ledger: DataFrame, current: Period, base: Period, segment: str | None = None) -> DataFrame:
    """Cost lines whose cost rose from the base period to the current one.

    Columns: s_no, line_item, current_cost, base_cost, cost_change; largest
    rise first, ties by line_item.
    """
    rows = filter_segment(ledger.filter(F.col("entry_type") == COST_ENTRY_TYPE), segment)
    rows = rows.filter((_in(current) | _in(base)) & F.col("line_item").isNotNull())
    totals = rows.groupBy("line_item").agg(
        _sum0(_in(current)).alias("current_cost"), _sum0(_in(base)).alias("base_cost")
    )
    change = (F.col("current_cost") - F.col("base_cost")).cast(SUM_MONEY)
    rises = totals.withColumn("cost_change", change).filter(F.col("cost_change") > 0)
    order = [F.col("cost_change").desc(), F.col("line_item").asc()]
    return number_rows(rises, order).select("s_no", "line_item", "current_cost", "base_cost", "cost_change")


def cost_drivers_all_months(ledger: DataFrame, grain: str = "month") -> DataFrame:
    """For every normalised segment, period P and cost line: cost in P against
    the period before, where it rose. `grain` is 'month' or 'quarter'
    (calendar quarters, which are also the fiscal quarters).

    Each posting feeds two groups: its own period (as current cost) and the
    next period (as base cost). One aggregate over those two rows per posting
    compares every period with the one before without a self-join, and
    partial aggregation keeps the shuffle at the number of distinct groups.
    """
    step = {"month": 1, "quarter": 3}.get(grain)
    if step is None:
        raise ValueError(f"grain must be 'month' or 'quarter', got {grain!r}")
    rows = ledger.filter(
        (F.col("entry_type") == COST_ENTRY_TYPE) & F.col("segment").isNotNull() & F.col("line_item").isNotNull()
    )
    m = F.trunc("month", grain)
    sides = F.array(
        F.struct(m.alias("m"), F.col("amount_usd").alias("cur"), F.lit(None).cast("decimal(18,2)").alias("base")),
        F.struct(F.add_months(m, step).alias("m"), F.lit(None).cast("decimal(18,2)").alias("cur"), F.col("amount_usd").alias("base")),
    )
    exploded = rows.select(
        normalize_segment("segment").alias("segment"), "line_item", F.inline(sides)
    )
    totals = exploded.groupBy("segment", F.col("m").alias("month"), "line_item").agg(
        F.coalesce(F.sum("cur"), F.lit(0)).cast(SUM_MONEY).alias("current_cost"),
        F.coalesce(F.sum("base"), F.lit(0)).cast(SUM_MONEY).alias("base_cost"),
    )
    change = (F.col("current_cost") - F.col("base_cost")).cast(SUM_MONEY)
    return totals.withColumn("cost_change", change).filter(F.col("cost_change") > 0)


def line_item_monthly(ledger: DataFrame) -> DataFrame:
    """Monthly cost and posting count per cost line."""
    rows = ledger.filter((F.col("entry_type") == COST_ENTRY_TYPE) & F.col("line_item").isNotNull())
    return rows.groupBy("line_item", F.trunc("month", "month").alias("month")).agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(SUM_MONEY).alias("cost"),
        F.count(F.lit(1)).alias("postings"),
    )


def _variation_columns(p1: Column, p2: Column) -> list[Column]:
    variation = (p2 - p1).cast(SUM_MONEY)
    return [
        p1.alias("period1_cost"),
        p2.alias("period2_cost"),
        variation.alias("variation"),
        variation_pct(variation, p1).alias("variation_pct"),
    ]


def cb_period_costs(ledger: DataFrame, period1: Period, period2: Period) -> DataFrame:
    """One row: C&B cost and row count of each period.

    A period's cost is null when it has no C&B rows, 0 when its rows sum to 0.
    """
    rows = ledger.filter(is_cb() & (_in(period1) | _in(period2)))
    agg = rows.agg(
        F.sum(F.when(_in(period1), F.col("amount_usd"))).alias("_s1"),
        F.count_if(_in(period1)).alias("rows1"),
        F.sum(F.when(_in(period2), F.col("amount_usd"))).alias("_s2"),
        F.count_if(_in(period2)).alias("rows2"),
    )
    cost = lambda s, n: F.when(F.col(n) > 0, F.coalesce(F.col(s), F.lit(0))).cast(SUM_MONEY)
    return agg.select(cost("_s1", "rows1").alias("cost1"), "rows1", cost("_s2", "rows2").alias("cost2"), "rows2")


def cb_variation(ledger: DataFrame, period1: Period, period2: Period) -> DataFrame:
    """C&B cost of two periods with absolute and percent change (period 2
    minus period 1, in the order given)."""
    costs = cb_period_costs(ledger, period1, period2)
    return costs.select(*_variation_columns(F.col("cost1"), F.col("cost2")))


def variation_statement(ledger: DataFrame, period1: Period, period2: Period, label1: str, label2: str) -> DataFrame:
    """The two-period C&B comparison as three labelled display rows.

    Lines 1 and 2 give each period's cost; line 3 the variation and percent.
    note names a period without C&B rows: 'N/A (No data for <label>)', or
    'N/A (No data for either period)' on line 3 when both are empty.
    """
    costs = cb_period_costs(ledger, period1, period2)
    empty1, empty2 = F.col("rows1") == 0, F.col("rows2") == 0
    na = lambda label: F.lit(f"N/A (No data for {label})")
    cols = _variation_columns(F.col("cost1"), F.col("cost2"))
    wide = costs.select("*", *cols)
    no_pct = F.lit(None).cast("double")
    note3 = (
        F.when(empty1 & empty2, F.lit("N/A (No data for either period)"))
        .when(empty1, na(label1))
        .when(empty2, na(label2))
    )
    lines = F.array(
        F.struct(F.lit(1).alias("line"), F.lit(label1).alias("item"), F.col("period1_cost").alias("amount"),
                 no_pct.alias("pct"), F.when(empty1, na(label1)).alias("note")),
        F.struct(F.lit(2).alias("line"), F.lit(label2).alias("item"), F.col("period2_cost").alias("amount"),
                 no_pct.alias("pct"), F.when(empty2, na(label2)).alias("note")),
        F.struct(F.lit(3).alias("line"), F.lit("Variation").alias("item"), F.col("variation").alias("amount"),
                 F.col("variation_pct").alias("pct"), note3.alias("note")),
    )
    return wide.select(F.inline(lines)).select(
        F.col("line").cast("int"), "item", F.col("amount").cast(SUM_MONEY), "pct", "note"
    )


def change_direction(pct: Column) -> Column:
    """'up', 'down', 'flat' or 'unavailable' from the sign of a percent change."""
    return (
        F.when(pct.isNull(), "unavailable").when(pct > 0, "up").when(pct < 0, "down").otherwise("flat")
    )


def cb_quarterly_variation(ledger: DataFrame) -> DataFrame:
    """Quarter-on-quarter C&B cost change for every fiscal quarter of the ledger.

    One aggregate per quarter over all ledger rows gives both the quarter's
    C&B cost (null without C&B rows) and which quarters the ledger spans. A
    window over those quarter rows (one row per quarter, a size set by the
    calendar) looks back at the previous quarter with rows and emits the
    quarters between as rows without cost, so the ledger is read once and no
    spine join is needed. The first quarter has no predecessor and no row.
    """
    q = F.trunc("month", "quarter")
    per_q = ledger.groupBy(q.alias("q")).agg(
        F.sum(F.when(is_cb(), F.col("amount_usd"))).alias("_s"), F.count_if(is_cb()).alias("_n")
    )
    costs = per_q.select("q", F.when(F.col("_n") > 0, F.coalesce("_s", F.lit(0))).cast(SUM_MONEY).alias("cost"))
    in_order = Window.orderBy("q")
    s = costs.select("q", "cost", F.lag("q").over(in_order).alias("_pq"), F.lag("cost").over(in_order).alias("_pc"))
    none = F.lit(None).cast(SUM_MONEY)
    has_gap = F.add_months("_pq", 3) < F.col("q")
    gaps = F.when(
        has_gap, F.sequence(F.add_months("_pq", 3), F.add_months("q", -3), F.expr("INTERVAL 3 MONTHS"))
    ).otherwise(F.array().cast("array<date>"))
    gap_rows = F.transform(
        gaps,
        lambda g, i: F.struct(
            g.alias("q"), F.when(i == 0, F.col("_pc")).otherwise(none).alias("p1"), none.alias("p2")
        ),
    )
    own = F.struct(F.col("q"), F.when(has_gap, none).otherwise(F.col("_pc")).alias("p1"), F.col("cost").alias("p2"))
    rows = s.filter(F.col("_pq").isNotNull()).select(F.inline(F.concat(gap_rows, F.array(own))))
    cols = _variation_columns(F.col("p1"), F.col("p2"))
    return rows.select(
        fiscal_year("q").alias("fiscal_year"), fiscal_quarter("q").alias("fiscal_quarter"), *cols
    ).withColumn("direction", change_direction(F.col("variation_pct")))


def _ratio_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("amount_usd").isNotNull() & (is_revenue() | is_cb()))


def _ratio_aggs() -> list[Column]:
    return [_sum0(is_revenue()).alias("revenue"), _sum0(is_cb()).alias("cb_cost")]


def cb_revenue_ratio(ledger: DataFrame, numbered: bool = True) -> DataFrame:
    """Monthly revenue, C&B cost and C&B as a percent of revenue (0 when
    revenue is 0). A month with neither revenue nor C&B rows is absent."""
    totals = _ratio_rows(ledger).groupBy(F.trunc("month", "month").alias("month")).agg(*_ratio_aggs())
    out = totals.withColumn("cb_pct", share_pct("cb_cost", "revenue"))
    if not numbered:
        return out
    return number_rows(out, [F.col("month").asc()]).select("s_no", "month", "revenue", "cb_cost", "cb_pct")


def cb_ratio_by_bu(ledger: DataFrame) -> DataFrame:
    """C&B cost as a percent of revenue per business unit and month."""
    rows = _ratio_rows(ledger).filter(F.col("bu").isNotNull())
    totals = rows.groupBy("bu", F.trunc("month", "month").alias("month")).agg(*_ratio_aggs())
    return totals.withColumn("cb_pct", share_pct("cb_cost", "revenue"))


def cb_share_trend(ledger: DataFrame) -> DataFrame:
    """C&B cost as a percent of revenue per business unit and fiscal quarter,
    with the change in percentage points against the unit's previous quarter
    with revenue or C&B rows.

    One aggregate per (bu, quarter), then a window per business unit over its
    quarters. Columns: bu, fiscal_year, fiscal_quarter, revenue, cb_cost,
    cb_pct, prev_cb_pct (null for the first quarter), change_pts.
    """
    rows = _ratio_rows(ledger).filter(F.col("bu").isNotNull())
    totals = rows.groupBy("bu", F.trunc("month", "quarter").alias("_q")).agg(*_ratio_aggs())
    shares = totals.withColumn("cb_pct", share_pct("cb_cost", "revenue"))
    previous = F.lag("cb_pct").over(Window.partitionBy("bu").orderBy("_q"))
    return shares.select(
        "bu",
        fiscal_year("_q").alias("fiscal_year"),
        fiscal_quarter("_q").alias("fiscal_quarter"),
        "revenue",
        "cb_cost",
        "cb_pct",
        previous.alias("prev_cb_pct"),
    ).withColumn("change_pts", F.col("cb_pct") - F.col("prev_cb_pct"))


def segment_cost_share(ledger: DataFrame) -> DataFrame:
    """Each normalised segment's share of total cost per fiscal quarter.

    Cost rows are those typed 'Cost' with an amount; the quarter's total
    includes rows without a segment. One aggregate per (quarter, segment),
    then a window per quarter over its few segment rows gives the total.
    Columns: segment, fiscal_year, fiscal_quarter, cost, total_cost,
    share_pct (null when the quarter's total is 0).
    """
    rows = ledger.filter((F.col("entry_type") == COST_ENTRY_TYPE) & F.col("amount_usd").isNotNull())
    per = rows.groupBy(F.trunc("month", "quarter").alias("_q"), normalize_segment("segment").alias("segment")).agg(
        F.sum("amount_usd").cast(SUM_MONEY).alias("cost")
    )
    total = F.sum("cost").over(Window.partitionBy("_q")).cast(SUM_MONEY)
    return (
        per.withColumn("total_cost", total)
        .filter(F.col("segment").isNotNull())
        .select(
            "segment",
            fiscal_year("_q").alias("fiscal_year"),
            fiscal_quarter("_q").alias("fiscal_quarter"),
            "cost",
            "total_cost",
            variation_pct("cost", "total_cost").alias("share_pct"),
        )
    )
