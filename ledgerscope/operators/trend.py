"""Time series of ledger amounts: month, quarter and year trends.

A series is the sum of amount_usd per member and period. Two definitions:

* gap-filled: every period from the member's own first to last period, empty
  periods as 0, previous value from the previous calendar period, and members
  with fewer than `min_periods` periods dropped;
* observed: only periods with rows, previous value from the member's previous
  observed period.

Plans aggregate first (partial aggregation, then one shuffle on grain,
member and period), so windows work on one row per member and period, never
on postings. All grains come from one aggregate over postings tagged with
their month, quarter and year, so a plan reads the ledger once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.dates import GRAINS, fiscal_quarter, fiscal_year
from ledgerscope.functions.numbers import change_pct
from ledgerscope.schema import DIMENSION_COLUMNS, REVENUE_GROUPS, SUM_MONEY, TOTAL_MEMBER

_STEP_MONTHS = {"month": 1, "quarter": 3, "year": 12}
SERIES_COLUMNS = ["member", "period", "amount", "prev_amount", "change_pct"]


def member_column(dimension: str) -> Column:
    """The member of a trend dimension: 'all', 'du', 'bu' or 'account'."""
    d = dimension.lower()
    if d == "all":
        return F.lit(TOTAL_MEMBER)
    if d not in DIMENSION_COLUMNS:
        raise ValueError(f"dimension must be 'all', 'du', 'bu' or 'account', got {dimension!r}")
    return F.col(DIMENSION_COLUMNS[d])


def _step_months(grain: Column | str) -> Column:
    g = F.col(grain) if isinstance(grain, str) else grain
    return F.when(g == "month", 1).when(g == "quarter", 3).when(g == "year", 12).cast("int")


def _check_grains(grains: list[str]) -> None:
    for g in grains:
        if g not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {g!r}")


def period_amounts(
    ledger: DataFrame,
    grains: list[str],
    dimension: str = "all",
    member: str | None = None,
    revenue_only: bool = False,
    amount: str = "amount_usd",
) -> DataFrame:
    """Sum of a non-null money column (amount_usd by default, or amount_inr)
    per grain, member and period start.

    Each posting is tagged with its period at every requested grain and one
    aggregate (partial, then a shuffle on grain, member and period) sums all
    grains at once, so the ledger is read and deduplicated once whatever the
    number of grains. `revenue_only` keeps the revenue account classes; by
    default every row counts, revenue and cost alike.
    """
    _check_grains(grains)
    rows = ledger.filter(F.col(amount).isNotNull())
    if revenue_only:
        rows = rows.filter(F.col("account_group").isin(REVENUE_GROUPS))
    m = member_column(dimension)
    rows = rows.filter(m.isNotNull())
    if member is not None:
        rows = rows.filter(m == F.lit(member))
    tags = F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("month", g).alias("period")) for g in grains])
    tagged = rows.select(m.alias("member"), F.col(amount).alias("_amount"), F.inline(tags))
    return tagged.groupBy("grain", "member", "period").agg(F.sum("_amount").cast(SUM_MONEY).alias("amount"))


def change_series(series: DataFrame, fill: bool | Column = True, min_periods: int = 1, keys: list[str] | None = None) -> DataFrame:
    """Previous amount and percent change for each (grain, member) series.

    fill=True: periods missing between a member's first and last period are
    added with amount 0, and `prev_amount` is the previous calendar period's
    amount. fill=False: only observed periods, against the previous observed
    one. A boolean column chooses for each series. change_pct is 0 when prev_amount is null or 0. Series with fewer than
    `min_periods` periods (after filling) are dropped.

    One window pass over the observed rows does it all: each row looks back at
    the previous observed period and emits the missing periods before it as
    zero rows, so there is no spine, no bounds aggregate and no join.
    """
    keys = keys or ["grain", "member"]
    ordered = Window.partitionBy(*keys).orderBy("period")
    whole = Window.partitionBy(*keys)
    step = _step_months("grain")
    s = series.select(
        *keys,
        "period",
        "amount",
        F.lag("period").over(ordered).alias("_pp"),
        F.lag("amount").over(ordered).alias("_pa"),
        F.min("period").over(whole).alias("_first"),
        F.max("period").over(whole).alias("_last"),
        F.count(F.lit(1)).over(whole).alias("_nobs"),
    )
    zero = F.lit(0).cast(SUM_MONEY)
    if fill is not False:
        has_gap = F.lit(fill) & F.col("_pp").isNotNull() & (F.add_months("_pp", step) < F.col("period"))
        gaps = F.when(
            has_gap,
            F.sequence(
                F.add_months("_pp", step), F.add_months("period", -step), F.make_ym_interval(F.lit(0), step)
            ),
        ).otherwise(F.array().cast("array<date>"))
        gap_rows = F.transform(
            gaps,
            lambda g, i: F.struct(
                g.alias("period"), zero.alias("amount"), F.when(i == 0, F.col("_pa")).otherwise(zero).alias("prev_amount")
            ),
        )
        own = F.struct(
            F.col("period").alias("period"),
            F.col("amount").alias("amount"),
            F.when(has_gap, zero).otherwise(F.col("_pa")).alias("prev_amount"),
        )
        periods = (F.months_between("_last", "_first") / step).cast("int") + 1
        rows = s.filter(periods >= min_periods).select(*keys, F.inline(F.concat(gap_rows, F.array(own))))
    else:
        rows = s.filter(F.col("_nobs") >= min_periods).select(
            *keys, "period", "amount", F.col("_pa").alias("prev_amount")
        )
    return rows.withColumn("change_pct", change_pct("amount", "prev_amount"))


def amount_trend(
    ledger: DataFrame,
    grain: str,
    dimension: str = "all",
    member: str | None = None,
    fill: bool = True,
    min_periods: int = 2,
    revenue_only: bool = False,
) -> DataFrame:
    """Trend of one grain: member, period, amount, prev_amount, change_pct."""
    series = period_amounts(ledger, [grain], dimension, member, revenue_only)
    return change_series(series, fill, min_periods).select(*SERIES_COLUMNS)


def trend_all_grains(
    ledger: DataFrame,
    dimension: str = "all",
    member: str | None = None,
    fill: bool = True,
    min_periods: int = 2,
    revenue_only: bool = False,
    amount: str = "amount_usd",
) -> DataFrame:
    """Month, quarter and year trends stacked under a `grain` column, from
    one read of the ledger, one aggregate and one window pass."""
    series = period_amounts(ledger, list(GRAINS), dimension, member, revenue_only, amount)
    return change_series(series, fill, min_periods).select("grain", *SERIES_COLUMNS)


def trend_slices(ledger: DataFrame) -> DataFrame:
    """Totals for twelve slices at once: three grains by overall, du, bu and account.

    The ledger is first reduced to one row per (du, bu, customer, month);
    each such row is then tagged with its month, quarter and year start, and
    one grouping-sets aggregate produces every slice. A null member is left
    out of its own dimension only.
    """
    base = ledger.filter(F.col("amount_usd").isNotNull()).groupBy(
        "du", "bu", "customer", F.trunc("month", "month").alias("m")
    ).agg(F.sum("amount_usd").alias("amount"), F.count(F.lit(1)).alias("postings"))
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("m", g).alias("period")) for g in GRAINS])
    tagged = base.select("du", "bu", "customer", "amount", "postings", F.inline(grains))
    keys = ["grain", "period"]
    agg = tagged.groupingSets(
        [keys, keys + ["du"], keys + ["bu"], keys + ["customer"]], "grain", "period", "du", "bu", "customer"
    ).agg(
        F.sum("amount").cast(SUM_MONEY).alias("amount"),
        F.sum("postings").cast("bigint").alias("postings"),
        F.grouping_id().alias("_gid"),
    )
    gid = F.col("_gid")
    dimension = F.when(gid == 7, "all").when(gid == 3, "du").when(gid == 5, "bu").otherwise("account")
    member = (
        F.when(gid == 7, F.lit(TOTAL_MEMBER))
        .when(gid == 3, F.col("du"))
        .when(gid == 5, F.col("bu"))
        .otherwise(F.col("customer"))
    )
    return agg.select("grain", dimension.alias("dimension"), member.alias("member"), "period", "amount", "postings").filter(
        F.col("member").isNotNull()
    )


def trend_slice_changes(ledger: DataFrame) -> DataFrame:
    """All twelve slices with the previous amount and the percent change.

    Only the overall series is filled with periods of amount 0; members are
    compared with their previous observed period.
    """
    keys = ["grain", "dimension", "member"]
    changes = change_series(trend_slices(ledger), fill=F.col("dimension") == "all", keys=keys)
    return changes.select(*keys, "period", "amount", "prev_amount", "change_pct")


def fiscal_revenue_trend(ledger: DataFrame) -> DataFrame:
    """Quarter-on-quarter true revenue on the April-to-March fiscal calendar.

    Fiscal quarters coincide with calendar quarters, so the gap-filled
    quarterly series is relabelled with fiscal year and quarter.
    """
    series = amount_trend(ledger, "quarter", "all", fill=True, min_periods=1, revenue_only=True)
    return series.select(
        fiscal_year("period").alias("fiscal_year"),
        fiscal_quarter("period").alias("fiscal_quarter"),
        F.col("amount").alias("revenue"),
        F.col("prev_amount").alias("prev_revenue"),
        "change_pct",
    )


def approx_active_customers(ledger: DataFrame) -> DataFrame:
    """Distinct customers and postings per business unit and month.

    Postings are first summed up by customer, with partial sums before the
    shuffle, so the counts are exact and no large group is gathered.
    """
    rows = ledger.filter(F.col("bu").isNotNull())
    by_customer = rows.groupBy("bu", F.trunc("month", "month").alias("month"), "customer").agg(F.count(F.lit(1)).alias("_n"))
    return by_customer.groupBy("bu", "month").agg(F.count("customer").alias("customers"), F.sum("_n").alias("postings"))


def revenue_forecast(
    ledger: DataFrame, dimension: str = "bu", grain: str = "month", horizon: int = 3, revenue_only: bool = True
) -> DataFrame:
    """Forecast the `horizon` periods after the ledger's last one per member by a least-squares line.

    The gap-filled series of each member is fitted as amount = intercept +
    slope * t, with t the period index from the member's first period. The fit
    is a closed form over five sums (n, sum t, sum y, sum t*y, sum t*t),
    aggregated natively per member; a one-period member gets a flat forecast.
    The line of a member whose amounts ended earlier is continued to the same periods.
    Columns: member, period, step (1..horizon), forecast, slope, intercept,
    periods (length of the fitted series).
    """
    series = change_series(period_amounts(ledger, [grain], dimension, None, revenue_only), fill=True)
    step_m = _STEP_MONTHS[grain]
    # Periods are indexed from a fixed origin so that one aggregate, with no
    # window for each member's first period, gives the sums of the fit.
    origin = F.lit("2000-01-01").cast("date")
    indexed = series.withColumn(
        "t", (F.months_between("period", origin) / F.lit(step_m)).cast("double")
    ).withColumn("y", F.col("amount").cast("double"))
    sums = indexed.groupBy("member").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("t0"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max("period").alias("last_period"),
    )
    ledger_end = sums.agg(F.max("last_period")).scalar()
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.coalesce(F.try_divide(F.col("n") * F.col("sty") - F.col("st") * F.col("sy"), denom), F.lit(0.0))
    # Intercept at the member's first period (t0).
    fit = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n") + F.col("slope") * F.col("t0")
    )
    steps = F.sequence(F.lit(1), F.lit(horizon))
    out = fit.select("*", F.explode(steps).alias("step")).withColumn("period", F.add_months(ledger_end, F.col("step") * step_m))
    t_next = (F.months_between("period", origin) / F.lit(step_m)).cast("double") - F.col("t0")
    return out.select(
        "member",
        "period",
        F.col("step").cast("int").alias("step"),
        (F.col("intercept") + F.col("slope") * t_next).alias("forecast"),
        "slope",
        "intercept",
        F.col("n").cast("int").alias("periods"),
    )
