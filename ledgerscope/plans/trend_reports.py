"""Trend reports: totals, accounts, units and fiscal quarters over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import trend as T
from ledgerscope.plans.common import CLEAN_LEDGER_SQL, REVENUE_SQL, ledger

LARGEST_ACCOUNT = "Halvane Meridian Group (CU-HQ-000001)"


def revenue_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled month, quarter and year trend of the ledger total."""
    return T.trend_all_grains(ledger(spark, base_dir), "all", fill=True, min_periods=2)


def account_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled month, quarter and year trend of every customer account."""
    return T.trend_all_grains(ledger(spark, base_dir), "account", fill=True, min_periods=2)


def sliced_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend by delivery unit at three grains against each unit's previous
    observed period; periods are not filled and single-period units stay."""
    return T.trend_all_grains(ledger(spark, base_dir), "du", fill=False, min_periods=1)


def member_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled month-on-month trend of the largest customer account."""
    return T.amount_trend(ledger(spark, base_dir), "month", "account", member=LARGEST_ACCOUNT, fill=True, min_periods=2)


def revenue_trend_inr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-filled month, quarter and year trend of the ledger total in INR."""
    return T.trend_all_grains(ledger(spark, base_dir), "all", fill=True, min_periods=2, amount="amount_inr")


def trend_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of all twelve trend slices (3 grains x all, du, bu, account)."""
    return T.trend_slices(ledger(spark, base_dir))


def trend_slice_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twelve trend slices with previous amounts and percent changes."""
    return T.trend_slice_changes(ledger(spark, base_dir))


def fiscal_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-on-quarter true revenue on the fiscal calendar, gap-filled."""
    return T.fiscal_revenue_trend(ledger(spark, base_dir))


def bu_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-on-month true revenue per business unit, observed months only."""
    out = T.amount_trend(ledger(spark, base_dir), "month", "bu", fill=False, min_periods=1, revenue_only=True)
    return out.withColumnRenamed("member", "bu")


def approx_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active customers per business unit and month."""
    return T.approx_active_customers(ledger(spark, base_dir))


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next three months' revenue per business unit from a linear trend fit."""
    return T.revenue_forecast(ledger(spark, base_dir), "bu", "month", 3, revenue_only=True)


_STEP = "CASE grain WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 12 MONTH END"


def _trend_sql(member: str, where: str, fill: bool, min_periods: int, grains: list[str], amount: str = "amount_usd") -> str:
    grain_rows = " UNION ALL ".join(f"SELECT '{g}' AS grain" for g in grains)
    filled = (
        f"""b AS (SELECT grain, member, min(period) AS lo, max(period) AS hi FROM s GROUP BY ALL),
sp AS (SELECT grain, member, CAST(unnest(generate_series(lo, hi, {_STEP})) AS DATE) AS period FROM b),
f AS (SELECT sp.grain, sp.member, sp.period, CAST(COALESCE(s.amount, 0) AS DECIMAL(28,2)) AS amount
      FROM sp LEFT JOIN s USING (grain, member, period)),"""
        if fill
        else "f AS (SELECT grain, member, period, amount FROM s),"
    )
    return f"""
WITH {CLEAN_LEDGER_SQL},
r AS (SELECT {member} AS member, month, {amount} AS amount_usd FROM L WHERE {amount} IS NOT NULL AND {member} IS NOT NULL {where}),
g AS ({grain_rows}),
s AS (SELECT g.grain, member, CAST(date_trunc(g.grain, month) AS DATE) AS period,
             CAST(SUM(amount_usd) AS DECIMAL(28,2)) AS amount FROM r CROSS JOIN g GROUP BY ALL),
{filled}
w AS (SELECT *, LAG(amount) OVER (PARTITION BY grain, member ORDER BY period) AS prev_amount,
             COUNT(*) OVER (PARTITION BY grain, member) AS n FROM f)
SELECT grain, member, period, amount, prev_amount,
       CASE WHEN prev_amount IS NULL OR prev_amount = 0 THEN 0.0
            ELSE CAST(amount - prev_amount AS DOUBLE) / CAST(prev_amount AS DOUBLE) * 100 END AS change_pct
FROM w WHERE n >= {min_periods}"""


_ALL_GRAINS = ["month", "quarter", "year"]

REVENUE_TREND_SQL = _trend_sql("'Total Revenue'", "", True, 2, _ALL_GRAINS)
REVENUE_TREND_INR_SQL = _trend_sql("'Total Revenue'", "", True, 2, _ALL_GRAINS, "amount_inr")
ACCOUNT_TREND_SQL = _trend_sql("customer", "", True, 2, _ALL_GRAINS)
DU_OBSERVED_TREND_SQL = _trend_sql("du", "", False, 1, _ALL_GRAINS)
LARGEST_ACCOUNT_MONTHLY_TREND_SQL = (
    "SELECT member, period, amount, prev_amount, change_pct FROM ("
    + _trend_sql("customer", f"AND customer = '{LARGEST_ACCOUNT}'", True, 2, ["month"])
    + ")"
)
BU_REVENUE_TREND_SQL = (
    "SELECT member AS bu, period, amount, prev_amount, change_pct FROM ("
    + _trend_sql("bu", f"AND account_group IN {REVENUE_SQL}", False, 1, ["month"])
    + ")"
)
FISCAL_REVENUE_TREND_SQL = (
    "SELECT CAST(year(period + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, "
    "CAST(quarter(period + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter, amount AS revenue, "
    "prev_amount AS prev_revenue, change_pct FROM ("
    + _trend_sql("'Total Revenue'", f"AND account_group IN {REVENUE_SQL}", True, 1, ["quarter"])
    + ")"
)

TREND_SLICES_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
r AS (SELECT * FROM L WHERE amount_usd IS NOT NULL),
g AS (SELECT 'month' AS grain UNION ALL SELECT 'quarter' UNION ALL SELECT 'year'),
d AS (
  SELECT g.grain, 'all' AS dimension, 'Total Revenue' AS member, CAST(date_trunc(g.grain, month) AS DATE) AS period, amount_usd FROM r CROSS JOIN g
  UNION ALL SELECT g.grain, 'du', du, CAST(date_trunc(g.grain, month) AS DATE), amount_usd FROM r CROSS JOIN g WHERE du IS NOT NULL
  UNION ALL SELECT g.grain, 'bu', bu, CAST(date_trunc(g.grain, month) AS DATE), amount_usd FROM r CROSS JOIN g WHERE bu IS NOT NULL
  UNION ALL SELECT g.grain, 'account', customer, CAST(date_trunc(g.grain, month) AS DATE), amount_usd FROM r CROSS JOIN g WHERE customer IS NOT NULL)
SELECT grain, dimension, member, period, CAST(SUM(amount_usd) AS DECIMAL(28,2)) AS amount, COUNT(*) AS postings
FROM d GROUP BY ALL"""

BU_MONTHLY_FORECAST_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
s AS (SELECT bu AS member, CAST(date_trunc('month', month) AS DATE) AS period, SUM(amount_usd) AS amount
      FROM L WHERE amount_usd IS NOT NULL AND bu IS NOT NULL AND account_group IN {REVENUE_SQL} GROUP BY ALL),
b AS (SELECT member, min(period) AS lo, max(period) AS hi FROM s GROUP BY ALL),
sp AS (SELECT member, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM b),
f AS (SELECT sp.member, sp.period, date_diff('month', sp.lo, sp.period) AS t, CAST(COALESCE(s.amount, 0) AS DOUBLE) AS y
      FROM sp LEFT JOIN s USING (member, period)),
fit AS (SELECT member, COUNT(*) AS n, min(period) AS lo, (SELECT max(period) FROM s) AS last_period,
               COALESCE(regr_slope(y, t), 0) AS slope, avg(y) - COALESCE(regr_slope(y, t), 0) * avg(t) AS intercept
        FROM f GROUP BY member),
h AS (SELECT unnest([1, 2, 3]) AS step)
SELECT member, CAST(last_period + step * INTERVAL 1 MONTH AS DATE) AS period, CAST(step AS INTEGER) AS step,
       intercept + slope * (date_diff('month', lo, last_period) + step) AS forecast, slope, intercept, CAST(n AS INTEGER) AS periods
FROM fit CROSS JOIN h"""

BU_MONTHLY_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM gl_postings)
SELECT bu, CAST(date_trunc('month', month) AS DATE) AS month, CAST(SUM(amount_usd) AS DECIMAL(28,2)) AS amount,
       COUNT(*) AS postings
FROM d WHERE month IS NOT NULL AND bu IS NOT NULL GROUP BY ALL"""

BU_MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {CLEAN_LEDGER_SQL}
SELECT bu, CAST(date_trunc('month', month) AS DATE) AS month, COUNT(DISTINCT customer) AS customers, COUNT(*) AS postings
FROM L WHERE bu IS NOT NULL GROUP BY ALL"""

TREND_SLICE_CHANGES_SQL = f"""
WITH slices AS ({TREND_SLICES_SQL}),
bounds AS (SELECT grain, min(period) AS a, max(period) AS b FROM slices WHERE dimension = 'all' GROUP BY grain),
spine AS (SELECT grain, CAST(unnest(generate_series(a, b, to_months(CASE grain WHEN 'month' THEN 1 WHEN 'quarter' THEN 3 ELSE 12 END))) AS DATE) AS period FROM bounds),
filled AS (
  SELECT grain, dimension, member, period, amount FROM slices
  UNION ALL SELECT grain, 'all', 'Total Revenue', period, 0 FROM spine ANTI JOIN (SELECT * FROM slices WHERE dimension = 'all') USING (grain, period)),
w AS (SELECT *, lag(amount) OVER (PARTITION BY grain, dimension, member ORDER BY period) AS prev_amount FROM filled)
SELECT *, coalesce(CAST(amount - prev_amount AS DOUBLE) / CAST(nullif(prev_amount, 0) AS DOUBLE) * 100, 0) AS change_pct FROM w
"""
