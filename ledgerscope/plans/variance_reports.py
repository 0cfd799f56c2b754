"""Cost-driver, C&B variation and C&B-to-revenue reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import variance as V
from ledgerscope.operators.present import cb_ratio_display, cost_drivers_display
from ledgerscope.plans.common import CB_SQL, CLEAN_LEDGER_SQL, REVENUE_SQL, ledger

FY25_Q4 = ("2025-01-01", "2025-03-31")
FY26_Q1 = ("2025-04-01", "2025-06-30")


def previous_months(as_of: dt.date) -> tuple[tuple[str, str], tuple[str, str]]:
    """The last full month before `as_of` and the month before it."""
    first = as_of.replace(day=1)
    last_end = first - dt.timedelta(days=1)
    last_start = last_end.replace(day=1)
    base_end = last_start - dt.timedelta(days=1)
    base_start = base_end.replace(day=1)
    return (last_start.isoformat(), last_end.isoformat()), (base_start.isoformat(), base_end.isoformat())


def cost_drivers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost lines in the Media and Technology segment that rose from June to July 2025."""
    return V.cost_drivers(
        ledger(spark, base_dir), ("2025-07-01", "2025-07-31"), ("2025-06-01", "2025-06-30"), "media and technology"
    )


def formatted_cost_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cost drivers of July 2025 as finance users read them, with the months in the headers."""
    return cost_drivers_display(cost_drivers_report(spark, base_dir), "July 2025", "June 2025")


def formatted_cb_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly C&B share of revenue as finance users read it."""
    return cb_ratio_display(cb_revenue_ratio_report(spark, base_dir))


def cost_drivers_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default cost-driver question as of 2026-07-16: last month against
    the month before, all segments."""
    current, base = previous_months(dt.date(2026, 7, 16))
    return V.cost_drivers(ledger(spark, base_dir), current, base, None)


def cost_drivers_all_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising cost lines for every segment and month against the month before."""
    return V.cost_drivers_all_months(ledger(spark, base_dir))


def cost_drivers_all_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising cost lines for every segment and quarter against the quarter before."""
    out = V.cost_drivers_all_months(ledger(spark, base_dir), grain="quarter")
    return out.withColumnRenamed("month", "quarter")


def line_item_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cost per cost line over the whole ledger."""
    return V.line_item_monthly(ledger(spark, base_dir))


def cb_variation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """C&B cost change from FY2025 Q4 to FY2026 Q1."""
    return V.cb_variation(ledger(spark, base_dir), FY25_Q4, FY26_Q1)


def cb_variation_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """C&B cost change from June 2026 to July 2026."""
    return V.cb_variation(ledger(spark, base_dir), ("2026-06-01", "2026-06-30"), ("2026-07-01", "2026-07-31"))


def variation_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The FY25 Q4 to FY26 Q1 C&B comparison as three display rows."""
    return V.variation_statement(ledger(spark, base_dir), FY25_Q4, FY26_Q1, "FY25 Q4", "FY26 Q1")


def cb_quarterly_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-on-quarter C&B change for every fiscal quarter, with direction."""
    return V.cb_quarterly_variation(ledger(spark, base_dir))


def cb_revenue_ratio_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, C&B cost and C&B share of revenue, numbered by month."""
    return V.cb_revenue_ratio(ledger(spark, base_dir))


def cb_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-on-quarter change of the C&B share of revenue per business unit."""
    return V.cb_share_trend(ledger(spark, base_dir))


def segment_cost_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each normalised segment's share of total cost per fiscal quarter."""
    return V.segment_cost_share(ledger(spark, base_dir))


def cb_ratio_by_bu(spark: SparkSession, base_dir: str) -> DataFrame:
    """C&B share of revenue per business unit and month."""
    return V.cb_ratio_by_bu(ledger(spark, base_dir))


_NORM = "replace(replace(replace(trim(regexp_replace(lower({x}), '\\s+', ' ', 'g')), ' and ', ' & '), '.', ''), 'enggr', 'engineering')"


def _cost_drivers_sql(cur: tuple[str, str], base: tuple[str, str], segment_filter: str) -> str:
    return f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT line_item,
    CAST(COALESCE(SUM(CASE WHEN month BETWEEN DATE '{cur[0]}' AND DATE '{cur[1]}' THEN amount_usd END), 0) AS DECIMAL(28,2)) AS current_cost,
    CAST(COALESCE(SUM(CASE WHEN month BETWEEN DATE '{base[0]}' AND DATE '{base[1]}' THEN amount_usd END), 0) AS DECIMAL(28,2)) AS base_cost
  FROM L WHERE entry_type = 'Cost' AND line_item IS NOT NULL {segment_filter}
  GROUP BY line_item)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY current_cost - base_cost DESC, line_item) AS INTEGER) AS s_no,
       line_item, current_cost, base_cost, CAST(current_cost - base_cost AS DECIMAL(28,2)) AS cost_change
FROM t WHERE current_cost - base_cost > 0"""


COST_DRIVERS_MEDIA_JUL_2025_SQL = _cost_drivers_sql(
    ("2025-07-01", "2025-07-31"),
    ("2025-06-01", "2025-06-30"),
    "AND contains(" + _NORM.format(x="segment") + ", " + _NORM.format(x="'media and technology'") + ")",
)

COST_DRIVERS_JUN_VS_MAY_2026_SQL = _cost_drivers_sql(("2026-06-01", "2026-06-30"), ("2026-05-01", "2026-05-31"), "")

def _cost_drivers_all_periods_sql(grain: str, step: int, period_name: str) -> str:
    return f"""
WITH {CLEAN_LEDGER_SQL},
c AS (
  SELECT {_NORM.format(x="segment")} AS segment, line_item, CAST(date_trunc('{grain}', month) AS DATE) AS m, amount_usd
  FROM L WHERE entry_type = 'Cost' AND segment IS NOT NULL AND line_item IS NOT NULL),
k AS (SELECT DISTINCT segment, line_item, m FROM c
      UNION SELECT DISTINCT segment, line_item, CAST(m + INTERVAL {step} MONTH AS DATE) FROM c),
t AS (
  SELECT k.segment, k.m AS {period_name}, k.line_item,
    CAST(COALESCE((SELECT SUM(amount_usd) FROM c WHERE c.segment = k.segment AND c.line_item = k.line_item AND c.m = k.m), 0) AS DECIMAL(28,2)) AS current_cost,
    CAST(COALESCE((SELECT SUM(amount_usd) FROM c WHERE c.segment = k.segment AND c.line_item = k.line_item
                   AND c.m = CAST(k.m - INTERVAL {step} MONTH AS DATE)), 0) AS DECIMAL(28,2)) AS base_cost
  FROM k)
SELECT segment, {period_name}, line_item, current_cost, base_cost, CAST(current_cost - base_cost AS DECIMAL(28,2)) AS cost_change
FROM t WHERE current_cost - base_cost > 0"""


COST_DRIVERS_ALL_MONTHS_SQL = _cost_drivers_all_periods_sql("month", 1, "month")
COST_DRIVERS_ALL_QUARTERS_SQL = _cost_drivers_all_periods_sql("quarter", 3, "quarter")

LINE_ITEM_MONTHLY_SQL = f"""
WITH {CLEAN_LEDGER_SQL}
SELECT line_item, CAST(date_trunc('month', month) AS DATE) AS month,
       CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(28,2)) AS cost, COUNT(*) AS postings
FROM L WHERE entry_type = 'Cost' AND line_item IS NOT NULL GROUP BY ALL"""


def _cb_variation_sql(p1: tuple[str, str], p2: tuple[str, str]) -> str:
    return f"""
WITH {CLEAN_LEDGER_SQL},
s AS (
  SELECT
    CASE WHEN COUNT(*) FILTER (WHERE month BETWEEN DATE '{p1[0]}' AND DATE '{p1[1]}') > 0 THEN
      CAST(COALESCE(SUM(amount_usd) FILTER (WHERE month BETWEEN DATE '{p1[0]}' AND DATE '{p1[1]}'), 0) AS DECIMAL(28,2)) END AS p1,
    CASE WHEN COUNT(*) FILTER (WHERE month BETWEEN DATE '{p2[0]}' AND DATE '{p2[1]}') > 0 THEN
      CAST(COALESCE(SUM(amount_usd) FILTER (WHERE month BETWEEN DATE '{p2[0]}' AND DATE '{p2[1]}'), 0) AS DECIMAL(28,2)) END AS p2
  FROM L WHERE line_item IN {CB_SQL})"""


CB_VARIATION_FY25Q4_FY26Q1_SQL = _cb_variation_sql(FY25_Q4, FY26_Q1) + """
SELECT p1 AS period1_cost, p2 AS period2_cost, CAST(p2 - p1 AS DECIMAL(28,2)) AS variation,
       CASE WHEN p1 <> 0 THEN CAST(p2 - p1 AS DOUBLE) / CAST(p1 AS DOUBLE) * 100 END AS variation_pct FROM s"""

CB_VARIATION_JUN_JUL_2026_SQL = _cb_variation_sql(("2026-06-01", "2026-06-30"), ("2026-07-01", "2026-07-31")) + """
SELECT p1 AS period1_cost, p2 AS period2_cost, CAST(p2 - p1 AS DECIMAL(28,2)) AS variation,
       CASE WHEN p1 <> 0 THEN CAST(p2 - p1 AS DOUBLE) / CAST(p1 AS DOUBLE) * 100 END AS variation_pct FROM s"""

VARIATION_STATEMENT_SQL = _cb_variation_sql(FY25_Q4, FY26_Q1) + """
SELECT 1 AS line, 'FY25 Q4' AS item, p1 AS amount, CAST(NULL AS DOUBLE) AS pct,
       CASE WHEN p1 IS NULL THEN 'N/A (No data for FY25 Q4)' END AS note FROM s
UNION ALL
SELECT 2, 'FY26 Q1', p2, NULL, CASE WHEN p2 IS NULL THEN 'N/A (No data for FY26 Q1)' END FROM s
UNION ALL
SELECT 3, 'Variation', CAST(p2 - p1 AS DECIMAL(28,2)),
       CASE WHEN p1 <> 0 THEN CAST(p2 - p1 AS DOUBLE) / CAST(p1 AS DOUBLE) * 100 END,
       CASE WHEN p1 IS NULL AND p2 IS NULL THEN 'N/A (No data for either period)'
            WHEN p1 IS NULL THEN 'N/A (No data for FY25 Q4)'
            WHEN p2 IS NULL THEN 'N/A (No data for FY26 Q1)' END FROM s"""

CB_QUARTERLY_VARIATION_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
q AS (
  SELECT CAST(date_trunc('quarter', month) AS DATE) AS q,
         CASE WHEN COUNT(*) FILTER (WHERE line_item IN {CB_SQL}) > 0 THEN
           CAST(COALESCE(SUM(amount_usd) FILTER (WHERE line_item IN {CB_SQL}), 0) AS DECIMAL(28,2)) END AS cost
  FROM L GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(q) + INTERVAL 3 MONTH, max(q), INTERVAL 3 MONTH)) AS DATE) AS q FROM q),
j AS (
  SELECT spine.q, a.cost AS p1, b.cost AS p2 FROM spine
  LEFT JOIN q a ON a.q = CAST(spine.q - INTERVAL 3 MONTH AS DATE)
  LEFT JOIN q b ON b.q = spine.q)
SELECT CAST(year(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year,
       CAST(quarter(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter,
       p1 AS period1_cost, p2 AS period2_cost, CAST(p2 - p1 AS DECIMAL(28,2)) AS variation,
       CASE WHEN p1 <> 0 THEN CAST(p2 - p1 AS DOUBLE) / CAST(p1 AS DOUBLE) * 100 END AS variation_pct,
       CASE WHEN p1 IS NULL OR p2 IS NULL OR p1 = 0 THEN 'unavailable'
            WHEN p2 > p1 AND p1 > 0 OR p2 < p1 AND p1 < 0 THEN 'up'
            WHEN p2 = p1 THEN 'flat' ELSE 'down' END AS direction
FROM j"""

CB_REVENUE_RATIO_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS month,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE account_group IN {REVENUE_SQL}), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE line_item IN {CB_SQL}), 0) AS DECIMAL(28,2)) AS cb_cost
  FROM L WHERE amount_usd IS NOT NULL AND (account_group IN {REVENUE_SQL} OR line_item IN {CB_SQL})
  GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month) AS INTEGER) AS s_no, month, revenue, cb_cost,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(cb_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS cb_pct
FROM t"""

CB_RATIO_BY_BU_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT bu, CAST(date_trunc('month', month) AS DATE) AS month,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE account_group IN {REVENUE_SQL}), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE line_item IN {CB_SQL}), 0) AS DECIMAL(28,2)) AS cb_cost
  FROM L WHERE amount_usd IS NOT NULL AND bu IS NOT NULL AND (account_group IN {REVENUE_SQL} OR line_item IN {CB_SQL})
  GROUP BY 1, 2)
SELECT bu, month, revenue, cb_cost,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(cb_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS cb_pct
FROM t"""

CB_SHARE_TREND_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT bu, CAST(date_trunc('quarter', month) AS DATE) AS q,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE account_group IN {REVENUE_SQL}), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(amount_usd) FILTER (WHERE line_item IN {CB_SQL}), 0) AS DECIMAL(28,2)) AS cb_cost
  FROM L WHERE amount_usd IS NOT NULL AND bu IS NOT NULL AND (account_group IN {REVENUE_SQL} OR line_item IN {CB_SQL})
  GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(cb_cost AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS cb_pct FROM t),
w AS (SELECT *, LAG(cb_pct) OVER (PARTITION BY bu ORDER BY q) AS prev_cb_pct FROM s)
SELECT bu, CAST(year(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, CAST(quarter(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter,
       revenue, cb_cost, cb_pct, prev_cb_pct, cb_pct - prev_cb_pct AS change_pts
FROM w"""

SEGMENT_COST_SHARE_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
c AS (SELECT CAST(date_trunc('quarter', month) AS DATE) AS q, {_NORM.format(x="segment")} AS segment, amount_usd
      FROM L WHERE entry_type = 'Cost' AND amount_usd IS NOT NULL),
p AS (SELECT q, segment, CAST(SUM(amount_usd) AS DECIMAL(28,2)) AS cost FROM c GROUP BY 1, 2),
t AS (SELECT *, CAST(SUM(cost) OVER (PARTITION BY q) AS DECIMAL(28,2)) AS total_cost FROM p)
SELECT segment, CAST(year(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, CAST(quarter(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter,
       cost, total_cost, CASE WHEN total_cost <> 0 THEN CAST(cost AS DOUBLE) / CAST(total_cost AS DOUBLE) * 100 END AS share_pct
FROM t WHERE segment IS NOT NULL"""

COST_DRIVERS_DISPLAY_SQL = f"""
SELECT s_no AS "S.No", line_item AS "Group Description", '$' || format('{{:,.2f}}', current_cost) AS "Cost in July 2025",
       '$' || format('{{:,.2f}}', base_cost) AS "Cost in June 2025", '$' || format('{{:,.2f}}', cost_change) AS "Cost Change (July 2025 vs June 2025)"
FROM ({COST_DRIVERS_MEDIA_JUL_2025_SQL})"""

CB_RATIO_DISPLAY_SQL = f"""
SELECT s_no AS "S.No", strftime(month, '%B %Y') AS "Month", '$' || format('{{:,.2f}}', revenue) AS "Total Revenue",
       '$' || format('{{:,.2f}}', cb_cost) AS "Total C&B Cost", format('{{:,.2f}}', cb_pct) || '%' AS "C&B % of Revenue"
FROM ({CB_REVENUE_RATIO_SQL})"""
