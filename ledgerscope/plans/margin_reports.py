"""Customer contribution-margin reports over fiscal year 2025 and beyond."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.dates import fiscal_year_bounds
from ledgerscope.functions.formatting import parse_display_number
from ledgerscope.operators import margin as M
from ledgerscope.operators.present import margin_display
from ledgerscope.plans.common import CLEAN_LEDGER_SQL, MARGIN_COST_SQL, REVENUE_SQL, ledger
from ledgerscope.plans.ledger_jobs import NORMALIZE_RATES_SQL
from ledgerscope.sources.tables import new_output, read_table, write_csv_report

FY2025 = fiscal_year_bounds(2025)
TARGET_PCT = 30.0


def _fy2025_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.margin_totals(M.filter_period(ledger(spark, base_dir), *FY2025), ["customer"])


def _above_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.customer_margin(ledger(spark, base_dir), *FY2025, op="greater_than", lower_pct=TARGET_PCT)


def customer_margin_report(spark: SparkSession, base_dir: str, export_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Customers with FY2025 CM above 30%, ranked and numbered, and exported as
    UTF-8 CSV files with a header row (in a new folder by default).

    The files are written in parallel; `single_file` puts all rows into one."""
    report = _above_target(spark, base_dir)
    path = export_path or new_output(spark, "customer-margins")
    ordered = report.coalesce(1) if single_file else report
    write_csv_report(ordered.sortWithinPartitions("s_no"), path, single_file=single_file)
    return report


def customer_margin_less_than(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with FY2025 CM below 30%, weakest first."""
    return M.customer_margin(ledger(spark, base_dir), *FY2025, op="less_than", lower_pct=TARGET_PCT)


def customer_margin_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with FY2025 CM between 10% and 15% inclusive."""
    return M.customer_margin(ledger(spark, base_dir), *FY2025, op="between", lower_pct=10, upper_pct=15)


def customer_margin_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with FY2025 CM equal to 100% within 0.0001 of the ratio."""
    return M.customer_margin(ledger(spark, base_dir), *FY2025, op="equals", lower_pct=100)


def margin_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures over all customers with FY2025 revenue."""
    return M.margin_kpis(_fy2025_margins(spark, base_dir))


def margin_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """FY2025 customer CM in twenty fixed bins after clipping."""
    return M.margin_histogram(_fy2025_margins(spark, base_dir))


def top_performers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest FY2025 CM above the 30% target."""
    return M.top_performers(_fy2025_margins(spark, base_dir), TARGET_PCT, 10)


def margin_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every FY2025 customer banded against a 40% target."""
    return M.margin_band(_fy2025_margins(spark, base_dir), 40.0)


def customer_margin_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    """CM of every customer in every fiscal quarter of the ledger."""
    return M.customer_margin_quarterly(ledger(spark, base_dir))


def customers_below_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose FY2025 CM ratio falls short of their latest target."""
    return M.customers_below_target(_fy2025_margins(spark, base_dir), read_table(spark, base_dir, "cm_targets"))


def unit_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """FY2025 CM of every delivery unit and business unit."""
    return M.unit_margin(M.filter_period(ledger(spark, base_dir), *FY2025))


def approx_margin_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of customer CM per fiscal year."""
    return M.approx_margin_quantiles(ledger(spark, base_dir))


def margin_report_inr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with FY2025 CM above 30% in the local currency (INR)."""
    return M.customer_margin(
        ledger(spark, base_dir), *FY2025, op="greater_than", lower_pct=TARGET_PCT, amount="amount_inr"
    )


def du_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contribution margin of every delivery unit per fiscal quarter, with the
    change in points against its previous quarter."""
    return M.unit_margin_trend(ledger(spark, base_dir), "du")


def formatted_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The FY2025 above-30% report in its display layout: S.No,
    FinalCustomerName, Revenue, Cost and CM (%) as text, plus CM_Value."""
    return margin_display(_above_target(spark, base_dir))


def display_number_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers read back from the formatted margin report's display text."""
    shown = formatted_margin_report(spark, base_dir)
    return shown.select(
        F.col("FinalCustomerName").alias("customer"),
        parse_display_number("Revenue", "$,").cast("decimal(28,2)").alias("revenue"),
        parse_display_number("`CM (%)`", ",%").cast("double").alias("cm_pct"),
    )


def _margin_sql(where_period: str, keys: str = "customer", amount: str = "amount_usd") -> str:
    return f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT {keys},
    CAST(COALESCE(SUM(CASE WHEN account_group IN {REVENUE_SQL} THEN {amount} END), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {MARGIN_COST_SQL} THEN {amount} END), 0) AS DECIMAL(28,2)) AS cost
  FROM L WHERE customer IS NOT NULL {where_period}
  GROUP BY ALL),
m AS (
  SELECT *, CAST(revenue - cost AS DOUBLE) / ABS(CAST(revenue AS DOUBLE)) AS ratio,
         CAST(revenue - cost AS DOUBLE) / ABS(CAST(revenue AS DOUBLE)) * 100 AS cm_pct
  FROM t WHERE revenue <> 0)"""


_FY2025_SQL = "AND month BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'"

CUSTOMER_MARGIN_ABOVE_30_SQL = _margin_sql(_FY2025_SQL) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct DESC, customer) AS INTEGER) AS s_no, customer, revenue, cost, cm_pct
FROM m WHERE cm_pct > 30"""

CUSTOMER_MARGIN_ABOVE_30_INR_SQL = _margin_sql(_FY2025_SQL, amount="amount_inr") + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct DESC, customer) AS INTEGER) AS s_no, customer, revenue, cost, cm_pct
FROM m WHERE cm_pct > 30"""

CUSTOMER_MARGIN_BELOW_30_SQL = _margin_sql(_FY2025_SQL) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct ASC, customer) AS INTEGER) AS s_no, customer, revenue, cost, cm_pct
FROM m WHERE cm_pct < 30"""

CUSTOMER_MARGIN_10_TO_15_SQL = _margin_sql(_FY2025_SQL) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct DESC, customer) AS INTEGER) AS s_no, customer, revenue, cost, cm_pct
FROM m WHERE cm_pct BETWEEN 10 AND 15"""

CUSTOMER_MARGIN_AT_100_SQL = _margin_sql(_FY2025_SQL) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct ASC, customer) AS INTEGER) AS s_no, customer, revenue, cost, cm_pct
FROM m WHERE ABS(ratio - 1.0) <= 0.0001"""

MARGIN_KPIS_SQL = _margin_sql(_FY2025_SQL) + """
SELECT COUNT(*) AS customers, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(cost) AS DECIMAL(38,2)) AS total_cost, AVG(cm_pct) AS mean_cm_pct FROM m"""

MARGIN_HISTOGRAM_SQL = _margin_sql(_FY2025_SQL) + """,
c AS (SELECT LEAST(GREATEST(cm_pct, -100.0), 200.0) AS v FROM m),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT b.bin, -100.0 + 15.0 * (b.bin - 1) AS bin_low, -100.0 + 15.0 * b.bin AS bin_high,
       CAST(COUNT(c.v) AS BIGINT) AS customers
FROM b LEFT JOIN c ON c.v >= -100.0 + 15.0 * (b.bin - 1)
                  AND (c.v < -100.0 + 15.0 * b.bin OR (b.bin = 20 AND c.v = 200.0))
GROUP BY b.bin"""

TOP_PERFORMERS_SQL = _margin_sql(_FY2025_SQL) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct DESC, customer) AS INTEGER) AS rank, customer, cm_pct
FROM m WHERE cm_pct > 30 ORDER BY cm_pct DESC, customer LIMIT 10"""

MARGIN_BAND_SQL = _margin_sql(_FY2025_SQL) + """
SELECT customer, cm_pct,
  CASE WHEN cm_pct > 40 THEN 'above_target' WHEN cm_pct > 30 THEN 'moderate'
       WHEN cm_pct < 0 THEN 'negative' ELSE 'other' END AS band
FROM m"""

CUSTOMER_MARGIN_QUARTERLY_SQL = _margin_sql(
    "", "customer, CAST(year(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, "
    "CAST(quarter(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter"
) + """
SELECT customer, fiscal_year, fiscal_quarter, revenue, cost, cm_pct FROM m"""

CUSTOMERS_BELOW_TARGET_SQL = _margin_sql(_FY2025_SQL) + """,
latest AS (
  SELECT customer, arg_max_null(target_rate, (set_at, target_id)) AS target_rate FROM cm_targets GROUP BY customer),
r AS (
  SELECT customer,
    CASE WHEN trim(target_rate) LIKE '%\\%' ESCAPE '\\'
         THEN TRY_CAST(CASE WHEN regexp_matches(trim(regexp_replace(trim(target_rate), '%$', '')), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                            THEN trim(regexp_replace(trim(target_rate), '%$', '')) END AS DOUBLE) / 100.0
         ELSE TRY_CAST(CASE WHEN regexp_matches(trim(target_rate), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                            THEN trim(target_rate) END AS DOUBLE) END AS rate
  FROM latest)
SELECT m.customer, r.rate, m.ratio, r.rate - m.ratio AS gap
FROM m JOIN r USING (customer) WHERE r.rate IS NOT NULL AND m.ratio < r.rate"""

UNIT_MARGIN_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
u AS (
  SELECT 'du' AS dimension, du AS member, account_group, amount_usd FROM L
  WHERE month BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' AND du IS NOT NULL
  UNION ALL
  SELECT 'bu', bu, account_group, amount_usd FROM L
  WHERE month BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' AND bu IS NOT NULL),
t AS (
  SELECT dimension, member,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {REVENUE_SQL} THEN amount_usd END), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {MARGIN_COST_SQL} THEN amount_usd END), 0) AS DECIMAL(28,2)) AS cost
  FROM u GROUP BY dimension, member)
SELECT dimension, member, revenue, cost,
       CAST(revenue - cost AS DOUBLE) / ABS(CAST(revenue AS DOUBLE)) * 100 AS cm_pct
FROM t WHERE revenue <> 0"""

DU_MARGIN_TREND_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT du AS member, CAST(date_trunc('quarter', month) AS DATE) AS q,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {REVENUE_SQL} THEN amount_usd END), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {MARGIN_COST_SQL} THEN amount_usd END), 0) AS DECIMAL(28,2)) AS cost
  FROM L WHERE du IS NOT NULL GROUP BY ALL),
m AS (SELECT *, CAST(revenue - cost AS DOUBLE) / ABS(CAST(revenue AS DOUBLE)) * 100 AS cm_pct FROM t WHERE revenue <> 0),
w AS (SELECT *, LAG(cm_pct) OVER (PARTITION BY member ORDER BY q) AS prev_cm_pct FROM m)
SELECT member, CAST(year(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year,
       CAST(quarter(q + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter,
       revenue, cost, cm_pct, prev_cm_pct, cm_pct - prev_cm_pct AS change_pts
FROM w"""

# Exact-rank quantiles: the value of rank ceil(q * n) among a fiscal year's
# customer margins. The approximate job equals it while n is well below its
# accuracy (10,000); beyond, it stays within a rank error of n / 10,000.
MARGIN_QUANTILES_EXACT_RANK_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
t AS (
  SELECT CAST(year(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, customer,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {REVENUE_SQL} THEN amount_usd END), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(COALESCE(SUM(CASE WHEN account_group IN {MARGIN_COST_SQL} THEN amount_usd END), 0) AS DECIMAL(28,2)) AS cost
  FROM L WHERE customer IS NOT NULL GROUP BY ALL),
m AS (SELECT fiscal_year, CAST(revenue - cost AS DOUBLE) / ABS(CAST(revenue AS DOUBLE)) * 100 AS cm_pct FROM t WHERE revenue <> 0),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY fiscal_year ORDER BY cm_pct) AS k,
             COUNT(*) OVER (PARTITION BY fiscal_year) AS n FROM m)
SELECT fiscal_year, CAST(max(n) AS BIGINT) AS customers,
       max(CASE WHEN k = greatest(ceil(0.1 * n), 1) THEN cm_pct END) AS p10,
       max(CASE WHEN k = greatest(ceil(0.5 * n), 1) THEN cm_pct END) AS p50,
       max(CASE WHEN k = greatest(ceil(0.9 * n), 1) THEN cm_pct END) AS p90
FROM r GROUP BY fiscal_year"""

# The display report read back: revenue exactly, CM as shown (2 places, half to even).
DISPLAY_NUMBERS_READ_BACK_SQL = _margin_sql(_FY2025_SQL) + """
SELECT customer, CAST(revenue AS DECIMAL(28,2)) AS revenue, round_even(cm_pct, 2) AS cm_pct
FROM m WHERE cm_pct > 30"""

# The FY2025 above-30% report in display layout.
MARGIN_REPORT_DISPLAY_SQL = _margin_sql(_FY2025_SQL) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cm_pct DESC, customer) AS INTEGER) AS "S.No",
       customer AS "FinalCustomerName",
       '$' || format('{:,.2f}', revenue) AS "Revenue",
       '$' || format('{:,.2f}', cost) AS "Cost",
       format('{:,.2f}', cm_pct) || '%' AS "CM (%)",
       cm_pct AS "CM_Value"
FROM m WHERE cm_pct > 30"""

# What the stream of margin alerts comes to once all postings and targets are there.
MARGIN_ALERTS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
d AS (
  SELECT customer, CAST(year(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, CAST(posted_at AS DATE) AS alert_day,
         coalesce(sum(amount_usd) FILTER (account_group IN {REVENUE_SQL}), 0) AS r, coalesce(sum(amount_usd) FILTER (account_group IN {MARGIN_COST_SQL}), 0) AS c
  FROM L WHERE customer IS NOT NULL GROUP BY ALL),
k AS (SELECT customer, fiscal_year, alert_day, sum(r) OVER w AS revenue, sum(c) OVER w AS cost
      FROM d WINDOW w AS (PARTITION BY customer, fiscal_year ORDER BY alert_day)),
s AS (SELECT t.customer, t.set_at, t.target_id, n.rate FROM cm_targets t JOIN ({NORMALIZE_RATES_SQL}) n USING (target_id)),
j AS (SELECT k.customer, fiscal_year, alert_day, revenue, cost, CAST(revenue - cost AS DOUBLE) / CAST(nullif(abs(revenue), 0) AS DOUBLE) AS ratio, s.rate
      FROM k LEFT JOIN s ON s.customer = k.customer AND CAST(s.set_at AS DATE) <= alert_day
      QUALIFY row_number() OVER (PARTITION BY k.customer, fiscal_year, alert_day ORDER BY set_at DESC NULLS LAST, target_id DESC) = 1),
b AS (SELECT *, coalesce(ratio < rate, false) AS below FROM j)
SELECT * EXCLUDE (below) FROM b
QUALIFY below AND NOT lag(below, 1, false) OVER (PARTITION BY customer, fiscal_year ORDER BY alert_day)"""
