"""Reports on how customer margins moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import margin_history as H
from ledgerscope.plans.common import CLEAN_LEDGER_SQL, MARGIN_COST_SQL, REVENUE_SQL, ledger


def trailing_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin of every customer over the trailing 3, 6 and 12 months, month by month."""
    return H.trailing_margins(ledger(spark, base_dir))


def restated_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly margins as known at the end of every month in which something was booked."""
    return H.restated_margins(ledger(spark, base_dir))


def margin_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every customer added to each year's change in company margin."""
    return H.margin_bridge(ledger(spark, base_dir))


_REVENUE = f"CAST(COALESCE(SUM(amount_usd) FILTER (WHERE account_group IN {REVENUE_SQL}), 0) AS DECIMAL(28,2))"
_COST = f"CAST(COALESCE(SUM(amount_usd) FILTER (WHERE account_group IN {MARGIN_COST_SQL}), 0) AS DECIMAL(28,2))"


def _percent_sql(revenue: str, cost: str) -> str:
    return f"CASE WHEN {revenue} <> 0 THEN CAST({revenue} - {cost} AS DOUBLE) / CAST(abs({revenue}) AS DOUBLE) * 100 END"


def _trailing_sql(n: int) -> tuple[str, str]:
    total = lambda c: f"(SELECT COALESCE(SUM({c}), 0) FROM m WHERE m.customer = e.customer AND m.month BETWEEN e.month - INTERVAL {n - 1} MONTH AND e.month)"
    return f"CAST({total('revenue')} AS DECIMAL(28,2)) AS revenue_{n}m", f"{total('cost')} AS cost_{n}m"


TRAILING_MARGINS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
m AS (SELECT customer, CAST(date_trunc('month', month) AS DATE) AS month, {_REVENUE} AS revenue, {_COST} AS cost
      FROM L WHERE customer IS NOT NULL GROUP BY 1, 2),
e AS (SELECT customer, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m GROUP BY customer),
t AS (SELECT customer, month, {", ".join(x for n in (3, 6, 12) for x in _trailing_sql(n))} FROM e)
SELECT customer, month, revenue_3m, revenue_6m, revenue_12m,
       {", ".join(f"{_percent_sql(f'revenue_{n}m', f'cost_{n}m')} AS cm_pct_{n}m" for n in (3, 6, 12))}
FROM t"""

RESTATED_MARGINS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
b AS (SELECT customer, CAST(year(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, CAST(quarter(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter,
             CAST(date_trunc('month', posted_at) AS DATE) AS booked_month, COUNT(*) AS postings, {_REVENUE} AS r, {_COST} AS c
      FROM L WHERE customer IS NOT NULL GROUP BY ALL),
k AS (SELECT customer, fiscal_year, fiscal_quarter, booked_month, postings,
             CAST(SUM(r) OVER w AS DECIMAL(28,2)) AS revenue, CAST(SUM(c) OVER w AS DECIMAL(28,2)) AS cost
      FROM b WINDOW w AS (PARTITION BY customer, fiscal_year, fiscal_quarter ORDER BY booked_month)),
p AS (SELECT *, {_percent_sql("revenue", "cost")} AS cm_pct FROM k)
SELECT *, lag(cm_pct) OVER (PARTITION BY customer, fiscal_year, fiscal_quarter ORDER BY booked_month) AS prev_cm_pct FROM p"""

MARGIN_BRIDGE_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
y AS (SELECT customer, CAST(year(month + INTERVAL 9 MONTH) AS INTEGER) AS fy, {_REVENUE} AS r, {_COST} AS c
      FROM L WHERE customer IS NOT NULL AND account_group IN (SELECT unnest([{REVENUE_SQL[1:-1]}, {MARGIN_COST_SQL[1:-1]}])) GROUP BY 1, 2),
j AS (SELECT COALESCE(a.fy, b.fy + 1) AS fiscal_year, COALESCE(a.customer, b.customer) AS customer,
             COALESCE(a.r, 0) AS revenue, COALESCE(a.c, 0) AS cost, COALESCE(b.r, 0) AS prev_revenue, COALESCE(b.c, 0) AS prev_cost
      FROM y a FULL JOIN y b ON a.customer = b.customer AND a.fy = b.fy + 1),
t AS (SELECT fiscal_year, CAST(SUM(revenue) AS DOUBLE) AS total, CAST(SUM(prev_revenue) AS DOUBLE) AS total0, CAST(SUM(prev_cost) AS DOUBLE) AS cost0 FROM j GROUP BY 1)
SELECT fiscal_year, customer, revenue, cost, prev_revenue, prev_cost,
       100 * ((cost0 / total0 * revenue - cost) / total - (cost0 / total0 * prev_revenue - prev_cost) / total0) AS margin_points
FROM j JOIN t USING (fiscal_year) WHERE total > 0 AND total0 > 0"""
