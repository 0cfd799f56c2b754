"""Reports on what drives margins and on money that other reports miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import drivers as D
from ledgerscope.plans.common import CB_SQL, CLEAN_LEDGER_SQL, MARGIN_COST_SQL, REVENUE_SQL, ledger
from ledgerscope.plans.ledger_jobs import SEGMENT_NORMALIZATION_SQL
from ledgerscope.plans.period_reports import RESOLVE_PERIODS_SQL
from ledgerscope.plans.variance_reports import COST_DRIVERS_ALL_MONTHS_SQL
from ledgerscope.sources.tables import read_table


def customer_cost_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's cost split by account group per fiscal year."""
    return D.customer_cost_mix(ledger(spark, base_dir))


def margin_drop_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising cost lines of every segment and month whose margin fell."""
    return D.margin_drop_drivers(ledger(spark, base_dir))


def misspelt_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money under account groups, cost lines and entry types in other case or spacing."""
    return D.misspelt_accounts(ledger(spark, base_dir))


def cb_requested_comparisons(spark: SparkSession, base_dir: str) -> DataFrame:
    """C&B cost of every requested period against the period after it."""
    return D.cb_requested_comparisons(ledger(spark, base_dir), read_table(spark, base_dir, "period_labels"))


CUSTOMER_COST_MIX_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
c AS (SELECT *, CAST(year(month) + CASE WHEN month(month) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year FROM L WHERE customer IS NOT NULL),
r AS (SELECT customer, fiscal_year, abs(sum(amount_usd)) AS revenue FROM c WHERE account_group IN {REVENUE_SQL} GROUP BY ALL),
g AS (SELECT customer, fiscal_year, account_group, coalesce(sum(amount_usd), 0) AS cost FROM c WHERE account_group IN {MARGIN_COST_SQL} GROUP BY ALL),
t AS (SELECT customer, fiscal_year, sum(cost) AS total FROM g GROUP BY ALL)
SELECT g.customer, g.fiscal_year, account_group, cost,
  CAST(cost AS DOUBLE) / CAST(nullif(total, 0) AS DOUBLE) * 100 AS cost_pct,
  CAST(cost AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) * 100 AS margin_points
FROM g JOIN t USING (customer, fiscal_year) LEFT JOIN r USING (customer, fiscal_year)
"""

MARGIN_DROP_DRIVERS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
names AS ({SEGMENT_NORMALIZATION_SQL}),
rises AS ({COST_DRIVERS_ALL_MONTHS_SQL}),
m AS (
  SELECT normalized AS segment, CAST(date_trunc('month', month) AS DATE) AS month,
    coalesce(sum(amount_usd) FILTER (account_group IN {REVENUE_SQL}), 0) AS revenue,
    coalesce(sum(amount_usd) FILTER (account_group IN {MARGIN_COST_SQL}), 0) AS cost
  FROM L JOIN names USING (segment) GROUP BY ALL),
p AS (SELECT segment, month, CAST(revenue - cost AS DOUBLE) / CAST(abs(revenue) AS DOUBLE) * 100 AS cm_pct FROM m WHERE revenue <> 0)
SELECT r.segment, r.month, CAST(row_number() OVER (PARTITION BY r.segment, r.month ORDER BY cost_change DESC, line_item) AS INTEGER) AS rank,
  line_item, cost_change, p.cm_pct, b.cm_pct AS prev_cm_pct
FROM rises r JOIN p ON p.segment = r.segment AND p.month = r.month
JOIN p b ON b.segment = p.segment AND b.month = p.month - INTERVAL 1 MONTH AND p.cm_pct < b.cm_pct
"""


def _misspelt_sql(column: str, known: str) -> str:
    return f"""
SELECT '{column}' AS column_name, {column} AS value, k AS known_text, count(*) AS postings, coalesce(sum(amount_usd), 0) AS amount_usd
FROM L JOIN (SELECT unnest([{known.strip("()")}]) AS k) ON lower(trim(regexp_replace({column}, '\\s+', ' ', 'g'))) = lower(k) AND {column} <> k GROUP BY ALL"""


MISSPELT_ACCOUNTS_SQL = f"WITH {CLEAN_LEDGER_SQL}" + " UNION ALL ".join(
    [_misspelt_sql("account_group", f"{REVENUE_SQL[:-1]}, {MARGIN_COST_SQL[1:]}"), _misspelt_sql("line_item", CB_SQL), _misspelt_sql("entry_type", "('Cost')")]
)

CB_REQUESTED_COMPARISONS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
named AS ({RESOLVE_PERIODS_SQL}),
a AS (
  SELECT request_id, CAST("start" AS DATE) AS s, CAST("end" AS DATE) AS e FROM named WHERE "start" IS NOT NULL
  UNION ALL
  SELECT request_id, CAST(date_trunc('quarter', as_of) - INTERVAL 3 MONTH AS DATE), CAST(date_trunc('quarter', as_of) - INTERVAL 1 DAY AS DATE)
  FROM period_labels WHERE regexp_full_match(label, '\\s*') AND as_of IS NOT NULL),
b AS (SELECT *, CAST(e + INTERVAL 1 DAY AS DATE) AS s2,
  CAST(e + INTERVAL 1 DAY + to_months(CAST(date_diff('month', s, e) + 1 AS INTEGER)) - INTERVAL 1 DAY AS DATE) AS e2 FROM a),
cb AS (SELECT month, amount_usd FROM L WHERE line_item IN {CB_SQL}),
c AS (
  SELECT b.*, (SELECT CASE WHEN count(*) > 0 THEN coalesce(sum(amount_usd), 0) END FROM cb WHERE month BETWEEN s AND e) AS c1,
    (SELECT CASE WHEN count(*) > 0 THEN coalesce(sum(amount_usd), 0) END FROM cb WHERE month BETWEEN s2 AND e2) AS c2 FROM b)
SELECT request_id, s AS period1_start, e AS period1_end, s2 AS period2_start, e2 AS period2_end, c1 AS period1_cost, c2 AS period2_cost,
  c2 - c1 AS variation, CAST(c2 - c1 AS DOUBLE) / CAST(nullif(c1, 0) AS DOUBLE) * 100 AS variation_pct
FROM c
"""
