"""Period resolution, comparison periods, display labels and period totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import briefings as B
from ledgerscope.operators import periods as P
from ledgerscope.plans.common import CB_SQL, CLEAN_LEDGER_SQL, MARGIN_COST_SQL, REVENUE_SQL, ledger
from ledgerscope.sources.tables import read_table


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "period_labels")


def resolve_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date of every requested period label."""
    return P.resolve_periods(_labels(spark, base_dir)).select("request_id", "start", "end")


def comparison_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The equally long periods before and after every resolved request."""
    resolved = P.resolve_periods(_labels(spark, base_dir)).select("request_id", "start", "end")
    return P.comparison_periods(resolved)


def period_label_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display names for every calendar month of the ledger."""
    months = ledger(spark, base_dir).select(F.trunc("month", "month").alias("month")).distinct()
    return P.period_label_text(months)


def period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """C&B cost for every requested period that resolves."""
    resolved = P.resolve_periods(_labels(spark, base_dir)).select("request_id", "start", "end")
    return P.period_totals(ledger(spark, base_dir), resolved)


def period_briefings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margins, C&B cost, total and top cost driver of every requested period that resolves."""
    return B.period_briefings(ledger(spark, base_dir), comparison_periods(spark, base_dir))


_MONTHS = (
    "('january',1),('february',2),('march',3),('april',4),('may',5),('june',6),('july',7),('august',8),"
    "('september',9),('october',10),('november',11),('december',12),('jan',1),('feb',2),('mar',3),('apr',4),"
    "('jun',6),('jul',7),('aug',8),('sep',9),('oct',10),('nov',11),('dec',12)"
)

RESOLVE_PERIODS_SQL = f"""
WITH mn(name, num) AS (VALUES {_MONTHS}),
n AS (SELECT request_id, as_of, trim(regexp_replace(lower(label), '\\s+', ' ', 'g')) AS t FROM period_labels),
x AS (
  SELECT n.*,
    CASE
      WHEN regexp_matches(t, '^fy ?([0-9]{{4}}|[0-9]{{2}}) ?q ?([1-4])$') THEN
        make_date(CASE WHEN length(regexp_extract(t, '^fy ?([0-9]{{4}}|[0-9]{{2}})', 1)) = 2
                       THEN 2000 + CAST(regexp_extract(t, '^fy ?([0-9]{{4}}|[0-9]{{2}})', 1) AS INTEGER)
                       ELSE CAST(regexp_extract(t, '^fy ?([0-9]{{4}}|[0-9]{{2}})', 1) AS INTEGER) END - 1, 4, 1)
        + to_months(3 * (CAST(regexp_extract(t, 'q ?([1-4])$', 1) AS INTEGER) - 1))
      WHEN regexp_matches(t, '^financial year ([0-9]{{4}}) qtr ([1-4])$') THEN
        make_date(CAST(regexp_extract(t, '([0-9]{{4}})', 1) AS INTEGER) - 1, 4, 1)
        + to_months(3 * (CAST(regexp_extract(t, 'qtr ([1-4])$', 1) AS INTEGER) - 1))
      WHEN regexp_matches(t, '^([0-9]{{4}}) ?q([1-4])$') THEN
        make_date(CAST(regexp_extract(t, '^([0-9]{{4}})', 1) AS INTEGER), 3 * CAST(regexp_extract(t, 'q([1-4])$', 1) AS INTEGER) - 2, 1)
      WHEN regexp_matches(t, '^q([1-4]) ?([0-9]{{4}})$') THEN
        make_date(CAST(regexp_extract(t, '([0-9]{{4}})$', 1) AS INTEGER), 3 * CAST(regexp_extract(t, '^q([1-4])', 1) AS INTEGER) - 2, 1)
      WHEN regexp_matches(t, '^([a-z]+) ([0-9]{{4}}|[0-9]{{2}})$') AND (SELECT num FROM mn WHERE name = regexp_extract(t, '^([a-z]+)', 1)) IS NOT NULL THEN
        make_date(CASE WHEN length(regexp_extract(t, ' ([0-9]+)$', 1)) = 2 THEN 2000 + CAST(regexp_extract(t, ' ([0-9]+)$', 1) AS INTEGER)
                       ELSE CAST(regexp_extract(t, ' ([0-9]+)$', 1) AS INTEGER) END,
                  (SELECT num FROM mn WHERE name = regexp_extract(t, '^([a-z]+)', 1)), 1)
      WHEN regexp_matches(t, '^([0-9]{{4}}) ([a-z]+)$') AND (SELECT num FROM mn WHERE name = regexp_extract(t, '([a-z]+)$', 1)) IS NOT NULL THEN
        make_date(CAST(regexp_extract(t, '^([0-9]{{4}})', 1) AS INTEGER), (SELECT num FROM mn WHERE name = regexp_extract(t, '([a-z]+)$', 1)), 1)
      WHEN regexp_matches(t, '^([a-z]+) to ([a-z]+) ([0-9]{{4}})$')
           AND (SELECT num FROM mn WHERE name = regexp_extract(t, '^([a-z]+)', 1)) <= (SELECT num FROM mn WHERE name = regexp_extract(t, 'to ([a-z]+)', 1)) THEN
        make_date(CAST(regexp_extract(t, '([0-9]{{4}})$', 1) AS INTEGER), (SELECT num FROM mn WHERE name = regexp_extract(t, '^([a-z]+)', 1)), 1)
      WHEN regexp_matches(t, '^[0-9]{{4}}$') THEN make_date(CAST(t AS INTEGER), 1, 1)
      WHEN t IN ('this month', 'current month') THEN date_trunc('month', as_of)
      WHEN t IN ('last month', 'previous month') THEN date_trunc('month', as_of) - INTERVAL 1 MONTH
      WHEN t = 'next month' THEN date_trunc('month', as_of) + INTERVAL 1 MONTH
      WHEN t IN ('this quarter', 'current quarter') THEN date_trunc('quarter', as_of)
      WHEN t = 'last quarter' THEN date_trunc('quarter', as_of) - INTERVAL 3 MONTH
      WHEN t = 'quarter before last' THEN date_trunc('quarter', as_of) - INTERVAL 6 MONTH
      WHEN t = 'this year' THEN date_trunc('year', as_of)
      WHEN t = 'last year' THEN date_trunc('year', as_of) - INTERVAL 12 MONTH
      WHEN t = 'last 12 months' THEN date_trunc('month', as_of) - INTERVAL 12 MONTH
    END AS s,
    CASE
      WHEN regexp_matches(t, '^fy ?([0-9]{{4}}|[0-9]{{2}}) ?q ?([1-4])$') OR regexp_matches(t, '^financial year ([0-9]{{4}}) qtr ([1-4])$')
        OR regexp_matches(t, '^([0-9]{{4}}) ?q([1-4])$') OR regexp_matches(t, '^q([1-4]) ?([0-9]{{4}})$') THEN 3
      WHEN regexp_matches(t, '^([a-z]+) ([0-9]{{4}}|[0-9]{{2}})$') OR regexp_matches(t, '^([0-9]{{4}}) ([a-z]+)$') THEN 1
      WHEN regexp_matches(t, '^([a-z]+) to ([a-z]+) ([0-9]{{4}})$') THEN
        (SELECT num FROM mn WHERE name = regexp_extract(t, 'to ([a-z]+)', 1)) - (SELECT num FROM mn WHERE name = regexp_extract(t, '^([a-z]+)', 1)) + 1
      WHEN regexp_matches(t, '^[0-9]{{4}}$') THEN 12
      WHEN t IN ('this month', 'current month', 'last month', 'previous month', 'next month') THEN 1
      WHEN t IN ('this quarter', 'current quarter', 'last quarter', 'quarter before last') THEN 3
      WHEN t IN ('this year', 'last year', 'last 12 months') THEN 12
    END AS k
  FROM n)
SELECT request_id, CAST(s AS DATE) AS start,
       CASE WHEN s IS NOT NULL THEN CAST(s + to_months(k) - INTERVAL 1 DAY AS DATE) END AS "end"
FROM x"""

COMPARISON_PERIODS_SQL = f"""
WITH r AS ({RESOLVE_PERIODS_SQL}),
k AS (SELECT *, CAST(date_diff('month', start, CAST("end" + INTERVAL 1 DAY AS DATE)) AS INTEGER) AS n FROM r WHERE start IS NOT NULL)
SELECT request_id, start, "end",
       CAST(start - to_months(n) AS DATE) AS prior_start, CAST(start - INTERVAL 1 DAY AS DATE) AS prior_end,
       CAST("end" + INTERVAL 1 DAY AS DATE) AS next_start, CAST(last_day("end" + to_months(n)) AS DATE) AS next_end
FROM k"""

PERIOD_TOTALS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
r AS ({RESOLVE_PERIODS_SQL}),
cb AS (SELECT month, amount_usd FROM L WHERE line_item IN {CB_SQL})
SELECT r.request_id, r.start, r."end", COUNT(cb.month) AS cb_rows,
       CASE WHEN COUNT(cb.month) > 0 THEN CAST(COALESCE(SUM(cb.amount_usd), 0) AS DECIMAL(28,2)) END AS cb_cost
FROM r LEFT JOIN cb ON cb.month BETWEEN r.start AND r."end"
WHERE r.start IS NOT NULL
GROUP BY r.request_id, r.start, r."end\""""

PERIOD_LABEL_TEXT_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
m AS (SELECT DISTINCT CAST(date_trunc('month', month) AS DATE) AS month FROM L)
SELECT month, strftime(month, '%B %Y') AS month_name,
       'Q' || quarter(month) || ' ' || year(month) AS quarter_name,
       'FY' || lpad(CAST(year(month + INTERVAL 9 MONTH) % 100 AS VARCHAR), 2, '0') || ' Q' || quarter(month + INTERVAL 9 MONTH)
         || ' (' || strftime(date_trunc('quarter', month), '%b %Y') || '-'
         || strftime(date_trunc('quarter', month) + INTERVAL 2 MONTH, '%b %Y') || ')' AS fiscal_span
FROM m"""

PERIOD_BRIEFINGS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
p AS (SELECT DISTINCT start AS s, "end" AS e, prior_start AS s0, prior_end AS e0 FROM ({COMPARISON_PERIODS_SQL})),
c AS (
  SELECT s, e, customer, coalesce(sum(amount_usd) FILTER (account_group IN {REVENUE_SQL}), 0) AS r,
         coalesce(sum(amount_usd) FILTER (account_group IN {MARGIN_COST_SQL}), 0) AS c
  FROM p JOIN L ON month BETWEEN s AND e WHERE customer IS NOT NULL GROUP BY ALL),
k AS (
  SELECT s, e, count(*) AS customers, sum(r) AS total_revenue, sum(c) AS total_cost, avg(CAST(r - c AS DOUBLE) / CAST(abs(r) AS DOUBLE) * 100) AS mean_cm_pct
  FROM c WHERE r <> 0 GROUP BY ALL),
t AS (
  SELECT s, e, sum(amount_usd) FILTER (month >= s) AS amount, sum(amount_usd) FILTER (month < s) AS amount0,
         sum(amount_usd) FILTER (month >= s AND account_group IN {REVENUE_SQL}) AS revenue,
         CASE WHEN count(*) FILTER (month >= s AND line_item IN {CB_SQL}) > 0 THEN coalesce(sum(amount_usd) FILTER (month >= s AND line_item IN {CB_SQL}), 0) END AS cb,
         CASE WHEN count(*) FILTER (month < s AND line_item IN {CB_SQL}) > 0 THEN coalesce(sum(amount_usd) FILTER (month < s AND line_item IN {CB_SQL}), 0) END AS cb0
  FROM p JOIN L ON month BETWEEN s0 AND e GROUP BY ALL),
d AS (
  SELECT s, e, line_item, coalesce(sum(amount_usd) FILTER (month >= s), 0) - coalesce(sum(amount_usd) FILTER (month < s), 0) AS change
  FROM p JOIN L ON month BETWEEN s0 AND e WHERE entry_type = 'Cost' AND line_item IS NOT NULL GROUP BY ALL),
top AS (SELECT s, e, line_item, change FROM d WHERE change > 0 QUALIFY row_number() OVER (PARTITION BY s, e ORDER BY change DESC, line_item) = 1)
SELECT request_id, q.start, q."end", coalesce(customers, 0) AS customers, coalesce(total_revenue, 0) AS total_revenue,
       coalesce(total_cost, 0) AS total_cost, mean_cm_pct, coalesce(cb, 0) AS cb_cost,
       coalesce(CAST(cb AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) * 100, 0) AS cb_pct,
       CAST(cb - cb0 AS DOUBLE) / CAST(nullif(cb0, 0) AS DOUBLE) * 100 AS cb_variation_pct, coalesce(amount, 0) AS amount,
       coalesce(CAST(coalesce(amount, 0) - amount0 AS DOUBLE) / CAST(nullif(amount0, 0) AS DOUBLE) * 100, 0) AS amount_change_pct,
       line_item AS top_driver, change AS top_driver_change
FROM ({COMPARISON_PERIODS_SQL}) q
LEFT JOIN k ON k.s = q.start AND k.e = q."end" LEFT JOIN t ON t.s = q.start AND t.e = q."end" LEFT JOIN top ON top.s = q.start AND top.e = q."end\""""
