"""Loading, cleaning and auditing jobs for the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.formatting import format_compact
from ledgerscope.functions.numbers import parse_rate
from ledgerscope.operators import cleaning as C
from ledgerscope.operators.conforming import NAME_COLUMNS, conform, replaced_spellings
from ledgerscope.operators.periods import fiscal_calendar as tag_fiscal_calendar
from ledgerscope.plans.common import CB_SQL, CLEAN_LEDGER_SQL, MARGIN_COST_SQL, REVENUE_SQL, clean_ledger_table, comparable_postings, ledger, postings
from ledgerscope.schema import POSTINGS_COLUMNS, REVENUE_GROUPS, SUM_MONEY
from ledgerscope.sources import ledger_csv
from ledgerscope.sources.tables import new_output, read_table, write_by_month, write_month_folders

# About so many rows of a month go to one task.
PART_ROWS = 250_000


def extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw extract lines as delivered: file, line number, text, arrival time."""
    return read_table(spark, base_dir, "ledger_files")


def ledger_load(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The clean ledger from the raw CSV extracts, written as a Parquet table
    partitioned by month (in a new folder by default) and read from there."""
    return write_by_month(ledger_csv.load_ledger(extract_lines(spark, base_dir)), output_path or new_output(spark, "ledger"))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of the raw extracts as typed columns with its origin."""
    return ledger_csv.csv_scan(extract_lines(spark, base_dir))


def ledger_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract lines the load does not keep, with the reason."""
    return ledger_csv.ledger_rejects(extract_lines(spark, base_dir))


def extract_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings, revenue and cost that each extract file added to the ledger, by month."""
    return ledger_csv.extract_impact(extract_lines(spark, base_dir))


def _write_clean_by_month(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write L with one folder for each calendar month, and return the written table.

    Equal postings have the same month, so one shuffle by month serves both the
    deduplication and the folders. Months are dealt out in parts, so that a large
    one is the work of several tasks.
    """
    if clean_ledger_table(spark, base_dir) is not None:
        return write_by_month(ledger(spark, base_dir), path)
    dated = postings(spark, base_dir).filter("month is not null")
    month = F.trunc("month", "month")
    largest = dated.groupBy(month).count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64(*dated.columns), F.lit(largest // PART_ROWS + 1))
    rows = dated.withColumns({"calendar_month": month, "part": part}).repartition("calendar_month", "part")
    return write_month_folders(C.distinct_rows(rows, within=("calendar_month", "part")).drop("part"), path)


def clean_postings(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The clean ledger L from the typed posting table, written as a Parquet
    table partitioned by month (in a new folder by default) and read from there."""
    return _write_clean_by_month(spark, base_dir, output_path or new_output(spark, "clean-postings"))


def conformed_ledger(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The clean ledger with one spelling for each customer, unit and account.

    Writes three tables below output_path (a new folder by default):
    `clean_ledger`, which is read twice and therefore derived only once,
    `replaced_spellings`, the list of what was changed into what, and
    `conformed_ledger`, which is returned.
    """
    path = (output_path or new_output(spark, "conformed-ledger")).rstrip("/")
    clean = _write_clean_by_month(spark, base_dir, f"{path}/clean_ledger")
    replaced_spellings(clean).write.parquet(f"{path}/replaced_spellings")
    conformed = conform(clean, spark.read.parquet(f"{path}/replaced_spellings"))
    # The clean ledger's files hold a month each, so its rows need not be brought together again.
    return write_month_folders(conformed.withColumn("calendar_month", F.trunc("month", "month")), f"{path}/conformed_ledger")


def write_clean_postings(
    spark: SparkSession, base_dir: str, table: str, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write L from the posting table as a catalog table partitioned by month
    (stored at `path` when given) and return it.

    Reports on `base_dir` read it when `common.CLEAN_LEDGER_TABLE_CONF` names it: they skip
    the deduplication shuffle, and the catalog prunes month partitions for
    their period filters. Rows are brought together by month before the write,
    a month with many rows in several tasks. By default
    the write fails if the table exists; mode="overwrite" replaces it.
    """
    clean = C.clean_postings(comparable_postings(spark, base_dir))
    writer = clean.hint("rebalance", "month").write.mode(mode).format("parquet").partitionBy("month")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def write_bucketed_postings(spark: SparkSession, base_dir: str, table: str, buckets: int, path: str | None = None) -> DataFrame:
    """Write all postings, repeats included, as a catalog table in buckets by posting_id and return it.

    One shuffle here saves that of every later report on `base_dir`, once
    `common.BUCKETED_POSTINGS_TABLE_CONF` names the table. Choose buckets of a
    few hundred megabytes. The write fails if the table exists.
    """
    rows = read_table(spark, base_dir, "gl_postings").repartition(buckets, "posting_id")
    writer = rows.write.format("parquet").bucketBy(buckets, "posting_id").sortBy("posting_id")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def duplicate_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical posting rows that occur more than once."""
    return C.duplicate_postings(comparable_postings(spark, base_dir))


def date_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last posting date and the row count of L."""
    return C.date_extent(ledger(spark, base_dir))


def dimension_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of du, bu and account with posting counts."""
    return C.dimension_members(ledger(spark, base_dir))


def segment_normalization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every segment spelling with its normalised form."""
    return C.segment_normalization(postings(spark, base_dir))


def normalize_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand-typed margin targets as numbers."""
    targets = read_table(spark, base_dir, "cm_targets")
    return targets.select("target_id", "customer", parse_rate("target_rate").alias("rate"))


def fiscal_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dated posting tagged with fiscal year, quarter and quarter bounds."""
    dated = postings(spark, base_dir).filter(F.col("month").isNotNull()).select("posting_id", "month")
    return tag_fiscal_calendar(dated)


def compact_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per business unit with its compact dashboard text."""
    rows = ledger(spark, base_dir).filter(F.col("bu").isNotNull())
    revenue = F.coalesce(F.sum(F.when(F.col("account_group").isin(REVENUE_GROUPS), F.col("amount_usd"))), F.lit(0))
    totals = rows.groupBy("bu").agg(revenue.cast(SUM_MONEY).alias("revenue"))
    return totals.select("bu", "revenue", format_compact("revenue").alias("revenue_text"))


CLEAN_POSTINGS_SQL = "SELECT DISTINCT * FROM gl_postings WHERE month IS NOT NULL"

_SPACES_SQL = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _key_sql(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), '{_SPACES_SQL}', ' ', 'g'))"


def _spellings_sql(column: str) -> str:
    """The chosen spelling of each key of a column."""
    known = {"account_group": f"{REVENUE_SQL[1:-1]}, {MARGIN_COST_SQL[1:-1]}", "line_item": CB_SQL[1:-1], "entry_type": "'Cost'"}.get(column, "")
    return f"""
s_{column} AS (
  SELECT k, coalesce((SELECT min(t) FROM (SELECT unnest(CAST([{known}] AS VARCHAR[])) AS t) WHERE lower(t) = k), arg_min(v, (-n, v))) AS chosen
  FROM (SELECT {column} AS v, {_key_sql(column)} AS k, count(*) AS n FROM L WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY k)"""


CONFORMED_LEDGER_SQL = f"""
WITH {CLEAN_LEDGER_SQL},{",".join(_spellings_sql(c) for c in NAME_COLUMNS)}
SELECT {", ".join(f"s_{c}.chosen AS {c}" if c in NAME_COLUMNS else f"L.{c}" for c in POSTINGS_COLUMNS)}
FROM L {" ".join(f"LEFT JOIN s_{c} ON s_{c}.k = {_key_sql(f'L.{c}')}" for c in NAME_COLUMNS)}"""

DUPLICATE_POSTINGS_SQL = """
SELECT posting_id, month, amount_usd, COUNT(*) AS copies FROM gl_postings
GROUP BY posting_id, month, customer, du, bu, segment, entry_type, account_group, line_item,
         amount_usd, amount_inr, wbs_id, project_id, contract_id, sales_region, posted_at
HAVING COUNT(*) > 1"""

DATE_EXTENT_SQL = f"WITH {CLEAN_LEDGER_SQL} SELECT min(month) AS first_month, max(month) AS last_month, COUNT(*) AS postings FROM L"

DIMENSION_MEMBERS_SQL = f"""
WITH {CLEAN_LEDGER_SQL}
SELECT 'du' AS dimension, du AS member, COUNT(*) AS postings FROM L WHERE du IS NOT NULL GROUP BY du
UNION ALL SELECT 'bu', bu, COUNT(*) FROM L WHERE bu IS NOT NULL GROUP BY bu
UNION ALL SELECT 'account', customer, COUNT(*) FROM L WHERE customer IS NOT NULL GROUP BY customer"""

SEGMENT_NORMALIZATION_SQL = """
SELECT segment,
  replace(replace(replace(trim(regexp_replace(lower(segment), '\\s+', ' ', 'g')), ' and ', ' & '), '.', ''), 'enggr', 'engineering') AS normalized,
  COUNT(*) AS postings
FROM gl_postings WHERE segment IS NOT NULL GROUP BY segment"""

_RATE_SQL = """
CASE WHEN trim(target_rate) LIKE '%\\%' ESCAPE '\\'
     THEN TRY_CAST(CASE WHEN regexp_matches(trim(regexp_replace(trim(target_rate), '%$', '')), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                        THEN trim(regexp_replace(trim(target_rate), '%$', '')) END AS DOUBLE) / 100.0
     ELSE TRY_CAST(CASE WHEN regexp_matches(trim(target_rate), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                        THEN trim(target_rate) END AS DOUBLE) END"""

NORMALIZE_RATES_SQL = f"SELECT target_id, customer, {_RATE_SQL} AS rate FROM cm_targets"

FISCAL_CALENDAR_SQL = """
SELECT posting_id, month, CAST(year(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year,
       CAST(quarter(month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_quarter,
       CAST(date_trunc('quarter', month) AS DATE) AS quarter_start,
       CAST(date_trunc('quarter', month) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM gl_postings WHERE month IS NOT NULL"""

COMPACT_AMOUNTS_SQL = f"""
WITH {CLEAN_LEDGER_SQL},
t AS (SELECT bu, CAST(COALESCE(SUM(amount_usd) FILTER (WHERE account_group IN {REVENUE_SQL}), 0) AS DECIMAL(28,2)) AS revenue
      FROM L WHERE bu IS NOT NULL GROUP BY bu)
SELECT bu, revenue,
  CASE WHEN abs(revenue) >= 1000000 THEN '$' || format('{{:,.2f}}', round_even(CAST(revenue AS DECIMAL(38,10)) / 1000000, 2)) || 'M'
       WHEN abs(revenue) >= 1000 THEN '$' || format('{{:,.2f}}', round_even(CAST(revenue AS DECIMAL(38,10)) / 1000, 2)) || 'K'
       ELSE '$' || format('{{:,.2f}}', revenue) END AS revenue_text
FROM t"""


# Extract parsing in SQL: fields by a comma-led pattern, quotes removed,
# bound to columns by header name, tokens to null, plain decimals, the three
# day-first date spellings with an optional time of day.
_EXTRACT_HEADERS = [
    ("Month", "month"), ("FinalCustomerName", "customer"), ("PVDU", "du"), ("Exec DG", "bu"),
    ("Segment", "segment"), ("Type", "entry_type"), ("Group1", "account_group"),
    ("Group Description", "line_item"), ("Amount in USD", "amount_usd"), ("Amount in INR", "amount_inr"),
    ("wbs id", "wbs_id"), ("Pulse Project ID", "project_id"), ("Contract ID", "contract_id"),
    ("sales Region", "sales_region"),
]
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')"
_FIELDS = (
    "list_transform(regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN regexp_matches(f, '^\".*\"$') THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)"
)
_TIME = "( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?$"


def _date_sql(v: str) -> str:
    dash = "^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}})" + _TIME
    slash = "^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})" + _TIME
    iso = "^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})" + _TIME

    def ymd(rx: str, y: int, m: int, d: int) -> str:
        part = lambda i: f"lpad(regexp_extract({v}, '{rx}', {i}), 2, '0')"
        return f"TRY_CAST(regexp_extract({v}, '{rx}', {y}) || '-' || {part(m)} || '-' || {part(d)} AS DATE)"

    return (
        f"CASE WHEN regexp_matches({v}, '{dash}') THEN {ymd(dash, 3, 2, 1)} "
        f"WHEN regexp_matches({v}, '{slash}') THEN {ymd(slash, 3, 2, 1)} "
        f"WHEN regexp_matches({v}, '{iso}') THEN {ymd(iso, 1, 2, 3)} END"
    ).replace("{{", "{").replace("}}", "}")


def _amount_sql(v: str) -> str:
    return (
        f"CASE WHEN regexp_matches({v}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST({v} AS DECIMAL(28,10)) END"
    )


def _half_even_cents(x: str) -> str:
    s = f"({x} * 100)"
    return (
        f"CAST(CASE WHEN {s} - floor({s}) > 0.5 THEN floor({s}) + 1 WHEN {s} - floor({s}) < 0.5 THEN floor({s}) "
        f"WHEN floor({s}) % 2 = 0 THEN floor({s}) ELSE floor({s}) + 1 END / 100 AS DECIMAL(18,2))"
    )


def _scan_sql() -> str:
    cols = []
    for header, col in _EXTRACT_HEADERS:
        raw = f"CASE WHEN h.names IS NOT NULL AND list_position(h.names, '{header}') > 0 THEN d.fields[list_position(h.names, '{header}')] END"
        val = f"CASE WHEN ({raw}) IN {_TOKENS} THEN NULL ELSE ({raw}) END"
        if col == "month":
            cols.append(f"{_date_sql('(' + val + ')')} AS month")
            cols.append(f"({val}) AS raw_month")
        elif col.startswith("amount"):
            cols.append(f"{_amount_sql('(' + val + ')')} AS {col}")
        else:
            cols.append(f"({val}) AS {col}")
    return f"""
h AS (SELECT file_name, list_transform({_FIELDS.format(x="line")}, lambda x: trim(x)) AS names
      FROM ledger_files WHERE line_no = 1),
d AS (SELECT file_name, line_no, loaded_at, {_FIELDS.format(x="line")} AS fields
      FROM ledger_files WHERE line_no > 1 AND line <> ''),
s AS (SELECT d.file_name, d.line_no, d.loaded_at, coalesce(len(d.fields) = len(h.names), false) AS well_formed,
             {", ".join(cols)}
      FROM d LEFT JOIN h USING (file_name))"""


_LEDGER_COLS = ", ".join(c for _, c in _EXTRACT_HEADERS)

CSV_SCAN_SQL = f"""
WITH {_scan_sql()}
SELECT file_name, line_no, {_LEDGER_COLS} FROM s"""

LEDGER_LOAD_SQL = f"""
WITH {_scan_sql()},
k AS (SELECT DISTINCT {_LEDGER_COLS} FROM s WHERE well_formed AND month IS NOT NULL)
SELECT month, customer, du, bu, segment, entry_type, account_group, line_item,
       {_half_even_cents("amount_usd")} AS amount_usd, {_half_even_cents("amount_inr")} AS amount_inr,
       wbs_id, project_id, contract_id, sales_region
FROM k"""

LEDGER_REJECTS_SQL = f"""
WITH {_scan_sql()},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {_LEDGER_COLS} ORDER BY loaded_at, file_name, line_no) AS k
      FROM s WHERE well_formed AND month IS NOT NULL)
SELECT file_name, line_no, 'malformed' AS reason, raw_month FROM s WHERE NOT well_formed
UNION ALL SELECT file_name, line_no, 'bad_month', raw_month FROM s WHERE well_formed AND month IS NULL
UNION ALL SELECT file_name, line_no, 'duplicate', raw_month FROM r WHERE k > 1"""

EXTRACT_IMPACT_SQL = f"""
WITH {_scan_sql()},
r AS (SELECT *, {_half_even_cents("amount_usd")} AS usd, ROW_NUMBER() OVER (PARTITION BY {_LEDGER_COLS} ORDER BY loaded_at, file_name, line_no) AS k
      FROM s WHERE well_formed AND month IS NOT NULL)
SELECT file_name, CAST(date_trunc('month', month) AS DATE) AS month, COUNT(*) AS postings,
       CAST(COALESCE(SUM(usd) FILTER (WHERE account_group IN {REVENUE_SQL}), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(SUM(usd) FILTER (WHERE account_group IN {MARGIN_COST_SQL}), 0) AS DECIMAL(28,2)) AS cost
FROM r WHERE k = 1 GROUP BY ALL"""
