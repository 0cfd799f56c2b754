"""All standing reports of a month's close in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import margin, trend, variance
from ledgerscope.plans.ledger_jobs import extract_lines
from ledgerscope.schema import LEDGER_COLUMNS
from ledgerscope.sources.ledger_csv import ledger_rows, rejected_lines, scan_extract_lines
from ledgerscope.sources.tables import new_output

MANIFEST = "output string, row_count bigint, control_total decimal(38,2)"

#: Each report on the clean ledger: its table, the operator, and the column whose sum is its control total.
REPORTS = [
    ("customer_margins", margin.customer_margin_quarterly, "revenue"),
    ("cost_drivers", variance.cost_drivers_all_months, "cost_change"),
    ("cb_variation", variance.cb_quarterly_variation, "period2_cost"),
    ("cb_share", variance.cb_revenue_ratio, "cb_cost"),
    ("trends", trend.trend_slice_changes, "amount"),
]


class Pack:
    """A folder of written tables, and what each holds as counted while it was written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.entries: list[tuple] = []

    def add(self, name: str, rows: DataFrame, control: str | None, by_month: bool = False) -> DataFrame:
        """Write a table and return it from there."""
        if by_month:
            rows = rows.withColumn("calendar_month", F.trunc("month", "month")).hint("rebalance", "calendar_month")
        total = F.lit(None) if control is None else F.coalesce(F.sum(control), F.lit(0))
        # Observed last, in the tasks that write: a task that runs again counts once.
        seen = Observation(name)
        writer = rows.observe(seen, F.count(F.lit(1)).alias("rows"), total.cast("decimal(38,2)").alias("total")).write
        if by_month:
            writer = writer.partitionBy("calendar_month")
        writer.parquet(f"{self.path}/{name}")
        self.entries.append((name, seen.get["rows"], seen.get["total"]))
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{name}")


def month_end_report_pack(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Load the extracts and write the clean ledger, the rejected lines and all standing reports.

    The tables lie below output_path (a new folder by default), with
    `parsed_lines`, the only parse of the extracts, and `manifest`, which is
    returned: one row for each table with its number of rows and the sum of its
    main amount, to hold against the books.
    """
    pack = Pack(spark, output_path or new_output(spark, "month-end"))
    parsed_path = f"{pack.path}/parsed_lines"
    parsed = scan_extract_lines(extract_lines(spark, base_dir))
    parsed.write.parquet(parsed_path)
    parsed = spark.read.schema(parsed.schema).parquet(parsed_path)
    ledger = pack.add("clean_ledger", ledger_rows(parsed), "amount_usd", by_month=True).select(*LEDGER_COLUMNS)
    pack.add("rejected_lines", rejected_lines(parsed), None)
    for name, report, control in REPORTS:
        pack.add(name, report(ledger), control)
    manifest = spark.createDataFrame(pack.entries, MANIFEST)
    manifest.write.parquet(f"{pack.path}/manifest")
    return manifest
