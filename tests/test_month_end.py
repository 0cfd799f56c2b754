"""The month-end pack, the impact of extract files, exported names and stored postings, on made-up and given tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import periods
from ledgerscope.plans import common, ledger_jobs, month_end
from ledgerscope.sources import ledger_csv
from ledgerscope.sources.tables import read_csv_report, write_csv_report
from oracle import duckdb_result

HEADER = "Month,FinalCustomerName,Type,Group1,Group Description,Amount in USD"
# Made-up extracts: the second file repeats a line of the first, the third has a line without a date.
FILES = {
    "a.csv": [HEADER, "01-04-2024,Acme,Revenue,ONSITE,Billing,100.005", "01-04-2024,Acme,Cost,Direct Expense,C&B Cost Onsite,40", "03-04-2024,Acme,Other,Unknown,Gift,7"],
    "b.csv": [HEADER, "01-04-2024,Acme,Revenue,ONSITE,Billing,100.005"],
    "c.csv": [HEADER, "01-05-2024,Acme,Cost,Direct Expense,C&B Cost Onsite,50", "TBD,Acme,Revenue,ONSITE,Billing,1", "too,short"],
}


@pytest.fixture(scope="module")
def extracts(spark):
    """A folder with the made-up extracts as a table of lines."""
    folder = tempfile.mkdtemp(prefix="month-end-test-")
    rows = [(name, k + 1, line, dt.datetime(2024, 6, day + 1)) for day, (name, lines) in enumerate(FILES.items()) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string, loaded_at timestamp_ntz").write.parquet(f"{folder}/ledger_files.parquet")
    return folder


def test_pack_counts_and_totals(spark, extracts):
    got = {r["output"]: (r["row_count"], r["control_total"]) for r in month_end.month_end_report_pack(spark, extracts).collect()}
    assert got == {
        "clean_ledger": (4, Decimal("197.00")),  # 100.005 rounds half to even
        "rejected_lines": (3, None),
        "customer_margins": (1, Decimal("100.00")),
        "cost_drivers": (0, Decimal("0.00")),
        "cb_variation": (0, Decimal("0.00")),
        "cb_share": (2, Decimal("90.00")),
        "trends": (got["trends"][0], got["trends"][1]),
    }
    assert got["trends"][0] > 0


def test_pack_equals_separate_reports(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="month-end-test-"), "pack")
    got = {r["output"]: (r["row_count"], r["control_total"]) for r in month_end.month_end_report_pack(spark, sf_small, path).collect()}
    ledger = ledger_jobs.ledger_load(spark, sf_small)
    want = {name: report(ledger).agg(F.count(F.lit(1)), F.sum(control)).first() for name, report, control in month_end.REPORTS}
    assert {name: got[name] for name in want} == {name: (n, total or 0) for name, (n, total) in want.items()}
    for name, sql in (("clean_ledger", ledger_jobs.LEDGER_LOAD_SQL), ("rejected_lines", ledger_jobs.LEDGER_REJECTS_SQL)):
        assert got[name][0] == len(duckdb_result(sql, sf_small)) == spark.read.parquet(f"{path}/{name}").count()
    assert spark.read.parquet(f"{path}/manifest").count() == 7


def test_pack_of_no_extracts(spark, extracts):
    folder = tempfile.mkdtemp(prefix="month-end-test-")
    spark.read.parquet(f"{extracts}/ledger_files.parquet").filter("false").write.parquet(f"{folder}/ledger_files.parquet")
    got = month_end.month_end_report_pack(spark, folder).collect()
    assert [(r["row_count"], r["control_total"]) for r in got] == [(0, None if r["output"] == "rejected_lines" else 0) for r in got] and len(got) == 7


def test_impact_belongs_to_the_earliest_file(spark, extracts):
    got = sorted(map(tuple, ledger_jobs.extract_impact(spark, extracts).collect()))
    assert got == [("a.csv", dt.date(2024, 4, 1), 3, Decimal("100.00"), Decimal("40.00")), ("c.csv", dt.date(2024, 5, 1), 1, Decimal("0.00"), Decimal("50.00"))]


def test_exported_names_come_back_exactly(spark):
    names = ["", " leading", "trailing ", 'says "hi", twice', "two\nlines", "null", None, "\\", "Zoë"]
    report = spark.createDataFrame([(k, name, None if k % 2 else 1.5) for k, name in enumerate(names)], "s_no int, customer string, cm_pct double")
    path = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "report")
    write_csv_report(report, path)
    assert sorted(map(tuple, read_csv_report(report, path).collect())) == sorted(map(tuple, report.collect()))


def test_bucketed_postings_need_no_shuffle(spark, sf_small):
    table = "bucketed_postings_test"
    want = common.ledger(spark, sf_small)
    ledger_jobs.write_bucketed_postings(spark, sf_small, table, 4)
    spark.conf.set(common.BUCKETED_POSTINGS_TABLE_CONF, table)
    spark.conf.set(common.BUCKETED_POSTINGS_DIR_CONF, sf_small)
    try:
        got = common.ledger(spark, sf_small)
        assert "Exchange" in want._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    finally:
        spark.conf.unset(common.BUCKETED_POSTINGS_TABLE_CONF)
        spark.conf.unset(common.BUCKETED_POSTINGS_DIR_CONF)
        spark.sql(f"DROP TABLE {table}")


def test_planning_a_load_runs_nothing(spark):
    folder = tempfile.mkdtemp(prefix="load-test-")
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "building a load")
    try:
        loaded = ledger_csv.load_ledger_files(spark, folder)
        assert list(tracker.getJobIdsForGroup("planning")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert loaded.count() == 4


def test_trailing_period(spark):
    ends = spark.createDataFrame([(dt.date(2024, 3, 31), 3), (dt.date(2024, 1, 1), 14), (None, 1)], "as_of date, n int")
    got = ends.select(*periods.trailing_period("as_of", F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2023, 12, 1), dt.date(2024, 2, 29)), (dt.date(2022, 11, 1), dt.date(2023, 12, 31)), (None, None)]
