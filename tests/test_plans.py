"""Plan checks: native expressions only, filters at the scan, results that do
not depend on the partition count, and laws of the derived reports."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators.margin import customer_margin
from ledgerscope.plans import ledger_jobs as LJ
from ledgerscope.plans import margin_reports as MR
from ledgerscope.plans import trend_reports as TR
from ledgerscope.plans import variance_reports as VR
from ledgerscope.plans.common import ledger


def unnumbered_margins(spark, base_dir):
    """The ranked report's rows before they are numbered, whose plan starts at the scan."""
    return customer_margin(ledger(spark, base_dir), *MR.FY2025, op="greater_than", lower_pct=MR.TARGET_PCT, numbered=False)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [MR.customer_margin_report, unnumbered_margins, VR.cost_drivers_report, VR.cb_revenue_ratio_report, TR.account_trend, TR.trend_slices]
)
def test_no_python_in_plan(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_and_class_filters_reach_the_scan(spark, sf_small):
    text = formatted_plan(unnumbered_margins(spark, sf_small))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("GreaterThanOrEqual(month,2024-04-01)" in p and "In(account_group" in p for p in pushed)


def test_partition_count_does_not_change_results(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, MR.customer_margin_less_than(spark, sf_small).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_display_numbers_read_back(spark, sf_small):
    report = {r.customer: r for r in MR.customer_margin_report(spark, sf_small).collect()}
    parsed = MR.display_number_parse(spark, sf_small).collect()
    assert len(parsed) == len(report) > 0
    for r in parsed:
        assert r.revenue == report[r.customer].revenue
        assert abs(r.cm_pct - report[r.customer].cm_pct) <= 0.005 + 1e-9


def test_csv_export_round_trip(spark, sf_small, scratch):
    path = os.path.join(scratch, "margin-export")
    report = MR.customer_margin_report(spark, sf_small, export_path=path)
    back = (
        spark.read.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    assert back.columns == ["s_no", "customer", "revenue", "cost", "cm_pct"]
    want = sorted((r.s_no, r.customer, str(r.revenue)) for r in report.collect())
    got = sorted((int(r.s_no), r.customer, r.revenue) for r in back.collect())
    assert got == want


def test_csv_export_is_one_file_only_on_request(spark, sf_small, scratch):
    files, rows = {}, {}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows share a partition
    try:
        for single in (False, True):
            path = os.path.join(scratch, f"margin-files-{single}")
            rows[single] = sorted(map(tuple, MR.customer_margin_report(spark, sf_small, export_path=path, single_file=single).collect()))
            files[single] = sum(name.endswith(".csv") for name in os.listdir(path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files[True] == 1 < files[False]
    assert rows[True] == rows[False]


def test_clean_ledger_written_by_month(spark, sf_small, sf_medium, scratch):
    from ledgerscope.plans.common import CLEAN_LEDGER_DIR_CONF, CLEAN_LEDGER_TABLE_CONF

    path = os.path.join(scratch, "clean-ledger")
    table = LJ.write_clean_postings(spark, sf_small, "clean_ledger_small", path)
    assert table.count() == LJ.clean_postings(spark, sf_small).count()
    assert any(name.startswith("month=") for name in os.listdir(path))
    derived = sorted(map(tuple, MR.customer_margin_report(spark, sf_small).collect()))
    trend = sorted(map(tuple, TR.account_trend(spark, sf_small).collect()))
    spark.conf.set(CLEAN_LEDGER_TABLE_CONF, "clean_ledger_small")
    spark.conf.set(CLEAN_LEDGER_DIR_CONF, sf_small)
    try:
        report = MR.customer_margin_report(spark, sf_small)
        assert sorted(map(tuple, report.collect())) == derived
        assert sorted(map(tuple, TR.account_trend(spark, sf_small).collect())) == trend
        text = formatted_plan(unnumbered_margins(spark, sf_small))
        part = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
        assert part and all(re.search(r"month#\d+ >= 2024-04-01", p) for p in part)
        # The table answers only for the folder it was written from.
        other = LJ.clean_postings(spark, sf_medium).count()
        assert other > table.count()
    finally:
        spark.conf.unset(CLEAN_LEDGER_TABLE_CONF)
        spark.conf.unset(CLEAN_LEDGER_DIR_CONF)


def test_reports_see_files_added_between_calls(spark, sf_small, scratch):
    folder = os.path.join(scratch, "growing")
    source = spark.read.parquet(os.path.join(sf_small, "gl_postings.parquet"))
    half = source.filter("posting_id % 2 = 0")
    half.write.parquet(os.path.join(folder, "gl_postings.parquet"))
    MR.customer_margin_report(spark, folder).collect()
    # A file that another program adds: Spark isn't told.
    rest = os.path.join(scratch, "rest")
    source.filter("posting_id % 2 = 1").coalesce(1).write.parquet(rest)
    for name in os.listdir(rest):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(rest, name), os.path.join(folder, "gl_postings.parquet", "added-" + name))
    got = sorted(map(tuple, MR.customer_margin_report(spark, folder).collect()))
    assert got == sorted(map(tuple, MR.customer_margin_report(spark, sf_small).collect()))


def test_approx_active_customers_close_to_exact(spark, sf_medium):
    approx = TR.approx_active_customers(spark, sf_medium)
    from ledgerscope.plans.common import ledger

    exact = ledger(spark, sf_medium).filter(F.col("bu").isNotNull()).groupBy(
        "bu", F.trunc("month", "month").alias("month")
    ).agg(F.countDistinct("customer").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["bu", "month"], "full").collect()
    for r in rows:
        assert r.postings == r.n
        if r.exact < 100:
            assert r.customers == r.exact
        else:
            assert abs(r.customers - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_error(spark, sf_small):
    import math

    from ledgerscope.functions.dates import fiscal_year
    from ledgerscope.operators.margin import margin_totals
    from ledgerscope.plans.common import ledger

    margins = margin_totals(ledger(spark, sf_small).withColumn("fiscal_year", fiscal_year("month")), ["fiscal_year", "customer"])
    by_year = {}
    for r in margins.collect():
        by_year.setdefault(r.fiscal_year, []).append(r.cm_pct)
    out = MR.approx_margin_quantiles(spark, sf_small).collect()
    assert {r.fiscal_year for r in out} == set(by_year)
    for r in out:
        values = sorted(by_year[r.fiscal_year])
        n = len(values)
        assert r.customers == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_forecast_follows_a_straight_line(spark):
    # Made-up revenue rising by 10 a month: the forecast continues the line.
    import datetime as dt
    from decimal import Decimal

    from ledgerscope.operators.trend import revenue_forecast

    rows = [(dt.date(2024, m, 1), "BU1", "ONSITE", Decimal(100 + 10 * m)) for m in range(1, 7)]
    df = spark.createDataFrame(rows, "month date, bu string, account_group string, amount_usd decimal(18,2)")
    out = sorted(revenue_forecast(df, "bu", "month", 2).collect(), key=lambda r: r.step)
    assert [r.period for r in out] == [dt.date(2024, 7, 1), dt.date(2024, 8, 1)]
    assert [round(r.forecast, 6) for r in out] == [170.0, 180.0]

    # A unit whose revenue ended in March is forecast for the same months as the others.
    ended = [(day, "BU2", group, amount) for day, _, group, amount in rows[:3]]
    both = revenue_forecast(spark.createDataFrame(rows + ended, df.schema), "bu", "month", 2).filter("member = 'BU2'").collect()
    assert sorted((r.period, round(r.forecast, 6)) for r in both) == [(dt.date(2024, 7, 1), 170.0), (dt.date(2024, 8, 1), 180.0)]


def test_command_line_runs_a_job(spark, sf_small, scratch):
    from ledgerscope import cli

    assert {"customer_margin_report", "account_trend", "period_totals", "ledger_load"} <= set(cli.jobs())
    out = os.path.join(scratch, "cli-margin")
    cli.main(["margin_kpis", sf_small, out])
    assert spark.read.parquet(out).count() == 1
