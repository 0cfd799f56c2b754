"""Repeated postings: found by sorting, without a table of all rows in memory."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerscope.operators import cleaning
from ledgerscope.plans import common, ledger_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_ledger_needs_no_aggregate(spark, sf_small):
    ledger = common.ledger(spark, sf_small)
    assert "Aggregate" not in _plan(ledger)
    rows = spark.read.parquet(f"{sf_small}/gl_postings.parquet").collect()
    assert Counter(map(tuple, ledger.collect())) == Counter({tuple(r) for r in rows if r.month})


def test_extent_only_aggregates_distinct_rows(spark, sf_small):
    plan = _plan(ledger_jobs.date_extent(spark, sf_small))
    assert "Aggregate(keys=[]" in plan and "keys=[posting_id" not in plan


def _largest_part(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_ledgers_are_sorted_in_more_parts(spark, sf_small, monkeypatch):
    want = common.ledger(spark, sf_small)
    extent = ledger_jobs.date_extent(spark, sf_small).collect()
    monkeypatch.setattr(cleaning, "TASK_ROWS", 50)
    ledger = common.ledger(spark, sf_small)
    assert _largest_part(ledger) < 100 < _largest_part(want)
    assert Counter(map(tuple, ledger.collect())) == Counter(map(tuple, want.collect()))
    assert ledger_jobs.date_extent(spark, sf_small).collect() == extent


def test_duplicates_are_counted_by_sorting(spark):
    rows = [(1, None, 5, "a")] * 3 + [(1, None, 5, "b"), (None, "2024-01-01", None, None), (None, "2024-01-01", None, None)]
    found = cleaning.duplicate_postings(spark.createDataFrame(rows, "posting_id long, month string, amount_usd int, note string"))
    assert "Aggregate" not in _plan(found)
    assert Counter(map(tuple, found.collect())) == Counter([(1, None, 5, 3), (None, "2024-01-01", None, 2)])


def test_duplicates_of_large_tables_are_counted_in_more_parts(spark, sf_small, monkeypatch):
    want = ledger_jobs.duplicate_postings(spark, sf_small)
    monkeypatch.setattr(cleaning, "TASK_ROWS", 50)
    found = ledger_jobs.duplicate_postings(spark, sf_small)
    parts = spark.read.parquet(f"{sf_small}/gl_postings.parquet").count() // 50 + 1
    assert found.rdd.getNumPartitions() == parts > want.rdd.getNumPartitions()
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))


def test_large_months_are_written_in_parts(spark, sf_small, monkeypatch):
    monkeypatch.setattr(ledger_jobs, "PART_ROWS", 5)
    written = ledger_jobs.clean_postings(spark, sf_small)
    want = common.ledger(spark, sf_small)
    assert written.columns == want.columns
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, want.collect()))
