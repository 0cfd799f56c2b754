"""Margin alerts from a stream of postings, against hand-worked cases and after stops at any point."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerscope.sources import commit_log
from ledgerscope.streaming import margin_alerts as MA
from ledgerscope.streaming import monthly_totals as MT

SCHEMA = "posting_id long, month date, customer string, bu string, account_group string, amount_usd decimal(18,2), posted_at timestamp_ntz"
REVENUE, COST = "ONSITE", "Direct Expense"


def _posting(number: int, day: int, group: str | None, amount: int | None, customer: str | None = "A", month: dt.date | None = dt.date(2024, 5, 1), hour: int = 9):
    return (number, month, customer, "BU1", group, None if amount is None else Decimal(amount), dt.datetime(2024, 6, day, hour))


# Made up for the test: postings in booking order, a target of 50%, later one of 10%.
POSTINGS = [
    _posting(1, 1, REVENUE, 100),  # A: 100% of revenue left
    _posting(2, 2, COST, 60),  # 40%: alert on 2 June
    _posting(2, 2, COST, 60),  # the same posting again
    _posting(3, 3, "Other", 5),  # still 40%: no second alert
    _posting(4, 4, REVENUE, 100, hour=8),  # 70%: back above target
    _posting(5, 5, COST, 60, hour=8),  # 40% in the morning ...
    _posting(6, 5, REVENUE, 100, hour=18),  # ... but 60% at the end of the day: no alert
    _posting(7, 6, COST, 90),  # 30%: alert on 6 June
    _posting(8, 7, None, None),  # 30%, while the target is 10% now
    _posting(9, 8, COST, 80),  # 3.3%: alert on 8 June
    _posting(10, 8, COST, 80, month=dt.date(2024, 3, 1)),  # last fiscal year, without revenue
    _posting(11, 9, COST, 80, customer="B"),
    _posting(12, 9, COST, 80, customer=None),
    _posting(13, 9, COST, 80, month=None),
]
TARGETS = [
    (1, "A", "TBD", dt.datetime(2024, 1, 1)),
    (2, "A", "50%", dt.datetime(2024, 1, 1)),
    (3, "A", "10%", dt.datetime(2024, 6, 7, 23)),
    (4, "A", "junk", dt.datetime(2024, 6, 9)),
]
ALERTS = [("A", 2025, dt.date(2024, 6, d)) for d in (2, 6, 8)]


def _land(spark, landing: str, size: int) -> int:
    starts = range(0, len(POSTINGS), size)
    for i in starts:
        path = os.path.join(landing, f"part={i}")
        spark.createDataFrame(POSTINGS[i : i + size], SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return len(starts)


def _setup(spark, size: int):
    run = tempfile.mkdtemp(prefix="alerts-test-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "table", "ckpt"))
    batches = _land(spark, landing, size)
    schema = spark.createDataFrame([], SCHEMA).schema
    targets = spark.createDataFrame(TARGETS, "target_id long, customer string, target_rate string, set_at timestamp_ntz")
    return batches, table, lambda: MA.start_margin_alerts(spark, landing, schema, targets, table, ckpt).awaitTermination(), (landing, schema, ckpt)


def _alerts(spark, table: str):
    return sorted((r.customer, r.fiscal_year, r.alert_day) for r in MA.read_alerts(spark, table).collect())


@pytest.mark.parametrize("size", [2, 5, 20])
def test_alerts_do_not_depend_on_batches(spark, size):
    """With two postings a batch, a day and a repeated posting are split between batches."""
    _, table, start, _ = _setup(spark, size)
    start()
    assert _alerts(spark, table) == ALERTS
    first = MA.read_alerts(spark, table).orderBy("alert_day").first()
    assert (first.revenue, first.cost, first.ratio, first.rate) == (100, 60, 0.4, 0.5)


@pytest.mark.parametrize("published", [False, True])
def test_alerts_survive_stops(spark, monkeypatch, published):
    """Every write of a batch is interrupted once, before or after it is published."""
    batches, table, start, _ = _setup(spark, 5)
    publish, stopped = commit_log._publish, set()

    def interrupted(session, table_dir, batch_id, attempt):
        first = (table_dir, batch_id) not in stopped
        stopped.add((table_dir, batch_id))
        if published or not first:
            publish(session, table_dir, batch_id, attempt)
        if first:
            raise RuntimeError("the stream stops here")

    monkeypatch.setattr(commit_log, "_publish", interrupted)
    for _ in range(2 * batches):
        with pytest.raises(StreamingQueryException):
            start()
    monkeypatch.undo()
    start()
    assert _alerts(spark, table) == ALERTS


def test_totals_survive_stops(spark, monkeypatch):
    """The monthly totals keep state, too: a batch that is published already must not be lost to it."""
    batches, table, _, (landing, schema, ckpt) = _setup(spark, 5)
    publish, stopped = commit_log._publish, set()

    def interrupted(session, table_dir, batch_id, attempt):
        publish(session, table_dir, batch_id, attempt)
        if batch_id not in stopped:
            stopped.add(batch_id)
            raise RuntimeError("the stream stops here")

    monkeypatch.setattr(commit_log, "_publish", interrupted)
    for _ in range(batches):
        with pytest.raises(StreamingQueryException):
            MT.start_monthly_totals(spark, landing, schema, table, ckpt).awaitTermination()
    MT.start_monthly_totals(spark, landing, schema, table, ckpt).awaitTermination()
    got = {r.month: (r.amount, r.postings) for r in MT.read_totals(spark, table).collect()}
    assert got == {dt.date(2024, 5, 1): (755, 11), dt.date(2024, 3, 1): (80, 1)}
