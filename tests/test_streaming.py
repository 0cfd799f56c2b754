"""Streaming jobs on small made-up extract and posting files: arrival order,
re-delivery, replay of a batch, late postings and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from ledgerscope.sources import commit_log
from ledgerscope.sources.ledger_csv import load_ledger, text_lines
from ledgerscope.streaming import ledger_stream as LS
from ledgerscope.streaming import monthly_totals as MT

HEADER = (
    "Month,FinalCustomerName,PVDU,Exec DG,Segment,Type,Group1,Group Description,"
    "Amount in USD,Amount in INR,wbs id,Pulse Project ID,Contract ID,sales Region"
)
# Made-up extract files: the second re-delivers a line of the first; the
# third has a different column order and a line equal to one of the first.
FILES = [
    ("a.csv", 1_700_000_000, [HEADER,
                              "01-02-2024,Acme (CU-1),DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,10.005,800,01,02,C1,EMEA",
                              "01-03-2024,Acme (CU-1),DU1,BU1,Retail,Revenue,ONSITE,Billing,100,8000,01,02,C1,EMEA"]),
    ("b.csv", 1_700_000_100, [HEADER,
                              "01-02-2024,Acme (CU-1),DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,10.005,800,01,02,C1,EMEA",
                              "TBD,Acme (CU-1),DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,1,1,01,02,C1,EMEA",
                              ""]),
    ("c.csv", 1_700_000_200, ["Amount in USD,Month,FinalCustomerName,PVDU,Exec DG,Segment,Type,Group1,Group Description,Amount in INR,wbs id,Pulse Project ID,Contract ID,sales Region",
                              "100.0,1/3/2024,Acme (CU-1),DU1,BU1,Retail,Revenue,ONSITE,Billing,8000,01,02,C1,EMEA",
                              "5,2024-04-01 09:30:00,Beta (CU-2),DU2,BU2,Retail,Revenue,OFFSHORE,Billing,400,03,04,C2,NA"]),
]


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, mtime, lines in files:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (mtime, mtime))


def _lines_table(spark):
    rows = []
    for name, mtime, lines in FILES:
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, dt.datetime.fromtimestamp(mtime, dt.timezone.utc).replace(tzinfo=None)))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, loaded_at timestamp_ntz")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_extract_stream_with_restart_and_replay(spark):
    run = tempfile.mkdtemp(prefix="ledger-stream-test-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "table", "ckpt"))
    _land(landing, FILES[:1])
    LS.start_ledger_stream(spark, landing, table, ckpt).awaitTermination()
    _land(landing, FILES[1:])
    LS.start_ledger_stream(spark, landing, table, ckpt).awaitTermination()
    expected = _rows(load_ledger(_lines_table(spark)))
    assert len(expected) == 3
    assert _rows(LS.read_clean_ledger(spark, table)) == expected
    batches = sorted(r.batch_id for r in LS.read_loaded(spark, table).select("batch_id").distinct().collect())
    assert batches == [0, 2]  # the re-delivery (batch 1) added nothing
    # Replaying the last batch (as after a failure before its commit) rewrites
    # its own folder and adds nothing twice.
    third = text_lines(spark.read.text(os.path.join(landing, "c.csv")))
    LS.load_batch(third, 2, table)
    assert _rows(LS.read_clean_ledger(spark, table)) == expected


SCHEMA = (
    "posting_id bigint, month date, customer string, du string, bu string, segment string, entry_type string, "
    "account_group string, line_item string, amount_usd decimal(18,2), amount_inr decimal(18,2), wbs_id string, "
    "project_id string, contract_id string, sales_region string, posted_at timestamp_ntz"
)


def _posting(pid, month, bu, amount, posted):
    return (pid, dt.date.fromisoformat(month) if month else None, "Acme", "DU1", bu, "Retail", "Revenue", "ONSITE",
            "Billing", Decimal(amount) if amount else None, None, "1", "2", "C1", "NA", dt.datetime.fromisoformat(posted))


def test_totals_stream_counts_late_postings_once(spark):
    run = tempfile.mkdtemp(prefix="totals-stream-test-")
    landing, totals, ckpt = (os.path.join(run, x) for x in ("landing", "totals", "ckpt"))
    # Made-up postings in booking order, one file per booking month.
    chunks = [
        [_posting(1, "2024-01-01", "BU1", "10.00", "2024-01-05 10:00:00"),
         _posting(1, "2024-01-01", "BU1", "10.00", "2024-01-05 10:00:00")],  # repeated delivery
        [_posting(2, "2024-01-15", "BU1", "5.00", "2024-02-03 09:00:00"),
         _posting(3, None, "BU1", "7.00", "2024-02-04 09:00:00"),  # no month: ignored
         _posting(4, "2024-02-01", "BU1", None, "2024-02-05 09:00:00")],
        [_posting(5, "2024-01-01", "BU1", "1.00", "2025-09-10 09:00:00"),  # booked 20 months late
         _posting(6, "2024-02-01", None, "3.00", "2025-09-11 09:00:00")],
    ]
    for i, rows in enumerate(chunks):
        path = os.path.join(landing, f"chunk={i}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
        MT.start_monthly_totals(spark, landing, spark.createDataFrame([], SCHEMA).schema, totals, ckpt).awaitTermination()
    got = {(r.bu, r.month): (r.amount, r.postings) for r in MT.read_totals(spark, totals).collect()}
    assert got == {("BU1", dt.date(2024, 1, 1)): (Decimal("16.00"), 3), ("BU1", dt.date(2024, 2, 1)): (None, 1)}


def test_extract_stream_many_files_per_batch(spark):
    run = tempfile.mkdtemp(prefix="ledger-stream-test-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "table", "ckpt"))
    _land(landing, FILES)
    LS.start_ledger_stream(spark, landing, table, ckpt, max_files_per_trigger=2).awaitTermination()
    assert _rows(LS.read_clean_ledger(spark, table)) == _rows(load_ledger(_lines_table(spark)))


def test_small_extracts_share_a_batch(spark):
    run = tempfile.mkdtemp(prefix="ledger-stream-test-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "table", "ckpt"))
    _land(landing, FILES)
    LS.start_ledger_stream(spark, landing, table, ckpt, max_bytes_per_trigger=1 << 20).awaitTermination()
    assert list(commit_log.published(spark, table)) == [0]
    assert _rows(LS.read_clean_ledger(spark, table)) == _rows(load_ledger(_lines_table(spark)))


@pytest.mark.parametrize("stop", ["before the files are in place", "before the batch is published", "after the batch is published"])
def test_streams_restart_from_any_point(spark, monkeypatch, stop):
    """A stop in the middle of every batch, each followed by a restart, gives the result of the batch load."""
    run = tempfile.mkdtemp(prefix="ledger-stream-test-")
    landing, table, ckpt = (os.path.join(run, x) for x in ("landing", "table", "ckpt"))
    _land(landing, FILES)
    publish, stopped = commit_log._publish, set()

    def interrupted(session, table_dir, batch_id, attempt):
        if batch_id in stopped:
            return publish(session, table_dir, batch_id, attempt)
        stopped.add(batch_id)
        if stop == "before the files are in place":
            folder = os.path.join(table_dir, "data", f"batch_id={batch_id}", f"attempt={attempt}")
            for path, _, names in os.walk(folder):  # files of the attempt that were never moved there
                for name in names[::2]:
                    os.remove(os.path.join(path, name))
        if stop == "after the batch is published":
            publish(session, table_dir, batch_id, attempt)
        raise RuntimeError("the stream stops here")

    monkeypatch.setattr(commit_log, "_publish", interrupted)
    for _ in FILES:
        with pytest.raises(StreamingQueryException):
            LS.start_ledger_stream(spark, landing, table, ckpt).awaitTermination()
    LS.start_ledger_stream(spark, landing, table, ckpt).awaitTermination()
    assert len(stopped) == len(FILES)
    assert _rows(LS.read_clean_ledger(spark, table)) == _rows(load_ledger(_lines_table(spark)))


def test_only_published_batches_are_read(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="commit-log-test-"), "table")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("batch_id", T.LongType())])
    assert commit_log.read_batches(spark, table, schema).count() == 0
    commit_log.write_batch(spark.range(5), table, 0)
    commit_log.write_batch(spark.range(100), table, 0)  # the batch is there already
    spark.range(7).write.parquet(os.path.join(table, "data", "batch_id=1", "attempt=dead"))
    commit_log.write_batch(spark.range(2), table, 2)
    got = [tuple(r) for r in commit_log.read_batches(spark, table, schema).orderBy("batch_id", "id").collect()]
    assert got == [(k, 0) for k in range(5)] + [(0, 2), (1, 2)]


def test_totals_keep_counted_postings_in_a_table(spark):
    """A posting that comes again in a later batch counts once, without state in the checkpoint."""
    run = tempfile.mkdtemp(prefix="totals-stream-test-")
    landing, totals, ckpt = (os.path.join(run, x) for x in ("landing", "totals", "ckpt"))
    again = _posting(1, "2024-01-01", "BU1", "10.00", "2024-01-05 10:00:00")
    for i, rows in enumerate([[again], [again, _posting(2, "2024-01-01", "BU1", "5.00", "2024-02-05 10:00:00")]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"chunk={i}"))
        MT.start_monthly_totals(spark, landing, spark.createDataFrame([], SCHEMA).schema, totals, ckpt).awaitTermination()
    assert _rows(MT.read_totals(spark, totals)) == [("BU1", dt.date(2024, 1, 1), Decimal("15.00"), 2)]
    assert not os.path.exists(os.path.join(ckpt, "state"))
