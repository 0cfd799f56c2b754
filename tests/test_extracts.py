"""Extract parsing against a plain-Python reading of the same lines.

The brute-force reader uses the csv module per file, binds by header name and
applies the same missing-value, amount and date rules row by row.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest

from ledgerscope.schema import EXTRACT_COLUMNS, MISSING_TOKENS
from ledgerscope.sources import ledger_csv

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TIME = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
DATES = [
    (re.compile(r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})" + TIME + "$"), (3, 2, 1)),
    (re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + TIME + "$"), (3, 2, 1)),
    (re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + TIME + "$"), (1, 2, 3)),
]


def py_date(s):
    if s is None:
        return None
    for rx, (yi, mi, di) in DATES:
        m = rx.match(s)
        if m:
            try:
                return dt.date(int(m.group(yi)), int(m.group(mi)), int(m.group(di)))
            except ValueError:
                return None
    return None


def py_amount(s):
    return Decimal(s) if s is not None and PLAIN.match(s) else None


def brute_force(lines: pd.DataFrame, scanned: list | None = None):
    """(kept rows, rejects) computed in plain Python; every parsed data line
    is appended to `scanned` as (file_name, line_no, 14 values)."""
    parsed = []
    for name, grp in lines.groupby("file_name"):
        grp = grp.sort_values("line_no")
        header = None
        for r in grp.itertuples():
            if r.line_no == 1:
                header = [h.strip() for h in next(csv.reader([r.line]))]
                continue
            if r.line == "":
                continue
            fields = next(csv.reader([r.line])) if r.line else [""]
            pos = {h: i for i, h in enumerate(header)}
            raw = {}
            for h, col, _ in EXTRACT_COLUMNS:
                i = pos.get(h)
                raw[col] = fields[i] if i is not None and i < len(fields) else None
            val = {c: (None if v in MISSING_TOKENS else v) for c, v in raw.items()}
            row = dict(val)
            row["month"] = py_date(val["month"])
            row["amount_usd"] = py_amount(val["amount_usd"])
            row["amount_inr"] = py_amount(val["amount_inr"])
            parsed.append((r.loaded_at, name, r.line_no, len(fields) == len(header), val["month"], row))
            if scanned is not None:
                scanned.append((name, r.line_no) + tuple(row[c] for _, c, _ in EXTRACT_COLUMNS))
    parsed.sort(key=lambda p: (p[0], p[1], p[2]))
    seen, kept, rejects = set(), [], {}
    for loaded_at, name, line_no, ok, raw_month, row in parsed:
        key = tuple(row[c] for _, c, _ in EXTRACT_COLUMNS)
        if not ok:
            rejects[(name, line_no)] = ("malformed", raw_month)
        elif row["month"] is None:
            rejects[(name, line_no)] = ("bad_month", raw_month)
        elif key in seen:
            rejects[(name, line_no)] = ("duplicate", raw_month)
        else:
            seen.add(key)
            out = dict(row)
            for c in ("amount_usd", "amount_inr"):
                if out[c] is not None:
                    out[c] = out[c].quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
            kept.append(tuple(out[c] for _, c, _ in EXTRACT_COLUMNS))
    return kept, rejects


def _lines(spark, base_dir):
    return spark.read.parquet(os.path.join(base_dir, "ledger_files.parquet"))


def _norm(t):
    return tuple(float(x) if isinstance(x, Decimal) else x for x in t)


def _extract_dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("which", [0, 1])
def test_load_matches_brute_force(spark, data_root, which):
    dirs = _extract_dirs(data_root)
    if which >= len(dirs):
        pytest.skip("no table with odd rows beside the test data")
    lines = _lines(spark, dirs[which])
    kept, rejects = brute_force(lines.toPandas())
    got = [tuple(r) for r in ledger_csv.load_ledger(lines).collect()]
    assert Counter(map(_norm, got)) == Counter(map(_norm, kept))
    got_rejects = {(r.file_name, r.line_no): (r.reason, r.raw_month) for r in ledger_csv.ledger_rejects(lines).collect()}
    assert got_rejects == rejects


def test_scan_values_match_brute_force(spark, sf_small):
    lines = _lines(spark, sf_small)
    scanned = []
    brute_force(lines.toPandas(), scanned)
    got = [tuple(r) for r in ledger_csv.csv_scan(lines).collect()]
    assert Counter(map(_norm, got)) == Counter(map(_norm, scanned))


def test_scan_keeps_every_data_line(spark, sf_small):
    lines = _lines(spark, sf_small)
    pdf = lines.toPandas()
    expected = ((pdf.line_no > 1) & (pdf.line != "")).sum()
    scanned = ledger_csv.csv_scan(lines)
    assert scanned.count() == expected
    assert scanned.select("file_name", "line_no").distinct().count() == expected


def test_quoting_tokens_and_header_order(spark):
    # Made-up extract lines covering quoting, tokens, bad dates and a short line.
    header = "Amount in USD,Month,FinalCustomerName,PVDU,Exec DG,Segment,Type,Group1,Group Description,Amount in INR,wbs id,Pulse Project ID,Contract ID,sales Region"
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [
        ("f1.csv", 1, header, t),
        ("f1.csv", 2, '"1,234.50",07-03-2024,"Acme, ""East""",DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,10.125,007,0008,C9,NA', t),
        ("f1.csv", 3, "12.345,2024-02-30,Acme,DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,1,1,1,1,EMEA", t),
        ("f1.csv", 4, "-5,7/3/2024 10:15:00,n/a,DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,-,1,1,1,EMEA", t),
        ("f1.csv", 5, "1,2", t),
        ("f1.csv", 6, "", t),
        ("f1.csv", 7, "12.345,2024-03-07,Acme,DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,1,1,1,1,EMEA", t),
        ("f1.csv", 8, "12.3450,7-3-2024,Acme,DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,1.0,1,1,1,EMEA", t),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, loaded_at timestamp_ntz")
    scanned = {r.line_no: r for r in ledger_csv.csv_scan(lines).collect()}
    assert len(scanned) == 6
    r2 = scanned[2]
    assert r2.amount_usd is None and r2.month == dt.date(2024, 3, 7)
    assert r2.customer == 'Acme, "East"' and r2.wbs_id == "007" and r2.sales_region is None
    assert r2.amount_inr == Decimal("10.125")
    assert scanned[3].month is None
    r4 = scanned[4]
    assert r4.month == dt.date(2024, 3, 7) and r4.customer is None and r4.amount_inr is None and r4.amount_usd == Decimal("-5")
    loaded = ledger_csv.load_ledger(lines).collect()
    assert len(loaded) == 3
    by_usd = {r.amount_usd for r in loaded}
    assert Decimal("12.34") in by_usd  # half to even
    rejects = {r.line_no: (r.reason, r.raw_month) for r in ledger_csv.ledger_rejects(lines).collect()}
    assert rejects == {3: ("bad_month", "2024-02-30"), 5: ("malformed", "2"), 8: ("duplicate", "7-3-2024")}


def test_files_round_trip(spark, scratch, sf_small):
    lines = _lines(spark, sf_small)
    one = lines.select("file_name").distinct().orderBy("file_name").first().file_name
    pdf = lines.filter(lines.file_name == one).toPandas().sort_values("line_no")
    folder = os.path.join(scratch, "extract-files")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(pdf.line) + "\n")
    back = ledger_csv.extract_lines_from_files(spark, folder).orderBy("line_no").collect()
    assert [r.line for r in back] == list(pdf.line)
    assert [r.line_no for r in back] == list(pdf.line_no)
    from_files = sorted(map(tuple, ledger_csv.load_ledger_files(spark, folder).collect()))
    from_table = sorted(map(tuple, ledger_csv.load_ledger(lines.filter(lines.file_name == one)).collect()))
    assert from_files == from_table


def test_line_numbers_survive_file_splits(spark, scratch):
    # Made-up extract with enough lines to span many small file splits.
    folder = os.path.join(scratch, "split-files")
    os.makedirs(folder, exist_ok=True)
    header = "Month,FinalCustomerName,PVDU,Exec DG,Segment,Type,Group1,Group Description,Amount in USD,Amount in INR,wbs id,Pulse Project ID,Contract ID,sales Region"
    body = [f"01-0{1 + i % 9}-2024,Cust {i},DU1,BU1,Retail,Cost,OWN OVERHEADS,Travel,{i}.25,{i},0{i},1,C1,EMEA" for i in range(400)]
    lines = [header] + body + [""]
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = ledger_csv.extract_lines_from_files(spark, folder)
        rows = read.collect()
        assert read.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name in ("a.csv", "b.csv"):
        got = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith(name))
        assert got == list(enumerate(lines, start=1))
