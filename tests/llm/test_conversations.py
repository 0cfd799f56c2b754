"""Conversation repair against a search through all edits of short, made-up conversations."""

import hashlib
import itertools
import random
import re

import pandas as pd
from pyspark.sql import functions as F

from ledgerscope.llm import conversations

TURN = "conv_id long, turn long, role string, text string"


def _faults(turns):
    seen = set()
    for role, text in turns:
        ended = (text or " ").rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not ended else "duplicate" if (role, text) in seen else "truncated" if ended[-1] not in ".!?" else ""
        seen.add((role, text))
        yield fault


def _cheapest(turns):
    """The cheapest legal result, by trying every edit of every turn with up to two turns put in before it and at the end."""
    best = None
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    faults = list(_faults(turns))
    for edits in itertools.product(["K", "D", "user", "assistant"], repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults, strict=True)):
            continue
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost, audit, kept = 3 * sum(map(len, added)), "", []
            for (role, text), edit, fault, before in zip(turns, edits, faults, added, strict=False):
                audit += "I" * len(before) + (edit if edit in "KD" else "R")
                kept += [(r, "") for r in before] + ([] if edit == "D" else [(role if edit == "K" else edit, text)])
                cost += 4 if edit == "D" else (0 if edit == "K" else 3) + 3 * (fault == "truncated")
            kept, audit = kept + [(r, "") for r in added[-1]], audit + "I" * len(added[-1])
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in kept)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, kept
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up turns in which every role, fault and combination can occur.
    random.seed(4)
    texts = ["Done.", "Why?", "cut off", "", " \n", "Done. \t", "A."]
    talks = [[(random.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), random.choice(texts)) for _ in range(k % 4)] for k in range(120)]
    rows = [(k, t, *turn) for k, talk in enumerate(talks) for t, turn in enumerate(talk)]
    ids = spark.range(len(talks)).withColumnRenamed("id", "conv_id")
    got = {r["conv_id"]: r for r in conversations.repair_reports(spark.createDataFrame(rows, TURN), ids).collect()}
    kept = conversations.repaired_turns(spark.createDataFrame(rows, TURN)).orderBy("conv_id", "place").collect()
    assert len(got) == len(talks)
    for k, talk in enumerate(talks):
        cost, audit, turns = _cheapest(talk)
        faults = list(_faults(talk))
        lines = "\n".join(f"{role}:{text}" for role, text in turns)
        assert tuple(got[k][c] for c in ("cost", "audit", "repaired_sha256")) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        assert [got[k][c] for c in ("blank", "duplicate", "truncated")] == [faults.count(c) for c in ("blank", "duplicate", "truncated")]
        assert got[k]["illegal"] == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(talk))
        assert [(r["role"], r["text"]) for r in kept if r["conv_id"] == k] == turns


def test_missing_values_and_gaps(spark):
    rows = [(1, None, "user", "One."), (1, 2, None, None), (1, 9, "assistant", "Two."), (1, 9, "assistant", "Two."), (None, None, None, None)]
    turns = spark.createDataFrame(rows, TURN).withColumn("name", F.lit("extra"))
    got = {r["conv_id"]: tuple(r)[1:8] for r in conversations.repair_reports(turns, turns).collect()}
    assert got == {1: (6, 1, 1, 0, 3, 8, "KDKD"), None: (0, 1, 0, 0, 0, 4, "D")}
    assert conversations.repair_reports(turns.filter("false"), turns.filter("false")).collect() == []


def test_long_conversations_move_to_disk_and_span_batches(monkeypatch):
    monkeypatch.setattr(conversations, "IN_MEMORY", 100)
    monkeypatch.setattr(conversations, "_BLOCK", 64)
    n = 5001  # user and assistant in turn, and a last question without an answer
    codes = [4 if k % 2 == 0 else 8 for k in range(n)]
    rows = [("a", False, codes[k], 0, 0, "", "") for k in reversed(range(n))] + [("a", True, codes[k], 0, 0, "user" if k % 2 == 0 else "assistant", f"{k}.") for k in range(n)]
    batches = [pd.DataFrame(rows[k : k + 1000]) for k in range(0, len(rows), 1000)]
    edits = [e for found in conversations._edited(iter(batches)) for _, e in found if e]
    assert [e[0] for e in edits] == ["K"] * n + ["I"] and [e[2] for e in edits] == [f"{k}." for k in range(n)] + [""]
