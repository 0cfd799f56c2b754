"""Finding credentials, and telling live ones from widely copied examples.

A scan finds candidates in every text: assigned passwords and keys, access
key ids, long hexadecimal strings, and long runs that mix digits with upper
and lower case. The hash of each candidate's value is then counted over the
whole corpus by distinct owners and repositories. A value that one owner has
in a few repositories looks live; one that several owners have, or that fills
many repositories of one, is an example that was copied. Mixed runs are
reported only where they look live.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.storage import written
from ledgerscope.llm.words import text_buffers

#: Kinds of candidates in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "mixed")
#: Most repositories of one owner in which a value still looks live.
FEW_REPOSITORIES = 10
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9])(?=[a-zA-Z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{20,}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_IS_HEX = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 102))
_IS_ALNUM = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90))


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (start, kind number, end, value) in code points, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    if mixed := [(m.start(), 3, m.end(), m[0]) for m in _MIXED.finditer(text)]:
        # A run stays if no other span that starts before its end reaches beyond its start.
        starts = sorted(a for a, *_ in found)
        reach = [0, *accumulate((b for _, _, b, _ in sorted(found)), max)]
        found += [x for x in mixed if reach[bisect_left(starts, x[2])] <= x[0]]
    return sorted(found)


def _places_of(raw: bytes, name: bytes) -> Iterator[int]:
    at = raw.find(name)
    while at >= 0:
        yield at
        at = raw.find(name, at + 1)


def _long_runs(inside: np.ndarray, length: int) -> np.ndarray:
    """Even places in runs of at least `length` bytes; each such run has one at least."""
    half = inside[::2]
    n = len(half) - length // 2 + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    all_ = half[:n].copy()
    for k in range(1, length // 2):
        all_ &= half[k : k + n]
    return np.flatnonzero(all_) * 2


def _worth_reading(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts that can hold a candidate, found without reading them one by one."""
    raw = data.tobytes()
    lower = raw.lower()
    places = [p for name in _NAMES for p in _places_of(lower, name)] + list(_places_of(raw, b"AKIA"))
    mixed = _long_runs(_IS_ALNUM[data], 20)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    mixed = mixed[digits[np.minimum(mixed + 64, len(data))] > digits[np.maximum(mixed - 64, 0)]]
    every = np.concatenate([np.array(places, np.int64), _long_runs(_IS_HEX[data], 16), mixed])
    return np.unique(np.searchsorted(offsets, every, side="right") - 1)


def scan(docs: DataFrame, doc_id: str, text: str, owner: str) -> DataFrame:
    """doc_id, owner, text_key (MD5 of the text) and the found candidates of every row."""
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(owner).alias("owner"), F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"), F.col(text).alias("text")
    )
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value_key", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3)
            data, offsets = text_buffers(texts)
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for k in _worth_reading(data, offsets).tolist():
                for start, kind, end, value in find_candidates(texts[k].as_py() or ""):
                    found[k].append({"start": start, "kind": kind, "end": end, "value_key": hashlib.md5(value.encode()).digest()})
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(span))], ["doc_id", "owner", "text_key", "found"])

    kinds = [f.dataType.simpleString() for f in rows.schema]
    return rows.mapInArrow(run, f"doc_id {kinds[0]}, owner {kinds[1]}, text_key binary, found array<struct<start:long,kind:int,end:long,value_key:binary>>")


def secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The credentials of every text.

    Returns one row per row of docs: doc_id and `spans`, an array of (start,
    kind, end, owners, repositories) in order, with places in code points, the
    end exclusive, and the numbers of distinct owners and repositories whose
    texts hold the value. A null text holds nothing. A null owner counts as one owner.
    Repeated rows get equal results and count once.
    """
    if repository != doc_id:
        docs = docs.withColumn(owner, F.struct(F.col(owner).alias("owner"), F.col(repository).alias("repository")))
    found = written(scan(docs, doc_id, text, owner), "secret-candidates")
    some = found.filter(F.size("found") > 0)
    holder = (F.col("owner"), F.col("doc_id")) if repository == doc_id else (F.col("owner.owner"), F.col("owner.repository"))
    held = some.select(F.explode("found.value_key").alias("value_key"), F.struct(holder[0]).alias("o"), F.struct(holder[1]).alias("r")).distinct()
    by_owner = held.groupBy("value_key", "o").agg(F.count(F.lit(1)).alias("n"))
    counts = by_owner.groupBy("value_key").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    spans = some.dropDuplicates(["text_key"]).select("text_key", F.explode("found").alias("f")).select("text_key", "f.*").join(counts, "value_key")
    live = (F.col("owners") == 1) & (F.col("repositories") <= FEW_REPOSITORIES)
    listed = spans.filter((F.col("kind") < 3) | live)
    texts = listed.groupBy(F.col("text_key").alias("k")).agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("spans"))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,owners:long,repositories:long>>")
    return found.join(texts, F.col("text_key") == F.col("k"), "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
