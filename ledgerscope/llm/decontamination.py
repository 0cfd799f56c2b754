"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document can
only contain a window if it contains every shingle (short run of words) of
it, so one shingle is enough to find the candidates: the one that is rarest
in the corpus. Documents are joined with windows on that shingle, the place of
the shingle bounds where the window would lie, and the words there are
compared with those of the window.

Words are compared by 64-bit hashes; a window is taken for another one only
if all its word hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.bitmap import bitmap, maybe_in
from ledgerscope.llm.storage import discard, written
from ledgerscope.llm.words import ALPHANUMERIC, blocks, find_words, run_hashes, text_buffers

#: Words of a window, and words of the shingles that find candidates.
WINDOW_WORDS, SHINGLE_WORDS = 10, 3


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def windows(items: DataFrame, window_words: int, item_id: str, text: str) -> DataFrame:
    """Distinct windows of the items: words (their hashes), n, and item_ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            found = find_words(data, offsets, ALPHANUMERIC)
            which, words = [], []
            for i in range(len(batch)):
                own = found.hashes[found.first[i] : found.first[i + 1]]
                for at in range(max(min(len(own), 1), len(own) - window_words + 1)):
                    which.append(i)
                    words.append(own[at : at + window_words].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which, pa.int64())), pa.array(words, pa.binary())], ["item_id", "words"])

    rows = items.select(item_id, text)
    found = rows.mapInArrow(run, f"item_id {rows.schema[0].dataType.simpleString()}, words binary")
    return found.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).withColumn("n", F.expr("length(words) div 8"))


def _shingles_of(windows_: DataFrame, k: int) -> DataFrame:
    """One row for each shingle of a window: words, n, shingle, size, offset. Shorter windows are one shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(w.as_py(), np.uint64) for w in batch.column(0)]
            each = [run_hashes(w, np.array([0, len(w)]), min(k, len(w))) for w in rows]
            owner = np.repeat(np.arange(len(rows)), [len(h) for h, _ in each])
            sizes = np.array([min(k, len(w)) for w in rows], np.int32)
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), _signed(np.concatenate([h for h, _ in each] or none)), pa.array(sizes[owner]), pa.array(np.concatenate([at for _, at in each] or none))],
                ["words", "shingle", "size", "offset"],
            )

    return windows_.select("words").mapInArrow(run, "words binary, shingle long, size int, offset long")


def _occurrences(docs: DataFrame, text: str, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often shingles that may be in the bitmap occur in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            kept = [np.zeros(0, np.uint64)]
            for i, j in blocks(offsets):
                found = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC)
                for k in sizes:
                    hashes = run_hashes(found.hashes, found.first, k)[0]
                    kept.append(hashes[maybe_in(shared.value, hashes)])
            hashes, counts = np.unique(np.concatenate(kept), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(hashes), pa.array(counts)], ["shingle", "times"])

    found = docs.select(text).mapInArrow(run, "shingle long, times long")
    return found.groupBy("shingle").agg(F.sum("times").alias("times"))


def _candidates(docs: DataFrame, doc_id: str, text: str, bits: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """Per document its words and where anchors may be, each with the words around it."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"))
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("lead", pa.int64()), ("around", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            n_words, places, ends = [], [], [0]
            for i, j in blocks(offsets):
                found = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC)
                n_words.append(np.diff(found.first))
                own: list[list[dict]] = [[] for _ in range(j - i)]
                for k in sizes:
                    hashes, at = run_hashes(found.hashes, found.first, k)
                    hit = np.flatnonzero(maybe_in(shared.value, hashes))
                    owners = np.searchsorted(found.first, at[hit], side="right") - 1
                    for h, p, o in zip(hashes[hit].view(np.int64).tolist(), at[hit].tolist(), owners.tolist(), strict=True):
                        low, high = int(found.first[o]), int(found.first[o + 1])
                        start = max(low, p - reach)
                        around = found.hashes[start : min(high, p + reach)].tobytes()
                        own[o].append({"shingle": h, "at": p - low, "lead": p - start, "around": around})
                for x in own:
                    places += x
                    ends.append(len(places))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, place))
            counts = pa.array(np.concatenate(n_words) if n_words else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts, lists], ["doc_id", "text_key", "n_words", "places"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key binary, n_words long, places array<struct<shingle:long,at:long,lead:long,around:binary>>")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """What each document shares with benchmark items.

    Returns one row per row of docs: doc_id, text_key (MD5 of the text),
    n_words, n_hit (words inside an occurring window) and item_ids (sorted as
    text; items with an occurring window). An item of fewer than window_words
    words is one window. Null and empty texts, and texts without words, have
    no words and share nothing; items without words have no window. Items
    without an id mark words but are not listed. Rows with equal texts get
    equal results, whatever their ids.
    """
    index = written(windows(items, window_words, item_id, item_text), "benchmark-windows")
    shingles = written(_shingles_of(index, min(SHINGLE_WORDS, window_words)), "benchmark-shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())
    times = _occurrences(docs, text, bitmap(shingles, "shingle"), sizes)
    ranked = shingles.join(times, "shingle", "left").fillna(0, ["times"])
    rarest = ranked.groupBy("words").agg(F.min(F.struct("times", "shingle", "offset")).alias("anchor"))
    anchors = written(rarest.join(index, "words").select("anchor.shingle", "anchor.offset", "words", "n", "item_ids"), "benchmark-anchors")

    found = written(_candidates(docs, doc_id, text, bitmap(anchors, "shingle"), sizes, window_words), "document-anchors")
    discard(index, shingles)
    first = found.filter(F.size("places") > 0).dropDuplicates(["text_key"])
    places = first.select("text_key", "n_words", F.explode("places").alias("p")).select("text_key", "n_words", "p.*")
    start, length = F.col("at") - F.col("offset"), F.col("n")
    inside = (start >= 0) & (start + length <= F.col("n_words"))
    there = F.col("around").substr(((F.col("lead") - F.col("offset")) * 8 + 1).cast("int"), (length * 8).cast("int"))
    hits = places.join(anchors, "shingle").filter(inside & (there == F.col("words")))
    hits = hits.select("text_key", start.alias("from"), (start + length).alias("to"), "item_ids")

    # Windows overlap: count each word once, walking the windows from left to right.
    union = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct((a["sum"] + F.greatest(F.lit(0), s["to"] - F.greatest(a["upto"], s["from"]))).alias("sum"), F.greatest(a["upto"], s["to"]).alias("upto")),
        lambda a: a["sum"],
    )
    by_text = hits.groupBy("text_key").agg(F.collect_set(F.struct("from", "to")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("ids"))
    by_text = by_text.select(F.col("text_key").alias("k"), union.alias("n_hit"), F.array_sort(F.transform("ids", lambda i: i.cast("string"))).alias("item_ids"))
    joined = found.select("doc_id", "text_key", "n_words").join(by_text, F.col("text_key") == F.col("k"), "left")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
