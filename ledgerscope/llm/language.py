"""The language of web pages from several kinds of evidence.

Three kinds are fused by Bayes' rule. The text has a likelihood in each
language by its words and word beginnings. The language that the markup declares has
a likelihood learnt from how often declarations agree with texts. The prior
comes from other pages: those of the same host, smoothed by those with the
same address suffix, smoothed by all. Every prior is a grouped sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.storage import written
from ledgerscope.llm.words import ALPHANUMERIC, blocks, find_words, text_buffers

SLOT_BITS = 17
STEM_BYTES = 3
#: Labelled texts that the word statistics use at most.
SAMPLE_ROWS = 20_000
#: Pages that a wider group's share counts for in the prior of a narrower one.
WEIGHT = 5.0

_MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
_DECLARED = r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)"
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = find_words(data, offsets, ALPHANUMERIC, STEM_BYTES)
    shift = np.uint64(64 - SLOT_BITS)
    return np.stack([found.hashes >> shift, found.stems >> shift], 1).astype(np.int64), found.first


def fit_languages(texts: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id") -> tuple[list[str], np.ndarray]:
    """Languages in order and the log-likelihood of each word slot in each.

    Uses SAMPLE_ROWS rows at most, chosen by a hash of doc_id. Rows without
    a text or a language are left out.
    """
    rows = texts.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    chosen = rows.select(F.col(doc_id).alias("id")).filter("id is not null").orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(SAMPLE_ROWS).distinct()
    rows = rows.select(F.col(doc_id).alias("id"), F.col(language).alias("language"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for k, name in enumerate(batch.column(0).to_pylist()):
                slots, _ = _slots(data[offsets[k] : offsets[k + 1]], np.array([0, offsets[k + 1] - offsets[k]]))
                np.add.at(sums.setdefault(name, np.zeros(1 << SLOT_BITS, np.int64)), slots.ravel(), 1)
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(counts[used])], ["language", "slot", "n"])

    found = rows.select("language", "text").mapInArrow(run, "language string, slot long, n long")
    counts = found.groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((1 << SLOT_BITS, len(languages)), 0.5)
    for k, name in enumerate(languages):
        own = counts[counts["language"] == name]
        table[own["slot"].to_numpy(), k] += own["n"].to_numpy()
    return languages, np.log(table / table.sum(0)) if languages else table


def page_evidence(pages: DataFrame, model: tuple[list[str], np.ndarray], page_id: str, url: str, html: str) -> DataFrame:
    """Per page its host, address suffix, declared language, and the text's likelihoods, scaled to sum to 1."""
    languages, table = model
    shared = pages.sparkSession.sparkContext.broadcast(table)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), _DECLARED, 1))
    known = F.array(*[F.lit(x) for x in languages]).cast("array<string>")
    rows = pages.select(
        F.col(page_id).alias("page_id"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.when(F.array_contains(known, declared), declared).otherwise("").alias("declared"),
        F.regexp_replace(html, _MARKUP, " ").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(4))
            out = np.zeros((len(batch), len(languages)))
            for i, j in blocks(offsets):
                slots, first = _slots(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                filled = first[1:] > first[:-1]
                if filled.any():
                    out[i:j][filled] = np.add.reduceat(shared.value[slots].sum(1), first[:-1][filled], axis=0)
            out = np.exp(out - out.max(1, keepdims=True))
            out = np.maximum(out / out.sum(1, keepdims=True), 1e-9)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(list(out), pa.list_(pa.float64()))], ["page_id", "host", "suffix", "declared", "likely"])

    return rows.mapInArrow(run, f"page_id {rows.schema[0].dataType.simpleString()}, host string, suffix string, declared string, likely array<double>")


def identify(
    pages: DataFrame, model: tuple[list[str], np.ndarray], page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """The most probable language of every page.

    Returns one row per row of pages: page_id, host, declared, text_language
    (by the text alone), language and confidence (its probability). A page
    without text is judged by its markup and its host; one without an address
    shares the host ''. Repeated rows get equal results. Of equally probable
    languages the first in the alphabet is taken. Without any known language,
    language is null.
    """
    languages = model[0]
    if not languages:
        host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1))
        none = F.lit(None).cast("string")
        return pages.select(F.col(page_id).alias("page_id"), host.alias("host"), none.alias("declared"), none.alias("text_language"), none.alias("language"), F.lit(None).cast("double").alias("confidence"))
    found = written(page_evidence(pages, model, page_id, url, html), "page-evidence")
    each = range(len(languages))
    sums = [F.sum(F.col("likely")[k]) for k in each]
    total = lambda group: found.groupBy(*group).agg(F.array(*sums).alias("sums"), F.count(F.lit(1)).alias("n"))
    share = lambda sums, n, wider: F.transform(sums, lambda s, k: (s + WEIGHT * F.get(wider, k)) / (n + WEIGHT))

    numbers = lambda values: F.array(*[F.lit(float(v)) for v in values])
    spoken = [v or 0.0 for v in total([]).first()["sums"]]
    everywhere = numbers([(v + WEIGHT / len(languages)) / (sum(spoken) + WEIGHT) for v in spoken])
    suffixes = total(["suffix"]).select("suffix", share(F.col("sums"), F.col("n"), everywhere).alias("wider"))
    hosts = total(["host", "suffix"]).join(suffixes, "suffix").select(F.col("host").alias("h"), "sums", "n", "wider")
    # How likely a page of each language declares what this one does.
    claim = F.transform("sums", lambda s, k: (s + 0.5) / (F.get(numbers(spoken), k) + 0.5 * (len(languages) + 1)))
    claims = total(["declared"]).select(F.col("declared").alias("d"), claim.alias("claim"))

    rows = found.join(F.broadcast(claims), F.col("declared") == F.col("d")).join(hosts, F.col("host") == F.col("h"))
    # A page is no evidence about itself: its own part is taken out of its host's sums.
    prior = F.transform("sums", lambda s, k: (F.greatest(s - F.get("likely", k), F.lit(0.0)) + WEIGHT * F.get("wider", k)) / (F.col("n") - 1 + WEIGHT))
    joint = F.transform("likely", lambda p, k: p * F.get("claim", k) * F.get("prior", k))
    rows = rows.withColumn("prior", prior).withColumn("joint", joint)
    name = lambda values: F.element_at(F.array(*[F.lit(x) for x in languages]), F.array_position(values, F.array_max(values)).cast("int"))
    confidence = F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)
    return rows.select("page_id", "host", "declared", name(F.col("likely")).alias("text_language"), name(F.col("joint")).alias("language"), confidence.alias("confidence"))
