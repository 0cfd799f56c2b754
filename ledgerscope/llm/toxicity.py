"""Toxicity scores by FTRL-proximal logistic regression over hashed n-grams.

Features are the words, word pairs and pairs with one word skipped that occur
in a text, hashed into a fixed number of slots. A word also counts by its
first letters, which the inflected forms of an insult share. Training keeps a learning
rate per slot and an L1 penalty that leaves most weights at exactly zero, so
the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerscope.llm.labelled import fit
from ledgerscope.llm.words import ALPHANUMERIC, Words, blocks, find_words, text_buffers

SLOT_BITS = 20
STEM_BYTES = 4
#: Labelled documents that training uses at most.
SAMPLE_ROWS = 10_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 3.0, 1.0, 6.0, 0.0


def _slots(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots and the text each belongs to, with repeats."""
    words, first = found.hashes, found.first
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    shift = np.uint64(64 - SLOT_BITS)
    slots, owners = [words >> shift, found.stems >> shift], [owner, owner]
    for gap, factor in ((1, 0x9DDFEA08EB382D69), (2, 0xC2B2AE3D27D4EB4F)):
        pair = (words[:-gap] * np.uint64(factor)) ^ (words[gap:] * np.uint64(0x165667B19E3779F9))
        together = owner[:-gap] == owner[gap:]
        slots.append(pair[together] >> shift)
        owners.append(owner[gap:][together])
    return np.concatenate(slots).astype(np.int64), np.concatenate(owners)


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct slots of each text."""
    data, offsets = text_buffers(texts)
    for i, j in blocks(offsets):
        words = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC, STEM_BYTES)
        slots, owners = _slots(words)
        pairs = np.unique(owners << SLOT_BITS | slots)
        edges = np.searchsorted(pairs, np.arange(j - i + 1) << SLOT_BITS)
        yield from (pairs[edges[k] : edges[k + 1]] & ((1 << SLOT_BITS) - 1) for k in range(j - i))


def train(rows: pa.Table) -> dict[str, np.ndarray]:
    """FTRL-proximal over the rows (text, label) in their order, several times."""
    features, labels = list(_features(rows["text"])), rows["label"].to_numpy()
    n_slots = 1 << SLOT_BITS
    z, squares = np.zeros(n_slots), np.zeros(n_slots)
    bias, bias_squares = 0.0, 0.0
    for _ in range(EPOCHS):
        for slots, label in zip(features, labels, strict=True):
            zs, ns = z[slots], squares[slots]
            root = np.sqrt(ns)
            w = np.where(np.abs(zs) <= L1, 0.0, (np.sign(zs) * L1 - zs) / ((BETA + root) / ALPHA + L2))
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            rate = (np.sqrt(ns + gradient * gradient) - root) / ALPHA
            z[slots] = zs + gradient - rate * w
            squares[slots] = ns + gradient * gradient
            bias_squares += gradient * gradient
            bias -= ALPHA * gradient / (BETA + np.sqrt(bias_squares))
    w = np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares)) / ALPHA + L2))
    kept = np.flatnonzero(w)
    return {"slots": kept, "weights": w[kept], "bias": np.array([bias])}


def scores(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    """The probability of label 1 for each text."""
    data, offsets = text_buffers(texts)
    weights = np.zeros(1 << SLOT_BITS)
    weights[model["slots"]] = model["weights"]
    total = np.full(len(texts), model["bias"][0])
    for i, j in blocks(offsets):
        words = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], ALPHANUMERIC, STEM_BYTES)
        slots, owners = _slots(words)
        hit = weights[slots] != 0
        pairs = np.unique(owners[hit] << SLOT_BITS | slots[hit])  # a feature counts once for a text
        total[i:j] += np.bincount(pairs >> SLOT_BITS, weights[pairs & ((1 << SLOT_BITS) - 1)], minlength=j - i)
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit_toxicity(sample: DataFrame) -> dict[str, np.ndarray]:
    """A model from a sample made by labelled_sample(). Without rows, every text scores 0."""
    none = {"slots": np.zeros(0, np.int64), "weights": np.zeros(0), "bias": np.array([-35.0])}
    return fit(sample, train) or none


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the toxicity (0 to 1) of every whole text as the last column `into`.

    A null text scores like an empty one, by the model's bias alone. Equal
    texts score alike. An existing column named `into` is replaced.
    """
    rest = [c for c in docs.columns if c != into]
    rows = docs.select(*[f"`{c}`" for c in rest])
    names = rows.schema.names
    schema = StructType([*rows.schema, StructField(into, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scores(batch.column(names.index(text)), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*names, into])

    return rows.mapInArrow(run, schema)
