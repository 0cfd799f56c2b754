"""Quality scores by a factorisation machine.

A text is described by its hashed words, by statistics of its structure
(letter case, punctuation, repetition, lines), by its length, and by metadata
in numbers; all but the words are cut into steps. A word that is repeated is
one feature with a larger value. The machine gives every feature a weight and a
short vector, and every pair of features the product of its vectors. The sum
over all pairs follows from the sum of the vectors and the sum of their
squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerscope.llm.labelled import fit
from ledgerscope.llm.words import SPACED, blocks, find_words, text_buffers

WORD_BITS = 15
RANK = 6
STEPS = 24
MOST_METADATA = 8
#: Labelled documents that training uses at most.
SAMPLE_ROWS = 10_000
EPOCHS, BATCH, RATE, DECAY = 12, 64, 0.08, 2e-4

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "mark": np.isin(_BYTES, [ord(c) for c in "!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~"]),
    "stop": np.isin(_BYTES, [ord(c) for c in ".,"]),
    "line": _BYTES == 10,
}
N_STATISTICS = len(_CLASSES) + 4


def _described(texts: pa.Array, metadata: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges i to j of texts: word features, their values, the first of each text, and the features of statistics and metadata.

    metadata has a row of numbers for each text, with NaN for null. The values of a text's words have a length of 1.
    """
    data, offsets = text_buffers(texts)
    for i, j in blocks(offsets):
        own, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        words = find_words(own, at, SPACED)
        counts, size = np.diff(words.first), np.diff(at)
        shares = []
        for chosen in _CLASSES.values():
            upto = np.concatenate([[0], np.cumsum(chosen[own], dtype=np.int64)])
            shares.append((upto[at[1:]] - upto[at[:-1]]) / np.maximum(size, 1))
        owner = np.repeat(np.arange(j - i), counts)
        different = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
        distinct = np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=j - i)
        same = np.zeros(len(owner))
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        some = np.maximum(counts, 1)
        shares += [distinct / some, np.bincount(owner, same, minlength=j - i) / some]
        steps = [np.minimum(np.ceil(np.sqrt(s) * (STEPS - 1)), STEPS - 1) for s in shares]
        steps += [np.minimum(np.log2(size + 1), STEPS - 1), np.minimum(size / some, STEPS - 1)]
        known = np.minimum(1 + np.log2(np.abs(metadata[i:j]) + 1), STEPS - 1)
        steps = np.concatenate([np.stack(steps, 1), np.where(np.isnan(known), 0, known)], 1).astype(np.int64)
        features = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        features, times = np.unique(owner << WORD_BITS | features, return_counts=True)
        first = np.searchsorted(features, np.arange(j - i + 1) << WORD_BITS)
        values = times / np.sqrt(np.bincount(features >> WORD_BITS, times**2.0, minlength=j - i))[features >> WORD_BITS]
        yield i, j, features & (1 << WORD_BITS) - 1, values, first, steps + (1 << WORD_BITS) + np.arange(steps.shape[1]) * STEPS


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values[first[i]:first[i + 1]], along the first axis."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    filled = first[1:] > first[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, first[:-1][filled], axis=0)
    return out


def _forward(words: np.ndarray, values: np.ndarray, first: np.ndarray, steps: np.ndarray, weights: np.ndarray, vectors: np.ndarray, bias: float):
    """Scores before the logistic function, and the vector sum of each text. Features other than words have the value 1."""
    total = _sums(vectors[words] * values[:, None], first) + vectors[steps].sum(1)
    squares = _sums((vectors**2).sum(1)[words] * values**2, first) + (vectors**2).sum(1)[steps].sum(1)
    linear = _sums(weights[words] * values, first) + weights[steps].sum(1)
    return bias + linear + 0.5 * ((total**2).sum(1) - squares), total


def train(rows: pa.Table) -> dict[str, np.ndarray]:
    """Adaptive gradient steps over small batches of the rows (text, label, metadata) in their order."""
    labels, texts = rows["label"].to_numpy().astype(float), []
    for i, j, words, values, first, steps in _described(rows["text"], _numbers(rows["metadata"])):
        texts += [(words[first[k] : first[k + 1]], steps[k], values[first[k] : first[k + 1]]) for k in range(j - i)]
    n_steps = len(texts[0][1])
    n_features = (1 << WORD_BITS) + n_steps * STEPS
    random = np.random.default_rng(3)
    weights, vectors = np.zeros(n_features), random.normal(0, 0.01, (n_features, RANK))
    seen_w, seen_v = np.full(n_features, 1e-3), np.full((n_features, RANK), 1e-3)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias = np.log(share / (1 - share))
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            words = np.concatenate([texts[k][0] for k in own])
            first = np.concatenate([[0], np.cumsum([len(texts[k][0]) for k in own])])
            steps = np.stack([texts[k][1] for k in own])
            values = np.concatenate([texts[k][2] for k in own])
            score, total = _forward(words, values, first, steps, weights, vectors, bias)
            error = (1 / (1 + np.exp(-np.clip(score, -35, 35))) - labels[own]) / len(own)
            features = np.concatenate([words, steps.ravel()])
            owner = np.concatenate([np.repeat(np.arange(len(own)), np.diff(first)), np.repeat(np.arange(len(own)), n_steps)])
            x = np.concatenate([values, np.ones(steps.size)])
            used, where = np.unique(features, return_inverse=True)
            pull = error[owner] * x
            slope_w = np.bincount(where, pull) + DECAY * weights[used]
            # d/dv of the pair sum: x * (total - v * x)
            slope_v = np.stack([np.bincount(where, pull * total[owner, f]) for f in range(RANK)], 1)
            slope_v -= np.bincount(where, pull * x)[:, None] * vectors[used]
            slope_v += DECAY * vectors[used]
            seen_w[used] += slope_w**2
            seen_v[used] += slope_v**2
            weights[used] -= RATE * slope_w / np.sqrt(seen_w[used])
            vectors[used] -= RATE * 0.3 * slope_v / np.sqrt(seen_v[used])
            bias -= RATE * error.sum()
    return {"weights": weights, "vectors": vectors, "bias": np.array([bias])}


def _numbers(metadata: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list of numbers for each row as a table, with NaN for null."""
    return np.array([[np.nan if x is None else x for x in row] for row in metadata.to_pylist()], float).reshape(len(metadata), -1)


def scores(texts: pa.Array, metadata: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """The probability of label 1 for each text."""
    out = np.zeros(len(texts))
    for i, j, words, values, first, steps in _described(texts, metadata):
        out[i:j] = _forward(words, values, first, steps, model["weights"], model["vectors"], model["bias"][0])[0]
    return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def fit_quality(sample: DataFrame) -> dict[str, np.ndarray]:
    """A model from a sample made by labelled_sample(). Without rows, every text scores 0.5."""
    n_features = (1 << WORD_BITS) + (N_STATISTICS + MOST_METADATA) * STEPS
    return fit(sample, train) or {"weights": np.zeros(n_features), "vectors": np.zeros((n_features, RANK)), "bias": np.zeros(1)}


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text", into: str = "quality", metadata: Sequence[str] = ()) -> DataFrame:
    """Add the quality (0 to 1) of every whole text as the last column `into`.

    metadata: the numeric columns, at most MOST_METADATA, that the sample was
    made with, in the same order; a null is a value of its own. A null text
    scores like an empty one. Rows with equal texts and metadata score alike.
    An existing column named `into` is replaced.
    """
    rest = [c for c in docs.columns if c != into]
    rows = docs.select(*[f"`{c}`" for c in rest])
    schema = StructType([*rows.schema, StructField(into, DoubleType())])
    names = rows.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [batch.column(names.index(c)).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in metadata]
            values = scores(batch.column(names.index(text)), np.stack(numbers, 1) if numbers else np.zeros((len(batch), 0)), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*names, into])

    return rows.mapInArrow(run, schema)
