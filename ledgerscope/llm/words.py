"""Words of whole texts as 64-bit hashes, computed a batch of texts at a time.

Spark hands a task its texts as Arrow batches. The functions here work on the
UTF-8 bytes of a batch with numpy, so no Python object is made for a word.
Word characters are chosen by byte, which is exact for the patterns used in
this package because they treat every non-ASCII character alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(is_word: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit value for each byte, with fold_case one for both cases of A-Z, 0 outside words."""
    codes = np.arange(256)
    folded = np.where(fold_case & (codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where(is_word, mixed(folded.astype(np.uint64) + np.uint64(0x51A9)), np.uint64(0))


def _word_bytes(separators: list[tuple[int, int]]) -> np.ndarray:
    is_word = np.ones(256, dtype=bool)
    for low, high in separators:
        is_word[low : high + 1] = False
    return is_word


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words."""

    is_word: np.ndarray
    values: np.ndarray

    @staticmethod
    def split_at(*separators: tuple[int, int], fold_case: bool = True) -> WordRule:
        is_word = _word_bytes(list(separators))
        return WordRule(is_word, _byte_values(is_word, fold_case))


#: Runs of anything but ASCII white space.
SPACED = WordRule.split_at((0x20, 0x20), (0x09, 0x0D))
#: The same, telling upper from lower case.
SPACED_EXACT = WordRule.split_at((0x20, 0x20), (0x09, 0x0D), fold_case=False)
#: Runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = WordRule.split_at((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, kept between calls up to the block size."""
    if len(_powers["up"]) > n:
        return _powers["up"], _powers["down"]
    size = max(n, BLOCK_BYTES) + 1
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if size <= 4 * BLOCK_BYTES:
        _powers["up"], _powers["down"] = tables
    return tables[0], tables[1]


@dataclass
class Words:
    """The words of some texts: text i has words first[i] up to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words within a text, and first shingle of each text.

        A text with fewer words, but not none, has one shingle of all its words.
        """
        return shingle_hashes(self.hashes, self.first, k)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes together, each with one text at least."""
    n, i = len(offsets) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j
        i = j


def word_edges(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts data[offsets[i]:offsets[i + 1]] start and end."""
    inside = rule.is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[edges] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule, stem_bytes: int = 0) -> Words:
    """All words of the texts data[offsets[i]:offsets[i + 1]], with A-Z read as a-z unless the rule tells them apart.

    With stem_bytes, each word is also hashed by its first so many bytes.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, np.zeros(0, np.uint64))
    starts, ends = word_edges(data, offsets, rule)
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.values[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    stems = hashes
    if stem_bytes:
        stems = mixed((sums[np.minimum(ends, starts + stem_bytes)] - sums[starts]) * down[starts] + np.uint64(stem_bytes))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, stems)


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of k words in a row within each text; see Words.shingles."""
    counts = np.diff(first)
    size = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(size)])
    n = max(0, len(words) - k + 1)
    runs = np.zeros(len(words), np.uint64)
    for j in range(k):
        runs[:n] += words[j : j + n] * _place(j)
    where = np.repeat(first[:-1] - at[:-1], size) + np.arange(at[-1])
    out = runs[where]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[first[i] : first[i + 1]]
        out[at[i]] = np.uint64(len(own)) + sum((own[j : j + 1] * _place(j) for j in range(len(own))), np.zeros(1, np.uint64))[0]
    return mixed(out), at


def _place(j: int) -> np.uint64:
    """The odd factor of the word at place j of a shingle."""
    return np.uint64((0xD6E8FEB86659FD93 * (2 * j + 1) ^ (j << 17)) & 0xFFFFFFFFFFFFFFFF | 1)


def run_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of exactly k words within a text, and the place of each run's first word."""
    counts = np.maximum(np.diff(first) - k + 1, 0)
    shift = first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]])
    at = np.repeat(shift, counts) + np.arange(counts.sum())
    runs = np.full(len(at), k, np.uint64)
    for j in range(k):
        runs += words[at + j] * _place(j)
    return mixed(runs), at
