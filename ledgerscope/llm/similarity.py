"""Near-duplicate texts by a grouped prefix join on word shingles.

Two sets of shingles can only be as similar as asked if they share one of the
first shingles of each, in an order common to all sets. Shingles that are
frequent in the corpus come last in that order, so the first ones (the
prefix) lead to few other sets. Sets of the same prefix and size form a
group. Groups that share a shingle are compared by size and by the place of
the shingle; what is left is expanded to the groups' members, whose whole
sets are compared.

A shingle that many sets share makes a crowd, such as a page copied with small
changes. The sets of a crowd travel to one place, or in parts to several, and
are compared there by matrix products; only enough links to hold each component
together come back, never all pairs.

Shingles are compared by hashes of 64 bits, and of 40 bits within two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.bitmap import bitmap, maybe_in
from ledgerscope.llm.components import components, joined
from ledgerscope.llm.storage import discard, written
from ledgerscope.llm.words import SPACED, blocks, find_words, mixed, text_buffers

#: Cells of the table of shingle frequencies that every task holds.
CELL_BITS, SLICE_BITS = 22, 18
#: A shingle with more sets makes a crowd; a crowd is compared in parts of about so many sets.
CROWD, PART = 32, 2048


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    data, offsets = text_buffers(texts)
    for i, j in blocks(offsets):
        hashes, first = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], SPACED).shingles(k)
        for x in range(j - i):
            own = np.sort(hashes[first[x] : first[x + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _set_key(own: np.ndarray) -> int:
    """A hash of a whole set, signed for Spark."""
    return int(mixed(np.array([own.sum() + np.uint64(len(own))]))[0].view(np.int64)) if len(own) else 0


def frequencies(docs: DataFrame, text: str, k: int) -> np.ndarray:
    """How frequent the shingles of each cell are: 0 for ordinary cells, then by powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            for own in _sets(batch.column(0), k):
                np.add.at(total, _cells(own), 1)
        slices = np.minimum(total, 65535).astype("<u2").reshape(-1, 1 << SLICE_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int64()), pa.array([s.tobytes() for s in slices], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[s] = sums.get(s, 0) + np.frombuffer(counts.as_buffer(), "<u2").astype("<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    schema = "slice long, counts binary"
    slices = docs.select(text).mapInArrow(count, schema).repartition(1 << (CELL_BITS - SLICE_BITS), "slice").mapInArrow(add, schema)
    total = np.zeros((1 << (CELL_BITS - SLICE_BITS), 1 << SLICE_BITS), np.float32)
    for row in slices.toLocalIterator():
        total[row["slice"]] = np.frombuffer(bytes(row["counts"]), "<i8")
    mean = float(total.mean(dtype=np.float64))
    ordinary = mean + 4 * mean**0.5 + 8
    return np.maximum(np.floor(np.log2(np.maximum(total.ravel(), 1) / np.float32(ordinary))) + 1, 0).astype(np.uint8)


def shingle_sets(docs: DataFrame, doc_id: str, text: str, k: int, percent: int) -> DataFrame:
    """Per document doc_id, n (shingles), set_key, group_key and prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies(docs, text, k))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, groups, prefixes = [], [], [], []
            for own in _sets(batch.column(1), k):
                n = len(own)
                order = np.argsort(shared.value[_cells(own)], kind="stable")
                prefix = own[order[: n + (-percent * n) // 100 + 1]] if n else own
                sizes.append(n)
                keys.append(_set_key(own))
                groups.append(_set_key(np.append(prefix, np.uint64(n))))
                prefixes.append(prefix.view(np.int64))
            lists = pa.ListArray.from_arrays(np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32), np.concatenate(prefixes or [np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(groups, pa.int64()), lists], ["doc_id", "n", "set_key", "group_key", "prefix"])

    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, n long, set_key long, group_key long, prefix array<long>")


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """All columns of a partition as arrays."""
    rows = list(batches)
    return [np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in rows]) for c in range(rows[0].num_columns)] if rows else []


def _groups(sets: DataFrame) -> DataFrame:
    """One row of each group: group_key, n, prefix and members, the number of its different sets.

    Most groups have one row only. Those rows stay where they are; only the others
    travel, and each task sends one row of equal ones at most.
    """
    repeated = sets.groupBy("group_key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    shared = sets.sparkSession.sparkContext.broadcast(bitmap(repeated, "group_key"))

    @F.pandas_udf("boolean")
    def maybe(keys: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(shared.value, keys.to_numpy().view(np.uint64)))

    several = maybe("group_key")
    alone = sets.filter(~several).select("group_key", "n", "prefix", F.lit(1).cast("long").alias("members"))
    members = sets.filter(several).groupBy("group_key", "set_key").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    return alone.union(members.groupBy("group_key").agg(F.first("n"), F.first("prefix"), F.count(F.lit(1))))


def _shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rows (shingle, group_key, n, at, size) that have a partner of fitting size; size counts the sets in the groups with the shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if columns:
            order = np.lexsort((columns[2], columns[0]))
            shingle, key, n, at, members = (c[order] for c in columns)
            fits = (shingle[1:] == shingle[:-1]) & (100 * n[:-1] >= percent * n[1:])
            kept = np.concatenate([[False], fits]) | np.concatenate([fits, [False]])
            shingle, key, n, at, members = (c[kept] for c in (shingle, key, n, at, members))
            _, place = np.unique(shingle, return_inverse=True)
            size = np.bincount(place, members).astype(np.int64)[place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (shingle, key, n, at, size)], ["shingle", "group_key", "n", "at", "size"])

    rows = _groups(sets).select("group_key", "n", "members", F.posexplode("prefix").alias("at", "shingle"))
    rows = rows.select("shingle", "group_key", "n", F.col("at").cast("long").alias("at"), "members")
    return rows.repartition("shingle").mapInArrow(run, "shingle long, group_key long, n long, at long, size long")


def _pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a shingle and that size and place allow to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if not columns:
            return
        order = np.lexsort((columns[1], columns[2], columns[0]))
        shingle, key, n, at = (c[order] for c in columns)
        left, gap, found = np.arange(len(shingle)), 1, []
        while len(left):
            left = left[left + gap < len(shingle)]
            left = left[(shingle[left] == shingle[left + gap]) & (100 * n[left] >= percent * n[left + gap])]
            right = left + gap
            # If this is the pair's first common shingle, the shorter rest bounds what they share.
            rest = 1 + np.minimum(n[left] - at[left] - 1, n[right] - at[right] - 1)
            good = (key[left] != key[right]) & ((100 + percent) * rest >= percent * (n[left] + n[right]))
            found.append(np.stack([key[left[good]], key[right[good]]], 1))
            gap += 1
        pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return lists.select("shingle", "set_key", "n", "at").repartition("shingle").mapInArrow(run, "a long, b long").distinct()


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).reshape(-1, 5)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, 3:] = raw
    return out.view(np.uint64).ravel()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    places = [[np.searchsorted(common, own[np.isin(own, common, assume_unique=True)]) for own in side] for side in (left, right)]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(common), 2048):
        sides = []
        for side in places:
            rows = np.zeros((len(side), 2048), np.float32)
            for k, own in enumerate(side):
                rows[k, own[np.searchsorted(own, low) : np.searchsorted(own, low + 2048)] - low] = 1
            sides.append(rows)
        out += sides[0] @ sides[1].T
    return out


def _crowd_links(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets of each crowd.

    crowds: shingle, set_key and parts, the number of parts of the crowd.
    """
    part = F.pmod(F.xxhash64("set_key"), F.col("parts"))
    rows = crowds.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = rows.select("shingle", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "set_key").join(sets, "set_key")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, parts = rows["set_key"].to_numpy(), rows["part"].to_numpy()
        own = [_unpacked(s) for s in rows["shingles"]]
        n = np.array([len(s) for s in own])
        left, right = np.flatnonzero(parts == rows["i"].iloc[0]), np.flatnonzero(parts == rows["j"].iloc[0])
        label = np.arange(len(keys))
        for at in range(0, len(left), 512):
            some = left[at : at + 512]
            if len(right):
                both = _overlaps([own[k] for k in some], [own[k] for k in right])
                a, b = np.nonzero(100 * both >= percent * (n[some][:, None] + n[right][None, :] - both))
                label = joined(some[a], right[b], label)
        linked = label != np.arange(len(keys))
        return pd.DataFrame({"a": keys[linked], "b": keys[label[linked]]})

    return rows.groupBy("shingle", "i", "j").applyInPandas(run, "a long, b long")


def _whole_sets(docs: DataFrame, text: str, k: int, wanted: DataFrame) -> DataFrame:
    """set_key and shingles (40 bits of each hash) of the sets whose keys are wanted, and of a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, "set_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, bytes] = {}
            for own in _sets(batch.column(0), k):
                key = _set_key(own)
                if key not in found and maybe_in(shared.value, np.array([key]).view(np.uint64))[0]:
                    found[key] = own.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes() if len(own) else b""
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["set_key", "shingles"])

    return docs.select(text).mapInArrow(run, "set_key long, shingles binary").dropDuplicates(["set_key"])


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = _unpacked(x.as_buffer()), _unpacked(y.as_buffer())
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of texts whose shingle sets have a Jaccard similarity of percent / 100 or more.

    Returns one row per row of docs: doc_id, n_shingles and component_id, the
    smallest doc_id that links reach, its own included. A text of fewer than
    shingle_words words is one shingle; a null text and one without words have none
    and link with nothing. Equal sets always link. A null doc_id takes part in
    links but is never a component's smallest id unless it is alone.
    """
    prefixes = written(shingle_sets(docs, doc_id, text, shingle_words, percent), "shingle-sets")
    rows = written(prefixes.select("doc_id", "n", "set_key", "group_key"), "set-keys")
    shared = written(_shared_shingles(prefixes.filter("n > 0"), percent), "shared-shingles")
    discard(prefixes)
    members = rows.filter("n > 0").select("group_key", "set_key", "n").distinct()
    crowded = members.groupBy("group_key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # The members of one group are candidates of each other, as if they shared a shingle of their own.
    within = members.join(crowded, "group_key").select(F.col("group_key").alias("shingle"), "set_key", "n", F.lit(0).cast("long").alias("at"), "size")
    lists = written(shared.join(members.drop("n"), "group_key").select("shingle", "set_key", "n", "at", "size").union(within), "candidate-lists")
    crowds = lists.filter(F.col("size") > CROWD).select("shingle", "set_key", F.ceil(F.col("size") / PART).alias("parts"))
    pairs = written(_pairs(lists.filter(F.col("size") <= CROWD), percent), "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).union(crowds.select("set_key")).distinct()
    # The sets are shuffled once, by their keys, and all joins below read that shuffle.
    sets = _whole_sets(docs, text, shingle_words, wanted)
    links = written(_alike(pairs, sets, percent).union(_crowd_links(crowds, sets, percent)), "similar-sets")
    discard(shared, lists, pairs)
    labels = components(links)
    found = rows.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(labels, F.col("set_key") == F.col("node"), "left")
    found = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component"))
    smallest = found.filter("component is not null").groupBy(F.col("component").alias("c")).agg(F.min("doc_id").alias("least"))
    out = found.join(smallest, F.col("component") == F.col("c"), "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
    out = written(out, "similar-texts")
    discard(rows, links)
    return out
