"""Token ids of a corpus in compact files.

Ids are ranked by how often they occur in the corpus, so frequent ones get
small numbers. A document's ranks are stored in as many bytes as each needs,
low byte first; control bytes, kept apart from them, hold the lengths of four
ranks each. Both ways numpy looks up whole arrays in tables.

The tokenizer reads each different run of non-space characters once as long
as it stays in a table of fixed size; white space never belongs to a token of
the vocabularies this module is for.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.llm.storage import discard, shared_path, written
from ledgerscope.llm.words import SPACED_EXACT, blocks, mixed, text_buffers, word_edges

#: Slots of the table of runs, and how many of them a run may take.
SLOT_BITS, WAYS = 21, 4
#: The longest run (in bytes) and the most ids that the table holds.
RUN_BYTES, WIDTH = 15, 8
#: Ids that are packed or unpacked at once, on average.
BLOCK_IDS = 1 << 18

_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4)) & 3) + 1).astype(np.uint8)
#: By length of a run, which of the 16 bytes at its start belong to it.
_OWN = np.where(np.arange(16) < np.arange(RUN_BYTES + 1)[:, None], 255, 0).astype(np.uint8).view("<u8")


class RunEncoder:
    """Encodes texts run by run, and remembers the ids of short runs seen before.

    A slot of the table holds all bytes of its run and their number, so only
    equal runs share ids. A run keeps its slot; frequent runs come early.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self.lower = '"Lowercase"' in json.dumps(settings.get("normalizer"))
        self.runs = np.zeros((1 << SLOT_BITS, 2), np.uint64)
        self.counts = np.zeros(1 << SLOT_BITS, np.uint8)
        self.ids = np.zeros((1 << SLOT_BITS, WIDTH), np.uint32)
        suffix, vocabulary = settings["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        #: Whether each id ends a word, if the vocabulary tells.
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.marks = {ord(c): self._placed([c])[0][0] for c in ",."}

    def _placed(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs, and where those of each start. Runs are encoded as one text and told apart by place."""
        found = self.tokenizer.encode(" ".join(runs), add_special_tokens=False)
        starts = np.cumsum([0] + [len(r) + 1 for r in runs])
        at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
        return np.array(found.ids, np.uint32), np.searchsorted(at, starts)

    def _closed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for runs of letters. Each is one word as a rule, so the ids that end words tell them apart.

        This spares the tokenizer the places of all ids. With more words than runs, places decide.
        """
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        edges = np.flatnonzero(self.closing[ids]) + 1
        return (ids, np.concatenate([[0], edges])) if len(edges) == len(words) else self._placed(words)

    def _ids(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all runs, where those of each start, and how many they are."""
        letters = np.array([r.isalpha() for r in runs], bool)
        ids, edges = self._closed([r for r in runs if r.isalpha()])
        other_ids, other_edges = self._placed([r for r in runs if not r.isalpha()])
        first, counts = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
        first[letters], counts[letters] = edges[:-1], np.diff(edges)
        first[~letters], counts[~letters] = len(ids) + other_edges[:-1], np.diff(other_edges)
        return np.concatenate([ids, other_ids]), first, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts data[offsets[i]:offsets[i + 1]], each followed by end_id, and where each text's ids start."""
        texts = np.arange(len(offsets))
        if not len(data):
            return np.full(len(offsets) - 1, end_id, np.uint32), texts
        if self.lower:  # the tokenizer ignores case, so the table may too
            data = data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)
        starts, ends = word_edges(data, offsets, SPACED_EXACT)
        # A comma or full stop after a letter or digit is a token of its own; the run ends before it.
        last = data[ends - 1]
        marked = (ends - starts > 1) & _ALNUM[data[np.maximum(ends - 2, 0)]] & ((last == ord(",")) | (last == ord(".")))
        ends = ends - marked
        runs = _keys(data, starts, ends - starts)
        slots = (mixed(runs[:, 0] ^ mixed(runs[:, 1])) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missing = self._find(slots, runs)
        counts = self.counts[slots].astype(np.int64)
        raw, index = data.tobytes(), {}
        which = np.array([index.setdefault(raw[a:b], len(index)) for a, b in zip(starts[missing].tolist(), ends[missing].tolist(), strict=True)], np.int64)
        new_ids, new_first, new_counts = self._ids([run.decode("utf-8", "replace") for run in index])
        own = counts[missing] = new_counts[which]
        total = counts + marked
        at = np.concatenate([[0], np.cumsum(total)])
        out = self.ids.ravel().take(np.repeat(slots * WIDTH - at[:-1], total) + np.arange(at[-1]), mode="clip")
        before = np.cumsum(own) - own
        places = np.arange(own.sum())
        out[np.repeat(at[missing] - before, own) + places] = new_ids[np.repeat(new_first[which] - before, own) + places]
        for mark, mark_id in self.marks.items():
            out[at[1:][marked & (last == mark)] - 1] = mark_id
        if len(missing):
            first = missing[np.unique(which, return_index=True)[1]]
            self._remember(slots[first], runs[first], new_ids, new_first, new_counts)
        first = at[np.searchsorted(starts, offsets)]
        return np.insert(out, first[1:], np.uint32(end_id)), first + texts

    def _find(self, slots: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Set slots to where the table holds the runs, and return which runs it lacks."""
        held = self.runs.take(slots, 0)
        missing = np.flatnonzero((held[:, 0] != runs[:, 0]) | (held[:, 1] != runs[:, 1]))
        for way in range(1, WAYS):
            other = slots[missing] ^ way
            found = (self.runs.take(other, 0) == runs[missing]).all(axis=1)
            slots[missing[found]] = other[found]
            missing = missing[~found]
        return missing

    def _remember(self, slots: np.ndarray, runs: np.ndarray, ids: np.ndarray, first: np.ndarray, counts: np.ndarray) -> None:
        """Put new runs into free slots, if they are short enough."""
        if not len(ids):
            return
        left = np.flatnonzero((runs[:, 1] >> np.uint64(56) <= RUN_BYTES) & (counts <= WIDTH))
        for way in range(WAYS):
            at = slots[left] ^ way
            free = np.flatnonzero(self.runs[at, 1] == 0)
            free = free[np.unique(at[free], return_index=True)[1]]
            at, put = at[free], left[free]
            self.runs[at], self.counts[at] = runs[put], counts[put]
            self.ids[at] = ids.take(first[put, None] + np.arange(WIDTH), mode="clip")
            left = np.delete(left, free)


def _keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first 15 bytes of each run and, in the last of 16, how many it has (255 for more)."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    keys = np.ndarray(len(data), "V16", padded, strides=(1,))[starts].view("<u8").reshape(-1, 2)
    keys &= _OWN.take(np.minimum(sizes, RUN_BYTES), 0)
    keys[:, 1] |= np.minimum(sizes, 255).astype(np.uint64) << np.uint64(56)
    return keys


_encoders: dict[int, RunEncoder] = {}


def _encoder(tokenizer_json: str) -> RunEncoder:
    """One encoder for all tasks of a worker process."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = RunEncoder(tokenizer_json)
    return _encoders[key]


def _binary(data: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _fixed(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """All bytes of the ids first[i] up to first[i + 1] of each text."""
    return _binary(ids.view(np.uint8), ids.itemsize * first)


def _bytes(values: pa.Array) -> np.ndarray:
    """All bytes of an array of binary values, one after the other."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)


def _in_fours(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts if it takes a multiple of four places, and which places hold its ids."""
    counts = np.diff(first)
    wide = np.concatenate([[0], np.cumsum(-(-counts // 4) * 4)])
    used = np.ones(wide[-1], bool)
    for k in range(3):
        spare = wide[:-1] + counts + k
        used[spare[spare < wide[1:]]] = False
    return wide, used


def _narrow(largest: int) -> str:
    """The type of two or four bytes that holds all numbers up to the largest."""
    return "<u2" if largest <= 0xFFFF else "<u4"


def pack(ranks: np.ndarray, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of texts that hold the ranks first[i] up to first[i + 1]."""
    ranks = ranks.astype(_narrow(ranks.max(initial=0)))
    own = np.ones((len(ranks), ranks.itemsize), bool)  # which bytes of each rank are kept
    for k in range(1, ranks.itemsize):
        own[:, k] = ranks >= 1 << 8 * k
    lengths = own[:, 1:].sum(axis=1, dtype=np.uint8) if ranks.itemsize > 2 else own[:, 1].view(np.uint8)
    wide, used = _in_fours(first)
    codes = np.zeros(wide[-1], np.uint8)
    codes[used] = lengths
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[first] + first
    return _binary(control, wide // 4), _binary(ranks.view(np.uint8)[own.ravel()], ends)


def unpack(control: pa.Array, data: pa.Array, first: np.ndarray) -> np.ndarray:
    """The ranks that pack() was given."""
    lengths = _LENGTHS.take(_bytes(control), 0).ravel()[_in_fours(first)[1]]
    out = np.zeros(first[-1], "<u2" if lengths.max(initial=0) <= 2 else "<u4")
    own = np.arange(out.itemsize, dtype=np.uint8) < lengths[:, None]
    out.view(np.uint8)[own.ravel()] = _bytes(data)
    return out


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a batch in parts, with where the ids of each row start within its part."""
    first = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
    for i, j in blocks(first, BLOCK_IDS):
        yield batch.slice(i, j - i), first[i : j + 1] - first[i]


def encoded(docs: DataFrame, tokenizer_json: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """The ids of each text and end_id: doc_id, tie, n_tokens and ids, of two bytes each if all ids of the vocabulary fit.

    Each task adds a row of its own, in which only `counts` is set: how often it met each id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, kind = _encoder(shared.value), np.zeros(1 << 16, np.int64), None
        width = _narrow(max(len(encoder.closing), end_id))
        for batch in batches:
            kind = batch.schema.field(0).type
            data, offsets = text_buffers(batch.column(2))
            for i, j in blocks(offsets):
                ids, first = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], end_id)
                met = np.bincount(ids, minlength=len(total))
                total = met + np.pad(total, (0, len(met) - len(total)))
                columns = [batch.column(0)[i:j], batch.column(1)[i:j], pa.array(np.diff(first)), _fixed(ids.astype(width), first), pa.nulls(j - i, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, CODED)
        if kind is not None:
            empty = [pa.nulls(1, kind), *(pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([total.astype("<i8").tobytes()], pa.binary())], CODED)

    return rows.mapInArrow(run, f"{_key_schema(rows)}, ids binary, counts binary")


CODED = ["doc_id", "tie", "n_tokens", "ids", "counts"]
PACKED = ["doc_id", "tie", "n_tokens", "control", "data"]


def _key_schema(rows: DataFrame) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tie long, n_tokens long"


def ranked_ids(coded: DataFrame) -> np.ndarray:
    """All ids that occur in the encoded texts, the most frequent first (equally frequent ones by id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                total = np.frombuffer(counts.as_buffer(), "<i8")
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = coded.select("counts").filter("counts is not null").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()], np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, each followed by end_id, in ascending order of their ids.

    path gets two tables: `ranks`, the id of each rank, and `documents` with
    doc_id, tie (a hash that orders rows with equal ids), part (number of the
    stretch of documents), n_tokens, control and data. A null text counts as
    an empty one and holds end_id alone; null ids come first.

    Texts are encoded once. Only their ids are counted, sorted and written
    again as packed ranks.
    """
    spark = docs.sparkSession
    coded = written(encoded(docs, tokenizer_json, end_id, doc_id, text), "token-ids")
    ids = ranked_ids(coded)
    spark.createDataFrame([(ids.tobytes(),)], "ids binary").write.parquet(f"{path}/ranks")
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first in _parts(batch):
                data = _bytes(part.column("ids"))
                ids = data.view(f"<u{len(data) // first[-1]}")
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *pack(shared.value.take(ids), first)], PACKED)

    rows = coded.filter("counts is null").drop("counts").repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ranked = rows.select(*CODED[:4]).mapInArrow(run, f"{_key_schema(rows)}, control binary, data binary")
    ranked.withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(f"{path}/documents")
    discard(coded)


def read_tokens(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Decode the files: doc_id, tie, part, n_tokens and ids (little-endian, four bytes each).

    With checksums, ids_crc32 takes the place of ids, which then never leave the tasks that decode them.
    """
    ids = np.frombuffer(bytes(spark.read.parquet(f"{path}/ranks").first()["ids"]), np.uint32)
    shared = spark.sparkContext.broadcast(ids)
    coded = spark.read.parquet(f"{path}/documents")
    name, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first in _parts(batch):
                ids = shared.value.take(unpack(part.column("control"), part.column("data"), first)).astype("<u4", copy=False)
                data = ids.view(np.uint8)
                edges = (4 * first).tolist()
                last = pa.array([zlib.crc32(data[i:j]) for i, j in pairwise(edges)], pa.int64()) if checksums else _fixed(ids, first)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "tie", "part", "n_tokens")), last], ["doc_id", "tie", "part", "n_tokens", name])

    key = coded.schema["doc_id"].dataType.simpleString()
    return coded.select(*PACKED, "part").mapInArrow(run, f"doc_id {key}, tie long, part int, n_tokens long, {name} {kind}")


def with_starts(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Replace part and tie by start, the number of ids before each document.

    sizes: part and n_tokens of the same documents. Only one row for each part
    is summed up in one place.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(F.col("part").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("own", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, F.col("part") == F.col("p"))
    return placed.withColumn("start", F.col("offset") + F.col("own")).drop("own", "offset", "p", "part", "tie")


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, path: str | None = None) -> DataFrame:
    """Write docs as token files and read them back: doc_id, start, n_tokens and ids_crc32."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spark = docs.sparkSession
    path = path or shared_path(spark, "tokens")
    write_tokens(docs, path, tokenizer_json, end_id)
    return with_starts(read_tokens(spark, path, checksums=True), spark.read.parquet(f"{path}/documents").select("part", "n_tokens"))
