"""Whole-corpus operations against plain versions, on small made-up rows and on the odd ones."""

import hashlib
import json
import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerscope.llm import decontamination, mixing, secrets, sharding, similarity, tokens
from ledgerscope.llm.bitmap import without


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _components(keys, linked):
    label = list(range(len(keys)))
    for a in range(len(keys)):
        for b in range(a):
            if linked(a, b):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {x: min(keys[k] for k in range(len(keys)) if label[k] == x) for x in label}
    return [least[x] for x in label]


def test_similar_texts_equal_brute_force(documents):
    random = np.random.default_rng(1)
    base = [f"v{k}" for k in range(80)]
    rows = []
    for k in range(90):  # a crowd of near copies, so that it is compared in blocks
        text = list(base)
        for at in random.choice(80, k % 5, replace=False):
            text[at] = f"new{random.integers(1000)}"
        rows.append((k, " ".join(text), "a"))
    rows += [(200 + k, " ".join(random.choice(base, 30)), "b") for k in range(30)] + [(300, "", "a"), (301, None, "a"), (302, "v0 v1", "a"), (303, "V0  v1", "a")]
    sets = [{tuple(w[i : i + 5]) for i in range(max(min(1, len(w)), len(w) - 4))} for w in (_words(t) for _, t, _ in rows)]
    want = _components([r[0] for r in rows], lambda a, b: bool(sets[a]) and bool(sets[b]) and len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_texts(documents(rows)).collect()}
    assert got == {r[0]: (len(s), c) for r, s, c in zip(rows, sets, want, strict=True)}


def test_shared_shingles_count_the_sets_of_each_group_once(spark):
    # Two groups that share shingle 7: 40 different sets with 5 copies each, and one set.
    rows = [(9, k, 100, [7, 8]) for k in range(40) for _ in range(5)] + [(9, 99, 200, [6, 7]), (9, 98, 300, [5])]
    sets = spark.createDataFrame(rows, "n long, set_key long, group_key long, prefix array<long>").repartition(4)
    assert sorted(map(tuple, similarity._groups(sets).collect())) == [(100, 9, [7, 8], 40), (200, 9, [6, 7], 1), (300, 9, [5], 1)]
    assert sorted(map(tuple, similarity._shared_shingles(sets, 80).collect())) == [(7, 100, 9, 0, 41), (7, 200, 9, 1, 41)]


def test_one_document_of_each_group_of_near_copies_stays(spark, documents, odd_rows):
    near = " ".join(f"n{k}" for k in range(60))
    rows = [*odd_rows, (5, "another text with the id of a copy", "a"), (None, near, "a"), (None, near, "b"), (None, near + " end", "c")]
    kept = corpus_pipeline.drop_near_copies(spark, documents(rows), "")
    assert kept.columns == documents(rows).columns
    got = [(r["doc_id"], r["text"]) for r in kept.collect()]
    alone = [(i, t) for i, t, _ in rows if i in (1, 2, 3, 6, 7, 8) or t and t.startswith("another")]
    assert sorted((x for x in got if x[0] is not None and x[0] != 4), key=str) == sorted(alone, key=str)
    assert [x for x in got if x[0] == 4] == [(4, odd_rows[3][1])]
    assert [t for i, t in got if i is None] in ([near], [near + " end"])


def test_benchmark_overlap_counts_each_word_once(spark, documents):
    item = [f"b{k}" for k in range(14)]
    items = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(item[:12])), (3, "short one"), (4, ""), (5, None)], "item_id long, text string")
    rows = [(1, "x " + " ".join(item) + " y", "a"), (2, " ".join(item[:9]), "a"), (3, "a SHORT, one! short one", "a"), (4, None, "a"), (4, None, "a")]
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in decontamination.contamination(documents(rows), items).collect())
    assert got == [(1, 16, 14, ["10", "9"]), (2, 9, 0, []), (3, 5, 4, ["3"]), (4, 0, 0, []), (4, 0, 0, [])]


def test_mix_comes_near_its_targets(documents):
    rows = [(k, "w " * (5 + k % 7), "abc"[k % 3] if k % 10 else None) for k in range(3000)]
    got = mixing.mix(documents(rows)).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == 3000 and max(r["copies"] for r in got) <= 3
    for source in ("a", "b", "c", None):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 30
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
    assert sum({r["source"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))


def test_shards_hold_every_row_once(documents):
    rows = [(k, f"text {k}", "a") for k in range(1003)]
    got = sharding.shuffle_into_shards(documents(rows), 10, bucket_bytes=4000).select("doc.doc_id", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1003))
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(10)}
    assert all(v == list(range(len(v))) and len(v) in (100, 101) for v in slots.values())
    assert [r["doc_id"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))] != list(range(1003))


def test_token_files_round_trip(spark, documents, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*odd_rows[:-1], (9, "it's 3.5, isn't it. <|endoftext|>.  x́", "a")]
    got = sorted(tokens.tokenized(documents(rows), path, 2).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_str(json.dumps(json.load(open(path, encoding="utf-8")))), 0
    for have, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(have[c] for c in ("doc_id", "start", "n_tokens", "ids_crc32")) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_rows_without_listed_keys_stay(spark, documents):
    rows = [(k, f"text {k}", "a") for k in range(500)] + [(7, "again", "b"), (8, "again", "b"), (None, "no id", "b")]
    listed = spark.createDataFrame([(k,) for k in range(0, 500, 7)], "key long")
    docs = documents(rows)
    kept = without(docs, docs["doc_id"], listed)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(t for k, t, _ in rows if k is None or k % 7)
    assert without(docs, docs["doc_id"], listed.limit(0)).count() == len(rows)


def test_packed_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7] * 3, np.uint32)
    for first in ([0], [0, 0], [0, 1, 1, 6, 14, 14, 24], [0, 24]):
        first = np.array(first)
        assert (tokens.unpack(*tokens.pack(ranks[: first[-1]], first), first) == ranks[: first[-1]]).all()


def test_encoder_tells_all_runs_apart(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "SLOT_BITS", 7)  # so that most runs find their slot taken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.RunEncoder(f.read())
    # These two have equal polynomial hashes modulo 2**64, whatever the base.
    clash = ["".join("ab"[(k.bit_count() + flip) % 2] for k in range(2048)) for flip in (0, 1)]
    random = np.random.default_rng(7)
    pieces = [*clash, "a\0", "a", "sixteen-letters!", "sixteen-letters!?", "über,", "x.", "...", "Straßenbahnhaltestelle,", "\u4f60\u597d", *(f"w{k}" * (1 + k % 6) for k in range(300))]
    for _ in range(5):
        texts = [" ".join(random.choice(pieces, n)) for n in random.integers(0, 60, 40)] + ["", " \n"]
        data = [t.encode() for t in texts]
        offsets = np.cumsum([0] + [len(d) for d in data])
        ids, first = encoder.encode(np.frombuffer(b"".join(data), np.uint8), offsets, 2)
        for k, text in enumerate(texts):
            assert ids[first[k] : first[k + 1]].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_encoder_seldom_encodes_a_run_twice(monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 12)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.RunEncoder(f.read())
    encoded, encode_runs = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda runs: encoded.append(len(runs)) or encode_runs(runs))
    data = np.frombuffer(" ".join(f"run{k}" for k in range(1500)).encode(), np.uint8)
    first, again = (encoder.encode(data, np.array([0, len(data)]), 2)[0] for _ in range(2))
    assert (first == again).all()
    assert encoded[0] == 1500 and encoded[1] < 50


def test_encoder_knows_letters_that_split_a_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.RunEncoder(f.read())
    # In lower case or composed form, these letters hold marks, which are tokens apart from letters.
    text = "one \u0130stanbul two \u0958\u0932\u092e three \u00a0 \u3000 caf\u00e9 \u1e9e\u00df"
    data = np.frombuffer(text.encode(), np.uint8)
    ids, _ = encoder.encode(data, np.array([0, len(data)]), 2)
    assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_secrets_tell_copied_from_owned(documents):
    # All credentials here are made up for the test.
    copied, owned = "examplePassword123", "f" * 10 + "0123456789"
    rows = [(1, f"é password = '{copied}'", "a"), (2, f"API_KEY:{copied}", "b"), (3, f"see {owned} and AKIA" + "X" * 14, "a"), (4, "token=short", "a"), (5, None, None)]
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"], s["owners"]) for s in r["spans"]] for r in secrets.secrets(documents(rows)).collect()}
    assert got == {1: [(2, 0, 32, 2)], 2: [(0, 0, 26, 2)], 3: [(4, 2, 24, 1), (29, 1, 47, 1)], 4: [], 5: []}


def test_secret_scan_is_linear_and_counts_repositories(documents):
    # Made-up values. The first fills one owner's documents, so it is a copied example; the second is in one only.
    filler, live = "Abcdefghij0123456789", "Zyxwvutsrq9876543210"
    rows = [(k, f"{filler} here", "a") for k in range(30)] + [(50, f"{live} here", "a")]
    got = {r["doc_id"]: len(r["spans"]) for r in secrets.secrets(documents(rows)).collect()}
    assert got == dict.fromkeys(range(30), 0) | {50: 1}
    long = " ".join(f"token={'x' * 12}{k} Abcdefghij{k:010d}" for k in range(70_000))
    started = time.monotonic()
    assert len(secrets.find_candidates(long)) == 140_000
    assert time.monotonic() - started < 20


def test_toxic_documents_go_and_columns_stay(spark, documents, tmp_path):
    # Made-up documents in which one word stands for abuse.
    rows = [(k, f"word{k % 7} fine words {'vile vile' if k % 3 == 0 else 'and more'} {k % 11}", "a") for k in range(600)]
    docs = documents(rows).withColumnsRenamed({"size": "toxicity"}).withColumn("_toxicity", F.lit(1)).withColumn("row", F.lit(2))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k in range(600) if k % 3]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(5), "").columns == docs.columns


def test_leaked_documents_go_and_the_mix_is_written(spark, documents, tmp_path):
    item = " ".join(f"b{k}" for k in range(12))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(k, f"start {item} end" if k % 10 == 0 else " ".join(f"t{k}x{i}" for i in range(20)), "abc"[k % 3]) for k in range(900)]
    kept = corpus_pipeline.drop_contaminated(spark, documents(rows), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [k for k in range(900) if k % 10]
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # Sources weigh 1, 2 and 3.
    assert mixed.columns == kept.columns and [round(6 * shares[s] / mixed.count(), 1) for s in "abc"] == [1.0, 2.0, 3.0]
    files = corpus_pipeline.write_token_files(spark, mixed, "")
    assert files.count() == mixed.count()


def test_odd_rows_and_empty_tables(spark, documents, odd_rows):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    operations = [
        similarity.similar_texts, mixing.mix, secrets.secrets, lambda d: sharding.shuffle_into_shards(d, 3), lambda d: decontamination.contamination(d, items),
        lambda d: tokens.tokenized(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2),
    ]
    for operation in operations:
        assert len(operation(documents(odd_rows)).collect()) == len(odd_rows)
        assert operation(documents([])).collect() == []
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
