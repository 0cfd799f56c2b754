"""The Merkle manifest against a plain tree over the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import manifest as merkle


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root, and for each node the digests beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(beside, at, strict=True):
            run = k // 3 * 3
            path += nodes[run:k] + nodes[k + 1 : run + 3]
        nodes, at = [_digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], beside


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_equals_a_plain_tree(documents, odd_rows, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    rows = odd_rows + [(100 + k, f"text {k % 50}", ["big", "big", "big", "é", "last"][k % 5] if k < 95 else "big") for k in range(140)] + [(900, "alone", "single")]
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0, _leaf(row))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    want = [(leaf, subroot, root, _digest("".join(path + top))) for name, (subroot, paths), top in zip(names, trees, above, strict=True) for (*_, leaf), path in zip(sorted(groups[name]), paths, strict=True)]

    fields = [F.col("doc_id"), F.col("text"), F.col("source")]
    other = merkle.record_digest(F.col("doc_id"), F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")), F.col("source"))
    proven = merkle.manifest(documents(rows), merkle.record_digest(*fields), "source", fanout=3, also=other)
    proof = F.col("proof")
    got = proven.select("key", "leaf", "subroot", "root", merkle.proof_digest(proof), merkle.folded_root(F.col("leaf"), proof), merkle.folded_root(F.col("also"), proof), "also").collect()
    assert sorted(tuple(r)[1:5] for r in got) == sorted(want)
    assert all(r[5] == root for r in got)
    assert all((r[6] == root) == (r["also"] == r["leaf"]) for r in got) and any(r["also"] != r["leaf"] for r in got)


def test_manifest_of_an_empty_table(documents):
    assert merkle.manifest(documents([]), merkle.record_digest(F.col("text")), "source").collect() == []
