"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are grouped, each group's digests form a tree of fixed fanout, and the
group roots form one more tree. Leaves lie in aligned blocks of
fanout**BLOCK_LEVELS; a block hashes its own subtree. Above the blocks, each
round lets every block swap subtree digests with its peers in the aligned
run of `fanout` subtrees around it. All of them hash the common ancestor for
themselves, so after the last round every block holds the digests beside its
path up to the root, and nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.storage import discard, written

#: Levels of the tree inside a block of leaves.
BLOCK_LEVELS = 4


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record in lowercase hex: each value as its UTF-8 length, a colon and its text, or '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with the digests of a proof beside it."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _ordered(leaves: DataFrame) -> DataFrame:
    """Give each leaf its place in its tree: columns tree, size (leaves of the tree), place and row.

    Only one row for each tree and range of the order is summed up by a window.
    """
    leaves = written(leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves")  # tells equal rows apart
    order = ["tree", "row.key", "row.leaf", "tie"]
    sorted_leaves = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = written(sorted_leaves.select("tree", "row", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ordered-leaves")
    discard(leaves)
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    counts = counts.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranges.join(counts, ["tree", "range"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "row")


def _leaf(entry: Column) -> Column:
    return entry["row"]["leaf"]


def _itself(node: Column) -> Column:
    return node


def _run(nodes: Column, first: Column, fanout: int, digest: Callable[[Column], Column], among: Callable[[Column], Column]) -> Column:
    """The digests in a run of `fanout` nodes, joined. Elements are read one by one, as slice() copies its whole array first."""
    places = F.array(*[F.lit(k) for k in range(fanout)])
    return F.array_join(F.transform(places, lambda k: F.when(among(k), digest(F.get(nodes, first + k)))), "")


def _parents(nodes: Column, fanout: int, digest: Callable[[Column], Column]) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
    return F.transform(runs, lambda run: F.sha2(_run(nodes, run * fanout, fanout, digest, lambda k: F.lit(True)), 256))


def _beside(nodes: Column, at: Column, fanout: int, digest: Callable[[Column], Column]) -> Column:
    """The digests before and after the node `at` in its run."""
    within = at % fanout
    before = _run(nodes, at - within, fanout, digest, lambda k: k < within)
    return F.struct(before.alias("before"), _run(nodes, at - within, fanout, digest, lambda k: k > within).alias("after"))


def _swapped(blocks: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks whose subtrees of `span` blocks lie in one run swap their digests and hash them.

    A block sends its digest to the blocks at its own place in each subtree of
    the run. The last subtree of a tree may hold fewer blocks; each of them
    then also serves the places that are missing there.
    """
    block, count = F.col("block"), F.col("blocks")
    subtree = F.floor(block / span)
    held = F.least(F.lit(span), count - subtree * span)
    run = F.floor(block / (span * fanout)) * (span * fanout)
    served = F.sequence(block % span, F.lit(span - 1).cast("long"), held)
    peers = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda k: F.transform(served, lambda place: run + k * span + place)))
    sent = blocks.select("tree", "blocks", "block", "proof", F.struct(subtree.alias("subtree"), "node").alias("sent"), F.explode(F.filter(peers, lambda p: p < count)).alias("to"))
    own = F.col("to") == F.col("block")
    met = sent.groupBy("tree", "blocks", F.col("to").alias("block")).agg(
        F.array_sort(F.collect_list("sent")).alias("met"), F.max(F.when(own, F.col("proof"))).alias("proof"), F.max(F.when(own, F.col("sent"))).alias("own")
    )
    at = (F.col("own.subtree") % fanout).cast("int")
    grown = count > span  # smaller trees are complete already
    return met.select(
        "tree",
        "blocks",
        "block",
        F.when(grown, F.sha2(F.array_join("met.node", ""), 256)).otherwise(F.col("own.node")).alias("node"),
        F.when(grown, F.concat("proof", F.array(_beside(F.col("met"), at, fanout, lambda m: m["node"])))).otherwise(F.col("proof")).alias("proof"),
    )


def _trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build all trees over rows (tree, row), row holding key and leaf.

    Returns the blocks of leaves with the digests inside them, and for each
    block its tree's root and the proof above the block.
    """
    width = fanout**BLOCK_LEVELS
    blocks = _ordered(leaves).groupBy("tree", "size", F.floor(F.col("place") / width).alias("block"))
    blocks = blocks.agg(F.array_sort(F.collect_list(F.struct("place", "row"))).alias("rows"))
    top = F.array(F.col("rows")[0]["row"]["leaf"])  # of a tree with one leaf
    blocks = blocks.withColumn("level1", F.when(F.col("size") > 1, _parents(F.col("rows"), fanout, _leaf)).otherwise(top))
    for k in range(1, BLOCK_LEVELS):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("size") > fanout**k, _parents(level, fanout, _itself)).otherwise(level))
    blocks = written(blocks, "manifest-blocks")
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    tops = blocks.select("tree", F.ceil(F.col("size") / width).alias("blocks"), "block", F.col(f"level{BLOCK_LEVELS}")[0].alias("node"), no_proof.alias("proof"))
    most, span = tops.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        tops, span = _swapped(tops, span, fanout), span * fanout
    return blocks, written(tops, "manifest-tops")


def _leaf_proof(at: Column, fanout: int) -> Column:
    """The proof inside a block for the leaf at a place of it."""
    beside = [_beside(F.col("rows"), at, fanout, _leaf)]
    beside += [_beside(F.col(f"level{k}"), F.floor(at / fanout**k).cast("int"), fanout, _itself) for k in range(1, BLOCK_LEVELS)]
    beside = [F.when(F.col("size") > fanout**k, level) for k, level in enumerate(beside)]
    return F.filter(F.array(*beside), lambda level: level.isNotNull())


def manifest(docs: DataFrame, leaf: Column, group: str = "lang", key: str = "doc_id", fanout: int = 8, also: Column | None = None) -> DataFrame:
    """The Merkle root of all rows, and each row's proof.

    leaf: digest of a row, such as record_digest() gives. Leaves of a group are
    ordered by key, null first, then by digest; groups by name, null first.
    Every `fanout` nodes in a row (fewer at the end, even one) are hashed into
    one, as long as there are several. A group of one leaf has it as its root.

    Returns one row for each row of docs: key, leaf, also (a value to carry
    along, such as the digest of another copy of the row), subroot (root of the
    row's group), root, and proof, an array from the leaf's level up to the
    root of the digests before and after the row's own path. Equal rows are
    leaves of their own. An empty table gives no rows.
    """
    row = F.struct(F.col(key).alias("key"), leaf.alias("leaf"), (F.lit(None).cast("string") if also is None else also).alias("also"))
    blocks, tops = _trees(docs.select(F.struct(F.col(group).alias("name")).alias("tree"), row.alias("row")), fanout)
    # The group roots are the leaves of one more tree.
    roots = tops.filter("block = 0").select(F.struct(F.lit(0).alias("name")).alias("tree"), F.struct(F.col("tree").alias("key"), F.col("node").alias("leaf")).alias("row"))
    upper, top = _trees(roots, fanout)
    above = F.inline(F.transform("rows", lambda r: F.struct(r["row"]["key"].alias("tree"), _leaf_proof((r["place"] % fanout**BLOCK_LEVELS).cast("int"), fanout).alias("within"))))
    groups = upper.select("block", above).join(top.select("block", F.col("node").alias("root"), "proof"), "block")
    groups = groups.select("tree", "root", F.concat("within", "proof").alias("above_group"))
    paths = tops.join(groups, "tree").select("tree", "block", F.col("node").alias("subroot"), "root", F.concat("proof", "above_group").alias("above"))
    proven = F.transform("rows", lambda r: F.struct(r["row"].alias("row"), _leaf_proof((r["place"] % fanout**BLOCK_LEVELS).cast("int"), fanout).alias("within")))
    rows = blocks.join(paths, ["tree", "block"]).select("subroot", "root", "above", F.inline(proven))
    return rows.select("row.key", "row.leaf", "row.also", "subroot", "root", F.concat("within", "above").alias("proof"))
