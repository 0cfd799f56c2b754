"""Near-duplicate vectors by small-world graphs, one for each shard.

Equal vectors are collapsed first. Every shard of the rest gets a graph, and
every vector is searched for in every shard, so each pair of shards is searched
both ways. Candidates are checked by their
cosine in double precision, and the links of all shards are united.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.components import components, joined
from ledgerscope.llm.smallworld import Graph, build, neighbours
from ledgerscope.llm.storage import discard, written

#: Most vectors of a shard, on average, and fewest shards. Every vector is searched for in every shard, and a
#: search takes hardly longer in a larger graph, so shards are as large as a task can well hold and build.
SHARD_ROWS, LEAST_SHARDS = 65_536, 12


def _unit(data: bytes, size: int) -> np.ndarray:
    vectors = np.frombuffer(data, "<f8").reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shards(groups: DataFrame, n_shards: int, threshold: float) -> DataFrame:
    """One row for each shard with its vectors, their groups, and the graph."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        size, data = int(rows["size"].iloc[0]), np.stack(rows["vector"].to_numpy()).astype("<f8").tobytes()
        graph = build(_unit(data, size), threshold)
        whole = {"size": size, "shard": int(rows["shard"].iloc[0]), "nodes": rows["node"].to_numpy("<i8").tobytes(), "copies": rows["copies"].to_numpy("<i8").tobytes()}
        return pd.DataFrame([whole | {"vectors": data, "graph": graph.dump()}])

    rows = groups.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(n_shards)))
    return rows.groupBy("size", "shard").applyInPandas(run, "size int, shard long, nodes binary, copies binary, vectors binary, graph binary")


def _search(cells: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, other, n): n vectors linked to node, and a node of the same component or null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, i, j, nodes_i, copies_i, vectors_i, graph_i, nodes_j, copies_j, vectors_j, graph_j = (batch.column(c)[row].as_py() for c in range(11))
                queries, targets = _unit(vectors_i, size), _unit(vectors_j, size)
                q, t = neighbours(Graph.load(graph_j, targets.astype(np.float32)), queries, threshold - 1e-4)
                if i != j:
                    # What one search misses, the one the other way may find.
                    back, found = neighbours(Graph.load(graph_i, queries.astype(np.float32)), targets, threshold - 1e-4)
                    pairs = np.unique(np.concatenate([q * len(targets) + t, found * len(targets) + back]))
                    q, t = np.divmod(pairs, len(targets))
                near = np.concatenate([np.einsum("ij,ij->i", queries[q[k : k + 65536]], targets[t[k : k + 65536]]) for k in range(0, max(len(q), 1), 65536)]) >= threshold
                q, t = q[near], t[near]
                nodes = np.concatenate([np.frombuffer(nodes_i, "<i8"), np.frombuffer(nodes_j, "<i8")])
                copies_i, copies_j = np.frombuffer(copies_i, "<i8"), np.frombuffer(copies_j, "<i8")
                if i == j:
                    # Either of two vectors may have found the other; count the pair once.
                    pairs = np.unique(np.stack([np.minimum(q, t), np.maximum(q, t)], 1)[q != t], axis=0)
                    q, t = pairs[:, 0], pairs[:, 1]
                counts = np.concatenate([np.bincount(q, copies_j[t], len(copies_i)), np.bincount(t, copies_i[q], len(copies_j))]).astype(np.int64)
                label = joined(q, t + len(copies_i), np.arange(len(nodes))) if i != j else np.concatenate([joined(q, t, np.arange(len(copies_i))), np.arange(len(copies_j)) + len(copies_i)])
                some = np.flatnonzero((counts > 0) | (label != np.arange(len(nodes))))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[label[some]]), pa.array(counts[some])], ["node", "other", "n"])

    return cells.mapInArrow(run, "node long, other long, n long")


def similar_vectors(
    rows: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Components of vectors whose cosine is the threshold or more.

    Returns one row per row of the input: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id that links reach, its own
    included) and kept (whether the row has that id). Vectors that are null,
    empty or zero, or hold a null or non-finite number, link with nothing;
    vectors of different lengths do not link. Repeated rows are vectors of
    their own. A null vec_id has a null component unless it links with others.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = rows.select(F.col(vec_id).alias("vec_id"), numbers.alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    groups = rows.filter("vector is not null").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    groups = written(groups.withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "vectors")

    n_shards = max(LEAST_SHARDS, math.ceil(groups.count() / shard_rows))
    shards = written(_shards(groups, n_shards, threshold), "vector-graphs")
    names = shards.select("size", "shard")
    cells = names.withColumnRenamed("shard", "i").join(names.withColumnRenamed("shard", "j"), "size").filter("i <= j")
    first = shards.select("size", F.col("shard").alias("i"), F.col("nodes").alias("nodes_i"), F.col("copies").alias("copies_i"), F.col("vectors").alias("vectors_i"), F.col("graph").alias("graph_i"))
    second = shards.withColumnsRenamed({"shard": "j", "nodes": "nodes_j", "copies": "copies_j", "vectors": "vectors_j", "graph": "graph_j"})
    # The joins leave a shard's cells together; deal them out, each to a task of its own.
    cells = cells.join(first, ["size", "i"]).join(second, ["size", "j"])
    cells = cells.repartitionById(n_shards * (n_shards + 1) // 2, F.expr("int(j * (j + 1) / 2 + i)"))
    cells = cells.select("size", "i", "j", "nodes_i", "copies_i", "vectors_i", "graph_i", "nodes_j", "copies_j", "vectors_j", "graph_j")
    found = written(_search(cells, threshold), "vector-links")
    discard(shards)

    links = found.groupBy("node").agg(F.sum("n").alias("linked"))
    labels = components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "v")
    found = groups.join(links, "node", "left").join(labels, F.col("node") == F.col("v"), "left")
    found = found.select("vector", "copies", "least", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("component", "node").alias("component"))
    smallest = found.groupBy(F.col("component").alias("c")).agg(F.min("least").alias("component_id"))
    by_vector = found.join(smallest, F.col("component") == F.col("c")).select("vector", (F.col("copies") - 1 + F.col("linked")).alias("n_links"), "component_id")
    out = rows.join(by_vector, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
