"""Nearest neighbours by cosine, from one directed graph for each shard of the vectors.

Vectors are dealt to shards at random, and every query searches every shard.
Queries are dealt to parts of bounded size, so a task holds one shard and one
part of the queries. What the graph finds is compared in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.proximity import Index, build
from ledgerscope.llm.storage import discard, written

#: Most vectors of a shard and most queries of a part, on average, and fewest shards.
SHARD_ROWS, PART_ROWS, LEAST_SHARDS = 16_384, 16_384, 6


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """One vector for each id, as doubles: id, vector and size."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))


def _dealt(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _indexed(vectors: DataFrame, n_shards: int, k: int) -> DataFrame:
    """A row for each shard: size, shard, vectors, ids (k of each vector, filled up with the last) and index."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(rows["vector"].to_numpy()).astype("<f8")
        ids = np.stack([np.pad(x, (0, k - len(x)), mode="edge") for x in rows["ids"]]).astype("<i8")
        order = np.argsort(ids[:, 0])  # so that an index can be built again alike
        data, ids = data[order], ids[order]
        packed = {"vectors": data.tobytes(), "ids": ids.tobytes(), "index": build(_unit(data), k).dump()}
        return pd.DataFrame([{"size": rows["size"].iloc[0], "shard": rows["shard"].iloc[0], **packed}])

    rows = vectors.withColumn("shard", _dealt("vector", n_shards))
    return rows.groupBy("size", "shard").applyInPandas(run, "size int, shard int, vectors binary, ids binary, index binary")


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS, part_rows: int = PART_ROWS
) -> DataFrame:
    """The k rows found nearest to each query by cosine: query_id, rank (from 1), vec_id and score.

    queries has the same columns as rows; a row with a query's own id is no
    answer to it. Equally near rows come in the order of their ids. Each graph
    audits itself against a full comparison, so the share of true neighbours
    found is about 97% or more. All rows are indexed. Rows and queries without
    an id, and vectors that are null, empty or zero or hold a null or
    non-finite number, take no part; vectors of different lengths are not
    compared. Of rows that repeat an id, the smallest vector counts.
    """
    queries = written(_usable(queries, vec_id, vector), "queries")
    # Equal vectors are one node; k + 1 ids are enough, as a query's own may be among them.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = _usable(rows, vec_id, vector).withColumn("n", smallest).filter(F.col("n") <= k + 1)
    vectors = written(firsts.groupBy("vector", "size").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    n_shards = max(LEAST_SHARDS, math.ceil(vectors.count() / shard_rows))
    n_parts = max(1, math.ceil(queries.count() / part_rows))
    shards = written(_indexed(vectors, n_shards, k + 1), "vector-graphs")

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        row = shard.iloc[0]
        data = _unit(np.frombuffer(row["vectors"], "<f8").reshape(-1, row["size"]))
        ids = np.frombuffer(row["ids"], "<i8").reshape(len(data), -1)
        query, near, score = Index.load(row["index"]).search(data, _unit(np.stack(asked["vector"].to_numpy())), k + 1, ids[:, 0])
        found = pd.DataFrame({"query_id": asked["id"].to_numpy()[query].repeat(k + 1), "vec_id": ids[near].ravel(), "score": score.repeat(k + 1)})
        found = found[found["query_id"] != found["vec_id"]].drop_duplicates()
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    asked = queries.select("*", _dealt("id", n_parts).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    held = shards.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    cell = ["size", "shard", "part"]
    asked, held = (table.repartition(n_shards * n_parts, *cell).groupBy(*cell) for table in (asked, held))
    found = written(asked.cogroup(held).applyInPandas(search, "query_id long, vec_id long, score double"), "neighbours")
    discard(queries, vectors, shards)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
