"""Shuffling a corpus into equal shards with two passes over external storage.

The first pass scatters records by a seeded hash into buckets that fit in
memory. The second shuffles each bucket in memory (Spark's shuffle() is a
Fisher-Yates shuffle) and writes it. Buckets follow one another in the
shuffled corpus, which is cut into shards whose sizes differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.storage import shared_path

#: Bytes of text in a bucket. A task holds a bucket about four times.
BUCKET_BYTES = 32 << 20
#: Bytes that count for a record besides its text.
RECORD_BYTES = 16


def record_bytes(text: str):
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + RECORD_BYTES


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 11,
    bucket_bytes: int = BUCKET_BYTES,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Write docs in random order as n_shards shards and return the written table.

    The folder has a sub-folder for each shard. Returned columns: `doc` (a
    struct with all columns of docs), slot (0, 1, ... without gaps within the
    shard) and shard. The numbers of rows of two shards differ by one at most.
    Null and empty texts, null ids and repeated rows are records like any
    others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    columns = [F.col(f"`{c}`") for c in docs.columns]
    total, rows = docs.agg(F.sum(record_bytes(text)), F.count(F.lit(1))).first()
    n_buckets = max(1, math.ceil((total or 0) / bucket_bytes))

    scattered = docs.select(F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(n_buckets)).alias("bucket"), F.struct(*columns).alias("doc"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    # The order of buckets in a task and of records in a bucket is fixed before
    # the shuffle, so a task that runs again gives the same permutation.
    buckets = scattered.repartition(n_buckets, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    buckets = buckets.sortWithinPartitions("bucket").select("bucket", F.shuffle("docs", seed).alias("docs"))
    placed = buckets.join(F.broadcast(offsets), F.col("bucket") == F.col("b")).select("offset", F.posexplode("docs").alias("at", "doc"))

    # Shard k starts at row ceil(k * rows / n_shards).
    row = F.col("offset") + F.col("at")
    shard = F.expr(f"(row * {n_shards}L) div {max(rows, 1)}L")
    start = F.expr(f"(shard * {rows}L + {n_shards - 1}L) div {n_shards}L")
    placed = placed.select("doc", row.alias("row")).withColumn("shard", shard)
    placed = placed.select("doc", (F.col("row") - start).alias("slot"), F.col("shard").cast("int").alias("shard"))

    path = path or shared_path(spark, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
