"""Global 1-based row numbers without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.sources.tables import checkpointed


def number_rows(df: DataFrame, order: list[Column], name: str = "s_no", partitions: int | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row in `order`.

    `order` must be a total order (end it with a unique key) so that numbers
    are deterministic. Rows are range-partitioned on the order and sorted
    within partitions; each partition's row count gives its offset. Only the
    per-partition counts (one row per partition, a bound set by the partition
    count, not the data) pass through one task and are broadcast back.

    The partitioned rows are checkpointed, so the counts and the numbered rows
    come from one evaluation of the range exchange. Nothing is cached: another
    call reads its input again.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = checkpointed(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("int")
    )
    return numbered.drop("_pid", "_mid", "_m0", "_off")
