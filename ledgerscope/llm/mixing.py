"""Mixing sources to target weights with hash thresholds.

Every document gets a fixed pseudo-random 64-bit position. A source's budget
becomes a threshold on that position: a histogram of words by source and
coarse position bucket finds the bucket in which the budget ends, a second
histogram splits only that bucket, and a plain filter then takes everything
below the threshold. Nothing is sorted, and the same input always gives the
same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space count as words.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the position that choose the coarse bucket, and the part of it.
COARSE_BITS, FINE_BITS = 10, 14


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _position(doc_id: str, text: str, seed: int) -> Column:
    """24 pseudo-random bits; rows that are equal in id and text share theirs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 64 - COARSE_BITS - FINE_BITS)


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cases = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sizes.withColumn("weight", cases)


def targets(weighted: DataFrame, max_repeats: int) -> DataFrame:
    """Share all words among sources by weight, none above max_repeats times its own.

    weighted: source, source_size, weight. Sources fill up in the order of
    their cap per unit of weight, so the common level of the others follows
    from running sums and needs no iteration.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    capped, used = F.coalesce(F.sum(cap).over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - used)
    levels = weighted.withColumns({"cap": cap, "level": level})
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight") * (1 + 1e-12), F.col("level"))
    target = F.least(F.col("cap"), F.col("weight") * F.coalesce(F.max(fits).over(everything), F.lit(0.0)))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _threshold(histogram: DataFrame, need: str, bucket: str) -> DataFrame:
    """Per source, the bucket in which the words still needed run out, and what is needed of it."""
    upto = Window.partitionBy("source").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    running = histogram.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    ends = (F.col("before") <= F.col(need)) & (F.col(need) < F.col("before") + F.col("words"))
    return running.filter(ends).select("source", F.col(bucket).alias("edge"), (F.col(need) - F.col("before")).alias("rest"))


def budgets(measured: DataFrame, goals: DataFrame) -> DataFrame:
    """Whole repeats and the position threshold of each source.

    measured: source, size, position. goals: source, source_size, target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = goals.withColumn("repeats", whole).withColumn("need", F.col("target") - F.col("repeats") * F.col("source_size"))
    key = lambda a, b: a["source"].eqNullSafe(b["source"])
    coarse = measured.groupBy("source", F.shiftright("position", FINE_BITS).alias("bucket")).agg(F.sum("size").alias("words"))
    coarse = coarse.join(plan.select(F.col("source").alias("s"), "need"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    edges = _threshold(coarse, "need", "bucket")

    own = edges.select(F.col("source").alias("s"), "edge", "rest")
    at_edge = F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("position", FINE_BITS) == F.col("edge"))
    fine = measured.join(own, at_edge).groupBy("source", "position", "rest").agg(F.sum("size").alias("words"))
    # A part of the bucket is taken if that brings the total nearer to the target.
    upto = Window.partitionBy("source").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("middle", F.sum("words").over(upto) - F.col("words") / 2)
    last = fine.groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("position"))).alias("last"))
    edges = edges.select("source", "edge").join(last.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    edges = edges.select(
        F.col("source").alias("s"),
        F.coalesce(F.col("last") + 1, F.shiftleft("edge", FINE_BITS)).alias("below"),
    )
    joined = plan.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "need")
    return joined.withColumn("below", F.coalesce("below", F.lit(0)))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document.

    The sources, in code point order with null last, get `weights` in turn
    and share as many words as all documents have; no source is repeated more
    than `max_repeats` times. Returns one row per row of docs with all of its
    columns in the struct `doc`, and size (words), source_size, target (words
    of its source in the mix) and copies (times that the mix takes the row).

    A null text has no words, a null source is a source of its own, and a
    document without words is taken like any other of its source. A source
    without words has target 0 and is not taken. Rows equal in id and text
    are taken equally often. An empty table gives an empty one.
    """
    from ledgerscope.llm.storage import written

    position = _position(doc_id, text, seed)
    rows = docs.select(word_count(text).alias("size"), position.alias("position"), F.col(source).alias("source"))
    measured = written(rows.groupBy("source", "position").agg(F.sum("size").alias("size")), "mix-sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = targets(cyclic_weights(sizes, weights), max_repeats)
    plan = written(budgets(measured, goals), "mix-budgets").withColumnRenamed("source", "s")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source).alias("source"), word_count(text).alias("size"), position.alias("position"),
    )
    copies = F.col("repeats") + (F.col("position") < F.col("below")).cast("long")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def take(mixed: DataFrame) -> DataFrame:
    """The rows of the mix, repeated as often as it takes them, with the columns of the input."""
    taken = mixed.filter(F.col("copies") > 0).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return taken.select("doc.*")
