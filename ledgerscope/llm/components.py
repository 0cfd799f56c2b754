"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.storage import discard, written


def joined(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels after links between places a and b: for each place the smallest that it reaches.

    label holds what earlier links gave; at first, every place is its own.
    """
    while True:
        before = label.copy()
        np.minimum.at(label, label[a], before[b])
        np.minimum.at(label, label[b], before[a])
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node and component, its smallest node.

    links: columns a and b of one orderable type, in any direction, repeats and loops
    allowed. Nodes without links to others are not returned. Each round hangs
    every node's neighbours on the smallest of them, from above and then from
    below; the rounds grow with the logarithm of the size of a component.
    """
    stars, before = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        old, stars = stars, written(lower.union(least).distinct(), "links")
        discard(old)
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select(F.col("b"), F.col("b")).distinct())
        before = now
