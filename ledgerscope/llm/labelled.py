"""Bounded training sets of labelled documents, and models as small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, doc_id: str = "doc_id", text: str = "text", metadata: Sequence[str] = ()) -> DataFrame:
    """At most `limit` labelled documents as (order, text, label, metadata), chosen by a hash of the id.

    labels: id and label (0 or 1). Rows with a null label or a null id are left out.
    Only the chosen ids, of bounded number, travel to the documents.
    """
    order = F.xxhash64(F.lit(5), F.col("id"), F.col("label"))
    usable = labels.toDF("id", "label").filter("label in (0, 1) and id is not null").dropDuplicates(["id"])
    chosen = usable.select("id", F.col("label").cast("int").alias("label"), order.alias("order")).orderBy("order", "id").limit(limit)
    numbers = F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), numbers.alias("metadata"))
    return rows.join(F.broadcast(chosen), "id").select("order", "text", "label", "metadata")


def fit(sample: DataFrame, train: Callable[[pa.Table], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Train on a bounded sample in one task and return the model's arrays.

    The documents are read by many tasks; only the sample travels to the one
    that trains. It is put into its fixed order first, so training can be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        model = train(pa.Table.from_batches(rows).sort_by([("order", "ascending"), ("text", "ascending")]))
        for name, values in model.items():
            yield pa.RecordBatch.from_pydict({"name": [name], "kind": [values.dtype.str], "shape": [list(values.shape)], "data": [values.tobytes()]})

    parts = sample.repartition(1).mapInArrow(run, "name string, kind string, shape array<long>, data binary").collect()
    return {r["name"]: np.frombuffer(bytes(r["data"]), r["kind"]).reshape(r["shape"]) for r in parts}


def fold(doc_id: str, n: int) -> Column:
    """The fold of a document: the CRC-32 of its id written as text, modulo n. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % n, F.lit(0))
