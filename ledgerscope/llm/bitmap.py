"""A set of 64-bit hashes as a bitmap of fixed size that every task can hold.

The bitmap answers "maybe" or "no". It only saves work before an exact join:
a set of any size fits, and a fuller bitmap lets more candidates through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25
_SLICE_BITS = 20


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of hashes, 2**BITS bits or 4 MB in all."""

    def pack(cells: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << _SLICE_BITS, bool)
        bits[cells["cell"].to_numpy() & ((1 << _SLICE_BITS) - 1)] = True
        return pd.DataFrame({"slice": [int(cells["cell"].iloc[0]) >> _SLICE_BITS], "data": [np.packbits(bits, bitorder="little").tobytes()]})

    cells = hashes.select(F.shiftrightunsigned(column, 64 - BITS).alias("cell")).distinct()
    slices = cells.groupBy(F.shiftright("cell", _SLICE_BITS)).applyInPandas(pack, "slice long, data binary")
    out = np.zeros((1 << (BITS - _SLICE_BITS), (1 << _SLICE_BITS) // 8), np.uint8)
    for row in slices.collect():
        out[row["slice"]] = np.frombuffer(bytes(row["data"]), np.uint8)
    return out.ravel()


def maybe_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set; all that are in it are among them."""
    cell = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


def without(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose key is not in keys, a written table of one column.

    Rows whose key cannot be there stay where they are; only the others travel
    to an exact join. A null key is in no table, so its rows stay.
    """
    keys = keys.toDF("_key")
    shared = rows.sparkSession.sparkContext.broadcast(bitmap(keys.select(F.xxhash64("_key").alias("hash")), "hash"))

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(shared.value, hashes.to_numpy().view(np.uint64)))

    listed = maybe(F.xxhash64(key))
    return rows.filter(~listed).union(rows.filter(listed).join(keys, key == F.col("_key"), "left_anti"))
