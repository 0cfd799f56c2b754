import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("size", T.StringType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents from (id, text, source); the extra column `size` clashes with names in results."""
    return lambda rows: spark.createDataFrame([(i, t, "en", s, "x") for i, t, s in rows], DOCUMENT)


@pytest.fixture(scope="session")
def odd_rows():
    words = " ".join(f"w{k}" for k in range(60))
    return [(1, None, "a"), (2, "", "a"), (3, " \n ", None), (4, words, "b"), (4, words, "b"), (5, words, "a"), (None, words + " end", "b"),
            (6, "one", "a"), (7, "Été ,;! " * 40, "c"), (8, "long " * 200_000, "c")]
