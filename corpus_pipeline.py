"""From raw documents to token files, in stages that each write a table.

Every stage takes a session, the documents that the stage before kept, and
the folder with the tables `labels` and `benchmark`. All but the last return
documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import decontamination, mixing, similarity, tokens, toxicity
from ledgerscope.llm.bitmap import without
from ledgerscope.llm.queries import toxicity_sample
from ledgerscope.llm.storage import discard, written
from ledgerscope.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to be new."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents with a toxicity of 0.5 or more."""
    score = unused(docs, "toxicity")
    model = toxicity.fit_toxicity(toxicity_sample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))
    return toxicity.score_toxicity(docs, model, into=score).filter(F.col(score) < 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words.

    It is the one with the smallest id; of rows that share this id one stays, and a
    row without an id stays only if its whole group has none. Texts without words
    are in no group and stay.
    """
    # Ids may repeat or be missing, so every row gets a number, written once to hold for all reads.
    number = unused(docs, "row")
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(number).alias("row"))
    found = similarity.similar_texts(rows.select(rank.alias("rank"), "text"), doc_id="rank")
    copies = written(found.filter("doc_id.row != component_id.row").select("doc_id.row"), "copies")
    discard(found)
    return without(rows, rows[number], copies).drop(number)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words in a row of a benchmark item, or all of a shorter one."""
    found = decontamination.contamination(docs, read_table(spark, base_dir, "benchmark"))
    leaked = found.filter("n_hit > 0").select("text_key").distinct()
    return without(docs, F.unhex(F.md5(F.coalesce("text", F.lit("")))), written(leaked, "leaked-texts"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some several times."""
    return mixing.take(mixing.mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the token ids of all documents; returns where each document's ids are, and their checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.tokenized(docs, path, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark overlap", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, writing and reading again between them."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
