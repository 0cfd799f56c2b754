"""The operations of this package applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables, and
returns one row per document (or vector, or page).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import decontamination, language, mixing, nearest, quality, secrets, sharding, similarity, tokens, toxicity, vectors
from ledgerscope.llm.labelled import fold, labelled_sample
from ledgerscope.sources.tables import read_table


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in random order in 40 shards of equal row counts."""
    shards = sharding.shuffle_into_shards(read_table(spark, base_dir, "documents"), 40)
    return shards.select(
        "doc.doc_id",
        sharding.record_bytes("doc.text").alias("size"),
        F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights 1, 2, 3 takes."""
    mixed = mixing.mix(read_table(spark, base_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four folds of the labels out of five."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(toxicity_sample(docs, labels))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    learnt = labels.filter(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    return labelled_sample(docs, learnt, toxicity.SAMPLE_ROWS)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from three folds of the labels out of four."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    learnt = labels.filter(fold("doc_id", 4) != 2).select("doc_id", "quality")
    model = quality.fit_quality(labelled_sample(docs, learnt, quality.SAMPLE_ROWS, metadata=["n_chars"]))
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), model, into="score", metadata=["n_chars"])
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    found = decontamination.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places and checksums of the token ids of every document, read back from the written files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = tokens.tokenized(read_table(spark, base_dir, "documents"), path, end_id=2)
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document; n_live counts those that only one source has."""
    found = secrets.secrets(read_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda k: count(lambda s: s["kind"] == k).alias(f"n_{secrets.KINDS[k]}")
    return found.select(
        "doc_id",
        *[of_kind(k) for k in range(3)],
        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
        count(lambda s: s["owners"] == 1).alias("n_live"),
    )


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every web page, with word statistics from the documents' languages."""
    model = language.fit_languages(read_table(spark, base_dir, "documents"))
    return language.identify(read_table(spark, base_dir, "pages"), model)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return similarity.similar_texts(read_table(spark, base_dir, "documents"), shingle_words=4, percent=85)


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.similar_vectors(read_table(spark, base_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    rows = read_table(spark, base_dir, "embeddings")
    return nearest.nearest_vectors(rows, rows.filter("vec_id % 50 = 0"))
