"""Continuous ingestion of CSV ledger extracts into the clean ledger table.

Extract files land in a folder. The stream takes them oldest modification
time first, one file per micro-batch by default (so a file is processed only
as a whole, in arrival order). A batch's files are read as split text and
their lines numbered per file, so a large file is read by many tasks. Each
batch is parsed and typed exactly as the batch load, deduplicated within
itself, then anti-joined against every row loaded by earlier batches, and
appended.

Exactly-once: the streaming checkpoint records which files belong to which
batch id, and the table holds each batch once (`sources.commit_log`), so the
stream may stop at any point and be started again. Deduplication looks only at
smaller batch ids, so a batch that is written again gives the same rows.

Deduplication against history does not shuffle the history. The table is
partitioned by batch and month and stores a 64-bit hash of each row. A batch
reads only the month partitions it touches (a list bounded by the calendar),
and only their (month, row_hash) columns; a semi-join with the batch's keys
leaves the few history rows that may be equal, and only those are compared
column by column. The exact (unrounded) amounts are stored beside the rounded
ones because rows are compared before rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.schema import AMOUNT_COLUMNS, EXACT_MONEY, EXTRACT_COLUMNS, LEDGER_COLUMNS
from ledgerscope.sources.commit_log import read_batches, write_batch
from ledgerscope.sources.ledger_csv import number_file_lines, round_amounts, scan_extract_lines, text_lines
from ledgerscope.sources.tables import ANY_FILE_AGE, batch_limit

_EXACT = {c: c + "_exact" for c in AMOUNT_COLUMNS}

TABLE_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for _, name, dtype in EXTRACT_COLUMNS if name != "month"]
    + [T.StructField(_EXACT[c], EXACT_MONEY) for c in AMOUNT_COLUMNS]
    + [T.StructField("row_hash", T.LongType())]
    + [T.StructField("batch_id", T.LongType()), T.StructField("month", T.DateType())]
)


def read_loaded(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """All rows loaded so far, or before a batch, with batch_id and exact amounts."""
    return read_batches(spark, table_dir, TABLE_SCHEMA, before)


def read_clean_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean ledger written by the stream, with the batch load's columns."""
    return read_loaded(spark, table_dir).select(*LEDGER_COLUMNS)


def load_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Parse, deduplicate and append one micro-batch of extract files.

    `batch` holds the text lines of whole files as given by `text_lines`.
    """
    spark = batch.sparkSession
    parsed = (
        scan_extract_lines(number_file_lines(batch))
        .filter(F.col("well_formed") & F.col("month").isNotNull())
        .select(*LEDGER_COLUMNS)
        .dropDuplicates()
        .withColumn("row_hash", F.xxhash64(*LEDGER_COLUMNS))
        .persist()
    )
    try:
        # The distinct months of one batch: bounded by the calendar.
        months = [r.month for r in parsed.select("month").distinct().collect()]
        earlier = read_loaded(spark, table_dir, before=batch_id).filter(F.col("month").isin(months))
        candidates = earlier.join(parsed.select("month", "row_hash"), ["month", "row_hash"], "left_semi").select(
            "month", "row_hash", F.struct(*[F.col(_EXACT.get(c, c)).alias(c) for c in LEDGER_COLUMNS]).alias("_row")
        )
        rows = parsed.withColumn("_row", F.struct(*LEDGER_COLUMNS)).join(candidates, ["month", "row_hash", "_row"], "left_anti").drop("_row")
        out = round_amounts(rows.withColumns({_EXACT[c]: F.col(c) for c in AMOUNT_COLUMNS}))
        out = out.select(*[f.name for f in TABLE_SCHEMA.fields if f.name != "batch_id"])
        # Together by month, so that each folder gets one file, not one from every task.
        write_batch(out.hint("rebalance", "month"), table_dir, batch_id, ["month"])
    finally:
        parsed.unpersist()


def start_ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting extract files from `landing_dir` into `table_dir`.

    With `available_now` the query processes every file present and stops;
    otherwise it polls every `processing_time` (default 1 minute). Restarting
    with the same `checkpoint_dir` resumes after the last committed file.
    Sub-folders are searched, and files are taken whatever their age. `max_files_per_trigger` whole files
    make one micro-batch (1 by default); more files per batch raise
    throughput without changing the loaded rows, since equal rows count once
    whichever copy is kept. Many small files are best limited by
    `max_bytes_per_trigger` instead: then the number of batches grows with the
    data, not with the number of files.
    """
    files = text_lines(
        spark.readStream.format("text")
        .options(**batch_limit(max_files_per_trigger, max_bytes_per_trigger))
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", ANY_FILE_AGE)
        .load(landing_dir)
    )
    writer = files.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, table_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
