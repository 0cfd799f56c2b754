"""Live monthly totals per business unit from a stream of postings.

Postings arrive in booking (posted_at) order. A posting can belong to a month
long past (booked up to 16 months late, or more): totals are keyed by the
posting's month with no watermark on it, so no month is ever closed and no
late posting is dropped.

Repeated deliveries of the same posting are identical in every column,
including posted_at, and one can arrive again at any time. The postings counted
so far are kept in a table, `counted`, and a batch is compared only with those
booked on the days that it spans: for a stream in booking order, few or none.

Each micro-batch adds a row for each key it changes, with what it adds to the
totals. Both tables hold each batch once (`sources.commit_log`), wherever the
stream stopped, and readers sum the rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.operators.cleaning import distinct_rows
from ledgerscope.schema import SUM_MONEY
from ledgerscope.sources.commit_log import read_batches, write_batch
from ledgerscope.sources.tables import ANY_FILE_AGE, batch_limit

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("bu", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("amount", SUM_MONEY),
        T.StructField("postings", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def monthly_totals(postings: DataFrame) -> DataFrame:
    """Totals per bu and month start of distinct postings."""
    return _totals(distinct_rows(postings))


def _totals(postings: DataFrame) -> DataFrame:
    rows = postings.filter(F.col("month").isNotNull() & F.col("bu").isNotNull())
    return rows.groupBy("bu", F.trunc("month", "month").alias("month")).agg(
        F.sum("amount_usd").cast(SUM_MONEY).alias("amount"), F.count(F.lit(1)).alias("postings")
    )


def add_batch(postings: DataFrame, batch_id: int, totals_dir: str) -> None:
    """Count the postings of a batch that no earlier batch holds."""
    spark = postings.sparkSession
    counted_dir = f"{totals_dir.rstrip('/')}/counted"
    # Files skip what was booked on other days. A posting without a time counts as booked on the first day.
    batch = postings.withColumn("booked_on", F.coalesce(F.to_date("posted_at"), F.lit("1970-01-01").cast("date")))
    schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
    first, last = batch.agg(F.min("booked_on"), F.max("booked_on")).first()
    earlier = read_batches(spark, counted_dir, schema, before=batch_id).filter(F.col("booked_on").between(F.lit(first), F.lit(last)))
    # Of equal rows the one counted earliest comes first, and only rows of this batch are kept.
    equal = Window.partitionBy(*batch.columns).orderBy("batch_id")
    both = earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
    new = both.withColumn("first", F.lag("batch_id").over(equal).isNull()).filter((F.col("batch_id") == batch_id) & F.col("first"))
    write_batch(new.drop("first", "batch_id"), counted_dir, batch_id)
    added = read_batches(spark, counted_dir, schema, before=batch_id + 1).filter(F.col("batch_id") == batch_id)
    write_batch(_totals(added), totals_dir, batch_id)


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Current totals of each (bu, month): the sum of what the batches added."""
    added = read_batches(spark, totals_dir, TOTALS_SCHEMA).groupBy("bu", "month")
    return added.agg(F.sum("amount").cast(SUM_MONEY).alias("amount"), F.sum("postings").alias("postings"))


def start_monthly_totals(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    totals_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the totals stream over Parquet posting files in `landing_dir`.

    Files are taken oldest modification time first, whatever their age.
    `max_bytes_per_trigger` takes the place of the number of files.
    """
    postings = (
        spark.readStream.schema(schema)
        .options(**batch_limit(max_files_per_trigger, max_bytes_per_trigger))
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(landing_dir)
    )
    writer = (
        postings.writeStream.foreachBatch(lambda df, bid: add_batch(df, bid, totals_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
