"""Alerts when a customer's margin for the fiscal year falls below its target, from a stream of postings.

Postings arrive in booking (posted_at) order. A day on which something is booked
for a customer and fiscal year is a check day: the year's margin so far is held
against the target set by then. An alert is raised on the first check day below
target, and again only after a check day that was not below.

A day's postings may come in several batches, so a verdict on the latest day can
change until the day is over. The result therefore lives in two tables, each
holding a batch once (`sources.commit_log`):

* `daily`: what a batch added to the revenue and cost of a customer, year and day;
* `verdicts`: all check days that a batch changed, judged anew from the daily sums.

Readers take a day's verdict from its latest batch, so the alerts are the same
however the stream was cut into batches, stopped or restarted.

A batch reads the daily sums of the fiscal years and customers that it touches,
not their postings. Repeated postings are equal in posted_at too, so the state
that finds them is dropped once the stream is `late_by` past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.functions.dates import fiscal_year
from ledgerscope.functions.numbers import margin_ratio, parse_rate
from ledgerscope.schema import MARGIN_COST_GROUPS, REVENUE_GROUPS, SUM_MONEY
from ledgerscope.sources.commit_log import read_batches, write_batch
from ledgerscope.sources.tables import ANY_FILE_AGE, batch_limit


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


_MONEY = SUM_MONEY.simpleString()
DAILY_SCHEMA = _schema(customer="string", day="date", revenue=_MONEY, cost=_MONEY, batch_id="long", fiscal_year="integer")
VERDICTS_SCHEMA = _schema(
    customer="string", fiscal_year="integer", alert_day="date", revenue=_MONEY, cost=_MONEY, ratio="double", rate="double", raised="boolean", batch_id="long"
)


def daily_amounts(postings: DataFrame) -> DataFrame:
    """Revenue and cost by customer, fiscal year of the posting's month and booking day."""
    total = lambda groups: F.coalesce(F.sum(F.when(F.col("account_group").isin(groups), F.col("amount_usd"))), F.lit(0)).cast(SUM_MONEY)
    keys = ["customer", F.to_date("posted_at").alias("day"), fiscal_year("month").alias("fiscal_year")]
    return postings.groupBy(*keys).agg(total(REVENUE_GROUPS).alias("revenue"), total(MARGIN_COST_GROUPS).alias("cost"))


def target_spans(targets: DataFrame) -> DataFrame:
    """The rate that holds for a customer from a day on, until the day of the next target (null: for good)."""
    last = F.max_by("target_rate", F.struct("set_at", "target_id"))
    per_day = targets.groupBy("customer", F.to_date("set_at").alias("since")).agg(parse_rate(last).alias("rate"))
    return per_day.withColumn("until", F.lead("since").over(Window.partitionBy("customer").orderBy("since")))


def judge(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Every check day with the year's figures so far, and whether it raises an alert."""
    year = ["customer", "fiscal_year"]
    in_order = Window.partitionBy(*year).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    days = daily.groupBy(*year, "day").agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    known = days.withColumns({c: F.sum(c).over(so_far).cast(SUM_MONEY) for c in ("revenue", "cost")})
    spans = target_spans(targets).withColumnRenamed("customer", "owner")
    holds = (F.col("customer") == F.col("owner")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    judged = known.join(spans, holds, "left").withColumn("ratio", margin_ratio("revenue", "cost"))
    below = F.coalesce(F.col("ratio") < F.col("rate"), F.lit(False))
    judged = judged.withColumn("below", below)
    raised = F.col("below") & ~F.lag("below", 1, False).over(in_order)
    return judged.select(*year, F.col("day").alias("alert_day"), "revenue", "cost", "ratio", "rate", raised.alias("raised"))


def judge_batch(postings: DataFrame, batch_id: int, targets: DataFrame, alerts_dir: str) -> None:
    """Add a batch of new postings to the daily sums and judge the days it changes."""
    spark = postings.sparkSession
    daily_dir, verdicts_dir = f"{alerts_dir.rstrip('/')}/daily", f"{alerts_dir.rstrip('/')}/verdicts"
    write_batch(daily_amounts(postings), daily_dir, batch_id, ["fiscal_year"])
    known = read_batches(spark, daily_dir, DAILY_SCHEMA, before=batch_id + 1)
    added = known.filter(F.col("batch_id") == batch_id)
    # A sum on some day changes all later days of its year, but none before.
    changed = added.groupBy("customer", "fiscal_year").agg(F.min("day").alias("first_day"))
    # The fiscal years of one batch: bounded by the calendar.
    years = [r.fiscal_year for r in added.select("fiscal_year").distinct().collect()]
    touched = known.filter(F.col("fiscal_year").isin(years)).join(changed, ["customer", "fiscal_year"], "left_semi")
    verdicts = judge(touched, targets).join(changed, ["customer", "fiscal_year"]).filter("alert_day >= first_day").drop("first_day")
    write_batch(verdicts, verdicts_dir, batch_id)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts raised so far, each with the year's figures on that day."""
    key = ["customer", "fiscal_year", "alert_day"]
    figures = ["revenue", "cost", "ratio", "rate"]
    verdicts = read_batches(spark, f"{alerts_dir.rstrip('/')}/verdicts", VERDICTS_SCHEMA)
    latest = verdicts.groupBy(*key).agg(F.max_by(F.struct(*figures, "raised"), "batch_id").alias("v"))
    return latest.filter("v.raised").select(*key, *[f"v.{c}" for c in figures])


def start_margin_alerts(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    targets: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
    late_by: str = "7 days",
) -> StreamingQuery:
    """Start the alerts over Parquet posting files in `landing_dir`, taken oldest modification time first.

    `max_bytes_per_trigger` takes the place of the number of files. `late_by` is how far the files may stray from booking order. A posting that
    comes later than that after its booking time is not counted.
    """
    postings = (
        spark.readStream.schema(schema)
        .options(**batch_limit(max_files_per_trigger, max_bytes_per_trigger))
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(landing_dir)
    )
    # Watermarks need a time with a zone; posted_at itself stays as it is.
    booked = postings.filter("month is not null and customer is not null").withColumn("booked", F.col("posted_at").cast("timestamp"))
    counted = booked.withWatermark("booked", late_by).dropDuplicates()
    writer = counted.writeStream.foreachBatch(lambda df, bid: judge_batch(df, bid, targets, alerts_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
