"""Cleaning the typed posting table, and audits of what cleaning does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.text import normalize_segment
from ledgerscope.schema import DIMENSION_COLUMNS

# At most about so many rows are sorted by one task.
TASK_ROWS = 1_000_000


def in_bounded_parts(rows: DataFrame) -> DataFrame:
    """The rows for comparing them whole: equal ones together, in parts that do not grow with the table.

    A task keeps its part in memory to sort it. If the session's number of
    shuffle partitions would make the parts too large, the rows are dealt out
    in more. Counting them first reads only the footers of Parquet files.
    """
    parts = rows.count() // TASK_ROWS + 1
    if parts <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(parts, *rows.columns)


def distinct_rows(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One of each group of rows that are equal in every column, nulls being equal to nulls.

    Equal rows are sorted next to each other, which needs little memory and can
    spill. An aggregate would keep nearly all rows of a file split in memory
    before the shuffle, as hardly any are repeated. Rows that lie together by
    the columns `within` already are not shuffled.
    """
    equal = [*within, *(c for c in rows.columns if c not in within)]
    first = F.lag(F.lit(True)).over(Window.partitionBy(*equal).orderBy(equal[-1])).isNull()
    return rows.withColumn("_first", first).filter("_first").drop("_first")


def clean_postings(postings: DataFrame) -> DataFrame:
    """The clean ledger L: identical rows count once, rows without a month go.

    Deduplication compares every column, so it shuffles on all of them. Filters
    placed on the result by the reports (period, account class) reference
    compared columns, so the optimizer evaluates them below the deduplication
    and pushes them into the scan.
    """
    return distinct_rows(postings).filter(F.col("month").isNotNull())


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of rows equal in every column that occur more than once.

    One row per group: posting_id, month, amount_usd and `copies` (>= 2).
    Null-month rows count here too.
    """
    # One order for both windows, so that the rows are sorted once.
    equal = Window.partitionBy(*postings.columns).orderBy(postings.columns[-1])
    copies = F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        postings.withColumns({"copies": copies, "first": F.lag(F.lit(True)).over(equal).isNull()})
        .filter("first and copies > 1")
        .select("posting_id", "month", "amount_usd", "copies")
    )


def date_extent(ledger: DataFrame) -> DataFrame:
    """First and last posting date of the clean ledger and its row count."""
    return ledger.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("postings"),
    )


def dimension_members(ledger: DataFrame) -> DataFrame:
    """Members of the du, bu and account dimensions with posting counts.

    One grouping-sets aggregate computes all three dimensions in a single
    pass; `grouping_id` tells which dimension a row belongs to.
    """
    du, bu, acct = (DIMENSION_COLUMNS[k] for k in ("du", "bu", "account"))
    agg = ledger.groupingSets([[du], [bu], [acct]], du, bu, acct).agg(
        F.count(F.lit(1)).alias("postings"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits follow the grouping columns: du, bu, customer.
    dimension = F.when(F.col("_gid") == 3, "du").when(F.col("_gid") == 5, "bu").when(F.col("_gid") == 6, "account")
    member = F.when(F.col("_gid") == 3, F.col(du)).when(F.col("_gid") == 5, F.col(bu)).otherwise(F.col(acct))
    return agg.select(dimension.alias("dimension"), member.alias("member"), "postings").filter(
        F.col("member").isNotNull()
    )


def segment_normalization(postings: DataFrame) -> DataFrame:
    """Every distinct segment spelling with its normalised form and row count."""
    return (
        postings.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("postings"))
        .select("segment", normalize_segment("segment").alias("normalized"), "postings")
    )
