"""Reading typed tables and writing results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Longer than any file can be older than the newest one; Spark's default of a week drops files silently.
ANY_FILE_AGE = "36500000d"


def batch_limit(files: int, size: int | None) -> dict[str, int]:
    """Stream options for batches of so many files or, if a size is given, of whole files up to so many bytes."""
    return {"maxBytesPerTrigger": size} if size else {"maxFilesPerTrigger": files}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and kept in the session's shared checkpoint folder.

    The folder is the one that `spark.checkpoint.dir` names. A session without
    one gets a temporary folder, which only suits a session on one machine.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="ledgerscope-"))
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Write a DataFrame as a Parquet table, optionally partitioned.

    By default the write fails if `path` exists; pass mode="overwrite" to
    replace it or "append" to add to it.

    Partitioning the clean ledger by month lets every period filter of the
    reports prune whole directories at the scan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_output(spark: SparkSession, name: str) -> str:
    """A new path in the folder that `spark.checkpoint.dir` names, or in a temporary one on a single machine."""
    base = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="ledgerscope-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet with one folder for each calendar month of `month`, and return the written table.

    Rows of a month are brought together first, those of a large month in
    several tasks. The write fails if `path` exists.
    """
    rows = df.withColumn("calendar_month", F.trunc("month", "month"))
    return write_month_folders(rows.hint("rebalance", "calendar_month"), path)


def write_month_folders(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as they are dealt out, in a folder for each `calendar_month`, and return the written table without that column."""
    rows.write.partitionBy("calendar_month").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).drop("calendar_month")


def read_csv_report(report: DataFrame, path: str) -> DataFrame:
    """The report that write_csv_report() wrote to `path`, with its column types and exact texts.

    Empty texts stand in quotes there and nulls don't; a name may hold line breaks.
    """
    reader = report.sparkSession.read.schema(report.schema).option("multiLine", True).option("nullValue", "\u0000")
    return reader.csv(path, header=True, encoding="UTF-8", quote='"', escape='"')


def write_csv_report(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write a report as UTF-8 CSV with a header row and no index column.

    Reports are small aggregates, so by default they are written as one file;
    `single_file=False` keeps the DataFrame's own partitioning for large ones.
    Fields holding commas or quotes are quoted, with "" for a quote, and
    leading or trailing spaces are kept (names differ by them). By default
    the write fails if `path` exists.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
