"""Tables to which a stream adds one batch at a time, each exactly once.

Every attempt to write a batch gets a folder of its own below `data`. When all
its files are there, an empty file in `log` publishes it: its name holds the
batch and the attempt, and creating it is one atomic step. Readers take only
published folders. A writer may therefore stop at any point, also while it
moves its files into place: the next attempt starts afresh beside what is left,
and nothing has to be deleted or inspected first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder, jvm


def published(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each published batch. Of two attempts that both published a batch, the first by name counts."""
    files, log, _ = _file_system(spark, f"{table_dir.rstrip('/')}/log")
    if not files.exists(log):
        return {}
    names = sorted((status.getPath().getName() for status in files.listStatus(log)), reverse=True)
    return {int(name.split("_")[0]): f"{table_dir.rstrip('/')}/data/batch_id={int(name.split('_')[0])}/attempt={name.split('_')[1]}" for name in names if "_" in name}


def _publish(spark: SparkSession, table_dir: str, batch_id: int, attempt: str) -> None:
    files, record, _ = _file_system(spark, f"{table_dir.rstrip('/')}/log/{batch_id}_{attempt}")
    files.mkdirs(record.getParent())
    if not files.createNewFile(record):
        raise RuntimeError(f"{record.toString()} exists already")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Add a batch to the table, unless an earlier attempt published it.

    Its rows are computed even then: a stream that keeps state saves it only if
    the batch is read to the end.
    """
    spark = df.sparkSession
    if batch_id in published(spark, table_dir):
        df.write.format("noop").mode("overwrite").save()
        return
    attempt = uuid.uuid4().hex
    df.write.partitionBy(*partition_by or []).parquet(f"{table_dir.rstrip('/')}/data/batch_id={batch_id}/attempt={attempt}")
    _publish(spark, table_dir, batch_id, attempt)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of the published batches, or of those before a batch. schema ends with batch_id and the partition columns."""
    folders = [folder for batch, folder in published(spark, table_dir).items() if before is None or batch < before]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table_dir.rstrip('/')}/data").parquet(*folders).select(schema.fieldNames())
