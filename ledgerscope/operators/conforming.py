"""One spelling for each name in the ledger, so that reports neither split nor miss its money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.text import collapse_spaces
from ledgerscope.operators.drivers import KNOWN_TEXTS

# The columns that hold names; references such as wbs_id are left alone.
NAME_COLUMNS = ["customer", "du", "bu", "segment", "entry_type", "account_group", "line_item", "sales_region"]


def _known_text(column_name: Column, key: Column) -> Column:
    """The exact text that reports look for, if the key of a value equals its own."""
    lookups = []
    for name, texts in KNOWN_TEXTS.items():
        by_key = F.create_map(*[F.lit(t) for text in texts for t in (text.lower(), text)])
        lookups.append(F.when(column_name == name, F.try_element_at(by_key, key)))
    return F.coalesce(*lookups)


def replaced_spellings(ledger: DataFrame) -> DataFrame:
    """Every spelling that gives way to another one: column_name, value, new_value, postings.

    Spellings belong together if they differ only in case and white space. The
    text that reports look for wins, else the most frequent spelling, of
    equally frequent ones the smallest. All columns are counted in one
    aggregate; only distinct spellings are shuffled and compared.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAME_COLUMNS])
    counts = ledger.select(F.inline(cells)).filter("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("postings"))
    keyed = counts.withColumn("key", collapse_spaces(F.col("value")))
    by_use = Window.partitionBy("column_name", "key").orderBy(F.desc("postings"), "value")
    new_value = F.coalesce(_known_text(F.col("column_name"), F.col("key")), F.first("value").over(by_use))
    return keyed.select("column_name", "value", new_value.alias("new_value"), "postings").filter("value != new_value")


def conform(ledger: DataFrame, replaced: DataFrame) -> DataFrame:
    """The ledger with the replaced spellings of `replaced_spellings` put right; rows and columns stay as they are.

    Only spellings that change are joined, so each of the joins is with a small
    table as a rule. Pass a written table: Spark then knows its size when it
    chooses between sending it to all tasks and shuffling.
    """
    out = ledger
    for name in NAME_COLUMNS:
        changes = replaced.filter(F.col("column_name") == name).select(F.col("value").alias(name), F.col("new_value").alias("_new_value"))
        out = out.join(changes, name, "left").withColumn(name, F.coalesce("_new_value", name)).drop("_new_value")
    return out.select(*ledger.columns)
