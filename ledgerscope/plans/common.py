"""Shared inputs of the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators.cleaning import clean_postings, in_bounded_parts
from ledgerscope.schema import POSTINGS_COLUMNS
from ledgerscope.sources.tables import read_table

# Session setting naming a catalog table holding the clean ledger, as written
# by `ledger_jobs.write_clean_postings`; when set, reports read it instead of
# deduplicating the posting table again.
CLEAN_LEDGER_TABLE_CONF = "spark.ledgerscope.cleanLedgerTable"
# The folder whose postings that table holds; other folders are read as they are.
CLEAN_LEDGER_DIR_CONF = "spark.ledgerscope.cleanLedgerDir"
# Session settings naming a catalog table of all postings in buckets by posting_id, as written by
# `ledger_jobs.write_bucketed_postings`, and the folder whose postings it holds.
BUCKETED_POSTINGS_TABLE_CONF = "spark.ledgerscope.bucketedPostingsTable"
BUCKETED_POSTINGS_DIR_CONF = "spark.ledgerscope.bucketedPostingsDir"


def _stored_table(spark: SparkSession, base_dir: str, table_conf: str, dir_conf: str) -> DataFrame | None:
    """The catalog table that a setting names, if it holds the postings of this folder."""
    table = spark.conf.get(table_conf, None)
    same = spark.conf.get(dir_conf, "").rstrip("/") == base_dir.rstrip("/")
    return spark.table(table).select(*POSTINGS_COLUMNS) if table and same else None


def postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed posting table as delivered (with its repeated rows).

    Equal rows share their posting_id. If the postings are stored in buckets by
    it, they lie together already, and reports remove repeats without a shuffle.
    """
    stored = _stored_table(spark, base_dir, BUCKETED_POSTINGS_TABLE_CONF, BUCKETED_POSTINGS_DIR_CONF)
    return read_table(spark, base_dir, "gl_postings") if stored is None else stored


def comparable_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings as delivered, for reports that compare whole rows.

    Large tables are dealt out in parts of bounded size. Stored buckets stay as they are.
    """
    stored = _stored_table(spark, base_dir, BUCKETED_POSTINGS_TABLE_CONF, BUCKETED_POSTINGS_DIR_CONF)
    return in_bounded_parts(read_table(spark, base_dir, "gl_postings")) if stored is None else stored


def clean_ledger_table(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The clean ledger as stored in a catalog table, if the session names one for this folder."""
    return _stored_table(spark, base_dir, CLEAN_LEDGER_TABLE_CONF, CLEAN_LEDGER_DIR_CONF)


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean ledger L: distinct posting rows with a month.

    By default it is derived from the posting table, a shuffle on every
    column. For repeated reporting at scale, write it once with
    `ledger_jobs.write_clean_postings` as a catalog table partitioned by
    month and set `spark.ledgerscope.cleanLedgerTable` to its name and
    `spark.ledgerscope.cleanLedgerDir` to `base_dir`: reports on that folder
    then skip the deduplication, and their period filters prune partitions
    through the catalog without listing every month folder.
    """
    clean = clean_ledger_table(spark, base_dir)
    return clean_postings(comparable_postings(spark, base_dir)) if clean is None else clean


# SQL prelude shared by the DuckDB check SQL of the reports: the clean ledger.
CLEAN_LEDGER_SQL = "L AS (SELECT DISTINCT * FROM gl_postings WHERE month IS NOT NULL)"
REVENUE_SQL = "('ONSITE', 'OFFSHORE', 'INDIRECT REVENUE')"
MARGIN_COST_SQL = (
    "('Direct Expense', 'OWN OVERHEADS', 'Indirect Expense', 'Project Level Depreciation', "
    "'Direct Expense - DU Block Seats Allocation', 'Direct Expense - DU Pool Allocation', "
    "'Establishment Expenses')"
)
CB_SQL = "('C&B Cost Offshore', 'C&B Cost Onsite')"
