"""Raw CSV ledger extracts: scanning, loading and auditing.

An extract arrives as a table of text lines, one row per line:
`(file_name, line_no, line, loaded_at)`. Line 1 of each file is its header,
and fields bind to columns by header name, so each file may order its columns
differently. Everything here is a lazy DataFrame transformation built from
native expressions; lines are never collected or parsed in Python.

Plan shape: the header lines (one per file) are parsed into column positions
and joined to the data lines on file_name. The header side has one row per
file, so adaptive execution broadcasts it while small and a skewed file is
split by the skew-join handling otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.functions.dates import parse_day_first_date
from ledgerscope.functions.numbers import parse_plain_decimal
from ledgerscope.schema import (
    AMOUNT_COLUMNS,
    EXACT_MONEY,
    EXTRACT_COLUMNS,
    LEDGER_COLUMNS,
    MARGIN_COST_GROUPS,
    MISSING_TOKENS,
    MONEY,
    REVENUE_GROUPS,
    SUM_MONEY,
)

# Splits a CSV line at every comma outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'(?s)^"(.*)"$'

LINE_COLUMNS = ["file_name", "line_no", "line", "loaded_at"]
ORIGIN_COLUMNS = ["file_name", "line_no"]


def _unquote(f: Column) -> Column:
    return F.when(
        f.rlike(_QUOTED), F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))
    ).otherwise(f)


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line as an array of strings, quotes removed.

    Lines without a double quote, the common case, take a plain split.
    """
    quoted = F.transform(F.split(line, _FIELD_SPLIT, -1), _unquote)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def _pos(name: str) -> str:
    return "_pos_" + name


def _header_positions(lines: DataFrame) -> DataFrame:
    """One row per file: field count of its header and the 1-based position
    of every extract column in it (0 when the header lacks the column)."""
    names = F.transform(split_csv_line(F.col("line")), lambda x: F.trim(x))
    headers = lines.filter(F.col("line_no") == 1).select("file_name", names.alias("_names"))
    return headers.select(
        "file_name",
        F.size("_names").alias("_header_fields"),
        *[F.array_position("_names", header).cast("int").alias(_pos(col)) for header, col, _ in EXTRACT_COLUMNS],
    )


def scan_extract_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-empty data line into typed ledger columns.

    One row per line other than line 1 of its file. Columns: the origin
    (file_name, line_no, loaded_at), `raw_month` (the month field's text, null
    when absent or a missing-value token),
    `well_formed` (the field count equals the header's), and the fourteen
    ledger columns, amounts as exact decimal(28,10). Missing-value tokens are
    null in every column; other text keeps its exact spelling.
    """
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", "loaded_at", split_csv_line(F.col("line")).alias("_fields")
    )
    joined = data.join(_header_positions(lines), "file_name", "left")

    def field(col: str) -> Column:
        pos = F.col(_pos(col))
        return F.when(pos > 0, F.try_element_at("_fields", pos))

    def value(col: str) -> Column:
        raw = field(col)
        return F.when(~raw.isin(MISSING_TOKENS), raw)

    typed = []
    for _, col, _ in EXTRACT_COLUMNS:
        if col == "month":
            typed.append(parse_day_first_date(value(col)).alias(col))
        elif col in AMOUNT_COLUMNS:
            typed.append(parse_plain_decimal(value(col), EXACT_MONEY).alias(col))
        else:
            typed.append(value(col).alias(col))
    well_formed = F.coalesce(F.size("_fields") == F.col("_header_fields"), F.lit(False))
    return joined.select(
        "file_name",
        "line_no",
        "loaded_at",
        value("month").alias("raw_month"),
        well_formed.alias("well_formed"),
        *typed,
    )


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed view of every data line with its origin; nothing removed or rounded."""
    return scan_extract_lines(lines).select(*ORIGIN_COLUMNS, *LEDGER_COLUMNS)


def round_amounts(df: DataFrame) -> DataFrame:
    """Round both amounts half to even to cents, as decimal(18,2)."""
    return df.withColumns({c: F.bround(F.col(c), 2).try_cast(MONEY) for c in AMOUNT_COLUMNS})


def ledger_rows(scanned: DataFrame) -> DataFrame:
    """The clean ledger from lines that scan_extract_lines() parsed."""
    rows = scanned.filter("well_formed").select(*LEDGER_COLUMNS)
    return round_amounts(rows.dropDuplicates().filter(F.col("month").isNotNull()))


def load_ledger(lines: DataFrame) -> DataFrame:
    """The clean ledger from extract lines.

    Lines whose field count differs from the header's are skipped. Rows equal
    in all fourteen parsed columns (exact amounts) count once; amounts are
    then rounded half to even to cents and rows without a month dropped.
    """
    return ledger_rows(scan_extract_lines(lines))


def extract_impact(lines: DataFrame) -> DataFrame:
    """What each extract file added to the clean ledger, by calendar month.

    A row that several lines hold belongs to the file of the earliest one (by
    loaded_at, file_name and line_no), so the figures of all files add up to
    those of the ledger, and a file that only repeats others has no rows.
    """
    valid = scan_extract_lines(lines).filter(F.col("well_formed") & F.col("month").isNotNull())
    first = valid.groupBy(*LEDGER_COLUMNS).agg(F.min(F.struct("loaded_at", "file_name", "line_no")).alias("origin"))
    group, amount = F.col("account_group"), F.col("amount_usd")
    total = lambda groups: F.coalesce(F.sum(F.when(group.isin(groups), amount)), F.lit(0)).cast(SUM_MONEY)
    return round_amounts(first).groupBy(F.col("origin.file_name").alias("file_name"), F.trunc("month", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"), total(REVENUE_GROUPS).alias("revenue"), total(MARGIN_COST_GROUPS).alias("cost")
    )


def ledger_rejects(lines: DataFrame) -> DataFrame:
    """Extract lines the ledger load does not keep, with the reason; see rejected_lines()."""
    return rejected_lines(scan_extract_lines(lines))


def rejected_lines(scanned: DataFrame) -> DataFrame:
    """Of lines that scan_extract_lines() parsed, those the ledger does not keep, with the reason.

    'malformed': field count differs from the header's; 'bad_month': no
    parseable month; 'duplicate': an earlier line (by loaded_at, file_name,
    line_no) has all fourteen parsed columns equal. The earliest line of each
    group is kept and not listed.

    Duplicates are found with an aggregate of the earliest origin and the
    size of each group (map-side partial aggregation, so a very large group
    is not gathered into one task). Only groups with more than one line are
    joined back.
    """
    scanned = scanned.select(
        *ORIGIN_COLUMNS,
        "raw_month",
        F.col("well_formed").alias("_ok"),
        (F.col("well_formed") & F.col("month").isNotNull()).alias("_valid"),
        F.struct(*LEDGER_COLUMNS).alias("_row"),
        F.struct("loaded_at", "file_name", "line_no").alias("_origin"),
    )
    first = (
        scanned.filter("_valid")
        .groupBy("_row")
        .agg(F.min("_origin").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    joined = scanned.join(first, "_row", "left")
    reason = (
        F.when(~F.col("_ok"), "malformed")
        .when(~F.col("_valid"), "bad_month")
        .when(F.col("_first").isNotNull() & (F.col("_origin") != F.col("_first")), "duplicate")
    )
    return joined.select(*ORIGIN_COLUMNS, reason.alias("reason"), "raw_month").filter(F.col("reason").isNotNull())


def number_file_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of each file from a split text scan.

    `raw` holds one row per line with `line`, `file_name`, `loaded_at` and
    `_block` (the start offset of the file split the line was read from), in
    read order. A split's lines are contiguous in its task, so a line's
    number is the count of lines in earlier splits of its file plus its
    position in its own split. Only one row per split (file size over split
    size) is aggregated and joined back, so files are read in parallel and no
    file is held whole by one task or one row.
    """
    ided = raw.withColumn("_mid", F.monotonically_increasing_id())
    blocks = ided.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_m0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = ided.join(offsets, ["file_name", "_block"])
    line_no = (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "line", "loaded_at")


def text_lines(df: DataFrame) -> DataFrame:
    """Lines of a text scan with their file, split start and file time."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
    )


def extract_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV extract files into the line table.

    Files are read as split text, so a large extract is read by many tasks;
    lines are numbered per file by `number_file_lines`. loaded_at is the
    file's modification time.
    """
    return number_file_lines(text_lines(spark.read.text(path)))


def load_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """The clean ledger straight from CSV extract files under `path` (any
    Hadoop-compatible URI): each file is read whole, bound by its own header,
    typed, deduplicated and rounded as `load_ledger` does."""
    return load_ledger(extract_lines_from_files(spark, path))
