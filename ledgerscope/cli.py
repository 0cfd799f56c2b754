"""Run a report job from the command line and write its result.

    spark-submit ledgerscope/cli.py customer_margin_report /data/ledger /out/cm --format csv

The job reads the ledger tables under the base folder; the result is written
as Parquet (default) or as a CSV file with a header row. `--list` prints the
available jobs. Session settings (shuffle partitions, the clean-ledger table)
come from spark-submit's --conf options.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerscope.plans import (
    driver_reports,
    history_reports,
    ledger_jobs,
    margin_reports,
    month_end,
    period_reports,
    trend_reports,
    variance_reports,
)
from ledgerscope.sources.tables import write_csv_report, write_table

_MODULES = [driver_reports, history_reports, ledger_jobs, margin_reports, month_end, period_reports, trend_reports, variance_reports]


def jobs() -> dict:
    """Every public job (spark, base_dir) -> DataFrame of the plan modules."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the named job and write its result."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--mode", choices=["errorifexists", "overwrite", "append"], default="errorifexists")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.base_dir or not args.output:
        parser.error(f"usage: JOB BASE_DIR OUTPUT; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"ledgerscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.base_dir)
    if args.format == "csv":
        write_csv_report(result, args.output, mode=args.mode)
    else:
        write_table(result, args.output, mode=args.mode)


if __name__ == "__main__":
    main()
