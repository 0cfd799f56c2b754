"""Sources and sinks: typed tables, raw CSV ledger extracts, report exports."""

from ledgerscope.sources.ledger_csv import (
    extract_lines_from_files,
    ledger_rejects,
    load_ledger,
    load_ledger_files,
    scan_extract_lines,
)
from ledgerscope.sources.tables import read_table, write_csv_report, write_table

__all__ = [
    "extract_lines_from_files",
    "ledger_rejects",
    "load_ledger",
    "load_ledger_files",
    "read_table",
    "scan_extract_lines",
    "write_csv_report",
    "write_table",
]
