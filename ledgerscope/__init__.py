"""Ledger analytics on Spark.

Typed, lazy DataFrame operators for a services company's general ledger:
loading and cleaning extracts, customer contribution margin, cost drivers,
compensation-and-benefits variation and ratios, trends at month, quarter and
year grain on calendar or April-to-March fiscal calendars, period resolution
and streaming ingestion.
"""

__all__ = ["functions", "operators", "plans", "schema", "sources", "streaming"]
