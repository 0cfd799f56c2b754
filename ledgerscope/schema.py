"""Column names, types and account classes of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
EXACT_MONEY = T.DecimalType(28, 10)
SUM_MONEY = T.DecimalType(28, 2)

# The fourteen columns of a raw ledger extract: header name in the CSV file,
# our column name, and the type we give it.
EXTRACT_COLUMNS = [
    ("Month", "month", T.DateType()),
    ("FinalCustomerName", "customer", T.StringType()),
    ("PVDU", "du", T.StringType()),
    ("Exec DG", "bu", T.StringType()),
    ("Segment", "segment", T.StringType()),
    ("Type", "entry_type", T.StringType()),
    ("Group1", "account_group", T.StringType()),
    ("Group Description", "line_item", T.StringType()),
    ("Amount in USD", "amount_usd", MONEY),
    ("Amount in INR", "amount_inr", MONEY),
    ("wbs id", "wbs_id", T.StringType()),
    ("Pulse Project ID", "project_id", T.StringType()),
    ("Contract ID", "contract_id", T.StringType()),
    ("sales Region", "sales_region", T.StringType()),
]

LEDGER_COLUMNS = [name for _, name, _ in EXTRACT_COLUMNS]
AMOUNT_COLUMNS = ["amount_usd", "amount_inr"]

# Typed posting table: the extract columns plus a document number and the
# booking time.
POSTINGS_COLUMNS = ["posting_id"] + LEDGER_COLUMNS + ["posted_at"]

# Account groups whose postings are revenue.
REVENUE_GROUPS = ["ONSITE", "OFFSHORE", "INDIRECT REVENUE"]

# Account groups whose postings are costs in the contribution margin.
MARGIN_COST_GROUPS = [
    "Direct Expense",
    "OWN OVERHEADS",
    "Indirect Expense",
    "Project Level Depreciation",
    "Direct Expense - DU Block Seats Allocation",
    "Direct Expense - DU Pool Allocation",
    "Establishment Expenses",
]

# Cost lines that make up compensation and benefits (C&B) cost.
CB_LINE_ITEMS = ["C&B Cost Offshore", "C&B Cost Onsite"]

# Entry type of any cost posting.
COST_ENTRY_TYPE = "Cost"

# Name of the single member of the overall ("all") trend dimension.
TOTAL_MEMBER = "Total Revenue"

# Trend dimensions and the ledger column behind each.
DIMENSION_COLUMNS = {"du": "du", "bu": "bu", "account": "customer"}

# Field texts read as missing in every column of an extract.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None"]
