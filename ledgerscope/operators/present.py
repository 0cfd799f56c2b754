"""Display layouts of the reports: the column names and text formats a
finance user sees, applied as the last step over numeric results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.formatting import format_currency, format_percent


def margin_display(report: DataFrame) -> DataFrame:
    """Customer margin report as shown and exported: S.No, FinalCustomerName,
    Revenue, Cost, CM (%) as text, and CM_Value, the unrounded percent."""
    return report.select(
        F.col("s_no").alias("S.No"),
        F.col("customer").alias("FinalCustomerName"),
        format_currency("revenue").alias("Revenue"),
        format_currency("cost").alias("Cost"),
        format_percent("cm_pct").alias("CM (%)"),
        F.col("cm_pct").alias("CM_Value"),
    )


def cost_drivers_display(report: DataFrame, current_label: str, base_label: str) -> DataFrame:
    """Cost-driver report with the period names in its headers."""
    return report.select(
        F.col("s_no").alias("S.No"),
        F.col("line_item").alias("Group Description"),
        format_currency("current_cost").alias(f"Cost in {current_label}"),
        format_currency("base_cost").alias(f"Cost in {base_label}"),
        format_currency("cost_change").alias(f"Cost Change ({current_label} vs {base_label})"),
    )


def cb_ratio_display(report: DataFrame) -> DataFrame:
    """Monthly C&B-to-revenue report: S.No, Month ('April 2025'), Total
    Revenue, Total C&B Cost and C&B % of Revenue as text."""
    return report.select(
        F.col("s_no").alias("S.No"),
        F.date_format("month", "MMMM yyyy").alias("Month"),
        format_currency("revenue").alias("Total Revenue"),
        format_currency("cb_cost").alias("Total C&B Cost"),
        format_percent("cb_pct").alias("C&B % of Revenue"),
    )


def cb_ratio_long(report: DataFrame) -> DataFrame:
    """Monthly revenue and C&B cost reshaped to (month, measure, amount) rows,
    the form a grouped bar chart reads."""
    return report.select(
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("Total Revenue").alias("measure"), F.col("revenue").alias("amount")),
                F.struct(F.lit("Total C&B Cost").alias("measure"), F.col("cb_cost").alias("amount")),
            )
        ),
    )
