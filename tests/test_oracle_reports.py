"""Every report with check SQL against DuckDB over the same tables.

Runs on the sf0.001 tables and, when present, the small tables with nulls,
repeated rows and repeated keys that sit beside them.
"""

from __future__ import annotations

import os

import pytest

from ledgerscope.plans import driver_reports as DR
from ledgerscope.plans import history_reports as HR
from ledgerscope.plans import ledger_jobs as LJ
from ledgerscope.plans import margin_reports as MR
from ledgerscope.plans import period_reports as PR
from ledgerscope.plans import trend_reports as TR
from ledgerscope.plans import variance_reports as VR
from oracle import assert_same

CASES = [
    (LJ.ledger_load, LJ.LEDGER_LOAD_SQL),
    (LJ.csv_scan, LJ.CSV_SCAN_SQL),
    (LJ.ledger_rejects, LJ.LEDGER_REJECTS_SQL),
    (LJ.clean_postings, LJ.CLEAN_POSTINGS_SQL),
    (LJ.duplicate_postings, LJ.DUPLICATE_POSTINGS_SQL),
    (LJ.date_extent, LJ.DATE_EXTENT_SQL),
    (LJ.dimension_members, LJ.DIMENSION_MEMBERS_SQL),
    (LJ.segment_normalization, LJ.SEGMENT_NORMALIZATION_SQL),
    (LJ.normalize_rates, LJ.NORMALIZE_RATES_SQL),
    (LJ.fiscal_calendar, LJ.FISCAL_CALENDAR_SQL),
    (LJ.compact_amounts, LJ.COMPACT_AMOUNTS_SQL),
    (MR.customer_margin_report, MR.CUSTOMER_MARGIN_ABOVE_30_SQL),
    (MR.customer_margin_less_than, MR.CUSTOMER_MARGIN_BELOW_30_SQL),
    (MR.customer_margin_between, MR.CUSTOMER_MARGIN_10_TO_15_SQL),
    (MR.customer_margin_equals, MR.CUSTOMER_MARGIN_AT_100_SQL),
    (MR.margin_kpis, MR.MARGIN_KPIS_SQL),
    (MR.margin_histogram, MR.MARGIN_HISTOGRAM_SQL),
    (MR.top_performers, MR.TOP_PERFORMERS_SQL),
    (MR.margin_band, MR.MARGIN_BAND_SQL),
    (MR.customer_margin_quarterly, MR.CUSTOMER_MARGIN_QUARTERLY_SQL),
    (MR.customers_below_target, MR.CUSTOMERS_BELOW_TARGET_SQL),
    (MR.unit_margin, MR.UNIT_MARGIN_SQL),
    (MR.approx_margin_quantiles, MR.MARGIN_QUANTILES_EXACT_RANK_SQL),
    (MR.display_number_parse, MR.DISPLAY_NUMBERS_READ_BACK_SQL),
    (MR.formatted_margin_report, MR.MARGIN_REPORT_DISPLAY_SQL),
    (MR.margin_report_inr, MR.CUSTOMER_MARGIN_ABOVE_30_INR_SQL),
    (MR.du_margin_trend, MR.DU_MARGIN_TREND_SQL),
    (TR.revenue_trend_inr, TR.REVENUE_TREND_INR_SQL),
    (VR.cost_drivers_all_quarters, VR.COST_DRIVERS_ALL_QUARTERS_SQL),
    (VR.cb_share_trend, VR.CB_SHARE_TREND_SQL),
    (VR.segment_cost_share, VR.SEGMENT_COST_SHARE_SQL),
    (PR.resolve_periods, PR.RESOLVE_PERIODS_SQL),
    (PR.comparison_periods, PR.COMPARISON_PERIODS_SQL),
    (PR.period_label_text, PR.PERIOD_LABEL_TEXT_SQL),
    (PR.period_totals, PR.PERIOD_TOTALS_SQL),
    (TR.member_trend, TR.LARGEST_ACCOUNT_MONTHLY_TREND_SQL),
    (TR.revenue_trend_report, TR.REVENUE_TREND_SQL),
    (TR.account_trend, TR.ACCOUNT_TREND_SQL),
    (TR.sliced_trend_report, TR.DU_OBSERVED_TREND_SQL),
    (TR.trend_slices, TR.TREND_SLICES_SQL),
    (TR.fiscal_revenue_trend, TR.FISCAL_REVENUE_TREND_SQL),
    (TR.bu_revenue_trend, TR.BU_REVENUE_TREND_SQL),
    (TR.approx_active_customers, TR.BU_MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (TR.revenue_forecast, TR.BU_MONTHLY_FORECAST_SQL),
    (VR.cost_drivers_default, VR.COST_DRIVERS_JUN_VS_MAY_2026_SQL),
    (VR.cost_drivers_report, VR.COST_DRIVERS_MEDIA_JUL_2025_SQL),
    (VR.cost_drivers_all_months, VR.COST_DRIVERS_ALL_MONTHS_SQL),
    (VR.line_item_monthly, VR.LINE_ITEM_MONTHLY_SQL),
    (VR.cb_variation_report, VR.CB_VARIATION_FY25Q4_FY26Q1_SQL),
    (VR.cb_variation_months, VR.CB_VARIATION_JUN_JUL_2026_SQL),
    (VR.variation_statement, VR.VARIATION_STATEMENT_SQL),
    (VR.cb_quarterly_variation, VR.CB_QUARTERLY_VARIATION_SQL),
    (VR.cb_revenue_ratio_report, VR.CB_REVENUE_RATIO_SQL),
    (VR.cb_ratio_by_bu, VR.CB_RATIO_BY_BU_SQL),
    (TR.trend_slice_changes, TR.TREND_SLICE_CHANGES_SQL),
    (DR.customer_cost_mix, DR.CUSTOMER_COST_MIX_SQL),
    (DR.margin_drop_drivers, DR.MARGIN_DROP_DRIVERS_SQL),
    (DR.misspelt_accounts, DR.MISSPELT_ACCOUNTS_SQL),
    (DR.cb_requested_comparisons, DR.CB_REQUESTED_COMPARISONS_SQL),
    (LJ.extract_impact, LJ.EXTRACT_IMPACT_SQL),
    (LJ.conformed_ledger, LJ.CONFORMED_LEDGER_SQL),
    (PR.period_briefings, PR.PERIOD_BRIEFINGS_SQL),
    (VR.formatted_cost_drivers, VR.COST_DRIVERS_DISPLAY_SQL),
    (VR.formatted_cb_ratio, VR.CB_RATIO_DISPLAY_SQL),
    (HR.trailing_margins, HR.TRAILING_MARGINS_SQL),
    (HR.restated_margins, HR.RESTATED_MARGINS_SQL),
    (HR.margin_bridge, HR.MARGIN_BRIDGE_SQL),
]


def _dirs(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, job, sql):
    for d in _dirs(data_root):
        assert_same(job(spark, d), sql, d)
