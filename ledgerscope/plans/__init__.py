"""Report jobs: each reads the ledger tables under a base folder and returns
the report as a lazy DataFrame. Signature: (spark, base_dir) -> DataFrame.

* `ledger_jobs` — loading extracts (batch), reject audit, cleaning, duplicate
  audit, date extent, dimension members, segment spellings, target rates,
  fiscal tags, compact revenue text, writing the clean-ledger table.
* `margin_reports` — customer margin with thresholds, KPIs, histogram, top
  performers, bands, fiscal-quarter margins, targets, unit margins and their
  quarterly trend, margin quantiles, display layout and its read-back, INR.
* `variance_reports` — cost drivers (two months, every month or quarter),
  monthly line-item cost, C&B variation, statement and quarterly change,
  C&B-to-revenue ratios and share trend, segment cost shares.
* `trend_reports` — gap-filled and observed trends at three grains, slices,
  fiscal revenue trend, active customers, forecast.
* `driver_reports` — customer cost mix, causes of margin drops, misspelt
  accounts, C&B comparisons for every requested period.
* `period_reports` — period label resolution, comparison periods, display
  labels, C&B totals per requested period.

Each module also holds DuckDB check SQL for the jobs whose result SQL can
state; `common` holds the shared clean-ledger input.
"""
