"""Each job against its DuckDB statement over the smallest shipped tables
and over the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from arrflow.plans import (calendar_jobs, dashboard_jobs, effects_jobs,
                           history_jobs, ledger_jobs, review_jobs,
                           status_jobs, totals_jobs)
from tests.sqlcheck import assert_same_rows, connect

JOBS = [
    (ledger_jobs.parse_dates, ledger_jobs.PARSE_DATES_SQL),
    (ledger_jobs.calendar_parts, ledger_jobs.CALENDAR_PARTS_SQL),
    (ledger_jobs.year_range_filter, ledger_jobs.YEAR_RANGE_FILTER_SQL),
    (ledger_jobs.clean_ledger, ledger_jobs.CLEAN_LEDGER_SQL),
    (ledger_jobs.ledger_quarantine, ledger_jobs.LEDGER_QUARANTINE_SQL),
    (ledger_jobs.unusable_ledger_values, ledger_jobs.UNUSABLE_LEDGER_VALUES_SQL),
    (totals_jobs.customer_concentration, totals_jobs.CUSTOMER_CONCENTRATION_SQL),
    (ledger_jobs.duplicate_ledger_lines, ledger_jobs.DUPLICATE_LEDGER_LINES_SQL),
    (ledger_jobs.drop_zero_values, ledger_jobs.DROP_ZERO_VALUES_SQL),
    (ledger_jobs.calendar_scan, ledger_jobs.CALENDAR_SCAN_SQL),
    (ledger_jobs.recurring_revenue, ledger_jobs.RECURRING_REVENUE_SQL),
    (ledger_jobs.arr_rows, ledger_jobs.ARR_ROWS_SQL),
    (ledger_jobs.ledger_with_arr, ledger_jobs.LEDGER_WITH_ARR_SQL),
    (totals_jobs.annual_totals, totals_jobs.ANNUAL_TOTALS_SQL),
    (totals_jobs.quarterly_totals, totals_jobs.QUARTERLY_TOTALS_SQL),
    (totals_jobs.monthly_totals, totals_jobs.MONTHLY_TOTALS_SQL),
    (totals_jobs.closing_arr, totals_jobs.CLOSING_ARR_SQL),
    (totals_jobs.customer_arr, totals_jobs.CUSTOMER_ARR_SQL),
    (totals_jobs.product_arr, totals_jobs.PRODUCT_ARR_SQL),
    (totals_jobs.unit_price, totals_jobs.UNIT_PRICE_SQL),
    (status_jobs.customer_prior_arr, status_jobs.CUSTOMER_PRIOR_ARR_SQL),
    (status_jobs.product_prior_arr, status_jobs.PRODUCT_PRIOR_ARR_SQL),
    (status_jobs.customer_status, status_jobs.CUSTOMER_STATUS_SQL),
    (status_jobs.product_status, status_jobs.PRODUCT_STATUS_SQL),
    (status_jobs.attach_customer_status, status_jobs.ATTACH_CUSTOMER_STATUS_SQL),
    (status_jobs.attach_product_status, status_jobs.ATTACH_PRODUCT_STATUS_SQL),
    (status_jobs.final_status_rules, status_jobs.FINAL_STATUS_RULES_SQL),
    (status_jobs.revenue_status, status_jobs.REVENUE_STATUS_SQL),
    (status_jobs.quarterly_revenue_status, status_jobs.QUARTERLY_REVENUE_STATUS_SQL),
    (status_jobs.monthly_revenue_status, status_jobs.MONTHLY_REVENUE_STATUS_SQL),
    (status_jobs.status_summary, status_jobs.STATUS_SUMMARY_SQL),
    (status_jobs.tagged_roundtrip, status_jobs.REVENUE_STATUS_SQL),
    (status_jobs.late_data_restatements, status_jobs.LATE_DATA_RESTATEMENTS_SQL),
    (calendar_jobs.period_alignment, calendar_jobs.PERIOD_ALIGNMENT_SQL),
    (calendar_jobs.customer_lifecycle, calendar_jobs.CUSTOMER_LIFECYCLE_SQL),
    (calendar_jobs.product_lifecycle, calendar_jobs.PRODUCT_LIFECYCLE_SQL),
    (calendar_jobs.revenue_status_calendar, calendar_jobs.REVENUE_STATUS_CALENDAR_SQL),
    (calendar_jobs.quarterly_lifecycle, calendar_jobs.QUARTERLY_LIFECYCLE_SQL),
    (calendar_jobs.label_mode_differences, calendar_jobs.LABEL_MODE_DIFFERENCES_SQL),
    (calendar_jobs.arr_retention, calendar_jobs.ARR_RETENTION_SQL),
    (calendar_jobs.arr_bridge, calendar_jobs.ARR_BRIDGE_SQL),
    (calendar_jobs.monthly_arr_bridge, calendar_jobs.MONTHLY_ARR_BRIDGE_SQL),
    (calendar_jobs.closing_arr_bridge, calendar_jobs.CLOSING_ARR_BRIDGE_SQL),
    (calendar_jobs.arr_bridge_by_family, calendar_jobs.ARR_BRIDGE_BY_FAMILY_SQL),
    (calendar_jobs.quarterly_arr_bridge, calendar_jobs.QUARTERLY_ARR_BRIDGE_SQL),
    (calendar_jobs.waterfall_steps, calendar_jobs.WATERFALL_STEPS_SQL),
    (calendar_jobs.bridge_waterfall, calendar_jobs.BRIDGE_WATERFALL_SQL),
    (calendar_jobs.arr_bridge_chart, calendar_jobs.ARR_BRIDGE_CHART_SQL),
    (effects_jobs.price_volume_mix, effects_jobs.PRICE_VOLUME_MIX_SQL),
    (effects_jobs.price_volume_mix_by_unit, effects_jobs.PRICE_VOLUME_MIX_BY_UNIT_SQL),
    (effects_jobs.quarterly_price_volume_mix, effects_jobs.QUARTERLY_PRICE_VOLUME_MIX_SQL),
    (effects_jobs.monthly_price_volume_mix, effects_jobs.MONTHLY_PRICE_VOLUME_MIX_SQL),
    (effects_jobs.revenue_effects_bridge, effects_jobs.REVENUE_EFFECTS_BRIDGE_SQL),
    (effects_jobs.customer_revenue_effects, effects_jobs.CUSTOMER_REVENUE_EFFECTS_SQL),
    (effects_jobs.unit_price_effects_base, effects_jobs.UNIT_PRICE_EFFECTS_BASE_SQL),
    (ledger_jobs.upload_control_totals, ledger_jobs.UPLOAD_CONTROL_TOTALS_SQL),
    (history_jobs.billing_gaps, history_jobs.BILLING_GAPS_SQL),
    (history_jobs.arr_cohorts, history_jobs.ARR_COHORTS_SQL),
    (status_jobs.duplicate_line_effects, status_jobs.DUPLICATE_LINE_EFFECTS_SQL),
    (calendar_jobs.customer_family_status, calendar_jobs.CUSTOMER_FAMILY_STATUS_SQL),
    (review_jobs.revenue_completeness, review_jobs.REVENUE_COMPLETENESS_SQL),
    (review_jobs.near_miss_spellings, review_jobs.NEAR_MISS_SPELLINGS_SQL),
    (review_jobs.price_realisation, review_jobs.PRICE_REALISATION_SQL),
    (dashboard_jobs.dashboard_refresh, dashboard_jobs.DASHBOARD_REFRESH_SQL),
]


# The copy with nulls and repeats is about ten times larger; it is checked
# on the jobs where odd rows change the answer: cleaning, totals, labels in
# both modes, the bridge and the effects.
ODD_JOBS = {"clean_ledger", "ledger_quarantine", "duplicate_ledger_lines",
            "calendar_scan", "ledger_with_arr", "annual_totals", "closing_arr",
            "unit_price", "final_status_rules", "revenue_status",
            "revenue_status_calendar", "label_mode_differences", "arr_retention", "arr_bridge",
            "arr_bridge_by_family", "waterfall_steps", "price_volume_mix",
            "price_volume_mix_by_unit", "late_data_restatements",
            "unit_price_effects_base", "upload_control_totals", "billing_gaps", "arr_cohorts",
            "duplicate_line_effects", "customer_family_status", "revenue_completeness", "near_miss_spellings",
            "price_realisation", "dashboard_refresh"}


def _folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, job, sql):
    folder = _folder(data_dir, "sf0.001")
    assert_same_rows(job(spark, folder), connect(folder), sql)


ODD = [(j, s) for j, s in JOBS if j.__name__ in ODD_JOBS]


@pytest.mark.parametrize("job,sql", ODD, ids=[j.__name__ for j, _ in ODD])
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    folder = _folder(data_dir, "odd")
    assert_same_rows(job(spark, folder), connect(folder), sql)
