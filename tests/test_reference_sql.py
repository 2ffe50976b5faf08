"""Every report equals its DuckDB reference SQL on the stored tables.

The growth references build the dense user x period panel, a different route
from the sparse Spark plans, so agreement checks the plans themselves.
"""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tractionlab.plans import cohort_reports as cr
from tractionlab.plans import growth_reports as gr
from tractionlab.plans import product_reports as pr
from tractionlab.plans import reference_sql as sql
from tractionlab.plans import table_reports as tr

TABLES = ("user_actions", "bookings", "app_users", "safe_places", "cohort_kpis", "activity_export", "app_sessions")

CASES = {
    "bucket_day": (tr.bucket_day, sql.BUCKET_DAY_SQL),
    "bucket_week": (tr.bucket_week, sql.BUCKET_WEEK_SQL),
    "bucket_28d": (tr.bucket_28d, sql.BUCKET_28D_SQL),
    "bucket_28d_fixed_origin": (tr.bucket_28d_fixed_origin, sql.BUCKET_28D_FIXED_ORIGIN_SQL),
    "bucket_month": (tr.bucket_month, sql.BUCKET_MONTH_SQL),
    "bucket_quarter": (tr.bucket_quarter, sql.BUCKET_QUARTER_SQL),
    "bucket_quarter_shifted": (tr.bucket_quarter_shifted, sql.BUCKET_QUARTER_SHIFTED_SQL),
    "bucket_week_of_month": (tr.bucket_week_of_month, sql.BUCKET_WEEK_OF_MONTH_SQL),
    "cohort_grid": (cr.cohort_grid, sql.COHORT_GRID_SQL),
    "cohort_unique_users": (cr.cohort_unique_users, sql.COHORT_UNIQUE_USERS_SQL),
    "cohort_total": (cr.cohort_total, sql.COHORT_REVENUE_SQL),
    "cohort_churn_total": (cr.cohort_churn_total, sql.COHORT_REVENUE_CHURN_SQL),
    "cohort_churn_users": (cr.cohort_churn_users, sql.COHORT_USER_CHURN_SQL),
    "cohort_ltv": (cr.cohort_ltv, sql.COHORT_LIFETIME_VALUE_SQL),
    "cohort_per_user": (cr.cohort_per_user, sql.COHORT_REVENUE_PER_USER_SQL),
    "cohort_custom_metric": (cr.cohort_custom_metric, sql.COHORT_CUSTOM_METRIC_SQL),
    "cohort_vectors": (cr.cohort_vectors, sql.COHORT_VECTORS_SQL),
    "cohort_empty_as_zero": (cr.cohort_empty_as_zero, sql.COHORT_EMPTY_AS_ZERO_SQL),
    "column_cardinality": (tr.column_cardinality, sql.COLUMN_CARDINALITY_SQL),
    "preview_rows": (tr.preview_rows, sql.PREVIEW_ROWS_SQL),
    "activity_by_month": (tr.activity_by_month, sql.ACTIVITY_BY_MONTH_SQL),
    "activity_by_month_action": (tr.activity_by_month_action, sql.ACTIVITY_BY_MONTH_ACTION_SQL),
    "revenue_by_month": (tr.revenue_by_month, sql.REVENUE_BY_MONTH_SQL),
    "event_units": (tr.event_units, sql.EVENT_UNITS_SQL),
    "tag_cohorts": (tr.tag_cohorts, sql.TAG_COHORTS_SQL),
    "period_axis": (tr.period_axis, sql.PERIOD_AXIS_SQL),
    "dedupe_actions": (tr.dedupe_actions, sql.FIRST_ARRIVAL_ACTIONS_SQL),
    "validate_user_actions": (tr.validate_user_actions, sql.ACTION_DEFECT_COUNTS_SQL),
    "user_period_activity": (gr.user_period_activity_bookings, sql.USER_PERIOD_ACTIVITY_SQL),
    "user_period_panel": (gr.user_period_panel, sql.USER_PERIOD_PANEL_SQL),
    "user_lifecycle_status": (gr.user_lifecycle_status, sql.USER_LIFECYCLE_STATUS_SQL),
    "user_amount_change": (gr.user_amount_change, sql.USER_AMOUNT_CHANGE_SQL),
    "period_user_counts": (gr.period_user_counts, sql.PERIOD_USER_COUNTS_SQL),
    "growth_components": (gr.growth_components_daily, sql.DAILY_ACTION_COMPONENTS_SQL),
    "growth_reconciliation": (gr.growth_reconciliation, sql.MONTHLY_REVENUE_RECONCILIATION_SQL),
    "growth_component_rates": (gr.growth_component_rates, sql.MONTHLY_COMPONENT_RATES_SQL),
    "growth_rate": (gr.growth_rate, sql.MONTHLY_GROWTH_RATE_SQL),
    "gross_retention": (gr.gross_retention, sql.MONTHLY_GROSS_RETENTION_SQL),
    "quick_ratio": (gr.quick_ratio, sql.MONTHLY_QUICK_RATIO_SQL),
    "net_churn": (gr.net_churn, sql.MONTHLY_NET_CHURN_SQL),
    "compound_growth": (gr.weekly_compound_growth, sql.WEEKLY_COMPOUND_GROWTH_SQL),
    "growth_acquisition_rows": (gr.growth_acquisition_rows, sql.ACQUISITION_ROWS_GROWTH_SQL),
    "growth_calendar_axis": (gr.growth_calendar_axis, sql.DAILY_CALENDAR_REVENUE_COMPONENTS_SQL),
    "growth_rates_previous_total": (gr.growth_rates_previous_total, sql.PREVIOUS_TOTAL_RATES_SQL),
    "activity_growth_once": (gr.activity_growth_once, sql.MONTHLY_ACTION_GROWTH_ONCE_SQL),
    "activity_growth_daily": (gr.activity_growth_daily, sql.DAILY_ACTION_GROWTH_SQL),
    "activity_growth_weekly": (gr.activity_growth_weekly, sql.WEEKLY_ACTION_GROWTH_SQL),
    "user_retention_weekly": (cr.user_retention_weekly, sql.WEEKLY_USER_RETENTION_SQL),
    "lifecycle_status_counts": (gr.lifecycle_status_counts, sql.LIFECYCLE_STATUS_COUNTS_SQL),
    "revenue_growth_quarterly": (gr.revenue_growth_quarterly, sql.QUARTERLY_REVENUE_GROWTH_SQL),
    "cohort_sizes": (cr.cohort_sizes, sql.COHORT_SIZES_SQL),
    "cohort_heatmap_cells": (cr.cohort_heatmap_cells, sql.COHORT_HEATMAP_CELLS_SQL),
    "cohort_trends": (cr.cohort_trends, sql.COHORT_TRENDS_SQL),
    "cohort_age_trends": (cr.cohort_age_trends, sql.COHORT_AGE_TRENDS_SQL),
    "growth_stack": (gr.growth_stack, sql.GROWTH_STACK_SQL),
    "growth_by_action": (gr.growth_by_action, sql.GROWTH_BY_ACTION_SQL),
    "growth_by_platform": (gr.growth_by_platform, sql.GROWTH_BY_PLATFORM_SQL),
    "revenue_growth_by_region": (gr.revenue_growth_by_region, sql.REVENUE_GROWTH_BY_REGION_SQL),
    "revenue_growth_weekly": (gr.revenue_growth_weekly, sql.WEEKLY_REVENUE_GROWTH_SQL),
    "activity_growth_28d": (gr.activity_growth_28d, sql.ACTION_GROWTH_28D_SQL),
    "bookings_latest": (tr.bookings_latest, sql.LATEST_BOOKING_VERSIONS_SQL),
    "revenue_growth_current_bookings": (gr.revenue_growth_current_bookings, sql.CURRENT_BOOKINGS_REVENUE_GROWTH_SQL),
    "cohorts_by_country": (cr.cohorts_by_country, sql.COHORTS_BY_COUNTRY_SQL),
    "activity_growth_monthly": (gr.activity_growth_monthly, sql.MONTHLY_ACTION_GROWTH_SQL),
    "confirm_growth_monthly": (gr.confirm_growth_monthly, sql.MONTHLY_CONFIRM_GROWTH_SQL),
    "booking_revenue_growth_monthly": (gr.booking_revenue_growth_monthly, sql.MONTHLY_REVENUE_GROWTH_SQL),
    "activity_compound_growth": (gr.activity_compound_growth, sql.MONTHLY_ACTION_COMPOUND_GROWTH_SQL),
    "confirm_compound_growth": (gr.confirm_compound_growth, sql.MONTHLY_CONFIRM_COMPOUND_GROWTH_SQL),
    "revenue_compound_growth": (gr.revenue_compound_growth, sql.MONTHLY_REVENUE_COMPOUND_GROWTH_SQL),
    "activity_cohorts_monthly": (cr.activity_cohorts_monthly, sql.ACTIVITY_COHORTS_SQL),
    "revenue_cohorts_monthly": (cr.revenue_cohorts_monthly, sql.REVENUE_COHORTS_SQL),
    "action_retention_quarterly": (cr.action_retention_quarterly, sql.QUARTERLY_RETENTION_BY_ACTION_SQL),
    "cohort_variety_monthly": (cr.cohort_variety_monthly, sql.COHORT_VARIETY_SQL),
    "caller_metric_by_cohort": (cr.caller_metric_by_cohort, sql.REPORTED_SIGHTINGS_BY_COHORT_SQL),
    "revenue_growth_28d_fixed": (gr.revenue_growth_28d_fixed, sql.FIXED_28D_REVENUE_GROWTH_SQL),
    "growth_by_country_weekly": (gr.growth_by_country_weekly, sql.WEEKLY_GROWTH_BY_COUNTRY_SQL),
    "cohort_heatmap_cells_revenue": (cr.cohort_heatmap_cells_revenue, sql.REVENUE_HEATMAP_CELLS_SQL),
    "revenue_growth_by_channel": (gr.revenue_growth_by_channel, sql.REVENUE_GROWTH_BY_CHANNEL_SQL),
    "cohort_ltv_per_user": (cr.cohort_ltv_per_user, sql.COHORT_LTV_PER_USER_SQL),
    "product_scorecard_monthly": (pr.product_scorecard_monthly, sql.PRODUCT_SCORECARD_SQL),
    "session_minutes_by_cohort": (pr.session_minutes_by_cohort, sql.SESSION_MINUTES_BY_COHORT_SQL),
    "signup_activation_monthly": (pr.signup_activation_monthly, sql.SIGNUP_ACTIVATION_SQL),
    "revenue_concentration_monthly": (pr.revenue_concentration_monthly, sql.REVENUE_CONCENTRATION_SQL),
}

# The copy with nulls, repeated rows and repeated keys runs the reports most
# exposed to them.
ODD_CASES = (
    "activity_growth_monthly", "booking_revenue_growth_monthly", "growth_calendar_axis", "activity_growth_once",
    "growth_by_action", "growth_by_platform", "revenue_growth_by_region", "revenue_cohorts_monthly",
    "cohorts_by_country", "cohort_custom_metric", "cohort_variety_monthly", "dedupe_actions", "bookings_latest",
    "validate_user_actions", "user_amount_change", "lifecycle_status_counts", "activity_by_month_action",
    "caller_metric_by_cohort", "cohort_heatmap_cells_revenue", "revenue_growth_by_channel",
    "cohort_ltv_per_user", "product_scorecard_monthly", "session_minutes_by_cohort", "signup_activation_monthly",
    "revenue_concentration_monthly",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _compare(spark, folder, name):
    fn, query = CASES[name]
    got = fn(spark, folder)
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want_rel = con.sql(query)
    assert got.columns == want_rel.columns
    got_rows = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=_key)
    want_rows = sorted((tuple(_norm(x) for x in r) for r in want_rel.fetchall()), key=_key)
    assert got_rows == want_rows


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "odd"), name)
