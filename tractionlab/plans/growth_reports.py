"""Growth accounting reports of app activity and booking revenue.

Every function takes the session and the folder holding the app's tables and
returns a DataFrame. Reports that are kept as tables are also written under
the session's shared folder and returned as read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import Grain
from ..operators.activity import user_period_activity
from ..operators.growth import (
    RATE_COLUMNS,
    REPORT_COLUMNS,
    add_growth_ratios,
    compound_growth,
    growth_accounting,
    growth_components,
    growth_components_from_activity,
    lifecycle_status_counts as _lifecycle_status_counts,
    period_user_counts as _period_user_counts,
)
from ..operators.keys import join_keys, lookup_join
from ..operators.panel import user_amount_change as _user_amount_change
from ..operators.panel import user_lifecycle_status as _user_lifecycle_status
from ..operators.panel import user_period_panel as _user_period_panel
from ..operators.reports import growth_stack as _growth_stack
from ..operators.rollups import catalogued_activity
from ..operators.versions import first_arrivals, latest_versions
from ..sources.tables import fresh_folder, materialized, stored, table_path
from . import app_tables as t

FULL_REPORT = ("period", *REPORT_COLUMNS, *RATE_COLUMNS, "growth_rate", "gross_retention", "quick_ratio", "net_churn")


def _keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return stored(spark, df, fresh_folder(spark, name))


def activity_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth accounting of app actions with all rates and ratios; stored."""
    report = growth_accounting(t.actions(spark, folder), t.ACTIONS).select(*FULL_REPORT)
    return _keep(spark, report, "activity_growth_monthly")


def confirm_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth accounting of confirm actions only: new means new to confirming."""
    return growth_accounting(t.confirms(spark, folder), t.ACTIONS).select(*FULL_REPORT)


def booking_revenue_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth accounting of booking revenue with all rates and ratios; stored."""
    report = growth_accounting(t.bookings(spark, folder), t.BOOKINGS).select(*FULL_REPORT)
    return _keep(spark, report, "booking_revenue_growth_monthly")


def growth_components_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily growth components of actions over the days that hold actions."""
    return growth_components(t.actions(spark, folder), t.ACTIONS.with_grain("d")).select("period", *REPORT_COLUMNS)


def growth_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly booking revenue total rebuilt from its components, as a check."""
    comps = growth_components(t.bookings(spark, folder), t.BOOKINGS)
    w = Window.orderBy("period")
    return comps.select(
        "period",
        "total",
        (F.col("new") + F.col("retained") + F.col("expansion") + F.col("resurrected")).alias("total_rebuilt"),
        F.lag("total").over(w).alias("previous_total"),
        (F.col("retained") - F.col("churned") - F.col("contraction")).alias("previous_rebuilt"),
    )


def _monthly_action_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report of actions; the ratio reports below share one stored rollup."""
    activity = catalogued_activity(spark, table_path(folder, "user_actions"), t.ACTIONS)
    return add_growth_ratios(growth_components_from_activity(activity, t.ACTIONS))


def growth_component_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each monthly component of actions over its own previous value."""
    return _monthly_action_report(spark, folder).select("period", *RATE_COLUMNS)


def growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth rate of actions: gain rates less loss rates."""
    return _monthly_action_report(spark, folder).select("period", "growth_rate")


def gross_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the previous month's actions kept by continuing users."""
    return _monthly_action_report(spark, folder).select("period", "gross_retention")


def quick_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gains of actions over losses."""
    return _monthly_action_report(spark, folder).select("period", "quick_ratio")


def net_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net loss of actions from existing users over the previous total."""
    return _monthly_action_report(spark, folder).select("period", "net_churn")


def weekly_compound_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compound weekly growth of actions over four weeks."""
    return compound_growth(t.actions(spark, folder), t.ACTIONS.with_grain("7d"), 4, with_label=False).select(
        "period", "total", "C7DGR4"
    )


def growth_acquisition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly report kept for months with a new user, ratios between kept rows."""
    report = growth_accounting(t.actions(spark, folder), t.ACTIONS, rows="acquisition")
    return report.select("period", *REPORT_COLUMNS, "gross_retention", "quick_ratio", "net_churn")


def growth_calendar_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue growth over every calendar day, so empty days cause churn."""
    comps = growth_components(t.bookings(spark, folder), t.BOOKINGS.with_grain("d"), calendar_axis=True)
    return comps.select("period", *REPORT_COLUMNS)


def growth_rates_previous_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly action rates against the previous total: growth_rate = total / previous - 1."""
    report = growth_accounting(t.actions(spark, folder), t.ACTIONS, rate_base="previous_total")
    return report.select(
        "period", "new_rate", "resurrected_rate", "expansion_rate", "retained_rate", "contraction_rate",
        "churned_rate", "growth_rate",
    )


def activity_growth_once(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth of actions counting each action once (first arrival); stored."""
    # Copies tied on arrival are identical, so deduplicating only the columns
    # the report reads keeps the same rows without moving payloads.
    slim = t.actions(spark, folder).select("action_id", "received_at", "user_id", "acted_at")
    once = first_arrivals(slim, "action_id", "received_at")
    report = growth_accounting(once, t.ACTIONS).select(
        "period", *REPORT_COLUMNS, "gross_retention", "quick_ratio"
    )
    return _keep(spark, report, "activity_growth_once")


def activity_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily growth of actions with a day label and the quick ratio."""
    report = growth_accounting(t.actions(spark, folder), t.ACTIONS.with_grain("d"), with_label=True)
    return report.select("period", "period_label", *REPORT_COLUMNS, "quick_ratio")


def activity_growth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly growth of actions over ISO weeks, labelled by ISO year and week."""
    spec = t.ACTIONS.with_grain("7d")
    comps = growth_components(t.actions(spark, folder), spec)
    return comps.select("period", spec.grain.label(F.col("period")).alias("period_label"), *REPORT_COLUMNS)


def revenue_growth_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly revenue growth over calendar quarters."""
    spec = t.BOOKINGS.with_grain("q")
    comps = growth_components(t.bookings(spark, folder), spec)
    return comps.select("period", spec.grain.label(F.col("period")).alias("period_label"), *REPORT_COLUMNS)


def growth_by_action(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth of actions with every cleaned action as its own segment."""
    events = t.with_clean_action(t.actions(spark, folder))
    comps = growth_components(events, t.ACTIONS.with_by("action"))
    return comps.select("action", "period", *REPORT_COLUMNS)


def growth_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth of actions split by the acting user's platform.

    The rollup to users and months runs first; only the rollup is joined to
    the user table, so the join never sees raw events.
    """
    activity = user_period_activity(t.actions(spark, folder), t.ACTIONS)
    segmented = materialized(join_keys(activity, t.user_platforms(spark, folder), ["user_id"], how="left"), "growth_by_platform")
    comps = growth_components_from_activity(segmented, t.ACTIONS.with_by("platform"))
    return comps.select("platform", "period", *REPORT_COLUMNS)


def revenue_growth_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue growth per region of the booked place.

    Bookings meet the place table before any rollup (the region depends on
    the place, not the user), so the join is a ``lookup_join``: the busiest
    places, the null place included, are attached from a bounded broadcast
    and their bookings spread over the shuffle.
    """
    events = lookup_join(t.bookings(spark, folder), t.place_regions(spark, folder), ["place_id"])
    comps = growth_components(events, t.BOOKINGS.with_by("region"))
    return comps.select("region", "period", *REPORT_COLUMNS)


def revenue_growth_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue growth per booking channel.

    The channel belongs to each booking, not to the user, so it is a segment
    of the rollup itself: a user paying through the app and later through the
    web is new to the web channel then, and each channel has its own month
    axis.
    """
    comps = growth_components(t.with_clean_channel(t.bookings(spark, folder)), t.BOOKINGS.with_by("channel"))
    return comps.select("channel", "period", *REPORT_COLUMNS)


def revenue_growth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue growth with gross retention, quick ratio and net churn."""
    report = growth_accounting(t.bookings(spark, folder), t.BOOKINGS.with_grain("7d"))
    return report.select("period", *REPORT_COLUMNS, "gross_retention", "quick_ratio", "net_churn")


def activity_growth_28d(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of actions in four-week blocks of the ISO year."""
    return growth_components(t.actions(spark, folder), t.ACTIONS.with_grain("28d")).select("period", *REPORT_COLUMNS)


def revenue_growth_current_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue growth over the latest version of each booking."""
    read = t.bookings(spark, folder).select("booking_id", "updated_at", "user_id", "booked_at", "amount")
    current = latest_versions(read, "booking_id", "updated_at")
    return growth_components(current, t.BOOKINGS).select("period", *REPORT_COLUMNS)


def _compound(events: DataFrame, spec, periods: int) -> DataFrame:
    name = f"C{spec.grain.compound_name}GR{periods}"
    return compound_growth(events, spec, periods).select("period", "period_label", "total", name)


def activity_compound_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compound monthly growth of actions over three months."""
    return _compound(t.actions(spark, folder), t.ACTIONS, 3)


def confirm_compound_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compound monthly growth of confirm actions over two months."""
    return _compound(t.confirms(spark, folder), t.ACTIONS, 2)


def revenue_compound_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compound monthly growth of booking revenue over three months."""
    return _compound(t.bookings(spark, folder), t.BOOKINGS, 3)


def growth_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked-bar layout of monthly action growth with the headline ratios."""
    return _growth_stack(_monthly_action_report(spark, folder))


def lifecycle_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per month in each lifecycle state."""
    return _lifecycle_status_counts(t.actions(spark, folder), t.ACTIONS)


def period_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: new users, active users and actions."""
    return _period_user_counts(t.actions(spark, folder), t.ACTIONS)


def user_period_activity_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings rolled up to one row per user and month: count and amount."""
    act = user_period_activity(t.bookings(spark, folder), t.BOOKINGS)
    return act.select("user_id", "period", F.col("events").alias("bookings"), F.col("units").cast("double").alias("amount"))


def user_period_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every user in every month from their first on, with action count and active flag."""
    return _user_period_panel(t.actions(spark, folder), t.ACTIONS).select("user_id", "period", "events", "active")


def user_lifecycle_status(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle label of every user in every month from their first."""
    return _user_lifecycle_status(t.actions(spark, folder), t.ACTIONS)


def user_amount_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and month: booking revenue change against the previous month."""
    return _user_amount_change(t.bookings(spark, folder), t.BOOKINGS)


def revenue_growth_28d_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Booking revenue growth over fixed 28-day blocks counted from Monday 1970-01-05.

    Unlike the ISO-year blocks, every block has 28 days, so totals compare
    across year boundaries.
    """
    import datetime as dt

    spec = t.BOOKINGS.with_grain(Grain("28d", origin=dt.date(1970, 1, 5)))
    return growth_components(t.bookings(spark, folder), spec).select("period", *REPORT_COLUMNS)


def growth_by_country_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly growth accounting of actions per user country (trimmed, upper case).

    Actions are rolled up to users and weeks before the join to the user
    table; each country has its own week axis.
    """
    spec = t.ACTIONS.with_grain("7d")
    activity = user_period_activity(t.actions(spark, folder), spec)
    segmented = materialized(join_keys(activity, t.user_countries(spark, folder), ["user_id"], how="left"), "growth_by_country_weekly")
    return growth_components_from_activity(segmented, spec.with_by("country")).select("country", "period", *REPORT_COLUMNS)
