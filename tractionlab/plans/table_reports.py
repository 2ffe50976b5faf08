"""Exploration, calendar, data-quality and version reports over the app's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import Grain, label_week_of_month
from ..operators.activity import event_units as _event_units
from ..operators.activity import tag_cohorts as _tag_cohorts
from ..operators.activity import user_period_activity, with_cohort
from ..operators.axis import period_axis as _period_axis
from ..operators.explore import (
    approx_column_cardinality as _approx_column_cardinality,
    column_cardinality as _column_cardinality,
    count_by_month_and_category,
    count_by_month_of_year,
    preview_rows as _preview_rows,
    sum_by_month_of_year,
)
from ..operators.keys import join_keys
from ..operators.quality import ActionRules, defect_counts, write_checked_actions
from ..operators.versions import first_arrivals, latest_versions
from ..sources.export_lines import LINES_SCHEMA, write_export_load
from ..sources.tables import fresh_folder, stored, table_path
from . import app_tables as t

# Fixed 28-day blocks are counted from this Monday.
FIXED_28D_ORIGIN = "1970-01-05"


def _action_days(spark: SparkSession, folder: str) -> DataFrame:
    return t.actions(spark, folder).where(F.col("acted_at").isNotNull()).select(
        F.to_date("acted_at").alias("day")
    ).distinct()


def _bucketed(spark: SparkSession, folder: str, grain: Grain) -> DataFrame:
    days = _action_days(spark, folder)
    return days.select("day", grain.start(F.col("day")).alias("period")).select(
        "day", "period", grain.label(F.col("period")).alias("period_label")
    )


def bucket_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their day bucket and label."""
    return _bucketed(spark, folder, Grain("d"))


def bucket_week(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their ISO week (Monday) and ``yyyy-wNN`` label."""
    return _bucketed(spark, folder, Grain("7d"))


def bucket_28d(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their four-week block of the ISO year."""
    return _bucketed(spark, folder, Grain("28d"))


def bucket_28d_fixed_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their fixed 28-day block from Monday 1970-01-05."""
    import datetime as dt

    return _bucketed(spark, folder, Grain("28d", origin=dt.date.fromisoformat(FIXED_28D_ORIGIN)))


def bucket_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their calendar month."""
    return _bucketed(spark, folder, Grain("m"))


def bucket_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their calendar quarter."""
    return _bucketed(spark, folder, Grain("q"))


def bucket_quarter_shifted(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their shifted quarter (Jan, Mar, Jun, Sep, Dec starts)."""
    return _bucketed(spark, folder, Grain("q", quarters="shifted"))


def bucket_week_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct action dates with their week-of-month label."""
    return _action_days(spark, folder).select("day", label_week_of_month(F.col("day")).alias("period_label"))


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values per column of the actions table."""
    return _column_cardinality(t.actions(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values per column of the actions table."""
    return _approx_column_cardinality(t.actions(spark, folder))


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per month, from mergeable sketches."""
    counted = t.actions(spark, folder).where(F.col("user_id").isNotNull() & F.col("acted_at").isNotNull())
    return counted.groupBy(t.ACTIONS.grain.start(F.col("acted_at")).alias("period")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("active_users_estimate")
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five actions by (action_id, received_at)."""
    return _preview_rows(t.actions(spark, folder), ["action_id", "received_at"], 5)


def activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per month of the year, merging years."""
    return count_by_month_of_year(t.actions(spark, folder), "user_id", "acted_at")


def activity_by_month_action(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per month of the year, one column per cleaned action."""
    return count_by_month_and_category(t.actions(spark, folder), "user_id", "acted_at", "action")


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Booking revenue per month of the year, merging years."""
    return sum_by_month_of_year(t.bookings(spark, folder), "booked_at", "amount")


def event_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking with its month and unit of value (amount, 0 if missing)."""
    return _event_units(t.bookings(spark, folder), t.BOOKINGS, keep=("booking_id",)).select(
        "booking_id", "user_id", "period", "units"
    )


def tag_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted action with its month and its user's first month."""
    return _tag_cohorts(
        t.actions(spark, folder), t.ACTIONS, ["action_id", "user_id", "acted_at", "action", "received_at"]
    )


def period_axis(spark: SparkSession, folder: str) -> DataFrame:
    """The months that hold actions: label, position and whether a cohort starts."""
    activity = with_cohort(user_period_activity(t.actions(spark, folder), t.ACTIONS, materialize=True), t.ACTIONS)
    starts = activity.groupBy("period").agg(F.bool_or(F.col("period") == F.col("cohort")).alias("is_cohort"))
    axis = _period_axis(activity, (), t.ACTIONS.grain)
    joined = join_keys(axis, starts, ["period"], how="left")
    return joined.select(
        "period", t.ACTIONS.grain.label(F.col("period")).alias("period_label"), "period_index", "is_cohort"
    )


def dedupe_actions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per action id: the first arrival."""
    return first_arrivals(t.actions(spark, folder), "action_id", "received_at")


def validate_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of the raw actions; writes the cleaned and quarantined rows.

    The checked rows are written once under the session's shared folder,
    partitioned into ``outcome=cleaned`` and ``outcome=quarantine`` (with a
    ``reason``).
    """
    raw = t.actions(spark, folder)
    rules = ActionRules()
    write_checked_actions(raw, fresh_folder(spark, "validate_user_actions"), rules)
    return defect_counts(raw, rules)


def bookings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current bookings table: the latest version of each booking; stored."""
    current = latest_versions(t.bookings(spark, folder), "booking_id", "updated_at")
    return stored(spark, current, fresh_folder(spark, "bookings_latest"))


def load_activity_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed action rows from the legacy export lines; bad lines are quarantined.

    The lines are parsed once and written under the session's shared folder,
    partitioned into ``outcome=good`` and ``outcome=quarantine``; the typed
    rows are returned as read back.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(table_path(folder, "activity_export"))
    good, _ = write_export_load(lines, fresh_folder(spark, "load_activity_export"))
    return good
