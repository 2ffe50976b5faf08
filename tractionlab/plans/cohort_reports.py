"""Cohort reports of app activity and booking revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..functions.text import clean_category
from ..operators.activity import counted_events, user_period_activity
from ..operators.axis import period_axis
from ..operators.cohorts import (
    attach_metric,
    cohort_grid as _cohort_grid,
    cohort_metric,
    cohort_metric_in_one_scan,
    cohort_sizes as _cohort_sizes,
    cohort_table,
    cohort_table_from_activity,
)
from ..operators.keys import join_keys, lookup_join
from ..operators.reports import (
    cohort_age_trends as _cohort_age_trends,
    cohort_heatmap_cells as _cohort_heatmap_cells,
    cohort_matrix as _cohort_matrix,
    cohort_trends as _cohort_trends,
    cohort_vectors as _cohort_vectors,
    cohort_vectors_by_age as _cohort_vectors_by_age,
)
from ..sources.tables import fresh_folder, materialized, read_table, stored
from . import app_tables as t

GRID = ("cohort", "period", "period_num")


def cohort_grid_and_users(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The monthly action cohort grid, and each user's cohort and counted rows.

    Both come from one stored user-month rollup, so the raw actions are
    scanned once for them; the per-user table is one row per user.
    """
    activity = user_period_activity(t.actions(spark, folder), t.ACTIONS, materialize=True)
    axis = period_axis(activity, (), t.ACTIONS.grain)
    users = activity.groupBy("user_id").agg(F.min("period").alias("cohort"), F.sum("events").alias("rows"))
    return _cohort_grid(axis, users.select("cohort").distinct(), ()), users


def cohort_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly action cohort with every later axis month and its age."""
    return cohort_grid_and_users(spark, folder)[0]


def cohort_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly action cohorts: active users and user retention."""
    table = cohort_table(t.actions(spark, folder), t.ACTIONS, ["unique_users"])
    return table.select(*GRID, "unique_users", "perc_unique_users")


def cohort_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly booking cohorts: revenue and revenue retention."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["total"])
    return table.select(*GRID, "total", "perc_total")


def cohort_churn_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly booking cohorts: revenue lost since the first month."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["churn_total"])
    return table.select(*GRID, "total", "churn_total", "perc_churn_total")


def cohort_churn_users(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly action cohorts: users lost since the first month."""
    table = cohort_table(t.actions(spark, folder), t.ACTIONS, ["churn_unique_users"])
    return table.select(*GRID, "unique_users", "churn_unique", "perc_churn_unique")


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly booking cohorts: cumulative revenue (lifetime value to date)."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["accum"])
    return table.select(*GRID, "total", "accum", "perc_accum")


def cohort_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly booking cohorts: revenue per active paying user."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["per_user"])
    return table.select(*GRID, "unique_users", "total", "per_user", "perc_per_user")


def cohort_empty_as_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly action cohorts with empty cells as zero, so lapsed cohorts show full churn."""
    table = cohort_table(
        t.actions(spark, folder), t.ACTIONS, ["unique_users", "total", "churn_unique_users"], empty="zero"
    )
    return table.select(
        *GRID, "unique_users", "total", "churn_unique", "perc_unique_users", "perc_churn_unique", "perc_total"
    )


def activity_cohorts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity cohort table: users, actions, churn of both, actions per user; stored."""
    table = cohort_table(
        t.actions(spark, folder), t.ACTIONS, ["total", "churn_total", "unique_users", "churn_unique_users", "per_user"]
    ).select(
        *GRID, "total", "perc_total", "churn_total", "perc_churn_total", "unique_users", "perc_unique_users",
        "churn_unique", "perc_churn_unique", "per_user", "perc_per_user",
    )
    return stored(spark, table, fresh_folder(spark, "activity_cohorts_monthly"))


def revenue_cohorts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue cohort table: revenue, churn, lifetime value, per payer; stored."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS).select(
        *GRID, "total", "perc_total", "churn_total", "perc_churn_total", "accum", "perc_accum",
        "unique_users", "perc_unique_users", "per_user", "perc_per_user",
    )
    return stored(spark, table, fresh_folder(spark, "revenue_cohorts_monthly"))


def cohort_ltv_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value to date per acquired user of each monthly booking cohort.

    The cohort's cumulative revenue divided by the number of users it started
    with (its first month's paying users), not by the users still paying, so
    users who lapse keep pulling the value down as they do in a customer
    lifetime value. Null where the cumulative revenue is null (an empty cell).
    The cohort size comes from a window per cohort over the cohort's own
    cells, at most one row per axis month.
    """
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["accum", "unique_users"])
    first = Window.partitionBy("cohort").orderBy("period_num")
    sized = table.withColumn("cohort_size", F.first("unique_users").over(first))
    return sized.select(*GRID, "accum", "cohort_size", ratio(F.col("accum"), F.col("cohort_size")).alias("ltv_per_user"))


def user_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly action cohorts in long form: active users and retention."""
    table = cohort_table(t.actions(spark, folder), t.ACTIONS.with_grain("7d"), ["unique_users"])
    return table.select(*GRID, "unique_users", "perc_unique_users")


def action_retention_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly user retention with each cleaned action as its own segment."""
    events = t.with_clean_action(t.actions(spark, folder))
    table = cohort_table(events, t.ACTIONS.with_grain("q").with_by("action"), ["unique_users"])
    return table.select("action", *GRID, "unique_users", "perc_unique_users")


def cohorts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly user retention cohorts split by the user's country.

    Actions are rolled up to users and months before the join to the user
    table.
    """
    activity = user_period_activity(t.actions(spark, folder), t.ACTIONS)
    segmented = materialized(join_keys(activity, t.user_countries(spark, folder), ["user_id"], how="left"), "cohorts_by_country")
    table = cohort_table_from_activity(segmented, t.ACTIONS.with_by("country"), ["unique_users"])
    return table.select("country", *GRID, "unique_users", "perc_unique_users")


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Users in each monthly action cohort's first month."""
    return _cohort_sizes(t.actions(spark, folder), t.ACTIONS)


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly user retention of action cohorts: one row per cohort, one column per age."""
    table = cohort_table(t.actions(spark, folder), t.ACTIONS, ["unique_users"])
    return _cohort_matrix(table, "perc_unique_users", "period_num")


def cohort_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly action cohort totals as one array per cohort along the full axis."""
    activity = user_period_activity(t.actions(spark, folder), t.ACTIONS, materialize=True)
    axis = period_axis(activity, (), t.ACTIONS.grain)
    table = cohort_table_from_activity(activity, t.ACTIONS, ["total"])
    return _cohort_vectors(table, axis, "total")


def cohort_vectors_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly action cohort totals as one array per cohort along age."""
    return _cohort_vectors_by_age(cohort_table(t.actions(spark, folder), t.ACTIONS, ["total"]), "total")


def power_user_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How many users were active on how many days of each month, and their shares.

    ``at_least_share`` is the share of a month's users with that many days or more.
    """
    rows = t.actions(spark, folder).where("user_id IS NOT NULL AND acted_at IS NOT NULL")
    days = rows.select("user_id", F.to_date("acted_at").alias("day")).distinct()
    users = days.groupBy("user_id", F.trunc("day", "month").alias("period")).agg(F.count("*").cast("int").alias("active_days"))
    curve = users.groupBy("period", "active_days").agg(F.count("*").alias("users"))  # 31 rows a month at most
    month = Window.partitionBy("period")
    above = month.orderBy(F.desc("active_days"))
    total = F.sum("users").over(month)
    return curve.select("*", (F.col("users") / total).alias("user_share"), (F.sum("users").over(above) / total).alias("at_least_share"))


def cohort_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Heat-map cells of monthly action cohort retention by age."""
    table = cohort_table(t.actions(spark, folder), t.ACTIONS, ["unique_users"])
    return _cohort_heatmap_cells(table, "perc_unique_users", "period_num")


def cohort_heatmap_cells_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Heat-map cells of revenue per paying user by monthly booking cohort and age.

    The label is neither a share nor a user count, so its display text is
    chosen by the mean over all cells: three decimals when that mean is below
    5, whole numbers otherwise. The colour value is the value itself.
    """
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["per_user"])
    return _cohort_heatmap_cells(table, "per_user", "period_num")


def cohort_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue retention curve of each monthly booking cohort plus the mean curve."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["total"])
    return _cohort_trends(table, "perc_total", t.BOOKINGS.grain, "period_num")


def cohort_age_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value of booking cohorts: one series per age across cohorts."""
    table = cohort_table(t.bookings(spark, folder), t.BOOKINGS, ["accum"])
    return _cohort_age_trends(table, "accum")


def cohort_custom_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Average session minutes per monthly action cohort and month, from ``cohort_kpis``."""
    grid = cohort_grid(spark, folder)
    kpis = read_table(spark, folder, "cohort_kpis").where(F.col("kpi_name") == "avg_session_minutes")
    attached = attach_metric(grid, kpis.select("cohort", "period", "value"), "value")
    return attached.select(*GRID, "value", "perc_value")


def cohort_variety_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distinct action kinds per active user in each monthly cohort cell.

    Each user's number of kinds in a month is kept in the rollup, so the actions
    are scanned once.
    """
    kinds = {"kinds": F.count_distinct(clean_category(F.col("action")))}
    table = cohort_metric_in_one_scan(t.actions(spark, folder), t.ACTIONS, kinds, F.avg("kinds"), "variety")
    return table.select(*GRID, "variety", "perc_variety")


def caller_metric_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-defined aggregate of cohort-tagged actions per cohort and month.

    The aggregate is the number of distinct sightings the cohort's users reported
    in the month, with its share of the cohort's first month. A sighting can be
    reported by several users, so exact counts cannot be merged from counts per
    user: the rows are reduced to distinct (user, month, sighting) and only those
    are joined to the users' cohorts, the most active users' from a bounded
    broadcast. Metrics that merge (rows, sums, means, estimates) need no join: see
    ``cohort_metric_in_one_scan``.
    """
    counted = counted_events(t.actions(spark, folder), t.ACTIONS)
    reported = counted.where(clean_category(F.col("action")) == "report").select(
        "user_id", t.ACTIONS.grain.start(F.col("acted_at")).alias("period"), "sighting_id"
    ).distinct()
    grid, users = cohort_grid_and_users(spark, folder)
    tagged = lookup_join(reported, users, ["user_id"], count_column="rows")
    metric = cohort_metric(tagged, F.count_distinct("sighting_id"), "reported_sightings")
    attached = attach_metric(grid, metric, "reported_sightings")
    return attached.select(*GRID, "reported_sightings", "perc_reported_sightings")


def cohort_matrix_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly user retention pivoted to one row per cohort and one column per month.

    Columns are named by the month's first day; cells before a cohort's first
    month and empty cells are null.
    """
    table = cohort_table(t.actions(spark, folder), t.ACTIONS, ["unique_users"])
    return _cohort_matrix(table, "perc_unique_users", "period")
