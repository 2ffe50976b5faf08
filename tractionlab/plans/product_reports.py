"""Product reports across activity, sign-ups, sessions and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..functions.text import clean_category
from ..operators.activity import user_period_activity
from ..operators.growth import add_growth_ratios, growth_components_from_activity
from ..operators.keys import join_keys
from ..operators.quality import ActionRules
from ..operators.versions import first_arrivals, latest_versions
from ..sources.tables import fresh_folder, materialized, read_table, stored
from ..spec import EventSpec
from . import app_tables as t
from .cohort_reports import GRID, cohort_grid_and_users

#: Days after signing up in which an account counts as activated.
ACTIVATION_DAYS = 28


def _scores(events: DataFrame, spec: EventSpec, users: str, units: str) -> DataFrame:
    """Active users, units, quick ratio and gross retention per month."""
    activity = user_period_activity(events, spec, materialize=True)
    growth = add_growth_ratios(growth_components_from_activity(activity, spec))
    active = activity.groupBy("period").agg(F.count("*").alias(users))
    return join_keys(active, growth, ["period"]).select(
        "period",
        users,
        F.col("total").alias(units),
        F.col("quick_ratio").alias(f"{units}_quick_ratio"),
        F.col("gross_retention").alias(f"{units}_gross_retention"),
    )


def product_scorecard_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Users, actions, revenue and their growth ratios per month, from cleaned data; stored.

    Each action counts once, by its first arrival, if it has a user and a
    credible time; each booking counts by its latest version.
    """
    actions = first_arrivals(t.actions(spark, folder).select("action_id", "user_id", "acted_at", "received_at"))
    actions = actions.where(ActionRules().quarantine_reason().isNull())
    bookings = latest_versions(t.bookings(spark, folder).select("booking_id", "user_id", "booked_at", "amount", "updated_at"))
    activity = _scores(actions, t.ACTIONS, "active_users", "actions")
    payments = _scores(bookings, t.BOOKINGS, "paying_users", "revenue")
    months = join_keys(activity, payments, ["period"], how="full")
    report = months.fillna(0, ["active_users", "actions", "paying_users", "revenue"])
    return stored(spark, report, fresh_folder(spark, "product_scorecard_monthly"))


def session_minutes_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Average session length per user of each monthly action cohort and month.

    Sessions without an end, or with one before their start, are left out. A
    user's own mean length counts once a month, however many sessions they had.
    """
    sessions = read_table(spark, folder, "app_sessions").where("user_id IS NOT NULL AND ended_at >= started_at")
    sessions = sessions.dropDuplicates(["session_id"])
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 60e6
    lengths = sessions.groupBy("user_id", t.ACTIONS.grain.start(F.col("started_at")).alias("period")).agg(F.avg(minutes).alias("minutes"))
    grid, users = cohort_grid_and_users(spark, folder)
    cells = join_keys(lengths, users.select("user_id", "cohort"), ["user_id"]).groupBy("cohort", "period")
    cells = materialized(cells.agg(F.count("*").alias("users"), F.avg("minutes").alias("avg_session_minutes")), "session_minutes")
    first = cells.where("period = cohort").select("cohort", F.col("avg_session_minutes").alias("first_minutes"))
    table = join_keys(join_keys(grid, cells, ["cohort", "period"], how="full"), first, ["cohort"], how="left")
    share = ratio(F.col("avg_session_minutes"), F.col("first_minutes"))
    return table.select(*GRID, "users", "avg_session_minutes", share.alias("perc_avg_session_minutes"))


def _user_days(rows: DataFrame, time: str, kept: dict[str, Column]) -> DataFrame:
    """Per user and day: the first and last time of the rows for which each of ``kept`` holds.

    An activation window can begin or end within a day but never both, so these
    two times tell whether any row of the day lies inside it. A very active
    user is one row a day.
    """
    rows = rows.where(F.col("user_id").isNotNull() & F.col(time).isNotNull())
    times = {name: F.when(holds, F.col(time)) for name, holds in kept.items()}
    return rows.groupBy("user_id", F.to_date(time).alias("day")).agg(
        *(F.struct(F.min(at).alias("first"), F.max(at).alias("last")).alias(name) for name, at in times.items())
    )


def signup_activation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new accounts act, contribute and pay within 28 days of signing up."""
    users = t.app_users(spark, folder).select("user_id", "signed_up_at")
    contribution = F.coalesce(clean_category(F.col("action")).isin("report", "confirm"), F.lit(False))
    acted = _user_days(t.actions(spark, folder), "acted_at", {"acted": F.lit(True), "contributed": contribution})
    paid = _user_days(t.bookings(spark, folder), "booked_at", {"paid": F.lit(True)})
    end = F.col("signed_up_at") + F.make_dt_interval(F.lit(ACTIVATION_DAYS))
    steps = ("acted", "contributed", "paid")
    days = acted.unionByName(paid, allowMissingColumns=True)
    inside = lambda step: F.coalesce(F.bool_or((F.col(f"{step}.last") >= F.col("signed_up_at")) & (F.col(f"{step}.first") < end)), F.lit(False))
    accounts = users.join(days, "user_id", "left").groupBy("user_id", "signed_up_at").agg(*(inside(s).alias(s) for s in steps))
    months = accounts.groupBy(F.trunc("signed_up_at", "month").alias("period")).agg(
        F.count("*").alias("signups"), *(F.count_if(s).alias(s) for s in steps)
    )
    return months.select("*", *(ratio(F.col(s), F.col("signups")).alias(f"{s}_rate") for s in steps))


def revenue_concentration_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each month's booking revenue that each tenth of paying users brings.

    Users are ranked without gathering a month in one task: they are sorted
    into ranges over all months, ranked within their range, and moved up by
    the number of users in the month's earlier ranges.
    """
    spent = user_period_activity(t.bookings(spark, folder), t.BOOKINGS).select("period", "user_id", "units")
    ranges = spent.repartitionByRange("period", F.desc("units"), "user_id").withColumn("range", F.spark_partition_id())
    ranges = materialized(ranges, "revenue_concentration")
    month = Window.partitionBy("period")
    sizes = ranges.groupBy("period", "range").agg(F.count("*").alias("size"))
    sizes = sizes.select("period", "range", F.sum("size").over(month).alias("n"), (F.sum("size").over(month.orderBy("range")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("period", "range").orderBy(F.desc("units"), "user_id")) - 1
    ranked = ranges.withColumn("place", place).join(sizes, ["period", "range"])
    # The first n % 10 groups have one user more than the others.
    tenth = F.expr("""CASE WHEN before + place < n % 10 * (n div 10 + 1) THEN (before + place) div (n div 10 + 1)
        ELSE (before + place - n % 10) div greatest(n div 10, 1) END + 1""")
    groups = ranked.groupBy("period", tenth.cast("int").alias("tenth")).agg(F.count("*").alias("users"), F.sum("units").alias("revenue"))
    total, so_far = F.sum("revenue").over(month), F.sum("revenue").over(month.orderBy("tenth"))
    return groups.select(
        "period",
        "tenth",
        "users",
        F.col("revenue").cast("double").alias("revenue"),
        ratio(F.col("revenue"), total).alias("revenue_share"),
        ratio(so_far, total).alias("cumulative_share"),
    )
