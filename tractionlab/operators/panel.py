"""The dense user-period panel, for reports that list every user in every period.

The panel has a row for each user in every axis period from their cohort on,
active or not, so its size is users x periods. The growth report never needs
it (see ``growth``); it exists for per-user exports such as lifecycle labels
including dormant periods.

It is made by filling gaps: each row of the sparse rollup learns, from one window
over the rollup, the user's active period before and after it, and is then
repeated in place up to the period before the next active one. All that a panel
row needs (its state, the units of the period before) follows from that row and
from how far into the gap it lies. So only the rollup is shuffled and sorted;
the panel, which can be far larger, is streamed out as it is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialized
from ..spec import EventSpec
from .activity import user_period_activity
from .axis import period_axis
from .keys import join_keys


def user_histories(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Every user in every axis period from their cohort on.

    Columns: segment columns, user, ``period``, ``period_index``, ``events`` and
    ``cur`` (the units), both 0 when inactive, ``prev``, the units of the axis
    period before (null in the user's first period), and ``status``:

    new in the first active period; continuing if active now and in the
    previous axis period; resurrected if active now, not then, but earlier;
    churned if inactive now but active then; dormant if inactive now and then.
    """
    by, user = list(spec.by), spec.user
    activity = user_period_activity(events, spec, materialize=True)
    # Stored, the axis has its real size, so Spark sees that it can broadcast it.
    axis = materialized(period_axis(activity, spec.by, spec.grain).select(*by, "period", "period_index", "n_periods"), "period_axis")
    order = Window.partitionBy(*by, user).orderBy("period_index")
    last = F.lag(F.struct("period_index", "units")).over(order)
    until = F.coalesce(F.lead("period_index").over(order), F.col("n_periods")) - 1
    runs = join_keys(activity, axis, [*by, "period"]).select(
        *by, user, "events", "units", F.struct(F.col("period_index").alias("start"), until.alias("end"), last.alias("last")).alias("cur")
    )
    start, before = F.col("cur.start"), F.col("cur.last")
    rows = runs.withColumn("period_index", F.explode(F.sequence(start, F.col("cur.end"))))
    rows = join_keys(rows, axis.select(*by, "period", "period_index"), [*by, "period_index"])
    gap, follows = F.col("period_index") - start, before["period_index"] == start - 1
    zero = F.lit(0).cast(activity.schema["units"].dataType)
    return rows.select(
        *by,
        user,
        "period",
        "period_index",
        F.when(gap == 0, F.col("events")).otherwise(0).alias("events"),
        F.when(gap == 0, F.col("units")).otherwise(zero).alias("cur"),
        F.when(gap == 1, F.col("units")).when((gap > 1) | ~follows, zero).otherwise(before["units"]).alias("prev"),
        F.when(gap > 1, "dormant")
        .when(gap == 1, "churned")
        .when(before.isNull(), "new")
        .when(follows, "continuing")
        .otherwise("resurrected")
        .alias("status"),
    )


def user_period_panel(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Every user in every axis period from their cohort on.

    Columns: segment columns, user, ``period``, ``period_index``, ``events``
    and ``units`` (0 when inactive) and ``active``.
    """
    active = (F.col("events") > 0).alias("active")
    return user_histories(events, spec).select(*spec.by, spec.user, "period", "period_index", "events", F.col("cur").alias("units"), active)


def user_lifecycle_status(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Lifecycle state (see ``user_histories``) of every user in every axis period from their first."""
    return user_histories(events, spec).select(*spec.by, spec.user, "period", "status")


def user_amount_change(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Per user and axis period: units now and in the previous axis period.

    ``change = cur - prev``, ``change_sign`` its sign and
    ``retained = min(cur, prev)``. On the user's first period ``prev``,
    ``change`` and ``retained`` are null and ``change_sign`` is 0.
    """
    out_type = "bigint" if spec.simple else "double"
    change = F.col("cur") - F.col("prev")
    return user_histories(events, spec).select(
        *spec.by,
        spec.user,
        "period",
        F.col("cur").cast(out_type).alias("cur"),
        F.col("prev").cast(out_type).alias("prev"),
        change.cast(out_type).alias("change"),
        F.coalesce(F.signum(change).cast("int"), F.lit(0)).alias("change_sign"),
        F.when(F.col("prev").isNotNull(), F.least("cur", "prev")).cast(out_type).alias("retained"),
    )
