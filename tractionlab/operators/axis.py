"""The period axis: the ordered periods of each segment.

By default the axis holds the periods that contain at least one counted row
("observed" axis), so a wholly empty period causes no churn and adds no age;
"previous period" means the preceding axis period. With ``calendar=True`` the
axis holds every period from the first to the last observed one, empty ones
included.

The axis has one row per segment and period. Its size is bounded by the number
of periods in the data's time span, not by the number of events, which is why
windows over it (one partition per segment) and joins against it (broadcast
once Spark's size check allows) stay cheap at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import Grain, calendar_days


def period_axis(activity: DataFrame, by: tuple[str, ...], grain: Grain, calendar: bool = False) -> DataFrame:
    """Axis of the periods in ``activity`` (which has a ``period`` column).

    Columns: segment columns, ``period``, ``period_index`` (0-based),
    ``prev_period``, ``next_period`` and ``n_periods`` (axis length of the
    segment).
    """
    observed = activity.select(*by, "period").distinct()
    if calendar:
        span = observed.groupBy(*by).agg(F.min("period").alias("first"), F.max("period").alias("last"))
        days = span.select(*by, F.explode(calendar_days(F.col("first"), F.col("last"))).alias("day"))
        observed = days.select(*by, grain.start(F.col("day")).alias("period")).distinct()
    w = Window.partitionBy(*by).orderBy("period")
    return observed.select(
        *by,
        "period",
        (F.row_number().over(w) - 1).cast("bigint").alias("period_index"),
        F.lag("period").over(w).alias("prev_period"),
        F.lead("period").over(w).alias("next_period"),
        F.count(F.lit(1)).over(Window.partitionBy(*by)).alias("n_periods"),
    )
