"""Event values, the user-period rollup and cohort tagging.

The rollup is the hinge of every analysis: raw events are reduced to one row
per segment, user and period before anything looks at a user's history. The
aggregation is partial on the map side, so a very heavy user costs one row per
period per input split, and everything downstream (windows per user, cohort
cells) works on the much smaller rollup.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import units_or_zero
from ..spec import EventSpec
from ..sources.tables import materialized
from .keys import lookup_join


def unit_value(events: DataFrame, spec: EventSpec) -> Column:
    """Value of one event row: 1, or its amount summed exactly as a decimal."""
    if spec.simple:
        return F.lit(1).cast("bigint")
    value = units_or_zero(F.col(spec.amount).cast("double"))
    if spec.amount_scale is None:
        return value
    return value.cast(f"decimal(38,{spec.amount_scale})")


def counted_events(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Rows that take part in the analyses: non-null user and time."""
    spec.check(events)
    return events.where(F.col(spec.user).isNotNull() & F.col(spec.time).isNotNull())


def event_units(events: DataFrame, spec: EventSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each counted event with its period and unit value.

    Columns: ``keep`` columns, the user column, ``period`` and ``units``.
    Repeated rows all count.
    """
    ev = counted_events(events, spec)
    units = unit_value(ev, spec) if spec.simple else units_or_zero(F.col(spec.amount).cast("double"))
    return ev.select(
        *keep,
        *[c for c in spec.by if c not in keep],
        F.col(spec.user),
        spec.grain.start(F.col(spec.time)).alias("period"),
        units.alias("units"),
    )


def user_period_activity(
    events: DataFrame, spec: EventSpec, materialize: bool = False, partials: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per segment, user and period with at least one counted row.

    Columns: segment columns, user, ``period``, ``events`` (row count) and
    ``units`` (summed value; bigint when each row is one unit, otherwise
    the exact decimal sum). With ``materialize=True`` the rollup is written
    once under the session's shared folder and read back, so that analyses
    with several branches scan the raw events only once. ``partials`` are more
    aggregates of a user's rows in one period to keep, by column name.
    """
    ev = counted_events(events, spec)
    keys = [*spec.by, spec.user]
    rollup = ev.groupBy(*[F.col(k) for k in keys], spec.grain.start(F.col(spec.time)).alias("period")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.count(F.lit(1)) if spec.simple else F.sum(unit_value(ev, spec))).alias("units"),
        *(value.alias(name) for name, value in (partials or {}).items()),
    )
    return materialized(rollup, "user_period_activity") if materialize else rollup


def with_cohort(activity: DataFrame, spec: EventSpec) -> DataFrame:
    """Add ``cohort``: the user's first period within the segment.

    Works on the rollup, where a user has at most one row per period, so the
    per-user window is small even for the heaviest user.
    """
    w = Window.partitionBy(*spec.by, spec.user)
    return activity.withColumn("cohort", F.min("period").over(w))


def user_cohorts(events: DataFrame, spec: EventSpec, with_rows: bool = False) -> DataFrame:
    """One row per segment and user with the user's ``cohort``.

    With ``with_rows=True`` it also carries ``rows``, the user's counted rows,
    from the same aggregate (used to find the heaviest users).
    """
    ev = counted_events(events, spec)
    aggs = [F.min(spec.grain.start(F.col(spec.time))).alias("cohort")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return ev.groupBy(*spec.by, spec.user).agg(*aggs)


def tag_cohorts(events: DataFrame, spec: EventSpec, columns: list[str] | None = None) -> DataFrame:
    """Every counted event with its ``period`` and its user's ``cohort``.

    The cohort is a minimum over all of a user's rows, so it is computed as an
    aggregate and joined back on the user (never as a window over raw events,
    which would put all rows of a heavy user into one task). The join back is
    a ``lookup_join``: the heaviest users, found from the row counts of that
    same aggregate (stored once under the shared folder, one row per user),
    get their cohort from a bounded broadcast and their rows are spread over
    the shuffle instead of landing in one task. The events are scanned twice:
    once narrowly for the per-user aggregate, once for the tagged rows.
    """
    ev = counted_events(events, spec)
    cols = columns if columns is not None else ev.columns
    clash = {"period", "cohort"} & set(cols)
    if clash:
        raise ValueError(f"input columns {sorted(clash)} clash with the added columns")
    extra = [c for c in spec.by if c not in cols]
    tagged = ev.select(*cols, *extra, spec.grain.start(F.col(spec.time)).alias("period"))
    keys = [*spec.by, spec.user]
    # Stored once: both the hot-user top-k and the join read it, and without
    # storing Catalyst would compute each from its own scan of the events.
    cohorts = materialized(user_cohorts(ev, spec, with_rows=True), "user_cohorts")
    joined = lookup_join(tagged, cohorts, keys, count_column="rows")
    return joined.select(*cols, *extra, "period", "cohort")
