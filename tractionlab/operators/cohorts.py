"""Cohort analysis.

A user's cohort is their first axis period (within their segment). The cohort
table has one row per cohort and every axis period from the cohort's own on
(the "grid"); ``period_num`` is the 0-based position along the axis, so empty
periods add no age. A cell in which no cohort user is active is null, not 0,
unless ``empty="zero"``.

Metrics (``how``):

====================  =====================================================
total                 summed units of the cohort's active users
churn_total           first-period total less this total (negative if grown)
accum                 running total of the non-null totals (lifetime value)
unique_users          distinct active users of the cohort
churn_unique_users    first-period users less these users
per_user              total per active user
====================  =====================================================

Each metric ``x`` has a ``perc_x`` companion: ``x`` over the cohort's
first-period value (``total`` for ``churn_total`` and ``accum``,
``unique_users`` for ``churn_unique``). Prerequisites are added on their own.

Plan
----
Cells come from the user-period rollup with one more aggregate by (segment,
cohort, period); since the rollup has one row per user and period, distinct
users are a plain count. The grid is generated by exploding index ranges and
equi-joining the small axis. All windows are per cohort, whose size is
bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..spec import EventSpec
from .activity import user_period_activity, with_cohort
from .axis import period_axis
from .keys import join_keys

METRICS = ("total", "churn_total", "accum", "unique_users", "churn_unique_users", "per_user")
_NEEDS = {
    "total": ("total",),
    "churn_total": ("total", "churn_total"),
    "accum": ("total", "accum"),
    "unique_users": ("unique_users",),
    "churn_unique_users": ("unique_users", "churn_unique_users"),
    "per_user": ("total", "unique_users", "per_user"),
}


def resolve_metrics(how: Sequence[str]) -> list[str]:
    """Requested metrics plus their prerequisites, in canonical order."""
    unknown = [m for m in how if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown cohort metrics {unknown}; use any of {METRICS}")
    wanted = {need for m in how for need in _NEEDS[m]}
    return [m for m in METRICS if m in wanted]


def cohort_grid(axis: DataFrame, cohorts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each cohort with every axis period from its own on.

    ``axis`` is a period axis; ``cohorts`` has segment columns and ``cohort``.
    Columns: segment columns, ``cohort``, ``period``, ``period_num``.
    """
    by = list(by)
    start = join_keys(
        cohorts.select(*by, F.col("cohort").alias("period")),
        axis.select(*by, "period", "period_index", "n_periods"),
        [*by, "period"],
    )
    spread = start.select(
        *by,
        F.col("period").alias("cohort"),
        F.col("period_index").alias("cohort_index"),
        F.explode(F.sequence(F.col("period_index"), F.col("n_periods") - 1)).alias("period_index"),
    )
    dated = join_keys(spread, axis.select(*by, "period_index", "period"), [*by, "period_index"])
    return dated.select(*by, "cohort", "period", (F.col("period_index") - F.col("cohort_index")).alias("period_num"))


def cohort_cells_from_activity(activity: DataFrame, spec: EventSpec) -> DataFrame:
    """Per segment, cohort and period with activity: ``unique_users`` and ``total``."""
    tagged = with_cohort(activity, spec)
    return tagged.groupBy(*spec.by, "cohort", "period").agg(
        F.count(F.lit(1)).alias("unique_users"), F.sum("units").alias("total")
    )


def grid_with_cells(activity: DataFrame, spec: EventSpec) -> tuple[DataFrame, DataFrame]:
    """The grid left-joined with the cells, and the axis it was built on."""
    by = list(spec.by)
    axis = period_axis(activity, spec.by, spec.grain)
    cells = cohort_cells_from_activity(activity, spec)
    cohorts = cells.where(F.col("period") == F.col("cohort")).select(*by, "cohort")
    grid = cohort_grid(axis, cohorts, by)
    return join_keys(grid, cells, [*by, "cohort", "period"], how="left"), axis


def _first(col: str, w: Window) -> Column:
    return F.first(F.col(col)).over(w)


def cohort_table_from_activity(
    activity: DataFrame,
    spec: EventSpec,
    how: Sequence[str] = METRICS,
    empty: str = "null",
) -> DataFrame:
    """The cohort table over a rollup (see the module docs for the metrics)."""
    return _with_metrics(grid_with_cells(activity, spec)[0], spec, how, empty)


def cohort_table_from_cells(cells: DataFrame, spec: EventSpec, how: Sequence[str] = METRICS, empty: str = "null") -> DataFrame:
    """The cohort table over stored cells: ``cohort``, ``period``, ``unique_users`` and ``total``, with segment columns."""
    by = list(spec.by)
    cohorts = cells.where(F.col("period") == F.col("cohort")).select(*by, "cohort")
    grid = cohort_grid(period_axis(cells, spec.by, spec.grain), cohorts, by)
    return _with_metrics(join_keys(grid, cells, [*by, "cohort", "period"], how="left"), spec, how, empty)


def _with_metrics(table: DataFrame, spec: EventSpec, how: Sequence[str], empty: str) -> DataFrame:
    if empty not in ("null", "zero"):
        raise ValueError("empty must be 'null' or 'zero'")
    metrics = resolve_metrics(how)
    by = list(spec.by)
    units_type = table.schema["total"].dataType
    if empty == "zero":
        table = table.select(
            *by, "cohort", "period", "period_num",
            F.coalesce(F.col("unique_users"), F.lit(0)).cast("bigint").alias("unique_users"),
            F.coalesce(F.col("total"), F.lit(0).cast(units_type)).alias("total"),
        )
    wc = Window.partitionBy(*by, "cohort").orderBy("period_num")
    running = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out_type = "bigint" if spec.simple else "double"
    total, users = F.col("total"), F.col("unique_users")
    first_total, first_users = _first("total", wc), _first("unique_users", wc)
    cols: list[Column] = []
    if "total" in metrics:
        cols += [total.cast(out_type).alias("total"), ratio(total, first_total).alias("perc_total")]
    if "churn_total" in metrics:
        churn = first_total - total
        cols += [churn.cast(out_type).alias("churn_total"), ratio(churn, first_total).alias("perc_churn_total")]
    if "accum" in metrics:
        accum = F.when(total.isNotNull(), F.sum(total).over(running))
        cols += [accum.cast(out_type).alias("accum"), ratio(accum, first_total).alias("perc_accum")]
    if "unique_users" in metrics:
        cols += [users.cast("bigint").alias("unique_users"), ratio(users, first_users).alias("perc_unique_users")]
    if "churn_unique_users" in metrics:
        churn_u = first_users - users
        cols += [churn_u.cast("bigint").alias("churn_unique"), ratio(churn_u, first_users).alias("perc_churn_unique")]
    staged = table.select(*by, "cohort", "period", "period_num", *cols,
                          *([ratio(total, users).alias("per_user")] if "per_user" in metrics else []))
    if "per_user" in metrics:
        staged = staged.withColumn("perc_per_user", ratio(F.col("per_user"), _first("per_user", wc)))
    return staged


def cohort_table(
    events: DataFrame,
    spec: EventSpec,
    how: Sequence[str] = METRICS,
    empty: str = "null",
) -> DataFrame:
    """The cohort table of an event table (see the module docs).

    The rollup is materialised once, so the raw events are scanned once.
    """
    return cohort_table_from_activity(user_period_activity(events, spec, materialize=True), spec, how, empty)


def cohort_sizes(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Users in each cohort's first period."""
    activity = with_cohort(user_period_activity(events, spec), spec)
    return activity.where(F.col("period") == F.col("cohort")).groupBy(*spec.by, "cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )


def attach_metric(
    table: DataFrame,
    metric: DataFrame,
    label: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Attach a caller's metric keyed by (segment, cohort, period) to a cohort table.

    ``metric`` has segment columns, ``cohort``, ``period`` and ``label``;
    ``cohort`` and ``period`` are cast to dates. The join is a full outer join,
    so metric keys outside the grid are kept with a null ``period_num``, and a
    key given twice yields two rows. ``perc_<label>`` divides by the value on
    the cohort's row where ``period == cohort``; it is null when that row is
    absent, given more than once, null or zero.
    """
    by = list(by)
    if label in table.columns or f"perc_{label}" in table.columns:
        raise ValueError(f"label {label!r} is already a column of the cohort table")
    m = metric.select(
        *by, F.col("cohort").cast("date").alias("cohort"), F.col("period").cast("date").alias("period"), F.col(label)
    )
    base = (
        m.where(F.col("period") == F.col("cohort"))
        .groupBy(*by, "cohort")
        .agg(F.count(F.lit(1)).alias("_n"), F.first(label).alias("_base"))
        .select(*by, "cohort", F.when(F.col("_n") == 1, F.col("_base")).alias("_base"))
    )
    joined = join_keys(table, m, [*by, "cohort", "period"], how="full")
    with_base = join_keys(joined, base, [*by, "cohort"], how="left")
    return with_base.withColumn(f"perc_{label}", ratio(F.col(label), F.col("_base"))).drop("_base")


def cohort_metric(
    tagged: DataFrame,
    aggregate: Column,
    label: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """A caller-defined aggregate of cohort-tagged events per (segment, cohort, period)."""
    return tagged.groupBy(*by, "cohort", "period").agg(aggregate.alias(label))


def cohort_metric_in_one_scan(
    events: DataFrame, spec: EventSpec, partials: Mapping[str, Column], metric: Column, label: str
) -> DataFrame:
    """The cohort grid with a caller's metric, and its share of the cohort's first period.

    ``partials`` are aggregates over the rows of one user in one period, kept in
    the rollup under their names; ``metric`` combines them over the users of a
    cell. So the metric survives the reduction of the rows, and the events are
    scanned once and never joined::

        {"n": F.count("*")}, F.sum("n")                      # rows
        {"spent": F.sum("amount")}, F.sum("spent")           # a sum
        {"best": F.max("score")}, F.avg("best")              # a mean over users
        {"ids": F.hll_sketch_agg("item")},
        F.hll_sketch_estimate(F.hll_union_agg("ids"))        # distinct items, estimated
    """
    by = list(spec.by)
    activity = user_period_activity(events, spec, materialize=True, partials=partials)
    cells = with_cohort(activity, spec).groupBy(*by, "cohort", "period").agg(metric.alias(label))
    cohorts = cells.where(F.col("period") == F.col("cohort")).select(*by, "cohort")
    return attach_metric(cohort_grid(period_axis(activity, spec.by, spec.grain), cohorts, by), cells, label, by)
