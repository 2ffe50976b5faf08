"""Growth accounting.

Each period's value (event count or revenue) is split by where it comes from:

=============  ===========================================================
new            value of users active for the first time
resurrected    value of users back after at least one inactive axis period
retained       ``min(cur, prev)`` of users active now and in the previous
               axis period ("continuing" users)
expansion      ``max(cur - prev, 0)`` of continuing users
contraction    ``min(cur - prev, 0)`` of continuing users (zero or negative)
churned        ``-prev`` of users active in the previous axis period and not
               now (zero or negative)
=============  ===========================================================

so that ``total = new + resurrected + retained + expansion`` and the previous
total equals ``retained - churned - contraction``.

Plan
----
The dense user x period panel is never built. After the rollup to one row per
segment, user and period, a window over each user's own rows gives the
previous active period, its value and the next active period. Joined with the
period axis (its predecessor and successor) that classifies every active row
as new, continuing or resurrected, and emits one extra "churned" row at the
successor period when the user is absent there. Dormant user-periods contribute
nothing and are never materialised, so the work is at most two rows per
active user-period however many periods the axis has. The final aggregation by
period is a single pass of conditional sums with a map-side partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import Grain
from ..functions.numeric import compound_rate, finite_or_null, ratio
from ..spec import EventSpec
from .activity import user_period_activity, with_cohort
from ..sources.tables import materialized
from .axis import period_axis
from .keys import join_keys

COMPONENTS = ("new", "resurrected", "expansion", "contraction", "retained", "churned")
REPORT_COLUMNS = ("total", "new", "resurrected", "expansion", "contraction", "retained", "churned")
RATE_COLUMNS = tuple(f"{c}_rate" for c in COMPONENTS)
RATIO_COLUMNS = ("growth_rate", "gross_retention", "quick_ratio", "net_churn")
STATUSES = ("new", "continuing", "resurrected", "churned", "dormant")


def lifecycle_rows(activity: DataFrame, axis: DataFrame, spec: EventSpec) -> DataFrame:
    """Sparse lifecycle rows: one per active user-period plus one per churn.

    ``activity`` is the rollup (segment, user, period, units), optionally with
    ``first_seen``, the user's first period over the whole history, when it
    holds only a recent slice of the periods. Columns of the
    result: segment columns, user, ``period``, ``status`` (new, continuing,
    resurrected or churned), ``cur`` and ``prev`` (the user's units now and in
    the previous axis period; ``prev`` is 0 unless continuing or churned).
    """
    by, user = list(spec.by), spec.user
    # Stored, the axis has its real size, so Spark sees that it can broadcast it
    # and never shuffles the rollup by period.
    axis = materialized(axis.select(*by, "period", "prev_period", "next_period"), "period_axis")
    w = Window.partitionBy(*by, user).orderBy("period")
    own = activity.select(
        *by,
        user,
        "period",
        "units",
        F.lag("period").over(w).alias("last_active"),
        F.lag("units").over(w).alias("last_units"),
        F.lead("period").over(w).alias("next_active"),
        *(["first_seen"] if "first_seen" in activity.columns else []),
    )
    located = join_keys(own, axis, [*by, "period"])
    # A user is new when nothing precedes the row: no earlier active row, and
    # (when the rows are a recent slice of the history) no earlier first period.
    first_here = F.col("last_active").isNull()
    if "first_seen" in activity.columns:
        first_here = first_here & (F.col("first_seen") == F.col("period"))
    status = (
        F.when(first_here, F.lit("new"))
        .when(F.col("last_active") == F.col("prev_period"), F.lit("continuing"))
        .otherwise(F.lit("resurrected"))
    )
    zero = F.lit(0).cast(activity.schema["units"].dataType)
    prev = F.when(status == "continuing", F.col("last_units")).otherwise(zero)
    churns = F.col("next_period").isNotNull() & ~F.col("next_active").eqNullSafe(F.col("next_period"))
    names = ("period", "status", "cur", "prev")  # no segment or user column may have these

    def row(*values: Column) -> Column:
        return F.struct(*(v.alias(n) for v, n in zip(values, names, strict=True)))

    here = row(F.col("period"), status, F.col("units"), prev)
    gone = row(F.col("next_period"), F.lit("churned"), zero, F.col("units"))
    both = F.when(churns, F.array(here, gone)).otherwise(F.array(here))
    return located.select(*by, user, F.inline(both))


def _component_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    cur, prev, status = F.col("cur"), F.col("prev"), F.col("status")
    zero = F.lit(0).cast(rows.schema["cur"].dataType)
    cont = status == "continuing"

    def total_of(cond: Column, value: Column) -> Column:
        return F.sum(F.when(cond, value).otherwise(zero))

    return rows.groupBy(*by, "period").agg(
        F.sum(cur).alias("total"),
        total_of(status == "new", cur).alias("new"),
        total_of(status == "resurrected", cur).alias("resurrected"),
        total_of(cont, F.greatest(cur - prev, zero)).alias("expansion"),
        total_of(cont, F.least(cur - prev, zero)).alias("contraction"),
        total_of(cont, F.least(cur, prev)).alias("retained"),
        total_of(status == "churned", -prev).alias("churned"),
        F.count_if(status == "new").alias("new_users"),
    )


def _as_output(df: DataFrame, cols: tuple[str, ...], simple: bool) -> DataFrame:
    """Cast exact decimal sums to double for output; counts stay bigint."""
    target = "bigint" if simple else "double"
    return df.select(*[F.col(c).cast(target).alias(c) if c in cols else F.col(c) for c in df.columns])


def growth_components_from_activity(
    activity: DataFrame, spec: EventSpec, calendar_axis: bool = False, new_users: bool = False
) -> DataFrame:
    """Growth components per segment and axis period from a rollup.

    Columns: segment columns, ``period``, ``total``, ``new``,
    ``resurrected``, ``expansion``, ``contraction``, ``retained``,
    ``churned``, and with ``new_users=True`` also ``new_users``, how many users
    are new. Empty components are 0. Rows are one per axis period.
    """
    by = list(spec.by)
    axis = period_axis(activity, spec.by, spec.grain, calendar=calendar_axis)
    rows = lifecycle_rows(activity, axis, spec)
    sums = _component_sums(rows, by)
    extra = ["new_users"] if new_users else []
    sums = sums.select(*by, "period", *REPORT_COLUMNS, *extra)
    if not calendar_axis:
        # Every observed axis period holds an active row, so it has sums.
        return _as_output(sums, REPORT_COLUMNS, spec.simple)
    full = join_keys(axis.select(*by, "period"), sums, [*by, "period"], how="left")
    zero = F.lit(0).cast(activity.schema["units"].dataType)
    filled = full.select(*by, "period", *[F.coalesce(F.col(c), zero).alias(c) for c in [*REPORT_COLUMNS, *extra]])
    return _as_output(filled, REPORT_COLUMNS, spec.simple)


def growth_components(
    events: DataFrame, spec: EventSpec, calendar_axis: bool = False, new_users: bool = False
) -> DataFrame:
    """Growth components per segment and period of an event table.

    The rollup is materialised once, so the raw events are scanned once.
    """
    activity = user_period_activity(events, spec, materialize=True)
    return growth_components_from_activity(activity, spec, calendar_axis, new_users)


def add_growth_ratios(
    components: DataFrame,
    by: tuple[str, ...] = (),
    rate_base: str = "own",
    rows: str = "all",
) -> DataFrame:
    """Add rates and ratios to a components table (one row per segment and period).

    ``rate_base="own"`` divides each component by its own value in the
    previous row, so ``growth_rate`` is the sum of the gain rates less the loss
    rates and is *not* the growth of the total. ``rate_base="previous_total"``
    divides every component by the previous row's total, with the losses
    negated, so ``growth_rate`` equals ``total / previous total - 1``.

    ``rows="acquisition"`` keeps only periods in which some user is new (by
    ``new_users``, whatever they paid), and takes the lags between kept rows.

    ``gross_retention = retained / previous total``;
    ``quick_ratio = (new + resurrected + expansion) / -(churned + contraction)``;
    ``net_churn = -(churned + contraction + resurrected + expansion) / previous total``.
    Every ratio is null without a previous row, on a zero or null divisor, or
    when not finite.
    """
    if rate_base not in ("own", "previous_total"):
        raise ValueError("rate_base must be 'own' or 'previous_total'")
    if rows not in ("all", "acquisition"):
        raise ValueError("rows must be 'all' or 'acquisition'")
    df = components if rows == "all" else components.where(F.col("new_users") > 0)
    w = Window.partitionBy(*by).orderBy("period")
    prev_total = F.lag("total").over(w)
    c = {name: F.col(name) for name in REPORT_COLUMNS}
    if rate_base == "own":
        rates = {f"{n}_rate": ratio(c[n], F.lag(n).over(w)) for n in COMPONENTS}
    else:
        rates = {f"{n}_rate": ratio(c[n], prev_total) for n in ("new", "resurrected", "expansion", "retained")}
        rates["contraction_rate"] = ratio(-c["contraction"], prev_total)
        rates["churned_rate"] = ratio(-c["churned"], prev_total)
    out = df.select(*df.columns, *[v.alias(k) for k, v in rates.items()])
    growth = finite_or_null(
        F.col("new_rate") + F.col("resurrected_rate") + F.col("expansion_rate")
        - F.col("contraction_rate") - F.col("churned_rate")
    )
    return out.select(
        *out.columns,
        growth.alias("growth_rate"),
        ratio(c["retained"], prev_total).alias("gross_retention"),
        ratio(c["new"] + c["resurrected"] + c["expansion"], -(c["churned"] + c["contraction"])).alias("quick_ratio"),
        ratio(-(c["churned"] + c["contraction"] + c["resurrected"] + c["expansion"]), prev_total).alias("net_churn"),
    )


def growth_accounting(
    events: DataFrame,
    spec: EventSpec,
    rate_base: str = "own",
    rows: str = "all",
    calendar_axis: bool = False,
    with_label: bool = False,
) -> DataFrame:
    """The full growth report: components, the six rates and four ratios.

    One row per segment and axis period, ordered by segment and period.
    """
    comps = growth_components(events, spec, calendar_axis, new_users=True)
    report = add_growth_ratios(comps, spec.by, rate_base, rows).drop("new_users")
    if with_label:
        report = report.withColumn("period_label", spec.grain.label(F.col("period")))
    return report


def compound_growth_column(grain: Grain, periods: int) -> str:
    """Name of the compound growth column, e.g. ``CMGR3`` or ``C7DGR4``."""
    return f"C{grain.compound_name}GR{periods}"


def add_compound_growth(totals: DataFrame, grain: Grain, periods: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``C<grain>GR<n>``: geometric mean growth of ``total`` over ``n`` rows."""
    w = Window.partitionBy(*by).orderBy("period")
    name = compound_growth_column(grain, periods)
    return totals.withColumn(name, compound_rate(F.col("total"), F.lag("total", periods).over(w), periods))


def period_totals(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Total units per segment and axis period (the observed periods)."""
    activity = user_period_activity(events, spec)
    totals = activity.groupBy(*spec.by, "period").agg(F.sum("units").alias("total"))
    return _as_output(totals, ("total",), spec.simple)


def compound_growth(events: DataFrame, spec: EventSpec, periods: int, with_label: bool = True) -> DataFrame:
    """Per axis period: label, total and compound growth over ``periods`` rows."""
    if periods < 1:
        raise ValueError("compound growth needs at least one period")
    totals = period_totals(events, spec)
    out = add_compound_growth(totals, spec.grain, periods, spec.by)
    if with_label:
        out = out.withColumn("period_label", spec.grain.label(F.col("period")))
    return out


def lifecycle_status_counts(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Users per period in each lifecycle state, from the sparse rows.

    Dormant users are not materialised: they are the users seen so far less
    those new, continuing, resurrected or churned in the period.
    """
    by = list(spec.by)
    activity = user_period_activity(events, spec, materialize=True)
    axis = period_axis(activity, spec.by, spec.grain)
    rows = lifecycle_rows(activity, axis, spec)
    counts = rows.groupBy(*by, "period").agg(
        *[F.count_if(F.col("status") == s).alias(f"{s}_users") for s in STATUSES if s != "dormant"]
    )
    full = counts
    w = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.sum("new_users").over(w)
    active = F.col("new_users") + F.col("continuing_users") + F.col("resurrected_users")
    return full.select(
        *by,
        "period",
        "new_users",
        "continuing_users",
        "resurrected_users",
        "churned_users",
        (seen - active - F.col("churned_users")).cast("bigint").alias("dormant_users"),
        active.cast("bigint").alias("active_users"),
    )


def period_user_counts(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Per axis period: new users, active users and counted rows."""
    activity = with_cohort(user_period_activity(events, spec), spec)
    return activity.groupBy(*spec.by, "period").agg(
        F.count_if(F.col("period") == F.col("cohort")).alias("new_users"),
        F.count(F.lit(1)).alias("active_users"),
        F.sum("events").alias("events"),
    )


def growth_components_of(activity: DataFrame, axis: DataFrame, changed: DataFrame, spec: EventSpec) -> DataFrame:
    """Growth components of some axis periods only: those in ``changed`` (segment columns and ``period``).

    ``activity`` is the rollup of at least those periods and the axis periods
    before them, with ``first_seen``, each user's first period over the whole
    history, which tells apart new users from returning ones. This is what an
    incremental refresh recomputes.
    """
    keys = [*spec.by, "period"]
    rows = join_keys(lifecycle_rows(activity, axis, spec), changed, keys, how="left_semi")
    return _as_output(_component_sums(rows, list(spec.by)).select(*keys, *REPORT_COLUMNS), REPORT_COLUMNS, spec.simple)


def growth_components_since(activity: DataFrame, spec: EventSpec, since) -> DataFrame:
    """Growth components of the axis periods from ``since`` on, from the rollup of the whole history."""
    keys = [*spec.by, spec.user]
    axis = period_axis(activity, spec.by, spec.grain)
    firsts = activity.groupBy(*keys).agg(F.min("period").alias("first_seen"))
    read = axis.where((F.col("next_period") >= F.lit(since)) | (F.col("period") >= F.lit(since)))
    recent = join_keys(activity, materialized(read.select(*spec.by, "period"), "period_axis"), [*spec.by, "period"])
    changed = axis.where(F.col("period") >= F.lit(since)).select(*spec.by, "period")
    return growth_components_of(join_keys(recent, firsts, keys), axis, changed, spec)
