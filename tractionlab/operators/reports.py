"""Report tables: the data behind cohort heat maps, trend lines and growth bars.

These return tables, not figures; any plotting tool can draw them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import Grain
from .keys import join_keys


def cohort_matrix(table: DataFrame, label: str, way: str = "period_num", by: Sequence[str] = (), prefix: str = "age_") -> DataFrame:
    """One metric pivoted to one row per cohort and one column per age or period.

    With ``way="period_num"`` the columns are ``<prefix>0`` up to the largest
    age. Cells outside the triangle are null. Only the pivot values (the ages
    or periods, a handful per grain) are collected to the Spark driver.
    """
    if way not in ("period_num", "period"):
        raise ValueError("way must be 'period_num' or 'period'")
    by = list(by)
    if way == "period_num":
        top = table.agg(F.max("period_num")).first()[0]
        values = list(range(int(top) + 1)) if top is not None else []
        names = [f"{prefix}{v}" for v in values]
    else:
        values = [r[0] for r in table.select("period").distinct().orderBy("period").collect()]
        names = [v.isoformat() for v in values]
    wide = table.groupBy(*by, "cohort").pivot(way, values).agg(F.first(label))
    pivoted = wide.columns[len(by) + 1:]
    return wide.select(*by, "cohort", *[F.col(f"`{c}`").alias(n) for c, n in zip(pivoted, names)])


def cohort_vectors(table: DataFrame, axis: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One metric as one array per cohort along the full period axis.

    Element ``i`` is the metric at the ``i``-th axis period, null before the
    cohort's period and in empty cells; every array has the axis length. The
    per-cohort collection is bounded by the number of axis periods.
    """
    by = list(by)
    cells = join_keys(table.select(*by, "cohort", "period", label), axis.select(*by, "period", "period_index", "n_periods"), [*by, "period"])
    per_cohort = cells.groupBy(*by, "cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("period_index", label))).alias("_m"),
        F.max("n_periods").alias("_n"),
    )
    return per_cohort.select(
        *by,
        "cohort",
        F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1), lambda i: F.try_element_at(F.col("_m"), i)).alias(label + "s"),
    )


def cohort_vectors_by_age(table: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One metric as one array per cohort along age, so cohorts line up from their first period.

    Element ``i`` is the metric at age ``i``, null in empty cells and at ages the
    cohort has not reached; every array reaches the greatest age of any cohort.
    """
    cells = F.map_from_entries(F.collect_list(F.struct("period_num", label)))
    found = table.groupBy(*by, "cohort").agg(cells.alias("_m"), F.max("period_num").alias("_n"))
    oldest = F.max("_n").over(Window.partitionBy(*by))  # one row per cohort
    ages = F.sequence(F.lit(0).cast("bigint"), F.col("_n").cast("bigint"))
    value = F.transform(ages, lambda i: F.try_element_at(F.col("_m"), i.cast(table.schema["period_num"].dataType)))
    return found.withColumn("_n", oldest).select(*by, "cohort", value.alias(label + "s"))


def display_text(value, label: str, mean_value=None):
    """Display text of a heat-map cell, by the first matching rule.

    * a label starting with ``perc``: ``value * 100`` rounded to a whole
      number, with ``%``;
    * a label containing ``unique``: an integer;
    * a label whose mean over all cells is below 5: three decimals;
    * otherwise an integer.

    Rounding is half-to-even. A null value has null text.
    """
    if label.startswith("perc"):
        text = F.format_string("%d%%", F.bround(value * 100, 0).cast("bigint"))
    elif "unique" in label:
        text = F.format_string("%d", F.bround(value, 0).cast("bigint"))
    else:
        three = F.format_string("%.3f", F.bround(value, 3))
        whole = F.format_string("%d", F.bround(value, 0).cast("bigint"))
        text = F.when(mean_value < 5, three).otherwise(whole)
    return F.when(value.isNotNull(), text)


def cohort_heatmap_cells(table: DataFrame, label: str, way: str = "period_num", by: Sequence[str] = ()) -> DataFrame:
    """Heat-map cells: value, cohort size, display text and colour value.

    ``cohort_size`` is the cohort's first-period user count (the table must
    carry ``unique_users``). For ``perc`` labels the colour value is clamped to
    [0, 2] so that 100% sits in the middle of the scale.
    """
    by = list(by)
    value = F.col(label).cast("double")
    first_users = table.where(F.col("period_num") == 0).select(*by, "cohort", F.col("unique_users").alias("cohort_size"))
    cells = join_keys(table.select(*by, "cohort", way, value.alias("value")), first_users, [*by, "cohort"], how="left")
    mean_value = None
    if not label.startswith("perc") and "unique" not in label:
        means = table.groupBy(*by).agg(F.avg(F.col(label)).alias("_mean"))
        if by:
            cells = join_keys(cells, means, by, how="left")
            mean_value = F.col("_mean")
        else:
            mean_value = means.scalar()
    colour = F.col("value")
    if label.startswith("perc"):
        colour = F.when(colour.isNotNull(), F.least(F.greatest(colour, F.lit(0.0)), F.lit(2.0)))
    return cells.select(
        *by,
        "cohort",
        way,
        "value",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        display_text(F.col("value"), label, mean_value).alias("display_text"),
        colour.alias("colour_value"),
    )


def cohort_trends(table: DataFrame, label: str, grain: Grain, way: str = "period_num", by: Sequence[str] = ()) -> DataFrame:
    """One series per cohort along ``way`` plus their unweighted mean.

    Cohort series are named by the cohort's period label; the mean series is
    named ``mean`` and averages the non-null values at each point.
    """
    by = list(by)
    series = table.select(*by, grain.label(F.col("cohort")).alias("series"), way, F.col(label).cast("double").alias("value"))
    mean = table.groupBy(*by, way).agg(F.avg(F.col(label)).alias("value")).select(
        *by, F.lit("mean").alias("series"), way, "value"
    )
    return series.unionByName(mean)


def cohort_age_trends(table: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One series per age across cohorts: (period_num, cohort, value)."""
    return table.select(*by, "period_num", "cohort", label)


# Bars of the growth chart: name, and the components whose sum is its offset.
STACK = (
    ("new", ()),
    ("resurrected", ("new",)),
    ("expansion", ("new", "resurrected")),
    ("churned", ()),
    ("contraction", ("churned",)),
)


def growth_stack(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stacked-bar layout: one row per period and component with its offset.

    Gains stack up from 0 (new, resurrected, expansion); losses stack down
    (churned, then contraction). The headline ratios ride along.
    """
    by = list(by)
    zero = F.lit(0).cast(report.schema["total"].dataType)
    bars = []
    for name, below in STACK:
        offset = zero
        for b in below:
            offset = offset + F.col(b)
        bars.append(F.struct(F.lit(name).alias("component"), F.col(name).alias("value"), offset.alias("offset")))
    return report.select(*by, "period", F.inline(F.array(*bars)), "gross_retention", "quick_ratio", "net_churn")
