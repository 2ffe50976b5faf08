"""Incremental refresh of stored reports as batches of arrivals come in.

A refresh folder holds, for each merged batch ``n``:

``delta/batch=<n>``               the batch's own user-period rollup
``rollup/batch=<n>/period=<p>``   all rows of each period that the batch touched
``firsts/batch=<n>``              users whose first period is new or has moved earlier
``cells/batch=<n>``               cohort cells (cohort tables only)
``report/batch=<n>``              the stored report after the batch
``commits/batch=<n>``             the marker, written last, with the batch that holds
                                  each period's current rows

A batch costs what it touches. Only the rollups of periods with new rows are
written anew; all others stay where earlier batches put them. Raw events are
never read twice.

* **Growth:** recomputed for touched periods, for the axis periods after them,
  and for the old first periods of users who turn out to have started earlier.
* **Cohorts:** the index of first periods names the cohort of each user in the
  batch. New user-periods are added to their cohort's cells, and the rows of users
  who started earlier than known move from one cohort to another. Cells of other
  cohorts are taken over as they are.

Batches at or below the last commit are skipped, so rerunning a batch changes
nothing and a restarted job resumes after the last merged batch. A batch that
failed before its commit is merged again from the same committed state; it
overwrites only what it had written itself.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.activity import user_period_activity
from ..operators.axis import period_axis
from ..operators.cohorts import cohort_table_from_cells
from ..operators.growth import growth_components_of
from ..operators.keys import join_keys
from ..sources.tables import stored
from ..spec import EventSpec


def last_commit(spark: SparkSession, root: str) -> tuple[int | None, dict[dt.date, int]]:
    """The last merged batch, and the batch that holds each period's rows; (None, {}) before the first."""
    try:
        commits = spark.read.parquet(os.path.join(root, "commits"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None, {}
        raise
    last = commits.orderBy(F.col("batch").desc()).first()
    return last["batch"], {period: batch for period, batch in last["holders"]}


def stored_report(spark: SparkSession, root: str) -> DataFrame | None:
    """The report after the last merged batch."""
    last, _ = last_commit(spark, root)
    return None if last is None else spark.read.parquet(os.path.join(root, "report", f"batch={last}"))


@dataclass
class MergedBatch:
    """A batch whose rollup is stored but not yet committed."""

    spark: SparkSession
    root: str
    number: int
    spec: EventSpec
    last: int | None
    delta: DataFrame
    before: dict[dt.date, int]
    holders: dict[dt.date, int]
    moved: DataFrame

    def path(self, name: str, batch: int | None = None) -> str:
        return os.path.join(self.root, name, f"batch={self.number if batch is None else batch}")

    def earlier(self, name: str) -> DataFrame | None:
        """What the last merged batch stored under ``name``."""
        return None if self.last is None else self.spark.read.parquet(self.path(name, self.last))

    def rollup(self, holders: dict[dt.date, int], periods: Iterable[dt.date] | None = None) -> DataFrame:
        """The stored rows of ``periods`` (all by default) in the folders that ``holders`` names."""
        return _rollup(self.delta, self.root, holders, holders if periods is None else periods)

    def firsts(self, users: DataFrame) -> DataFrame:
        """Each user's first period, as ``first_seen``, for the users in ``users``."""
        return _firsts(self.spark, self.root, self.number, users, self.spec)

    def commit(self, report: DataFrame) -> DataFrame:
        """Store the report, then the marker."""
        report = stored(self.spark, report, self.path("report"))
        held = [(period, batch) for period, batch in sorted(self.holders.items())]
        marker = self.spark.createDataFrame([(held,)], "holders array<struct<period: date, batch: int>>")
        marker.write.mode("overwrite").parquet(self.path("commits"))
        return report


def _rollup(like: DataFrame, root: str, holders: dict[dt.date, int], periods: Iterable[dt.date]) -> DataFrame:
    folder = os.path.join(root, "rollup")
    paths = [os.path.join(folder, f"batch={holders[p]}", f"period={p}") for p in periods if p in holders]
    if not paths:
        return like.limit(0)
    rows = like.sparkSession.read.option("basePath", folder).parquet(*paths)
    return rows.withColumn("period", F.col("period").cast("date")).select(*like.columns)


def _firsts(spark: SparkSession, root: str, batch: int, users: DataFrame, spec: EventSpec) -> DataFrame:
    keys = [*spec.by, spec.user]
    known = spark.read.parquet(os.path.join(root, "firsts")).where(F.col("batch") <= batch).select(*keys, "period")
    # Where few users are asked for, Spark broadcasts them and only scans the index.
    asked = join_keys(known, users.select(*keys).distinct(), keys, how="left_semi")
    return asked.groupBy(*keys).agg(F.min("period").alias("first_seen"))


def _merge(spark: SparkSession, root: str, batch: int, events: DataFrame, spec: EventSpec) -> MergedBatch | None:
    """Store a batch's rows with those of the periods it touches; None if it was merged before."""
    last, before = last_commit(spark, root)
    if last is not None and batch <= last:
        return None
    keys = [*spec.by, spec.user]
    delta = stored(spark, user_period_activity(events, spec), os.path.join(root, "delta", f"batch={batch}"))
    touched = [r.period for r in delta.select("period").distinct().collect()]
    rows = delta.unionByName(_rollup(delta, root, before, touched))
    rows = rows.groupBy(*keys, "period").agg(F.sum("events").alias("events"), F.sum("units").alias("units"))
    # Rebalanced by period: few files each, and a large period is split over several tasks.
    rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(os.path.join(root, "rollup", f"batch={batch}"))
    starts = delta.groupBy(*keys).agg(F.min("period").alias("period"))
    if last is None:
        moved = starts.withColumn("first_seen", F.lit(None).cast("date"))
    else:
        moved = join_keys(starts, _firsts(spark, root, last, starts, spec), keys, how="left")
        moved = moved.where(F.col("first_seen").isNull() | (F.col("period") < F.col("first_seen")))
    moved = stored(spark, moved, os.path.join(root, "firsts", f"batch={batch}"))
    return MergedBatch(spark, root, batch, spec, last, delta, before, before | dict.fromkeys(touched, batch), moved)


def refresh_growth(spark: SparkSession, root: str, batch: int, events: DataFrame, spec: EventSpec) -> DataFrame:
    """Merge batch ``batch`` of ``events`` into the stored growth report at ``root``."""
    merged = _merge(spark, root, batch, events, spec)
    if merged is None:
        return stored_report(spark, root)
    keys = [*spec.by, "period"]
    touched, report = merged.delta.select(*keys).distinct(), merged.earlier("report")
    observed = touched if report is None else touched.unionByName(report.select(*keys))
    axis = stored(spark, period_axis(observed, spec.by, spec.grain), merged.path("axis"))
    after = join_keys(axis, touched, keys, how="left_semi").select(*spec.by, F.col("next_period").alias("period"))
    restarted = merged.moved.select(*spec.by, F.col("first_seen").alias("period"))
    changed = touched.unionByName(after).unionByName(restarted).where("period IS NOT NULL")
    changed = stored(spark, join_keys(axis, changed.distinct(), keys, how="left_semi").select(*keys, "prev_period"), merged.path("changed"))
    needed = {p for row in changed.select("period", "prev_period").distinct().collect() for p in row if p}
    activity = merged.rollup(merged.holders, sorted(needed))
    activity = join_keys(activity, merged.firsts(activity), [*spec.by, spec.user])
    fresh = growth_components_of(activity, axis, changed.select(*keys), spec)
    if report is not None:
        fresh = join_keys(report, changed.select(*keys), keys, how="left_anti").unionByName(fresh)
    return merged.commit(fresh)


def refresh_cohorts(
    spark: SparkSession, root: str, batch: int, events: DataFrame, spec: EventSpec, how=("unique_users",)
) -> DataFrame:
    """Merge batch ``batch`` of ``events`` into the stored cohort table at ``root``."""
    merged = _merge(spark, root, batch, events, spec)
    if merged is None:
        return stored_report(spark, root)
    users, cell = [*spec.by, spec.user], [*spec.by, "cohort", "period"]
    touched = [p for p, holder in merged.holders.items() if holder == batch]
    # ``events`` counts users from here on: 1 for a user-period that is new, 0 for a known one.
    known = merged.rollup(merged.before, touched).select(*users, "period", F.lit(0).alias("events"))
    added = join_keys(merged.delta.drop("events"), known, [*users, "period"], how="left")
    added = join_keys(added, merged.firsts(merged.delta), users)
    added = added.select(*spec.by, F.col("first_seen").alias("cohort"), "period", F.coalesce("events", F.lit(1)).alias("events"), "units")
    # Users who started earlier than known take their earlier rows along to the other cohort.
    moves = F.array(*(F.struct(F.col(to).alias("cohort"), F.lit(n).alias("events")) for to, n in (("period", 1), ("first_seen", -1))))
    restarted = merged.moved.where("first_seen IS NOT NULL").select(*users, moves.alias("status"))
    rows = join_keys(merged.rollup(merged.before).drop("events"), restarted, users).select(*spec.by, "period", "units", F.inline("status"))
    units = F.when(F.col("events") > 0, F.col("units")).otherwise(-F.col("units"))
    changes = added.unionByName(rows.select(*cell, "events", units.alias("units")))
    changes = changes.select(*cell, F.col("events").alias("unique_users"), F.col("units").alias("total"))
    changes = changes.groupBy(*cell).agg(F.sum("unique_users").alias("unique_users"), F.sum("total").alias("total"))
    cells = merged.earlier("cells")
    if cells is not None:
        changes = stored(spark, changes, merged.path("changes"))
        own = join_keys(cells, changes.select(*cell), cell, how="left_semi").unionByName(changes)
        own = own.groupBy(*cell).agg(F.sum("unique_users").alias("unique_users"), F.sum("total").alias("total"))
        changes = join_keys(cells, changes.select(*cell), cell, how="left_anti").unionByName(own)
    cells = stored(spark, changes.where("unique_users > 0"), merged.path("cells"))
    return merged.commit(cohort_table_from_cells(cells, spec, how))
