"""Checks of raw app actions against the rules the analyses rely on.

Defect kinds (a row can have several):

===============  ==========================================================
null_user        the user id is null
null_time        the action time is null
unknown_action   the action is null, or not one of the known actions after
                 trimming white space and zero-width characters, any case
out_of_span      the action time lies before the span, at or after its end,
                 or later than the server arrival time
repeat_delivery  the action id already arrived earlier, or the row is an
                 exact copy beyond the first
late_arrival     the row arrived over 24 hours after the action time
===============  ==========================================================

Rows with a null user, a null time or an out-of-span time are quarantined; the
rest form the cleaned table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_category

# The actions the app sends.
KNOWN_ACTIONS = ("browse", "report", "confirm", "share")

DEFECTS = ("null_user", "null_time", "unknown_action", "out_of_span", "repeat_delivery", "late_arrival")


@dataclass(frozen=True)
class ActionRules:
    """Column names and limits of the action checks."""

    key: str = "action_id"
    user: str = "user_id"
    time: str = "acted_at"
    action: str = "action"
    arrival: str = "received_at"
    span_start: dt.datetime = dt.datetime(2021, 1, 1)
    span_end: dt.datetime = dt.datetime(2024, 1, 1)
    known_actions: Sequence[str] = KNOWN_ACTIONS
    late_after_hours: int = 24

    def flags(self) -> dict[str, Column]:
        """Row-local defect flags (all but repeat_delivery)."""
        t, r = F.col(self.time), F.col(self.arrival)
        start = F.lit(str(self.span_start)).cast("timestamp_ntz")  # from text, so no time zone moves it
        end = F.lit(str(self.span_end)).cast("timestamp_ntz")
        cleaned = clean_category(F.col(self.action))
        return {
            "null_user": F.col(self.user).isNull(),
            "null_time": t.isNull(),
            "unknown_action": cleaned.isNull() | ~cleaned.isin(*self.known_actions),
            "out_of_span": F.coalesce((t < start) | (t >= end) | (t > r), F.lit(False)),
            "late_arrival": F.coalesce(
                r > t + F.make_dt_interval(F.lit(0), F.lit(self.late_after_hours)), F.lit(False)
            ),
        }

    def quarantine_reason(self) -> Column:
        f = self.flags()
        return (
            F.when(f["null_user"], F.lit("null_user"))
            .when(f["null_time"], F.lit("null_time"))
            .when(f["out_of_span"], F.lit("out_of_span"))
        )


def defect_counts(actions: DataFrame, rules: ActionRules = ActionRules()) -> DataFrame:
    """Rows and share of all rows per defect kind; all six kinds always listed.

    One pass: the row-local flags are summed while distinct keys are counted
    (repeat deliveries are all rows less one per distinct key, since copies
    tied on arrival are identical).
    """
    flags = rules.flags()
    agg = actions.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.col(rules.key)).alias("_keys"),
        *[F.count_if(c).alias(n) for n, c in flags.items()],
    )
    with_repeat = agg.withColumn("repeat_delivery", F.col("_rows") - F.col("_keys"))
    pairs = [F.struct(F.lit(d).alias("defect"), F.col(d).cast("bigint").alias("rows")) for d in DEFECTS]
    out = with_repeat.select("_rows", F.inline(F.array(*pairs)))
    return out.select("defect", "rows", F.try_divide(F.col("rows").cast("double"), F.col("_rows").cast("double")).alias("share"))


def split_quarantine(actions: DataFrame, rules: ActionRules = ActionRules()) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows, quarantined rows with a ``reason`` column)."""
    reason = rules.quarantine_reason()
    tagged = actions.withColumn("_reason", reason)
    cleaned = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return cleaned, quarantined


def write_checked_actions(actions: DataFrame, path: str, rules: ActionRules = ActionRules()) -> tuple[DataFrame, DataFrame]:
    """Write cleaned and quarantined rows in one pass, partitioned by ``outcome``.

    Returns (cleaned rows, quarantined rows with ``reason``), each reading its
    own partition of the written table.
    """
    reason = rules.quarantine_reason()
    tagged = actions.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("cleaned")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = actions.sparkSession.read.parquet(path)
    cleaned = written.where(F.col("outcome") == "cleaned").select(*actions.columns)
    quarantined = written.where(F.col("outcome") == "quarantine").select(*actions.columns, "reason")
    return cleaned, quarantined
