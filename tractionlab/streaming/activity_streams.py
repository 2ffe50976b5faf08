"""Structured Streaming jobs that keep the activity reports current.

Each job reads files as they land in a folder, with a declared schema, and
keeps its progress in a checkpoint folder; stopping and restarting with the
same checkpoint neither loses nor double-counts rows.

* ``run_activity_rollup_stream`` keeps the user-month rollup of actions.
  Every micro-batch is rolled up on its own (a partial aggregate of just its
  rows) and written to its own epoch folder; ``streamed_rollup`` sums those
  partials per user and month. Rows arriving months late add to their own
  month, and the growth report derived from the summed rollup
  (``streamed_growth``) revises earlier months.
* ``run_daily_action_stream`` keeps per day, action and user the number of
  actions in the same way; ``streamed_daily_action_counts`` turns it into
  actions and distinct acting users per day and action.
* ``run_export_ingest_stream`` parses legacy export files as they land, with
  the same rules and quarantine as the batch load. A file is read whole into
  one micro-batch and each micro-batch is written to its own epoch folder, so
  every file is written exactly once, also after a restart.

No stream keeps a state store: lateness of any age needs no watermark and
no executor holds state that grows with the history. The stored partials
grow with the active keys of each micro-batch, on shared storage; older ones are
summed from time to time, and the readers merge those sums and the newest partials
with one partial-then-final aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import clean_category
from ..operators.activity import counted_events, unit_value
from ..operators.growth import growth_components_from_activity
from ..sources.export_lines import LINES_SCHEMA, read_parsed_lines, write_parsed_lines
from ..spec import EventSpec
from .upsert_log import epoch_writer, summed_deltas

# Declared schema of the app's action log.
ACTIONS_SCHEMA = (
    "action_id bigint, user_id bigint, acted_at timestamp_ntz, action string, sighting_id bigint, "
    "lat double, lon double, app_version string, received_at timestamp_ntz, payload string"
)

MONTHLY_ACTIONS = EventSpec(user="user_id", time="acted_at", grain="m")


def _source(spark: SparkSession, folder: str, schema, files_per_trigger: int | None) -> DataFrame:
    """Files as they land: all that are waiting, or at most ``files_per_trigger`` at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_activity_rollup_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    spec: EventSpec = MONTHLY_ACTIONS,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream adding each micro-batch's user-period rollup of ``source`` to ``store``."""
    write = epoch_writer(store, [*spec.by, spec.user, "period"])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        events = counted_events(batch, spec)
        rollup = events.groupBy(*spec.by, spec.user, spec.grain.start(F.col(spec.time)).alias("period")).agg(
            F.count(F.lit(1)).alias("events"), F.sum(unit_value(events, spec)).alias("units")
        )
        write(rollup, epoch_id)

    rows = _source(spark, source, ACTIONS_SCHEMA, files_per_trigger)
    return _run(rows, "append", checkpoint, sink, available_now)


def streamed_rollup(spark: SparkSession, store: str, spec: EventSpec = MONTHLY_ACTIONS) -> DataFrame:
    """The current user-period rollup kept by ``run_activity_rollup_stream``."""
    return summed_deltas(spark, store, [*spec.by, spec.user, "period"])


def streamed_growth(spark: SparkSession, store: str, spec: EventSpec = MONTHLY_ACTIONS) -> DataFrame:
    """Growth components per period over the streamed rollup."""
    return growth_components_from_activity(streamed_rollup(spark, store, spec), spec)


def run_daily_action_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream adding each micro-batch's actions per day, cleaned action and user to ``store``."""
    write = epoch_writer(store, ["day", "action", "user_id"])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("user_id").isNotNull() & F.col("acted_at").isNotNull() & F.col("action").isNotNull())
        counts = rows.groupBy(
            F.to_date("acted_at").alias("day"), clean_category(F.col("action")).alias("action"), "user_id"
        ).agg(F.count(F.lit(1)).alias("actions"))
        write(counts, epoch_id)

    rows = _source(spark, source, ACTIONS_SCHEMA, files_per_trigger)
    return _run(rows, "append", checkpoint, sink, available_now)


def streamed_daily_action_counts(spark: SparkSession, store: str) -> DataFrame:
    """Actions and distinct acting users per day and action, from the stored stream."""
    per_user = summed_deltas(spark, store, ["day", "action", "user_id"])
    return per_user.groupBy("day", "action").agg(
        F.sum("actions").cast("bigint").alias("actions"), F.count(F.lit(1)).alias("users")
    )


def run_export_ingest_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream parsing export files landing in ``source`` into ``out_root``."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_parsed_lines(batch, os.path.join(out_root, "lines", f"epoch={epoch_id}"))

    lines = _source(spark, source, LINES_SCHEMA, files_per_trigger)
    return _run(lines, "append", checkpoint, sink, available_now)


def ingested_actions(spark: SparkSession, out_root: str) -> DataFrame:
    """Typed action rows written by the ingest stream."""
    return read_parsed_lines(spark, os.path.join(out_root, "lines"))[0]


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines that the ingest stream could not read, each with its reason."""
    return read_parsed_lines(spark, os.path.join(out_root, "lines"))[1]
