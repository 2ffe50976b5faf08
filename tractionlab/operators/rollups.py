"""A catalogue of stored user-period rollups, so reports on one table scan it once.

Rollups are far smaller than the events they come from, and most reports start
from the same few. ``catalogued_activity`` returns the stored rollup of a table for
a given analysis, and builds it if there is none: of this table and grain, of the
table's present version, and not older than the caller allows. The catalogue
lies in the session's shared folder, so other sessions find the rollups too.

The version covers every file's path, size and modification time. A table that
gained, lost or rewrote a file therefore has no rollup yet, and a report never
shows old data. Each entry has a folder of its own and is written after its
rollup, so sessions can add entries at the same time and see only whole rollups.
Nothing is deleted: ``rollup_catalogue`` lists all entries with their age, for the
job that clears the shared folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import fresh_folder, shared_root, stored
from ..spec import EventSpec
from .activity import user_period_activity

#: How long a rollup serves reports.
MAX_AGE = dt.timedelta(days=7)


def table_version(spark: SparkSession, path: str) -> str:
    """A value that changes with any file of the table at ``path``; only the file listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    count, all_files = files.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{count}-{all_files}"


def _entries(spark: SparkSession, *key: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(shared_root(spark), "rollup_catalogue", *key))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def rollup_catalogue(spark: SparkSession) -> DataFrame | None:
    """All entries: ``source``, ``analysis``, ``version``, ``path`` and ``stored_at``; None if there are none yet."""
    entries = _entries(spark)
    return entries if entries is None else entries.select("source", "analysis", "version", "path", "stored_at")


def catalogued_activity(spark: SparkSession, path: str, spec: EventSpec, max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """``user_period_activity`` of the Parquet table at ``path``, from the catalogue where it has it."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    source, analysis, version = path, f"{spec} {zone}", table_version(spark, path)
    key = "key=" + hashlib.sha256("\n".join((source, analysis, version)).encode()).hexdigest()
    entries = _entries(spark, key)
    if entries is not None:
        fresh = entries.where(F.col("stored_at") > F.current_timestamp() - F.lit(max_age))
        found = fresh.orderBy(F.col("stored_at").desc()).first()
        if found:
            return spark.read.parquet(found["path"])
    folder = fresh_folder(spark, "catalogued_activity")
    activity = stored(spark, user_period_activity(spark.read.parquet(path), spec), folder)
    entry = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in (("source", source), ("analysis", analysis), ("version", version), ("path", folder))),
        F.current_timestamp().alias("stored_at"),
    )
    entry.write.parquet(os.path.join(shared_root(spark), "rollup_catalogue", key, f"entry={uuid.uuid4().hex}"))
    return activity
