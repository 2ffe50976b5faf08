"""A kept table of the latest version of each record, merged batch by batch.

The table is divided into parts by an expression on the key. A batch rewrites only
parts in which it has a newer version; all others stay where earlier merges put them.
The marker of a merge names the merge that holds each part and is written last, so
readers see whole merges only and a failed one is simply repeated. A batch without
newer versions writes nothing, so it can be applied again, in any order or split.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_versions, upsert_latest
from .refresh import last_commit


def _parts(spark: SparkSession, root: str, holders: dict[int, int], parts: list[int]) -> DataFrame | None:
    folder = os.path.join(root, "current")
    paths = [os.path.join(folder, f"merge={holders[p]}", f"part={p}") for p in parts if p in holders]
    return spark.read.option("basePath", folder).parquet(*paths).drop("merge", "part") if paths else None


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest version of each record merged so far; None before the first merge."""
    _, holders = last_commit(spark, root)
    return _parts(spark, root, holders, sorted(holders))


def merge_versions(spark: SparkSession, root: str, batch: DataFrame, key: str, version: str, part: Column) -> bool:
    """Merge record versions into the table at ``root``; whether it changed.

    ``part`` gives the part of a key as a whole number, such as ranges of ascending
    ids, so that new records meet in few parts. ``batch`` may not have columns
    called ``part`` or ``merge``. Rows tied on ``version`` are taken for copies.
    """
    last, holders = last_commit(spark, root)
    newest = latest_versions(batch, key, version)
    touched = [r[0] for r in newest.select(part.cast("bigint")).distinct().collect()]
    current = _parts(spark, root, holders, touched)
    if current is not None:
        known = current.select(F.col(key).alias("known_key"), F.col(version).alias("known_version"))
        newest = newest.join(known, newest[key] == known["known_key"], "left")
        newest = newest.where(F.col("known_version").isNull() | (F.col(version) > F.col("known_version"))).select(*batch.columns)
        touched = [r[0] for r in newest.select(part.cast("bigint")).distinct().collect()]
        current = _parts(spark, root, holders, touched)
    if not touched:
        return False
    rows = newest if current is None else upsert_latest(current, newest, key, version)
    merge = 0 if last is None else last + 1
    rows = rows.select("*", part.cast("bigint").alias("part")).hint("rebalance", "part")
    rows.write.mode("overwrite").partitionBy("part").parquet(os.path.join(root, "current", f"merge={merge}"))
    held = sorted((holders | dict.fromkeys(touched, merge)).items())
    marker = spark.createDataFrame([(held,)], "holders array<struct<part: bigint, merge: int>>")
    marker.write.mode("overwrite").parquet(os.path.join(root, "commits", f"batch={merge}"))
    return True
