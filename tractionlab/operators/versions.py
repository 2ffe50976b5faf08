"""Repeated deliveries and record versions.

Both operators keep one row per key with an aggregate (``min``/``max`` of a
struct led by the ordering column) instead of a ranking window. An aggregate
is combined on the map side, so a key that appears millions of times (a
retry storm, a hot record) is reduced within each task before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep_one(df: DataFrame, key: str, order: str, pick) -> DataFrame:
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(f"`{c}`") for c in others])
    kept = df.groupBy(key).agg(pick(packed).alias("_kept"))
    return kept.select(F.col(key), *[F.col(f"_kept.`{c}`").alias(c) for c in [order, *others]]).select(*df.columns)


def first_arrivals(df: DataFrame, key: str = "action_id", arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the one with the earliest ``arrival``.

    Rows tied on arrival are assumed identical copies; the struct minimum then
    picks one of them deterministically.
    """
    return _keep_one(df, key, arrival, F.min)


def latest_versions(df: DataFrame, key: str = "booking_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``version`` value."""
    return _keep_one(df, key, version, F.max)


def upsert_latest(current: DataFrame, batch: DataFrame, key: str = "booking_id", version: str = "updated_at") -> DataFrame:
    """Merge a batch of versions into a current table, keeping the latest per key.

    The merge is a max per key over the union, so it is idempotent (applying
    the same batch twice changes nothing) and order-free (batches can come in
    any order or split).
    """
    return latest_versions(current.unionByName(batch.select(*current.columns)), key, version)
