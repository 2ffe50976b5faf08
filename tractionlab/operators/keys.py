"""Joins on segment keys.

Segment values can be null (users without a platform, bookings without a
known place), and a null segment is a segment like any other. Joins on segment
keys therefore compare with null-safe equality. The right side's key columns
are renamed first, so joining two tables derived from the same source never
resolves both sides of a condition to one column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality; the result has each key once.

    For ``full`` joins the key columns are coalesced from both sides.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_keys needs at least one key")
    renamed = {k: f"__right_{i}_{k}" for i, k in enumerate(keys)}
    r = right
    for k, alias in renamed.items():
        r = r.withColumnRenamed(k, alias)
    cond = None
    for k in keys:
        c = F.col(f"__left_{k}").eqNullSafe(F.col(renamed[k]))
        cond = c if cond is None else cond & c
    lf = left
    for k in keys:
        lf = lf.withColumnRenamed(k, f"__left_{k}")
    joined = lf.join(r, on=cond, how=how)
    if how in ("full", "full_outer", "outer"):
        key_cols = [F.coalesce(F.col(f"__left_{k}"), F.col(renamed[k])).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(renamed[k]).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"__left_{k}").alias(k) for k in keys]
    rest_left = [c for c in lf.columns if not c.startswith("__left_")]
    rest_right = [c for c in r.columns if c not in renamed.values()]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        rest_right = []
    return joined.select(*key_cols, *[F.col(c) for c in rest_left], *[F.col(c) for c in rest_right])


# Salt values for the rows of hot keys: far more than any shuffle has
# partitions, so hot rows spread as evenly as distinct keys would.
SPREAD = 1 << 30


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    count_column: str | None = None,
    hot_keys: int = 100_000,
    spread: int | None = None,
) -> DataFrame:
    """Left-join every row of ``rows`` to ``lookup``, which has at most one row per key.

    A plain shuffle join sends all rows of one key to one task, so a key that
    carries a third of all rows (one very active user, one popular place, or
    the null key) would stall the job. Here the ``hot_keys`` keys with the most
    rows are split off:

    * their lookup rows, at most ``hot_keys`` of them, are broadcast and
      attached to the rows without moving them;
    * their rows still pass through the shuffle of the ordinary join (so the
      plan has one join, not a union of two scans) but under a spread key
      ``(key, 1 + hash(input split, row) mod spread)`` that matches no lookup
      row and scatters them over the shuffle partitions. The input split is
      part of the hash so that even exact copies of one row, which hash
      alike, are scattered split by split; both are fixed for a given input,
      so a retried task sends its rows where the first attempt did.

    Every other key has less than one part in ``hot_keys`` of the rows and takes
    the ordinary shuffle join. The result is exactly
    that of a left join: no row is dropped, sampled or capped, whatever the
    choice of hot keys.

    The rows per key come, in this order of preference, from a
    ``count_column`` of ``lookup`` itself (when the lookup is an aggregate of
    ``rows``, such as each user's first period and row count; the count is
    not returned), from ``counts`` (``keys`` and a column of row counts),
    or from a map-side partial aggregate of ``rows`` by key. Columns of the
    result: those of ``rows``, then the non-key columns of ``lookup``.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("lookup_join needs at least one key")
    if hot_keys < 0:
        raise ValueError("hot_keys must be 0 or more")
    counted_lookup = counts is None and count_column is not None
    if not counted_lookup:
        count_column = next(c for c in counts.columns if c not in keys) if counts is not None else "__rows"
    values = [c for c in lookup.columns if c not in keys and not (counted_lookup and c == count_column)]
    clash = set(values) & set(rows.columns)
    if clash:
        raise ValueError(f"lookup columns {sorted(clash)} are already in the rows")
    spread = spread or SPREAD
    if counted_lookup:
        hot = lookup.orderBy(F.col(count_column).desc()).limit(hot_keys).select(*keys, *values)
        lookup = lookup.select(*keys, *values)
    else:
        if counts is None:
            counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_column))
        top = counts.orderBy(F.col(count_column).desc()).limit(hot_keys).select(*keys)
        hot = join_keys(top, lookup, keys, how="left")
    hot = hot.select(
        *[F.col(k).alias(f"__hot_{i}") for i, k in enumerate(keys)],
        F.lit(True).alias("__is_hot"),
        *[F.col(c).alias(f"__hot_value_{i}") for i, c in enumerate(values)],
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"__hot_{i}"))
        cond = c if cond is None else cond & c
    marked = rows.join(F.broadcast(hot), on=cond, how="left").drop(*[f"__hot_{i}" for i in range(len(keys))])
    is_hot = F.coalesce(F.col("__is_hot"), F.lit(False))
    row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in rows.columns])
    marked = marked.withColumn("__spread", F.when(is_hot, F.pmod(row_hash, F.lit(spread)) + 1).otherwise(0))
    cold = lookup.withColumn("__spread", F.lit(0))
    joined = join_keys(marked, cold, [*keys, "__spread"], how="left")
    return joined.select(
        *[F.col(c) for c in rows.columns],
        *[F.when(is_hot, F.col(f"__hot_value_{i}")).otherwise(F.col(c)).alias(c) for i, c in enumerate(values)],
    )
