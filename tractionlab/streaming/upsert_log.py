"""Append-only logs of keyed rows written by streaming micro-batches.

Each micro-batch is written to its own folder ``epoch=<id>`` with overwrite,
so replaying an epoch after a failure or restart rewrites the same files: the
sink is idempotent and every epoch is applied exactly once.

Each epoch holds a partial aggregate of its own rows (additive values such
as counts and sums), and ``summed_deltas`` reads the current table back as
the sum per key over all epochs, with a map-side partial step. Streams
written this way keep no state store at all, so late rows of any age simply
add to their own key.

Every so many epochs the older ones are summed into ``_sums/upto=<id>``, and a
marker, written last, tells readers to take those sums and only the epochs after
them. A read therefore costs what the keys and the newest epochs take, not the
number of epochs ever written. Folders of epochs up to the last marker, and
earlier sums, are no longer read; the storage's retention policy may expire them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Epochs between two compactions.
COMPACT_EVERY = 100


def epoch_writer(store: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``store/epoch=<id>``.

    All other columns than ``keys`` must be additive. The epoch just written is
    never compacted, as a restarted stream may write it again.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(store, f"epoch={epoch_id}"))
        if epoch_id and epoch_id % compact_every == 0:
            compact(batch.sparkSession, store, keys, epoch_id - 1)

    return write


def last_compacted(spark: SparkSession, store: str) -> int:
    """The last epoch that stored sums cover; -1 before the first compaction."""
    try:
        marks = spark.read.parquet(os.path.join(store, "_marks"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return -1
        raise
    return marks.agg(F.max("upto")).first()[0]


def compact(spark: SparkSession, store: str, keys: Sequence[str], upto: int) -> None:
    """Store the sums of all epochs up to ``upto``, from the last sums and the epochs since."""
    if upto <= last_compacted(spark, store):
        return
    summed_deltas(spark, store, keys, upto).write.mode("overwrite").parquet(os.path.join(store, "_sums", f"upto={upto}"))
    spark.range(1).write.mode("overwrite").parquet(os.path.join(store, "_marks", f"upto={upto}"))


def summed_deltas(spark: SparkSession, store: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The value of every key, now or after epoch ``upto``: its additive columns summed over all epochs."""
    last = last_compacted(spark, store)
    log = spark.read.parquet(store).where(F.col("epoch") > last)
    if upto is not None:
        log = log.where(F.col("epoch") <= upto)
    log = log.drop("epoch")
    if last >= 0:
        log = log.unionByName(spark.read.parquet(os.path.join(store, "_sums", f"upto={last}")))
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in log.columns if c not in keys])
