"""Logs of micro-batches read the same with and without compaction, and read old epochs no more."""

import os
import random
import tempfile
from collections import Counter

import pytest

from tractionlab.streaming.upsert_log import compact, epoch_writer, last_compacted, summed_deltas


@pytest.mark.parametrize("every", [1, 3, 100])
def test_sums_equal_a_plain_count_after_each_compaction(spark, every):
    store, rng, total = tempfile.mkdtemp(prefix="log-"), random.Random(every), Counter()
    write = epoch_writer(store, ["user", "day"], compact_every=every)
    for epoch in range(8):
        rows = [(rng.choice(["a", "b", None]), rng.randint(1, 3), rng.randint(-2, 5)) for _ in range(0 if epoch == 4 else 6)]
        batch = spark.createDataFrame(rows, "user string, day int, actions bigint")
        write(batch, epoch)
        # A restarted stream writes its last epoch again.
        write(batch, epoch)
        for user, day, actions in rows:
            total[user, day] += actions
        assert {(r.user, r.day): r.actions for r in summed_deltas(spark, store, ["user", "day"]).collect()} == dict(total)
    last = {1: 6, 3: 5, 100: -1}[every]
    assert last_compacted(spark, store) == last


def test_compacted_epochs_are_not_read_and_may_expire(spark):
    store = tempfile.mkdtemp(prefix="log-")
    write = epoch_writer(store, ["k"])
    for epoch in range(3):
        write(spark.createDataFrame([("x", 1)], "k string, n bigint"), epoch)
    compact(spark, store, ["k"], 1)
    # As if retention had expired an epoch that the sums cover.
    for name in os.listdir(os.path.join(store, "epoch=0")):
        os.remove(os.path.join(store, "epoch=0", name))
    assert [tuple(r) for r in summed_deltas(spark, store, ["k"]).collect()] == [("x", 3)]


def test_sums_without_a_marker_are_ignored(spark):
    store = tempfile.mkdtemp(prefix="log-")
    write = epoch_writer(store, ["k"])
    write(spark.createDataFrame([("x", 1)], "k string, n bigint"), 0)
    write(spark.createDataFrame([("x", 5)], "k string, n bigint"), 1)
    # As if a compaction had died before its marker.
    spark.createDataFrame([("x", 99)], "k string, n bigint").write.parquet(os.path.join(store, "_sums", "upto=0"))
    assert summed_deltas(spark, store, ["k"]).first().n == 6
    compact(spark, store, ["k"], 0)
    assert summed_deltas(spark, store, ["k"]).first().n == 6
