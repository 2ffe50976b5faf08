"""The kept table holds the latest version of each record, and repeated batches change nothing in it."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tractionlab.streaming.current_table import current_table, merge_versions


def test_batches_merge_by_key_and_repeats_write_nothing(spark):
    at = lambda day: dt.datetime(2021, 1, day)
    batches = [
        [(1, 5.0, at(1)), (2, None, at(1)), (2, 7.0, at(2)), (25, 1.0, at(2)), (25, 1.0, at(2))],
        [(31, 2.0, at(3)), (25, float("nan"), at(4))],
        [(2, 9.0, at(1)), (1, 6.0, at(5))],
    ]
    root, part = tempfile.mkdtemp(prefix="current-"), F.floor(F.col("id") / 10)
    frames = [spark.createDataFrame(rows, "id bigint, amount double, updated_at timestamp_ntz") for rows in batches]
    read = lambda: sorted((r.id, repr(r.amount), r.updated_at) for r in current_table(spark, root).collect())
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)
    assert current_table(spark, root) is None and not merge_versions(spark, root, frames[0].limit(0), "id", "updated_at", part)
    assert all(merge_versions(spark, root, frame, "id", "updated_at", part) for frame in frames)
    expected = [(1, "6.0", at(5)), (2, "7.0", at(2)), (25, "nan", at(4)), (31, "2.0", at(3))]
    assert read() == expected
    # Ids 0 to 9 were not in the second batch, nor 20 to 39 in the third.
    written = {n: {p for p in os.listdir(f"{root}/current/merge={n}") if p.startswith("part=")} for n in range(3)}
    assert written == {0: {"part=0", "part=2"}, 1: {"part=2", "part=3"}, 2: {"part=0"}}
    before = files()
    assert not any(merge_versions(spark, root, frame, "id", "updated_at", part) for frame in reversed(frames))
    assert files() == before and read() == expected
