import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tractionlab import EventSpec, cohort_table, growth_components
from tractionlab.operators.growth import REPORT_COLUMNS
from tractionlab.sources.export_lines import LINES_SCHEMA
from tractionlab.streaming.activity_streams import (
    ACTIONS_SCHEMA,
    ingested_actions,
    quarantined_lines,
    run_activity_rollup_stream,
    run_daily_action_stream,
    run_export_ingest_stream,
    streamed_daily_action_counts,
    streamed_growth,
)
from tractionlab.streaming.refresh import refresh_cohorts, refresh_growth, stored_report

SPEC = EventSpec(user="user_id", time="acted_at", grain="m")


def action(i, user, when, arrived, what="browse"):
    return (i, user, when, what, None, None, None, "1.0", arrived, "{}")


# Arrival batches; the third holds a row for January that arrives in May.
BATCHES = [
    [action(1, 1, dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 5)), action(2, 2, dt.datetime(2021, 2, 5), dt.datetime(2021, 2, 5))],
    [action(3, 1, dt.datetime(2021, 3, 5), dt.datetime(2021, 3, 5)), action(4, 2, dt.datetime(2021, 3, 6), dt.datetime(2021, 3, 6), " Share")],
    [action(5, 2, dt.datetime(2021, 1, 20), dt.datetime(2021, 5, 1)), action(6, 3, dt.datetime(2021, 4, 1), dt.datetime(2021, 5, 1))],
]


def _batch(spark, i):
    return spark.createDataFrame(BATCHES[i], ACTIONS_SCHEMA)


def _all(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], ACTIONS_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rollup_stream_survives_restart_and_revises_late_months(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, store, ckpt = (os.path.join(root, x) for x in ("landing", "store", "ckpt"))
    for i in range(2):
        _batch(spark, i).coalesce(1).write.mode("append").parquet(landing)
    run_activity_rollup_stream(spark, landing, store, ckpt).awaitTermination()
    before = {r["period"]: r["new"] for r in streamed_growth(spark, store).collect()}
    assert before[dt.date(2021, 2, 1)] == 1
    _batch(spark, 2).coalesce(1).write.mode("append").parquet(landing)
    run_activity_rollup_stream(spark, landing, store, ckpt).awaitTermination()
    # Rerunning with nothing new changes nothing.
    run_activity_rollup_stream(spark, landing, store, ckpt).awaitTermination()
    got = streamed_growth(spark, store)
    want = growth_components(_all(spark), SPEC)
    assert _rows(got, ["period", *REPORT_COLUMNS]) == _rows(want, ["period", *REPORT_COLUMNS])


def test_daily_action_stream_counts_late_rows_in_their_day(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, store, ckpt = (os.path.join(root, x) for x in ("landing", "store", "ckpt"))
    for i in range(3):
        _batch(spark, i).coalesce(1).write.mode("append").parquet(landing)
        run_daily_action_stream(spark, landing, store, ckpt).awaitTermination()
    got = {(r["day"], r["action"]): (r["actions"], r["users"]) for r in streamed_daily_action_counts(spark, store).collect()}
    assert got[(dt.date(2021, 1, 20), "browse")] == (1, 1)
    assert got[(dt.date(2021, 3, 6), "share")] == (1, 1)
    assert sum(v[0] for v in got.values()) == 6


def test_growth_refresh_equals_full_result_after_each_batch(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    seen = []
    for i in range(3):
        seen.extend(BATCHES[i])
        refresh_growth(spark, root, i, _batch(spark, i), SPEC)
        want = growth_components(spark.createDataFrame(seen, ACTIONS_SCHEMA), SPEC)
        assert _rows(stored_report(spark, root), ["period", *REPORT_COLUMNS]) == _rows(want, ["period", *REPORT_COLUMNS])
    before = _rows(stored_report(spark, root), ["period", *REPORT_COLUMNS])
    refresh_growth(spark, root, 1, _batch(spark, 1), SPEC)
    assert _rows(stored_report(spark, root), ["period", *REPORT_COLUMNS]) == before


def test_cohort_refresh_moves_users_to_earlier_cohorts(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    cols = ["cohort", "period", "period_num", "unique_users"]
    for i in range(3):
        refresh_cohorts(spark, root, i, _batch(spark, i), SPEC)
    want = cohort_table(_all(spark), SPEC, ["unique_users"])
    got = stored_report(spark, root)
    assert _rows(got, cols) == _rows(want, cols)
    # User 2 moved from the February cohort to January, which leaves February empty.
    assert got.where(F.col("cohort") == dt.date(2021, 2, 1)).count() == 0


def test_replayed_micro_batch_is_not_counted_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, store, ckpt = (os.path.join(root, x) for x in ("landing", "store", "ckpt"))
    for i in range(3):
        _batch(spark, i).coalesce(1).write.mode("append").parquet(landing)
    run_activity_rollup_stream(spark, landing, store, ckpt).awaitTermination()
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    # As if the job died after writing the last batch but before committing it:
    # the restarted stream runs that batch again into the same epoch folder.
    for name in (str(last), f".{last}.crc"):
        marker = os.path.join(ckpt, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    run_activity_rollup_stream(spark, landing, store, ckpt).awaitTermination()
    assert os.path.exists(os.path.join(ckpt, "commits", str(last)))
    got = streamed_growth(spark, store)
    want = growth_components(_all(spark), SPEC)
    assert _rows(got, ["period", *REPORT_COLUMNS]) == _rows(want, ["period", *REPORT_COLUMNS])


def test_growth_refresh_starting_with_an_empty_batch(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    empty = spark.createDataFrame([], ACTIONS_SCHEMA)
    assert stored_report(spark, root) is None
    refresh_growth(spark, root, 0, empty, SPEC)
    assert stored_report(spark, root).count() == 0
    for i in range(3):
        refresh_growth(spark, root, i + 1, _batch(spark, i), SPEC)
    refresh_growth(spark, root, 4, empty, SPEC)
    want = growth_components(_all(spark), SPEC)
    assert _rows(stored_report(spark, root), ["period", *REPORT_COLUMNS]) == _rows(want, ["period", *REPORT_COLUMNS])


def test_export_stream_keeps_good_and_bad_lines_of_each_file(spark):
    root = tempfile.mkdtemp(prefix="tractionlab-tests-")
    landing, out, progress = (os.path.join(root, name) for name in ("landing", "out", "progress"))

    def land(*lines):
        spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_export_ingest_stream(spark, landing, out, progress).awaitTermination()
        return [sorted(map(tuple, read(spark, out).collect())) for read in (ingested_actions, quarantined_lines)]

    header = "user_id,date,action"
    assert land(("a.csv", 1, header)) == [[], []]
    first, bad = ("b.csv", 2, 7, dt.datetime(2021, 1, 5, 10), "browse"), ("b.csv", 3, "u8,2021-01-05,share", "bad user_id")
    assert land(("b.csv", 1, header), ("b.csv", 2, "7,2021-01-05 10:00:00, Browse"), ("b.csv", 3, bad[2])) == [[first], [bad]]
    second = ("c.csv", 2, 9, dt.datetime(2021, 2, 1), "confirm")
    assert land(("c.csv", 1, header), ("c.csv", 2, "9,2021-02-01,confirm")) == [[first, second], [bad]]
