"""Incremental refreshes touch what a batch changes, and equal a full run after every batch."""

import datetime as dt
import os
import random
import tempfile

import pytest

from tractionlab.operators.cohorts import cohort_table
from tractionlab.operators.growth import REPORT_COLUMNS, growth_components
from tractionlab.spec import EventSpec
from tractionlab.streaming.refresh import last_commit, refresh_cohorts, refresh_growth

SCHEMA = "segment string, user_id int, at date, amount double"
PAID = EventSpec(user="user_id", time="at", amount="amount").with_by("segment")


def rows_of(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def batches(spark):
    """Four arrivals: later ones have mostly later months, with late rows that open new months and earlier cohorts."""
    rng = random.Random(11)
    months = [(1, 2, 4), (4, 5), (3, 5, 6), (1, 6, 7)]
    invent = lambda m: (rng.choice(["x", "x", None]), rng.randint(1, 9), dt.date(2021, rng.choice(m), rng.randint(1, 28)), float(rng.randint(-2, 9)))
    return [[invent(m) for _ in range(12)] for m in months]


def test_growth_refresh_equals_a_full_run_and_writes_touched_periods_only(spark, batches):
    root, seen, columns = tempfile.mkdtemp(prefix="refresh-"), [], ["segment", "period", *REPORT_COLUMNS]
    for number, rows in enumerate(batches):
        seen += rows
        report = refresh_growth(spark, root, number, spark.createDataFrame(rows, SCHEMA), PAID)
        assert rows_of(report, columns) == rows_of(growth_components(spark.createDataFrame(seen, SCHEMA), PAID), columns)
        written = {name for name in os.listdir(os.path.join(root, "rollup", f"batch={number}")) if name.startswith("period=")}
        assert written == {f"period={at.replace(day=1)}" for _, _, at, _ in rows}
    last, holders = last_commit(spark, root)
    assert last == 3 and holders == {dt.date(2021, at.month, 1): i for i, rows in enumerate(batches) for _, _, at, _ in rows}


def test_cohort_refresh_equals_a_full_run_and_leaves_other_cohorts_alone(spark, batches):
    root, seen, how = tempfile.mkdtemp(prefix="refresh-"), [], ["unique_users", "total"]
    columns = ["segment", "cohort", "period", "period_num", "unique_users", "total", "perc_total"]
    for number, rows in enumerate(batches):
        earlier = {(s, u): min(at.month for t, v, at, _ in seen if (s, u) == (t, v)) for s, u, _, _ in seen}
        seen += rows
        report = refresh_cohorts(spark, root, number, spark.createDataFrame(rows, SCHEMA), PAID, how)
        assert rows_of(report, columns) == rows_of(cohort_table(spark.createDataFrame(seen, SCHEMA), PAID, how), columns)
        if number:
            now = {(s, u): min(at.month for t, v, at, _ in seen if (s, u) == (t, v)) for s, u, _, _ in rows}
            changes = spark.read.parquet(os.path.join(root, "changes", f"batch={number}")).select("segment", "cohort").distinct().collect()
            named = {(s, m) for (s, u), m in now.items()} | {(s, earlier[s, u]) for s, u in now if (s, u) in earlier}
            assert {(r.segment, r.cohort.month) for r in changes} == named
