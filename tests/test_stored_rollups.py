"""Shared rollups, single-scan cohort metrics and cardinalities: results on made-up rows, and how often rows are read."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tractionlab.operators.activity import user_period_activity
from tractionlab.operators.cohorts import cohort_metric_in_one_scan
from tractionlab.operators.explore import approx_column_cardinality, column_cardinality, count_by_month_and_category
from tractionlab.operators.rollups import catalogued_activity, rollup_catalogue
from tractionlab.spec import EventSpec

SPEC = EventSpec(user="user_id", time="at")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [(rng.randint(1, 8), dt.date(2021, rng.choice([1, 2, 4, 5]), 9), rng.choice(["a", "b ", "B", None]), float(rng.randint(-3, 9))) for _ in range(80)]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, "user_id int, at date, action string, spent double")


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rollups_are_shared_until_the_table_or_their_age_changes(spark, events):
    path = os.path.join(tempfile.mkdtemp(prefix="events-"), "log.parquet")
    events.write.parquet(path)
    own = lambda: rollup_catalogue(spark).where(F.col("source") == path).count()
    first = catalogued_activity(spark, path, SPEC)
    assert sorted(first.collect()) == sorted(user_period_activity(events, SPEC).collect())
    again = catalogued_activity(spark, path, SPEC)
    assert set(again.inputFiles()) == set(first.inputFiles()) and own() == 1
    assert catalogued_activity(spark, path, SPEC.with_grain("q")).count() < first.count() and own() == 2
    catalogued_activity(spark, path, SPEC, max_age=dt.timedelta(0))
    assert own() == 3
    events.limit(5).write.mode("append").parquet(path)
    assert catalogued_activity(spark, path, SPEC).agg(F.sum("events")).first()[0] == events.count() + 5 and own() == 4


@pytest.mark.parametrize(
    ("partial", "metric", "expected"),
    [
        (lambda: F.count("*"), F.sum, lambda users: sum(len(u) for u in users)),
        (lambda: F.sum("spent"), F.sum, lambda users: sum(spent for u in users for _, spent in u)),
        (lambda: F.count_distinct("action"), F.avg, lambda users: sum(len({a for a, _ in u} - {None}) for u in users) / len(users)),
    ],
    ids=["rows", "sum", "distinct per user"],
)
def test_caller_metrics_are_right_after_the_reduction(events, rows, partial, metric, expected):
    cells, first = defaultdict(lambda: defaultdict(list)), {}
    for user, at, _, _ in rows:
        first[user] = min(first.get(user, at), at)
    for user, at, action, spent in rows:
        cells[first[user].replace(day=1), at.replace(day=1)][user].append((action, spent))
    table = cohort_metric_in_one_scan(events, SPEC, {"own": partial()}, metric("own"), "value").collect()
    found = {(r.cohort, r.period): r.value for r in table if r.value is not None}
    assert found == pytest.approx({key: expected(list(users.values())) for key, users in cells.items()})
    assert all(r.perc_value == pytest.approx(r.value / found[r.cohort, r.cohort]) for r in table if r.value is not None and found[r.cohort, r.cohort])


def test_cardinalities_read_each_column_once_and_copy_no_row(spark, events, rows):
    path = tempfile.mkdtemp(prefix="events-") + "/log.parquet"
    events.write.parquet(path)
    table = spark.read.parquet(path)
    expected = {c: len({r[i] for r in rows} - {None}) for i, c in enumerate(table.columns)}
    for counted in (column_cardinality(table), approx_column_cardinality(table)):
        assert "Expand" not in plan_of(counted) and "Generate" not in plan_of(counted)
        scans = [line for line in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
        assert len(scans) == 4 and all(line.split("ReadSchema: struct<")[1].count(":") == 1 for line in scans)
        assert {r[0]: r[1] for r in counted.collect()} == expected


def test_months_by_category_pivot_a_stored_count(spark, events, rows):
    table = count_by_month_and_category(events, "user_id", "at", "action")
    found = {r.month: (r.a, r.b) for r in table.collect()}
    count = lambda month, names: sum(at.month == month and a in names for _, at, a, _ in rows) or None
    assert found == {m: (count(m, ["a"]), count(m, ["b ", "B"])) for m in (1, 2, 4, 5)}
    assert "LocalRelation" not in plan_of(table) and "LogicalRDD" not in plan_of(table)
