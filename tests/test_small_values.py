"""Values that rounding, filters or the session's time zone could change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tractionlab import EventSpec, growth_accounting, lookup_join
from tractionlab.operators.activity import event_units
from tractionlab.operators.growth import growth_components_from_activity, growth_components_since
from tractionlab.operators.activity import user_period_activity
from tractionlab.operators.quality import defect_counts
from tractionlab.operators.reports import cohort_vectors_by_age

SPEC = EventSpec(user="u", time="d", amount="amount")


def payments(spark, *rows):
    return spark.createDataFrame([(u, dt.date(2020, m, 5), a) for u, m, a in rows], "u string, d date, amount double")


def test_months_with_new_users_stay_whatever_they_paid(spark):
    found = growth_accounting(payments(spark, ("a", 1, 5.0), ("b", 2, 0.0), ("c", 3, -4.0), ("a", 4, 1.0)), SPEC, rows="acquisition")
    assert sorted(r.period.month for r in found.collect()) == [1, 2, 3]


def test_small_and_large_amounts_are_kept(spark):
    rows = payments(spark, ("a", 1, 1e-7), ("b", 1, 0.12345678), ("c", 1, 1e33))
    assert sorted(r.units for r in event_units(rows, SPEC).collect()) == [1e-7, 0.12345678, 1e33]
    total = growth_accounting(rows.where("amount < 1"), SPEC).first().total
    assert total == pytest.approx(0.12345688, abs=1e-12)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_the_span_does_not_move_with_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2020-12-31 23:59:59", "2021-01-01 00:00:00", "2023-12-31 23:59:59", "2024-01-01 00:00:00"]
        rows = spark.createDataFrame([(i, 1, t, "browse") for i, t in enumerate(times)], "action_id int, user_id int, t string, action string")
        time = F.col("t").cast("timestamp_ntz")
        counts = defect_counts(rows.select("*", time.alias("acted_at"), time.alias("received_at")))
        assert {r.defect: r.rows for r in counts.collect()}["out_of_span"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_segments_refresh_like_a_full_run(spark):
    rows = payments(spark, ("a", 1, 1.0), ("a", 3, 2.0), ("b", 2, 3.0), ("b", 3, 1.0), ("c", 3, 1.0)).withColumn("p", F.col("u") == "a")
    spec = SPEC.with_by("p")
    activity = user_period_activity(rows, spec)
    since = dt.date(2020, 3, 1)
    full = growth_components_from_activity(activity, spec).where(F.col("period") >= F.lit(since))
    assert sorted(map(tuple, growth_components_since(activity, spec, since).collect())) == sorted(map(tuple, full.collect()))


def test_a_lookup_column_named_rows_is_returned(spark):
    found = lookup_join(spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(1, 7)], "k int, rows int"), ["k"])
    assert [tuple(r) for r in found.collect()] == [(1, 7)]


def test_cohorts_line_up_by_age(spark):
    table = spark.createDataFrame([("a", 0, 5), ("a", 1, None), ("a", 2, 3), ("b", 0, 4)], "cohort string, period_num bigint, total bigint")
    found = {r.cohort: r.totals for r in cohort_vectors_by_age(table, "total").collect()}
    assert found == {"a": [5, None, 3], "b": [4, None, None]}
