import datetime as dt

import pytest
from pyspark.sql import functions as F

from tractionlab.functions.calendar import Grain, label_week_of_month

D = dt.date.fromisoformat

# date, 7d, 28d, month, quarter, shifted quarter, fixed 28d, 7d label, 28d label,
# quarter label, week of month
CALENDAR = [
    ("2019-12-30", "2019-12-30", "2019-12-30", "2019-12-01", "2019-10-01", "2019-12-01", "2019-12-30", "2020-w01", "2020-28d-1", "2019-q4", "2019-12-w5"),
    ("2020-01-19", "2020-01-13", "2019-12-30", "2020-01-01", "2020-01-01", "2020-01-01", "2019-12-30", "2020-w03", "2020-28d-1", "2020-q1", "2020-01-w3"),
    ("2020-01-20", "2020-01-20", "2020-01-20", "2020-01-01", "2020-01-01", "2020-01-01", "2019-12-30", "2020-w04", "2020-28d-2", "2020-q1", "2020-01-w3"),
    ("2020-02-28", "2020-02-24", "2020-02-17", "2020-02-01", "2020-01-01", "2020-01-01", "2020-02-24", "2020-w09", "2020-28d-3", "2020-q1", "2020-02-w5"),
    ("2020-03-01", "2020-02-24", "2020-02-17", "2020-03-01", "2020-01-01", "2020-03-01", "2020-02-24", "2020-w09", "2020-28d-3", "2020-q1", "2020-03-w1"),
    ("2020-04-15", "2020-04-13", "2020-04-13", "2020-04-01", "2020-04-01", "2020-03-01", "2020-03-23", "2020-w16", "2020-28d-5", "2020-q2", "2020-04-w3"),
    ("2020-06-27", "2020-06-22", "2020-06-08", "2020-06-01", "2020-04-01", "2020-06-01", "2020-06-15", "2020-w26", "2020-28d-7", "2020-q2", "2020-06-w4"),
    ("2020-11-30", "2020-11-30", "2020-11-23", "2020-11-01", "2020-10-01", "2020-09-01", "2020-11-30", "2020-w49", "2020-28d-13", "2020-q4", "2020-11-w5"),
    ("2020-12-21", "2020-12-21", "2020-12-21", "2020-12-01", "2020-10-01", "2020-12-01", "2020-11-30", "2020-w52", "2020-28d-14", "2020-q4", "2020-12-w3"),
    ("2021-01-03", "2020-12-28", "2020-12-21", "2021-01-01", "2021-01-01", "2021-01-01", "2020-12-28", "2020-w53", "2020-28d-14", "2021-q1", "2021-01-w1"),
    ("2021-01-04", "2021-01-04", "2021-01-04", "2021-01-01", "2021-01-01", "2021-01-01", "2020-12-28", "2021-w01", "2021-28d-1", "2021-q1", "2021-01-w1"),
]

GRAINS = {
    1: Grain("7d"),
    2: Grain("28d"),
    3: Grain("m"),
    4: Grain("q"),
    5: Grain("q", quarters="shifted"),
    6: Grain("28d", origin=dt.date(1970, 1, 5)),
}


@pytest.fixture(scope="module")
def days(spark):
    # Timestamps late in the day check that the time of day is dropped.
    rows = [(dt.datetime.combine(D(r[0]), dt.time(23, 59, 59)),) for r in CALENDAR]
    return spark.createDataFrame(rows, "ts timestamp_ntz")


@pytest.mark.parametrize("column", sorted(GRAINS))
def test_period_starts(days, column):
    got = [r[0] for r in days.select(GRAINS[column].start(F.col("ts"))).collect()]
    assert got == [D(r[column]) for r in CALENDAR]


def test_day_drops_time(days):
    got = days.select(Grain("d").start(F.col("ts")).alias("p"), Grain("d").label(Grain("d").start(F.col("ts")))).collect()
    assert [r[0] for r in got] == [D(r[0]) for r in CALENDAR]
    assert [r[1] for r in got] == [r[0] for r in CALENDAR]


@pytest.mark.parametrize("grain,column", [(Grain("7d"), 7), (Grain("28d"), 8), (Grain("q"), 9)])
def test_labels_of_period_start(days, grain, column):
    got = [r[0] for r in days.select(grain.label(grain.start(F.col("ts")))).collect()]
    assert got == [r[column] for r in CALENDAR]


def test_week_of_month_labels(days):
    got = [r[0] for r in days.select(label_week_of_month(F.col("ts"))).collect()]
    assert got == [r[10] for r in CALENDAR]


def test_shifted_quarter_labels_use_block_start(spark):
    df = spark.createDataFrame([(D("2020-04-15"),), (D("2020-12-21"),), (D("2020-02-10"),)], "d date")
    g = Grain("q", quarters="shifted")
    got = [tuple(r) for r in df.select(g.start(F.col("d")), g.label(g.start(F.col("d")))).collect()]
    assert got == [(D("2020-03-01"), "2020-q1"), (D("2020-12-01"), "2020-q4"), (D("2020-01-01"), "2020-q1")]


def test_month_label(spark):
    df = spark.createDataFrame([(D("2020-03-09"),)], "d date")
    assert df.select(Grain("m").label(F.col("d"))).first()[0] == "2020-03"


@pytest.mark.parametrize("code", ["w", "x", "2w"])
def test_rejected_grains(code):
    with pytest.raises(ValueError):
        Grain(code)


def test_grain_codes_ignore_case():
    assert Grain("M").code == "m" and Grain("7D").compound_name == "7D"


def test_origin_must_be_monday():
    with pytest.raises(ValueError):
        Grain("28d", origin=dt.date(1970, 1, 6))
