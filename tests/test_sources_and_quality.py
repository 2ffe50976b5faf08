import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tractionlab.functions.text import clean_category
from tractionlab.operators.explore import approx_column_cardinality, column_cardinality
from tractionlab.operators.quality import ActionRules, defect_counts, split_quarantine
from tractionlab.operators.versions import first_arrivals, latest_versions, upsert_latest
from tractionlab.sources.export_lines import LINES_SCHEMA, load_export

# Export lines made up for the test: every kind of good and bad line.
LINES = [
    ("a.csv", 1, "﻿user_id,date,action"),
    ("a.csv", 2, "10,2023-02-06 08:57:43,browse"),
    ("a.csv", 3, " 11 ,2023-02-06T08:57:43, Confirm​ "),
    ("a.csv", 4, "12,2023-02-06,REPORT"),
    ("a.csv", 5, '13,2023-02-07 10:00:00,"spot, confirm"'),
    ("a.csv", 6, "u14,2023-02-06 08:57:43,browse"),
    ("a.csv", 7, "15,2023-02-30 08:57:43,browse"),
    ("a.csv", 8, "16,06/02/2023,browse"),
    ("a.csv", 9, "17,2023-02-06 08:57:43"),
    ("a.csv", 10, "18,2023-02-06 08:57:43,browse,extra"),
    ("a.csv", 11, ""),
    ("a.csv", 12, "19,2023-02-06 08:57:43,   "),
    ("a.csv", 13, ",2023-02-06 08:57:43,browse"),
    ("b.csv", 1, "user_id,date,action"),
    ("b.csv", 2, "20,2024-02-29 23:59:59,share"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    good, bad = load_export(spark.createDataFrame(LINES, LINES_SCHEMA))
    return {(r["file_name"], r["line_no"]): r for r in good.collect()}, {
        (r["file_name"], r["line_no"]): r["reason"] for r in bad.collect()
    }


def test_good_lines(parsed):
    good, _ = parsed
    assert sorted(good) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("b.csv", 2)]
    assert good[("a.csv", 3)]["user_id"] == 11 and good[("a.csv", 3)]["action"] == "confirm"
    assert good[("a.csv", 3)]["acted_at"] == dt.datetime(2023, 2, 6, 8, 57, 43)
    assert good[("a.csv", 4)]["acted_at"] == dt.datetime(2023, 2, 6)
    assert good[("a.csv", 5)]["action"] == "spot, confirm"
    assert good[("b.csv", 2)]["acted_at"] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_bad_lines_are_quarantined_with_reasons(parsed):
    _, bad = parsed
    assert bad == {
        ("a.csv", 6): "bad user_id",
        ("a.csv", 7): "bad date",
        ("a.csv", 8): "bad date",
        ("a.csv", 9): "missing field",
        ("a.csv", 10): "extra field",
        ("a.csv", 11): "empty line",
        ("a.csv", 12): "empty action",
        ("a.csv", 13): "bad user_id",
    }


def test_headers_are_neither_data_nor_quarantined(parsed):
    good, bad = parsed
    assert ("a.csv", 1) not in good and ("a.csv", 1) not in bad and ("b.csv", 1) not in bad


def test_clean_category(spark):
    df = spark.createDataFrame([(" REPORT",), ("Confirm​",), (" browse﻿",), (None,)], "a string")
    assert [r[0] for r in df.select(clean_category(F.col("a"))).collect()] == ["report", "confirm", "browse", None]


ACTION_ROWS = [
    # action_id, user_id, acted_at, action, received_at
    (1, 10, dt.datetime(2021, 5, 1, 10), "browse", dt.datetime(2021, 5, 1, 10, 1)),
    (1, 10, dt.datetime(2021, 5, 1, 10), "browse", dt.datetime(2021, 5, 1, 10, 1)),
    (1, 10, dt.datetime(2021, 5, 1, 10), "browse", dt.datetime(2021, 5, 1, 12)),
    (2, None, dt.datetime(2021, 5, 2), "Share ", dt.datetime(2021, 5, 4)),
    (3, 11, None, None, dt.datetime(2021, 5, 2)),
    (4, 12, dt.datetime(1970, 1, 1), "spot", dt.datetime(2021, 5, 2)),
    (5, 12, dt.datetime(2022, 1, 1, 12), "report", dt.datetime(2022, 1, 1, 11)),
]
ACTION_SCHEMA = "action_id bigint, user_id bigint, acted_at timestamp_ntz, action string, received_at timestamp_ntz"


def test_defect_counts(spark):
    df = spark.createDataFrame(ACTION_ROWS, ACTION_SCHEMA)
    got = {r["defect"]: (r["rows"], r["share"]) for r in defect_counts(df).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "null_user": 1, "null_time": 1, "unknown_action": 2, "out_of_span": 2, "repeat_delivery": 2, "late_arrival": 2,
    }
    assert got["null_user"][1] == pytest.approx(1 / 7)


def test_quarantine_split(spark):
    df = spark.createDataFrame(ACTION_ROWS, ACTION_SCHEMA)
    cleaned, quarantined = split_quarantine(df, ActionRules())
    assert cleaned.count() + quarantined.count() == 7
    assert sorted(r["reason"] for r in quarantined.collect()) == ["null_time", "null_user", "out_of_span", "out_of_span"]


def test_first_arrivals_keep_earliest_and_no_copies(spark):
    df = spark.createDataFrame(ACTION_ROWS, ACTION_SCHEMA)
    once = first_arrivals(df)
    assert once.count() == 5
    assert once.where(F.col("action_id") == 1).first()["received_at"] == dt.datetime(2021, 5, 1, 10, 1)


BOOKING_SCHEMA = "booking_id bigint, amount double, updated_at timestamp_ntz"


def test_latest_versions_and_idempotent_upsert(spark):
    v1 = spark.createDataFrame([(1, 10.0, dt.datetime(2022, 1, 1)), (2, float("nan"), dt.datetime(2022, 1, 1))], BOOKING_SCHEMA)
    v2 = spark.createDataFrame([(1, 12.5, dt.datetime(2022, 2, 1)), (1, 12.5, dt.datetime(2022, 2, 1))], BOOKING_SCHEMA)
    once = upsert_latest(upsert_latest(v1.limit(0), v1), v2)
    twice = upsert_latest(once, v2)
    other_order = upsert_latest(upsert_latest(v1.limit(0), v2), v1)
    for table in (once, twice, other_order):
        rows = {r["booking_id"]: r["amount"] for r in table.collect()}
        assert rows[1] == 12.5 and rows[2] != rows[2]
    assert latest_versions(v1.unionByName(v2)).count() == 2


def test_cardinality_exact_and_approximate(spark):
    df = spark.createDataFrame(
        [("a", 1.0, None), ("A", 1.0, None), ("a ", 2.0, None), ("a", None, None)], "s string, d double, n string"
    )
    exact = {r[0]: r[1] for r in column_cardinality(df).collect()}
    approx = {r[0]: r[1] for r in approx_column_cardinality(df).collect()}
    assert exact == {"s": 3, "d": 2, "n": 0}
    assert approx == exact


def test_load_events_csv(spark, tmp_path):
    from tractionlab.sources.csv_events import load_events_csv

    # A made-up activity export with one unparseable date.
    (tmp_path / "events.csv").write_text(
        "user_id,date,action\n7,2020-03-01 10:00:00,Spot\n8,2020-03-02,Confirm\n9,not a date,Take a look\n"
    )
    df = load_events_csv(spark, str(tmp_path), "user_id bigint, date timestamp_ntz, action string")
    rows = sorted((r["user_id"], r["date"]) for r in df.collect())
    assert rows == [(7, dt.datetime(2020, 3, 1, 10)), (8, dt.datetime(2020, 3, 2)), (9, None)]


def test_csv_scan_keeps_bad_lines(spark, tmp_path):
    from tractionlab.sources import scan_action_csv

    # Made-up lines, each with the row expected of it.
    day, noon = dt.datetime(2020, 3, 2), dt.datetime(2020, 3, 1, 12)
    good = {
        "7,2020-03-01 12:00:00,Spot": (7, noon, "Spot"),
        " 8 ,2020-03-02, Confirm ": (8, day, " Confirm "),
        '9,2020-03-01T12:00:00, "a, b\\" ': (9, noon, "a, b\\"),
        ",,": (None, None, None),
        '"10"," 2020-03-02 ",""': (10, day, None),
    }
    bad = ["u7,2020-03-02,x", "7,2020-02-30,x", "7,2020-03-02", "7,2020-03-02,x,y", '7,2020-03-02,"x', "99999999999999999999,,x", " nonsense "]
    (tmp_path / "a.csv").write_text("\n".join(["user_id,date,action", *good, "", "   "]))
    (tmp_path / "b.csv").write_text("\n".join(["user_id,date,action", *bad]))
    found = Counter(map(tuple, scan_action_csv(spark, str(tmp_path)).collect()))
    assert found == Counter([(*row, None) for row in good.values()] + [(None, None, None, line) for line in bad])
