import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tractionlab import EventSpec, growth_accounting, growth_components
from tractionlab.operators.growth import REPORT_COLUMNS, compound_growth, lifecycle_status_counts

AMOUNT = EventSpec(user="user_id", time="date", amount="amount", grain="m")
COUNT = EventSpec(user="user_id", time="date", grain="m")


def m(k):
    return dt.date(2020, k, 1)


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("period").collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_ledger_components_by_amount(ledger):
    got = rows(growth_components(ledger, AMOUNT), ["period", *REPORT_COLUMNS])
    assert got == [
        (m(1), 30, 30, 0, 0, 0, 0, 0),
        (m(2), 50, 35, 0, 5, 0, 10, -20),
        (m(3), 64, 7, 12, 10, -10, 35, -5),
        (m(4), 63, 14, 3, 2, -15, 44, -5),
        (m(5), 56, 21, 8, 9, -6, 18, -39),
    ]


def test_ledger_components_by_count(ledger):
    got = rows(growth_components(ledger, COUNT), ["period", *REPORT_COLUMNS])
    assert got == [
        (m(1), 3, 3, 0, 0, 0, 0, 0),
        (m(2), 3, 2, 0, 0, -1, 1, -1),
        (m(3), 4, 1, 1, 0, 0, 2, -1),
        (m(4), 5, 1, 1, 0, 0, 3, -1),
        (m(5), 5, 1, 1, 0, 0, 3, -2),
    ]


LEDGER_RATIOS = [
    # new, resurrected, expansion, contraction, retained, churned rates; growth_rate,
    # gross_retention, quick_ratio, net_churn
    (None, None, None, None, None, None, None, None, None, None),
    (1.166667, None, None, None, None, None, None, 0.333333, 2.0, 0.5),
    (0.2, None, 2.0, None, 3.5, 0.25, None, 0.7, 1.933333, -0.14),
    (2.0, 0.25, 0.2, 1.5, 1.257143, 1.0, -0.05, 0.6875, 0.95, 0.234375),
    (1.5, 2.666667, 4.5, 0.4, 0.409091, 7.8, 0.466667, 0.285714, 0.844444, 0.444444),
]
RATIO_COLS = ["new_rate", "resurrected_rate", "expansion_rate", "contraction_rate", "retained_rate", "churned_rate",
              "growth_rate", "gross_retention", "quick_ratio", "net_churn"]


def test_ledger_ratios(ledger):
    got = rows(growth_accounting(ledger, AMOUNT), RATIO_COLS)
    for got_row, want_row in zip(got, LEDGER_RATIOS, strict=True):
        assert all(close(a, b) for a, b in zip(got_row, want_row)), (got_row, want_row)


def test_ledger_compound_growth(ledger):
    got = [r["CMGR2"] for r in compound_growth(ledger, AMOUNT, 2).orderBy("period").collect()]
    want = [None, None, 0.460593, 0.122497, -0.064586]
    assert all(close(a, b) for a, b in zip(got, want, strict=True))


def test_growth_rate_is_not_growth_of_total(ledger):
    # Each rate is against its own previous value; the total falls while growth_rate is positive.
    may = growth_accounting(ledger, AMOUNT).where(F.col("period") == m(5)).first()
    assert may["total"] < 63 and may["growth_rate"] > 0


def test_previous_total_rates_give_total_change(ledger):
    report = growth_accounting(ledger, AMOUNT, rate_base="previous_total").orderBy("period").collect()
    for prev, cur in zip(report, report[1:]):
        assert close(cur["growth_rate"], cur["total"] / prev["total"] - 1)


def test_reconciliation_laws(ledger):
    report = growth_components(ledger, AMOUNT).orderBy("period").collect()
    for prev, cur in zip([None, *report], report):
        assert cur["total"] == cur["new"] + cur["resurrected"] + cur["retained"] + cur["expansion"]
        if prev is not None:
            assert prev["total"] == cur["retained"] - cur["churned"] - cur["contraction"]


def test_gap_components_and_axis(gap):
    got = rows(growth_components(gap, AMOUNT), ["period", *REPORT_COLUMNS])
    assert got == [
        (m(1), 10, 10, 0, 0, 0, 0, 0),
        (m(2), 20, 0, 0, 10, 0, 10, 0),
        (m(4), 7, 7, 0, 0, 0, 0, -20),
        (m(5), 13, 1, 5, 0, 0, 7, 0),
    ]


def test_gap_net_churn_default_and_acquisition_rows(gap):
    default = {r["period"]: r for r in growth_accounting(gap, AMOUNT).collect()}
    assert close(default[m(4)]["net_churn"], 1.0)
    kept = {r["period"]: r for r in growth_accounting(gap, AMOUNT, rows="acquisition").collect()}
    assert m(2) not in kept
    assert close(kept[m(4)]["net_churn"], 2.0)


def test_negative_zero_is_normalised(gap):
    may = growth_accounting(gap, AMOUNT).where(F.col("period") == m(5)).first()
    assert may["churned_rate"] == 0.0 and math.copysign(1.0, may["churned_rate"]) == 1.0


def test_calendar_axis_makes_empty_periods_churn(gap):
    got = rows(growth_components(gap, AMOUNT, calendar_axis=True), ["period", "total", "churned", "resurrected"])
    assert [r[0] for r in got] == [m(1), m(2), m(3), m(4), m(5)]
    assert got[2] == (m(3), 0, -20, 0)
    assert got[3] == (m(4), 7, 0, 0)


def test_empty_table_keeps_schema(spark):
    empty = spark.createDataFrame([], "user_id string, date date, amount double")
    report = growth_accounting(empty, AMOUNT)
    assert report.count() == 0
    assert {"total", "net_churn", "growth_rate"} <= set(report.columns)


def test_two_timestamps_on_one_day_are_one_period(spark):
    df = spark.createDataFrame(
        [("u", dt.datetime(2020, 1, 1, 1)), ("u", dt.datetime(2020, 1, 1, 23))], "user_id string, ts timestamp_ntz"
    )
    got = growth_components(df, EventSpec(user="user_id", time="ts", grain="d")).collect()
    assert len(got) == 1 and got[0]["total"] == 2


def test_null_user_or_date_excluded(spark):
    df = spark.createDataFrame(
        [("u", dt.date(2020, 1, 2), 5.0), (None, dt.date(2020, 1, 3), 7.0), ("u", None, 9.0)],
        "user_id string, date date, amount double",
    )
    assert growth_components(df, AMOUNT).first()["total"] == 5.0


@pytest.mark.parametrize("last", [0.0, None, float("nan")])
def test_zero_null_or_nan_amount_still_active(spark, last):
    df = spark.createDataFrame(
        [("u", dt.date(2020, 1, 2), 10.0), ("u", dt.date(2020, 2, 2), last)], "user_id string, date date, amount double"
    )
    feb = growth_components(df, AMOUNT).where(F.col("period") == m(2)).first()
    assert feb["contraction"] == -10.0 and feb["churned"] == 0.0


def test_opposite_sign_totals_have_no_compound_growth(spark):
    df = spark.createDataFrame(
        [("u", dt.date(2020, 1, 2), 10.0), ("u", dt.date(2020, 2, 2), 1.0), ("u", dt.date(2020, 3, 2), -5.0)],
        "user_id string, date date, amount double",
    )
    last = compound_growth(df, AMOUNT, 2).orderBy("period").collect()[-1]
    assert last["CMGR2"] is None


def test_compound_growth_needs_a_period(ledger):
    with pytest.raises(ValueError):
        compound_growth(ledger, AMOUNT, 0)


def test_lifecycle_counts_cover_all_users_seen(ledger):
    got = {r["period"]: r for r in lifecycle_status_counts(ledger, COUNT).collect()}
    seen = {1: 2, 2: 4, 3: 5, 4: 6, 5: 7}
    for k, n in seen.items():
        r = got[m(k)]
        total = r["new_users"] + r["continuing_users"] + r["resurrected_users"] + r["churned_users"] + r["dormant_users"]
        assert total == n
    assert got[m(5)]["churned_users"] == 2 and got[m(5)]["dormant_users"] == 0


def test_segments_equal_separate_runs(spark, ledger):
    tagged = ledger.withColumn("seg", F.when(F.col("user_id").isin("a", "c", "e"), "odd").otherwise("even"))
    together = growth_components(tagged, AMOUNT.with_by("seg"))
    for seg in ("odd", "even"):
        alone = growth_components(tagged.where(F.col("seg") == seg), AMOUNT)
        assert rows(together.where(F.col("seg") == seg).drop("seg"), ["period", *REPORT_COLUMNS]) == rows(
            alone, ["period", *REPORT_COLUMNS]
        )


def test_partitioning_does_not_change_results(ledger):
    base = rows(growth_accounting(ledger, AMOUNT), ["period", *REPORT_COLUMNS, "net_churn"])
    for n in (1, 3, 7):
        assert rows(growth_accounting(ledger.repartition(n), AMOUNT), ["period", *REPORT_COLUMNS, "net_churn"]) == base
