import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tractionlab import EventSpec, cohort_table, growth_components
from tractionlab.operators.cohorts import attach_metric, cohort_sizes
from tractionlab.operators.reports import cohort_heatmap_cells, cohort_matrix, cohort_trends, growth_stack
from tractionlab.operators.growth import add_growth_ratios

AMOUNT = EventSpec(user="user_id", time="date", amount="amount", grain="m")
COUNT = EventSpec(user="user_id", time="date", grain="m")


def m(k):
    return dt.date(2020, k, 1)


COLS = ["cohort", "period", "period_num", "total", "unique_users", "churn_total", "accum"]


def table_rows(df):
    return [tuple(r[c] for c in COLS) for r in df.orderBy("cohort", "period").collect()]


def test_ledger_cohorts_by_amount(ledger):
    got = table_rows(cohort_table(ledger, AMOUNT, ["total", "churn_total", "accum", "unique_users"]))
    assert got == [
        (m(1), m(1), 0, 30, 2, 0, 30),
        (m(1), m(2), 1, 15, 1, 15, 45),
        (m(1), m(3), 2, 17, 2, 13, 62),
        (m(1), m(4), 3, 12, 1, 18, 74),
        (m(1), m(5), 4, 14, 2, 16, 88),
        (m(2), m(2), 0, 35, 2, 0, 35),
        (m(2), m(3), 1, 40, 1, -5, 75),
        (m(2), m(4), 2, 28, 2, 7, 103),
        (m(2), m(5), 3, 3, 1, 32, 106),
        (m(3), m(3), 0, 7, 1, 0, 7),
        (m(3), m(4), 1, 9, 1, -2, 16),
        (m(3), m(5), 2, 18, 1, -11, 34),
        (m(4), m(4), 0, 14, 1, 0, 14),
        (m(4), m(5), 1, None, None, None, None),
        (m(5), m(5), 0, 21, 1, 0, 21),
    ]


def test_gap_cohort_skips_empty_month_and_resumes_accum(gap):
    got = table_rows(cohort_table(gap, AMOUNT).where(F.col("cohort") == m(1)))
    assert got == [
        (m(1), m(1), 0, 10, 1, 0, 10),
        (m(1), m(2), 1, 20, 1, -10, 30),
        (m(1), m(4), 2, None, None, None, None),
        (m(1), m(5), 3, 5, 1, 5, 35),
    ]


def test_mean_retention_trend_skips_empty_cells(ledger):
    table = cohort_table(ledger, COUNT, ["unique_users"])
    mean = {r["period_num"]: r["value"] for r in cohort_trends(table, "perc_unique_users", COUNT.grain).where(F.col("series") == "mean").collect()}
    want = {0: 1.0, 1: 0.666667, 2: 1.0, 3: 0.5, 4: 1.0}
    assert all(math.isclose(mean[k], v, rel_tol=1e-5) for k, v in want.items())


def test_empty_as_zero_shows_full_churn(ledger):
    table = cohort_table(ledger, COUNT, ["churn_unique_users"], empty="zero")
    lapsed = table.where((F.col("cohort") == m(4)) & (F.col("period") == m(5))).first()
    assert lapsed["unique_users"] == 0 and lapsed["perc_churn_unique"] == 1.0


def test_only_user_churn_brings_its_prerequisite(ledger):
    table = cohort_table(ledger, COUNT, ["churn_unique_users"])
    assert {"unique_users", "perc_unique_users", "churn_unique", "perc_churn_unique"} <= set(table.columns)


def test_unknown_metric_fails_before_any_job(ledger):
    with pytest.raises(ValueError):
        cohort_table(ledger, COUNT, ["revenue"])


def test_zero_first_total_gives_null_share(spark):
    df = spark.createDataFrame(
        [("u", dt.date(2020, 1, 2), 0.0), ("u", dt.date(2020, 2, 2), 4.0)], "user_id string, date date, amount double"
    )
    feb = cohort_table(df, AMOUNT, ["total"]).where(F.col("period") == m(2)).first()
    assert feb["perc_total"] is None


def test_cohort_totals_sum_to_growth_totals(ledger):
    cells = cohort_table(ledger, AMOUNT, ["total"]).groupBy("period").agg(F.sum("total").alias("t"))
    growth = growth_components(ledger, AMOUNT).select("period", "total")
    assert sorted(tuple(r) for r in cells.collect()) == sorted(tuple(r) for r in growth.collect())


def test_cohort_sizes_sum_to_users(ledger):
    assert cohort_sizes(ledger, COUNT).agg(F.sum("cohort_size")).first()[0] == 7


def test_custom_metric_keys_outside_grid_and_duplicates(spark, ledger):
    grid = cohort_table(ledger, COUNT, ["unique_users"])
    metric = spark.createDataFrame(
        [
            (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), 2.0),
            (dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), 3.0),
            (dt.datetime(2020, 2, 1), dt.datetime(2020, 2, 1), 1.0),
            (dt.datetime(2020, 2, 1), dt.datetime(2020, 2, 1), 5.0),
            (dt.datetime(2019, 12, 1), dt.datetime(2020, 1, 1), 9.0),
        ],
        "cohort timestamp_ntz, period timestamp_ntz, score double",
    )
    out = attach_metric(grid, metric, "score")
    rows = out.collect()
    outside = [r for r in rows if r["cohort"] == dt.date(2019, 12, 1)]
    assert len(outside) == 1 and outside[0]["period_num"] is None
    jan_feb = [r for r in rows if r["cohort"] == m(1) and r["period"] == m(2)][0]
    assert jan_feb["perc_score"] == 1.5
    feb = [r for r in rows if r["cohort"] == m(2) and r["period"] == m(2)]
    assert len(feb) == 2 and all(r["perc_score"] is None for r in feb)
    with pytest.raises(ValueError):
        attach_metric(grid, metric.withColumnRenamed("score", "unique_users"), "unique_users")


def test_matrix_has_one_column_per_age(ledger):
    table = cohort_table(ledger, COUNT, ["unique_users"])
    wide = cohort_matrix(table, "perc_unique_users")
    assert wide.columns == ["cohort", "age_0", "age_1", "age_2", "age_3", "age_4"]
    assert all(r["age_0"] == 1.0 for r in wide.collect())


def test_heatmap_text_and_clamp(ledger):
    table = cohort_table(ledger, COUNT, ["unique_users"])
    cells = {(r["cohort"], r["period_num"]): r for r in cohort_heatmap_cells(table, "perc_unique_users").collect()}
    assert cells[(m(1), 0)]["display_text"] == "100%"
    assert cells[(m(4), 1)]["display_text"] is None and cells[(m(4), 1)]["colour_value"] is None
    assert cells[(m(1), 0)]["cohort_size"] == 2


def test_growth_stack_offsets(ledger):
    report = add_growth_ratios(growth_components(ledger, AMOUNT))
    bars = {(r["period"], r["component"]): (r["value"], r["offset"]) for r in growth_stack(report).collect()}
    assert bars[(m(3), "resurrected")] == (12, 7)
    assert bars[(m(3), "expansion")] == (10, 19)
    assert bars[(m(3), "contraction")] == (-10, -5)


def test_heatmap_display_rules_for_plain_labels(ledger):
    table = cohort_table(ledger, AMOUNT, ["total", "per_user"])
    totals = {(r["cohort"], r["period_num"]): r["display_text"] for r in cohort_heatmap_cells(table, "total").collect()}
    assert totals[(m(1), 0)] == "30"
    small = table.withColumn("ratio_small", F.col("per_user") / 100)
    texts = {(r["cohort"], r["period_num"]): r for r in cohort_heatmap_cells(small, "ratio_small").collect()}
    assert texts[(m(1), 0)]["display_text"] == "0.150" and texts[(m(1), 0)]["colour_value"] == 0.15
