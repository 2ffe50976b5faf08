"""Learned rules where statistics are null."""

from tractionlab.llm.decision_list import keeps, learn_decision_list
from tractionlab.llm.rule_ensemble import fit_rule_ensemble

# Made-up statistics: rows from 50 on are good; each row comes twice, and some have no statistic.
ROWS = [(float(i), i >= 50) for i in range(100)] * 2 + [(None, True), (None, False)]


def test_rows_without_a_statistic_are_left_out_of_fitting_and_still_scored(spark):
    rows = spark.createDataFrame(ROWS, "length double, good boolean").selectExpr("length", "int(good) AS label")
    scores = {r[0]: r[1] for r in rows.select("length", fit_rule_ensemble(rows, ["length"]).score()).distinct().collect()}
    assert scores[90.0] > 0.5 > scores[10.0]
    assert 0 < scores[None] < 1


def test_rows_without_a_statistic_are_kept(spark):
    rows = spark.createDataFrame(ROWS, "length double, good boolean").selectExpr("length", "NOT good AS rejected")
    kept = {r[0]: r[1] for r in rows.select("length", keeps(learn_decision_list(rows, ["length"]))).distinct().collect()}
    assert kept[90.0] and not kept[10.0] and kept[None]
