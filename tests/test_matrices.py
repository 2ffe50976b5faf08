"""Pivoted cohort matrices hold exactly the long-form cells."""

import os

from tractionlab.plans import cohort_reports as cr


def _cells(spark, folder):
    return {(r["cohort"], r["period"], r["period_num"]): r["perc_unique_users"] for r in cr.cohort_unique_users(spark, folder).collect()}


def test_matrix_by_age_matches_long_form(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cells = _cells(spark, folder)
    wide = cr.cohort_matrix(spark, folder)
    ages = [c for c in wide.columns if c.startswith("age_")]
    assert ages == [f"age_{k}" for k in range(len(ages))]
    assert len(ages) == 1 + max(k for (_, _, k) in cells)
    by_age = {(c, k): v for (c, _, k), v in cells.items()}
    for row in wide.collect():
        for k, name in enumerate(ages):
            assert row[name] == by_age.get((row["cohort"], k))
        assert row["age_0"] == 1.0


def test_matrix_by_period_matches_long_form(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cells = _cells(spark, folder)
    wide = cr.cohort_matrix_by_period(spark, folder)
    periods = sorted({p for (_, p, _) in cells})
    assert wide.columns == ["cohort", *[p.isoformat() for p in periods]]
    by_period = {(c, p): v for (c, p, _), v in cells.items()}
    for row in wide.collect():
        for p in periods:
            assert row[p.isoformat()] == by_period.get((row["cohort"], p))
