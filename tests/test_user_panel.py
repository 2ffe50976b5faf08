"""The user panel on hand-made rows, against a brute-force panel, and the shape of its plan."""

import datetime as dt
import random

import pytest

from tractionlab.operators.panel import user_amount_change, user_lifecycle_status, user_period_panel
from tractionlab.spec import EventSpec

PAID = EventSpec(user="user_id", time="date", amount="amount")


def month(m):
    return dt.date(2020, m, 1)


# April has no rows at all, so it is not on the axis. Amounts: a refund, a null one and a NaN.
ROWS = [
    *(("a", month(1), 5.0), ("a", month(2), 7.0), ("a", month(2), -1.0), ("a", month(6), None)),
    *(("b", month(3), 4.0), ("b", month(5), -3.0), ("b", month(7), float("nan"))),
    *(("c", month(8), 2.0), (None, month(8), 9.0)),
]


@pytest.fixture(scope="module")
def paid(spark):
    return spark.createDataFrame(ROWS, "user_id string, date date, amount double")


def by_user(df, user, *columns):
    return [tuple(r[c] for c in columns) for r in df.where(df.user_id == user).orderBy("period").collect()]


def test_all_states_follow_from_the_place_in_a_gap(paid):
    states = user_lifecycle_status(paid, PAID)
    expected = {1: "new", 2: "continuing", 3: "churned", 5: "dormant", 6: "resurrected", 7: "churned", 8: "dormant"}
    assert by_user(states, "a", "period", "status") == [(month(m), status) for m, status in expected.items()]
    assert by_user(states, "b", "status") == [("new",), ("continuing",), ("churned",), ("resurrected",), ("churned",)]
    assert by_user(states, "c", "period", "status") == [(month(8), "new")] and states.count() == 13


def test_amounts_carry_into_the_gap(paid):
    columns = ("cur", "prev", "change", "change_sign", "retained")
    changes = user_amount_change(paid, PAID)
    quiet = (0.0, 0.0, 0.0, 0, 0.0)
    started, grown, gone = (5.0, None, None, 0, None), (6.0, 5.0, 1.0, 1, 5.0), (0.0, 6.0, -6.0, -1, 0.0)
    assert by_user(changes, "a", *columns) == [started, grown, gone, *[quiet] * 4]
    started, refunded, back = (4.0, None, None, 0, None), (-3.0, 4.0, -7.0, -1, -3.0), (0.0, -3.0, 3.0, 1, -3.0)
    assert by_user(changes, "b", *columns) == [started, refunded, back, quiet, quiet]
    panel = user_period_panel(paid, PAID)
    assert by_user(panel, "a", "events", "active")[:5] == [(1, True), (2, True), (0, False), (0, False), (1, True)]


def test_segments_have_their_own_axis_and_equal_a_brute_force_panel(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y", None]), rng.randint(1, 6), month(rng.choice([1, 2, 4, 5, 9, 11])), rng.randint(-3, 9)) for _ in range(90)]
    table = spark.createDataFrame(rows, "segment string, user_id int, date date, amount int")
    spec = PAID.with_by("segment")
    expected = {}
    for segment in ("x", "y", None):
        axis = sorted({d for s, _, d, _ in rows if s == segment})
        for user in range(1, 7):
            own = {p: [a for s, u, d, a in rows if (s, u, d) == (segment, user, p)] for p in axis}
            started = False
            for i, period in enumerate(axis):
                started = started or bool(own[period])
                if started:
                    earlier = any(own[p] for p in axis[:i])
                    expected[segment, user, period] = (len(own[period]), float(sum(own[period])), float(sum(own[axis[i - 1]])) if earlier else None)
    panel = {(r.segment, r.user_id, r.period): (r.events, float(r.units)) for r in user_period_panel(table, spec).collect()}
    changes = {(r.segment, r.user_id, r.period): (r.cur, r.prev) for r in user_amount_change(table, spec).collect()}
    assert panel == {k: v[:2] for k, v in expected.items()} and changes == {k: v[1:] for k, v in expected.items()}
    assert user_period_panel(table.limit(0), spec).count() == 0


def test_only_the_rollup_is_shuffled(paid):
    plan = user_lifecycle_status(paid, PAID)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate explode", 1)
    assert "Window" not in above and "hashpartitioning" not in above and "Sort" not in above
    assert below.count("hashpartitioning") == 1
