"""Sparse growth accounting equals a brute-force dense panel on random logs."""

import datetime as dt
import random

import pytest

from tractionlab import EventSpec, cohort_table, growth_components
from tractionlab.operators.growth import REPORT_COLUMNS


def random_log(seed):
    rng = random.Random(seed)
    months = sorted(rng.sample(range(1, 13), rng.randint(1, 8)))
    rows = []
    for _ in range(rng.randint(1, 60)):
        m = rng.choice(months)
        amount = rng.choice([None, float("nan"), 0.0, -3.5, 1.25, 7.0, 10.0, 42.5])
        rows.append((rng.choice("abcdefg"), rng.choice(["x", "y", None]), dt.date(2021, m, rng.randint(1, 28)), amount))
    return rows


def brute_growth(rows, simple):
    """Dense users x observed periods per segment, straight from the definitions."""
    out = {}
    for seg in {r[1] for r in rows}:
        seg_rows = [r for r in rows if r[1] == seg]
        periods = sorted({r[2].replace(day=1) for r in seg_rows})
        cur = {}
        for user, _, day, amount in seg_rows:
            v = 1 if simple else (0.0 if amount is None or amount != amount else amount)
            key = (user, day.replace(day=1))
            cur[key] = cur.get(key, 0) + v
        users = {u for u, _ in cur}
        for i, p in enumerate(periods):
            comp = dict.fromkeys(REPORT_COLUMNS, 0)
            for u in users:
                first = min(q for (uu, q) in cur if uu == u)
                if p < first:
                    continue
                now = cur.get((u, p))
                before = cur.get((u, periods[i - 1])) if i > 0 and periods[i - 1] >= first else None
                was_active = i > 0 and (u, periods[i - 1]) in cur
                if now is not None:
                    comp["total"] += now
                    if p == first:
                        comp["new"] += now
                    elif was_active:
                        comp["retained"] += min(now, before)
                        comp["expansion"] += max(now - before, 0)
                        comp["contraction"] += min(now - before, 0)
                    else:
                        comp["resurrected"] += now
                elif was_active:
                    comp["churned"] -= before
            out[(seg, p)] = tuple(round(comp[c], 6) for c in REPORT_COLUMNS)
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("simple", [True, False])
def test_growth_matches_brute_force(spark, seed, simple):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, "user_id string, seg string, day date, amount double")
    spec = EventSpec(user="user_id", time="day", amount=None if simple else "amount", grain="m", by=("seg",))
    got = {(r["seg"], r["period"]): tuple(round(r[c], 6) for c in REPORT_COLUMNS) for r in growth_components(df, spec).collect()}
    assert got == brute_growth(rows, simple)


@pytest.mark.parametrize("seed", range(3))
def test_cohort_users_match_brute_force(spark, seed):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, "user_id string, seg string, day date, amount double")
    spec = EventSpec(user="user_id", time="day", grain="m")
    got = {(r["cohort"], r["period"]): (r["period_num"], r["unique_users"]) for r in cohort_table(df, spec, ["unique_users"]).collect()}
    months = {}
    for user, _, day, _ in rows:
        months.setdefault(user, set()).add(day.replace(day=1))
    axis = sorted({m for ms in months.values() for m in ms})
    want = {}
    for c in sorted({min(ms) for ms in months.values()}):
        members = [u for u, ms in months.items() if min(ms) == c]
        for k, p in enumerate(q for q in axis if q >= c):
            n = sum(1 for u in members if p in months[u])
            want[(c, p)] = (k, n or None)
    assert got == want
