"""Decision lists learned by sequential covering, as Spark conditional expressions.

Rules that reject are grown one at a time: conditions on single statistics are
added while they gain the most, then dropped from the end while that does
better on rows held back from growing. Rows that a rule covers are put aside
and the next rule is learned from the rest. All counting is done by Spark; only
histograms of a few hundred rows and the rules themselves reach the driver.

Defined results: a condition on a null statistic doesn't hold, so a row without
statistics is kept. Repeated rows count each time, and all of them are either held
back or grown on. Of equally good conditions the first statistic's lowest threshold wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractionlab.sources.tables import materialized


@dataclass(frozen=True)
class Condition:
    """``statistic`` is above ``threshold``, or at most it."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


def holds(rule: list[Condition]) -> Column:
    """All conditions of a rule."""
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def keeps(rules: list[list[Condition]]) -> Column:
    """The verdict of a decision list: the first rule that holds rejects, else the row is kept."""
    return reduce(lambda rest, rule: F.when(holds(rule), F.lit(False)).otherwise(rest), reversed(rules), F.lit(True))


def thresholds(rows: DataFrame, statistics: list[str], steps: int) -> dict[str, list[float]]:
    """Candidate thresholds of each statistic: quantiles of the rejected and of the kept rows."""
    shares = [i / steps for i in range(steps)]
    of = lambda s, rejected: F.percentile_approx(F.when(F.col("rejected") == rejected, F.col(s)), shares)
    found = rows.agg(*(F.array_distinct(F.concat(*(F.coalesce(of(s, r), F.array().cast("array<double>")) for r in (True, False)))).alias(s) for s in statistics)).first()
    return {s: sorted(found[s]) for s in statistics}


def cuts_below(cuts: list[float], value: Column) -> Column:
    """How many of ``cuts`` a value is above."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < value))


def best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition with the largest information gain over ``rows``, with that gain."""
    names = list(cuts)
    bins = F.array(*(cuts_below(cuts[name], F.col(name)) for name in names))
    counted = rows.select("rejected", F.posexplode(bins).alias("statistic", "bin")).groupBy("statistic", "bin", "rejected").count()
    table = {(r[0], r[1], r[2]): r[3] for r in counted.collect()}
    total = [sum(n for (s, _, r), n in table.items() if s == 0 and r == side) for side in (True, False)]
    best: tuple[float, Condition | None] = (0.0, None)
    if not total[0]:
        return best
    purity = log2(total[0] / sum(total))
    for i, name in enumerate(names):
        below = [0, 0]
        for k, cut in enumerate(cuts[name]):
            below = [n + table.get((i, k, side), 0) for n, side in zip(below, (True, False), strict=True)]
            for above, (p, n) in ((False, below), (True, [t - b for t, b in zip(total, below, strict=True)])):
                gain = p * (log2(p / (p + n)) - purity) if p else 0.0
                if gain > best[0] + 1e-9:
                    best = gain, Condition(name, above, cut)
    return best


def worth(rows: DataFrame, rule: list[Condition], min_precision: float) -> tuple[float, int]:
    """The precision of a rule and how many held-back rows it rightly rejects.

    The precision is -1 if it is too low where the rule grew or on the rows held back.
    """
    right = F.struct("held_back", "rejected")
    found = {tuple(r[0]): r[1] for r in rows.where(holds(rule)).groupBy(right).count().collect()}
    (p, n), (q, m) = ((found.get((back, True), 0), found.get((back, False), 0)) for back in (True, False))
    sure = q and q >= min_precision * (q + m) and p >= min_precision * (p + n)
    return ((p + q) / (p + n + q + m) if sure else -1.0), p


def learn_decision_list(
    labelled: DataFrame,
    statistics: list[str],
    max_rules: int = 8,
    max_conditions: int = 3,
    steps: int = 32,
    min_precision: float = 0.95,
) -> list[list[Condition]]:
    """Rules that reject rows like those whose ``rejected`` is true.

    A rule is accepted if at least ``min_precision`` of the rows that it covers
    are to be rejected, both among those it grew on and those held back. Where
    none is, the statistic it began with is given up. Rows without a label are
    left out; without rejected rows there are no rules.
    """
    rows = labelled.where("rejected IS NOT NULL").select("rejected", *(F.col(s).cast("double").alias(s) for s in statistics))
    rows = materialized(rows.withColumn("held_back", F.pmod(F.xxhash64(*statistics), F.lit(3)) == 0), "decision-list")
    cuts, rules = thresholds(rows, statistics, steps), []
    while cuts and len(rules) < max_rules:
        left = rows.where(keeps(rules))
        grown, rule = left.where("NOT held_back"), []
        while len(rule) < max_conditions:
            gain, condition = best_condition(grown.where(holds(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        value, _, k = max(worth(left, rule[:k], min_precision) + (-k,) for k in range(1, len(rule) + 1))
        if value < 0:
            del cuts[rule[0].statistic]
        else:
            rules.append(rule[:-k])
    return rules
