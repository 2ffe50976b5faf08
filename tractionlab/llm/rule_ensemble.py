"""Sparse rule ensembles: tree paths as rules, weighted by a lasso logistic regression.

Shallow trees grown by Spark ML give conjunctions of thresholds. A logistic
regression with an L1 penalty keeps the few that matter, and the result is one
Spark column expression, so scoring needs no model file and no Python.

Defined results: a rule on a null statistic doesn't hold, so it adds nothing to a
score. Repeated rows count each time, and rows with equal statistics have equal scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractionlab.sources.tables import materialized

#: A line of a tree's description that opens a branch.
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


@dataclass(frozen=True)
class RuleEnsemble:
    """An intercept and weighted rules, each a SQL condition over statistics."""

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """The probability of label 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str, statistics: list[str]) -> set[str]:
    """Every path from the root to a node of the trees in ``description``, as a SQL condition."""
    paths, path = set(), []
    for line in description.splitlines():
        if found := BRANCH.match(line):
            depth, feature, sign, cut = found.groups()
            path = [p for p in path if p[0] < len(depth)] + [(len(depth), f"`{statistics[int(feature)]}` {sign} {float(cut)!r}D")]
            paths.add(" AND ".join(sorted({condition for _, condition in path})))
    return paths


def fit_rule_ensemble(
    labelled: DataFrame, statistics: list[str], trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 0
) -> RuleEnsemble:
    """Fit on rows with ``label`` 0 or 1; rows without one, or with a null statistic, are left out.

    With labels of one kind only, the score is that label's share of a row
    more of each kind.
    """
    rows = labelled.where("label IN (0, 1)").select(F.col("label").cast("double"), *(F.col(s).cast("double").alias(s) for s in statistics))
    rows = materialized(rows.dropna().coalesce(8), "rule-ensemble")
    ones, zeros = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not ones or not zeros:
        return RuleEnsemble(float(ones > 0) - float(zeros > 0), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    grown = forest.fit(VectorAssembler(inputCols=statistics, outputCol="features").transform(rows))
    rules = sorted(tree_paths(grown.toDebugString, statistics))
    if not rules:
        return RuleEnsemble(float(ones > zeros), {})
    held = rows.select("label", *(F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=50, standardization=False).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)
