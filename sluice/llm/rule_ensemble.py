"""Quality classifier: a sparse, weighted ensemble of rules over text statistics.

A small random forest is fitted to labelled statistics. Every path from a tree's root to a
node is a rule: a conjunction of thresholds. A logistic regression with an L1 penalty then
gives each rule a weight and drops most of them. What remains is compiled to one Spark column
expression, the probability that a text is of good quality.

Defined results: without labelled rows every score is 0.5; with labels of one class only, every
score is that class's smoothed share. A null measure fulfils no rule.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.decision_list import Condition

_NODE = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")

Rule = frozenset[Condition]


def tree_rules(forest: str, measures: list[str]) -> list[Rule]:
    """Every root-to-node path of a printed Spark tree model, without repeats."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in forest.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        if not (node := _NODE.match(line)):
            continue
        depth = len(node[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, Condition(measures[int(node[3])], node[4] == ">", float(node[5]))))
        found.setdefault(_tightest(c for _, c in path))
    return list(found)


def _tightest(conditions) -> Rule:
    kept: dict[tuple[str, bool], float] = {}
    for c in conditions:
        key = (c.measure, c.above)
        pick = max if c.above else min
        kept[key] = pick(kept.get(key, c.threshold), c.threshold)
    return frozenset(Condition(m, above, t) for (m, above), t in kept.items())


def _indicator(rule: Rule, measures: dict[str, Column]) -> Column:
    holds = F.lit(True)
    for condition in sorted(rule, key=lambda c: (c.measure, c.above)):
        holds = holds & condition.column(measures)
    return F.when(holds, F.lit(1.0)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, in log-odds."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, measures: dict[str, Column]) -> Column:
        """The probability of label 1, between 0 and 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + _indicator(rule, measures) * F.lit(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rule_ensemble(
    labelled: DataFrame,
    measures: list[str],
    label: str,
    *,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 1,
) -> RuleEnsemble:
    """Fit the ensemble on ``labelled``: numeric ``measures`` and a 0/1 ``label`` column.

    The rows are read once for each level of the trees and each step of the regression, so
    pass a stored, bounded sample.
    """
    rows = labelled.select(*measures, F.col(label).cast("double").alias("label_")).dropna()
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label_"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble((), math.log((good + 1) / (n - good + 1)))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, seed=seed, labelCol="label_", featuresCol="features_",
        minInstancesPerNode=5, featureSubsetStrategy="0.5",
    ).fit(rows.select("label_", array_to_vector(F.array(*measures)).alias("features_")))
    rules = tree_rules(forest.toDebugString, measures)
    if not rules:
        return RuleEnsemble((), math.log((good + 1) / (n - good + 1)))
    by_name = {m: F.col(m) for m in measures}
    indicators = array_to_vector(F.array(*[_indicator(r, by_name) for r in rules]))
    fit = LogisticRegression(
        elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False, labelCol="label_", featuresCol="features_"
    ).fit(rows.select("label_", indicators.alias("features_")))
    weighted = [(r, float(w)) for r, w in zip(rules, fit.coefficients.toArray(), strict=True) if abs(w) > 1e-6]
    return RuleEnsemble(tuple(weighted), float(fit.intercept))
