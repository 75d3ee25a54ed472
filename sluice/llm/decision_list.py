"""Learned quality rules: an ordered list of threshold conditions over text statistics.

Sequential covering finds one rule at a time. A rule is grown condition by condition on two
thirds of the labelled rows not yet covered, by information gain, and pruned on the remaining
third. Rules are added while they are precise enough, and the finished list is a plain Spark
``CASE`` expression, so applying it costs no Python and no shuffle. The labelled rows are a
bounded sample; everything else covers all rows.

Defined results: with no labelled rows, or none of the rejected class, the list is empty and
every row is kept. A null measure fulfils no condition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self, measures: dict[str, Column]) -> Column:
        value = measures[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.measure]
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a row that fulfils all conditions of one is rejected by it."""

    rules: tuple[tuple[Condition, ...], ...]

    def rule_number(self, measures: dict[str, Column]) -> Column:
        """The 1-based number of the first rule that rejects the row, null if none does."""
        found = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            holds = F.lit(True)
            for condition in rule:
                holds = holds & condition.column(measures)
            found = F.when(holds, F.lit(number)).otherwise(found)
        return found

    def describe(self) -> list[str]:
        return [
            " and ".join(f"{c.measure} {'>' if c.above else '<='} {c.threshold:.6g}" for c in rule)
            for rule in self.rules
        ]


def _gain(bad: np.ndarray, good: np.ndarray, bad_before: int, good_before: int) -> np.ndarray:
    before = np.log2(bad_before / (bad_before + good_before))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(bad > 0, bad * (np.log2(bad / (bad + good)) - before), -np.inf)


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray, cuts: int) -> tuple[float, Condition | None]:
    best: tuple[float, Condition | None] = (0.0, None)
    n_bad, n_good = int(bad.sum()), int((~bad).sum())
    for name, values in rows.items():
        levels = np.unique(np.quantile(values, np.linspace(0, 1, cuts + 1)))
        if len(levels) < 2:
            continue
        thresholds = (levels[:-1] + levels[1:]) / 2
        slot = np.searchsorted(thresholds, values, "left")
        below_bad = np.cumsum(np.bincount(slot[bad], minlength=len(levels)))[:-1]
        below_good = np.cumsum(np.bincount(slot[~bad], minlength=len(levels)))[:-1]
        for above, b, g in ((False, below_bad, below_good), (True, n_bad - below_bad, n_good - below_good)):
            gains = _gain(b, g, n_bad, n_good)
            k = int(np.argmax(gains))
            if gains[k] > best[0] + 1e-9:
                best = (float(gains[k]), Condition(name, above, float(thresholds[k])))
    return best


def _covered(rule: list[Condition], rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def learn_decision_list(
    labelled: DataFrame,
    measures: list[str],
    label: str,
    *,
    min_precision: float = 0.9,
    min_rows: int = 5,
    max_conditions: int = 4,
    cuts: int = 64,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that reject rows labelled 0.

    ``labelled`` is a bounded sample (it is read into the driver): numeric ``measures`` and a
    0/1 ``label``. A rule must reject at least ``min_rows`` bad rows and be right for
    ``min_precision`` of the rows it covers, both while growing and on the rows for pruning.
    """
    table = labelled.select(*measures, F.col(label).cast("int").alias("label_")).dropna().toPandas()
    bad = table["label_"].to_numpy() == 0
    rows = {m: table[m].to_numpy(dtype=float) for m in measures}
    # A fixed order before the split, so that the rules do not depend on the order of arrival.
    order = np.lexsort([bad, *rows.values()])
    bad, rows = bad[order], {m: v[order] for m, v in rows.items()}
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    found: list[tuple[Condition, ...]] = []
    while (left & growing & bad).sum() >= min_rows:
        part = left & growing
        grow, grow_bad = {m: v[part] for m, v in rows.items()}, bad[part]
        rule: list[Condition] = []
        held = np.ones(len(grow_bad), bool)
        while len(rule) < max_conditions and not grow_bad[held].all():
            _, condition = _best_condition({m: v[held] for m, v in grow.items()}, grow_bad[held], cuts)
            if condition is None:
                break
            rule.append(condition)
            held = _covered(rule, grow, len(grow_bad))
        part = left & ~growing
        prune, prune_bad = {m: v[part] for m, v in rows.items()}, bad[part]

        def worth(size: int) -> float:
            hit = _covered(rule[:size], prune, len(prune_bad))
            b, g = int(prune_bad[hit].sum()), int((~prune_bad[hit]).sum())
            return (b - g) / (b + g + 1)

        if rule:
            rule = rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]
        held = _covered(rule, rows, len(bad)) & left
        n_bad = int((held & bad).sum())
        on_prune = held & ~growing
        precise = n_bad >= min_precision * held.sum() and (on_prune & bad).sum() >= min_precision * on_prune.sum()
        if not rule or n_bad < min_rows or not precise:
            break
        found.append(tuple(rule))
        left &= ~held
    return DecisionList(tuple(found))
