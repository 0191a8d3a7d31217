"""How likely a shot is to score from where it was taken: logistic regression by maximum likelihood."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The goal attacked lies in the middle of the line at x 100.
GOAL_X, GOAL_Y = 100, 50
MOST_STEPS = 50


def shot_place() -> tuple[Column, Column]:
    """Distance to the goal line and from the pitch's long axis, by the first of ``positions``."""
    start = F.get("positions", 0)
    return (F.lit(GOAL_X) - start["x"]).cast("double"), F.abs(start["y"] - F.lit(GOAL_Y)).cast("double")


@dataclass
class ShotModel:
    """Log-odds of a goal: ``base + depth_weight * depth + offset_weight * offset``."""

    base: float
    depth_weight: float
    offset_weight: float

    def chance(self, depth: Column, offset: Column) -> Column:
        return 1 / (1 + F.exp(-(self.base + self.depth_weight * depth + self.offset_weight * offset)))


def fit(shots: DataFrame) -> ShotModel | None:
    """The model that makes the outcomes of ``shots`` (``depth``, ``offset``, ``is_goal``) most likely.

    Shots are counted by place first.  Each Newton step then sums likelihood, gradient and Hessian
    over the places in one aggregate, and is halved while it makes the outcomes less likely.
    Returns None if no finite weights are best: without shots, if all or none scored, or if a line
    divides goals from misses.
    """
    places = shots.groupBy("depth", "offset").agg(F.count("*").alias("n"), F.count_if("is_goal").alias("goals")).persist()
    n, goals = places.agg(F.sum("n"), F.sum("goals")).first()
    if not n or goals in (0, n):
        places.unpersist()
        return None
    names = ("one", "depth", "offset")
    weights, step, before = np.array([math.log(goals / (n - goals)), 0.0, 0.0]), np.zeros(3), -math.inf
    found = None
    for _ in range(MOST_STEPS):
        log_odds = sum((F.col(c) * float(w) for c, w in zip(names, weights)), F.lit(0.0))
        chance = 1 / (1 + F.exp(-F.col("z")))
        # log(1 + exp(z)) without overflow
        likelihood = F.col("goals") * F.col("z") - F.col("n") * (F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))))
        pairs = [(i, j) for i in range(3) for j in range(i, 3)]
        sums = places.withColumn("one", F.lit(1.0)).withColumn("z", log_odds).withColumn("p", chance).agg(
            F.sum(likelihood),
            *(F.sum(F.col(c) * (F.col("goals") - F.col("n") * F.col("p"))) for c in names),
            *(F.sum(F.col(names[i]) * F.col(names[j]) * F.col("n") * F.col("p") * (1 - F.col("p"))) for i, j in pairs),
        ).first()
        if sums[0] < before - 1e-9 * abs(before):
            step = step / 2
            weights = weights - step
            continue
        before, hessian = sums[0], np.zeros((3, 3))
        for (i, j), value in zip(pairs, sums[4:]):
            hessian[i, j] = hessian[j, i] = value
        # Shots on one line or in one place leave several best weights; this takes the shortest step to one.
        step = np.linalg.lstsq(hessian, np.array(sums[1:4]), rcond=1e-12)[0]
        weights = weights + step
        if np.abs(step * [1, 100, 50]).max() < 1e-9:
            found = ShotModel(*map(float, weights))
            break
    places.unpersist()
    return found
