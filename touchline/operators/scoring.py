"""Contribution, performance and normalised contribution.

Every column here is a projection over one row of counters, so a whole player
scorecard is one aggregate plus one projection: no joins between metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import r5
from touchline.operators.metrics import (
    AS_WRITTEN,
    CORRECTED,
    duel_effectiveness,
    free_kick_effectiveness,
    pass_accuracy,
    shot_effectiveness,
)

# Performance penalties: share of contribution lost per foul and per own goal.
FOUL_WEIGHT = 0.005
OWN_GOAL_WEIGHT = 0.05


def contribution(preset: str = CORRECTED) -> Column:
    """Combined contribution from the metric columns of the same row.

    corrected:  r5((r5(r5(m1 + m2) + m3) + m4) / 4), nulls taken as 0.
    as_written: r5((r5(m1 + m2) + m3) / 4), three metrics over four; callers
    keep only keys with a pass, a duel and an on-target shot.
    """
    c = F.col
    m1, m2, m3 = c("pass_accuracy"), c("duel_effectiveness"), c("shot_effectiveness")
    if preset == AS_WRITTEN:
        return r5((r5(m1 + m2) + m3) / F.lit(4.0))
    zero = F.lit(0.0)
    m4 = c("free_kick_effectiveness")
    first = r5(F.coalesce(m1, zero) + F.coalesce(m2, zero))
    second = r5(first + F.coalesce(m3, zero))
    return r5((second + F.coalesce(m4, zero)) / F.lit(4.0))


def performance(preset: str = CORRECTED) -> Column:
    """Contribution less 0.5% per foul and 5% per own goal; not rounded.

    The as-written job applies both weights to own goals (which its own-goal
    test never finds), so there performance equals contribution.
    """
    c = F.col
    contrib, fouls, own = c("contribution"), c("fouls"), c("own_goals")
    if preset == AS_WRITTEN:
        penalty = F.lit(FOUL_WEIGHT) * own + F.lit(OWN_GOAL_WEIGHT) * own
    else:
        penalty = F.lit(FOUL_WEIGHT) * fouls + F.lit(OWN_GOAL_WEIGHT) * own
    return contrib - penalty * contrib


def positive_zero(col: Column) -> Column:
    """Write -0.0 as 0.0 (it arises from 0 times a negative factor)."""
    return F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)


def normalised_contribution() -> Column:
    """Contribution times the playing-time factor, 1.0 when off the sheet."""
    return positive_zero(F.col("contribution") * F.coalesce(F.col("factor"), F.lit(1.0)))


def with_metrics(counters: DataFrame, preset: str = CORRECTED) -> DataFrame:
    """Add the four metrics to a counters frame."""
    return counters.withColumns(
        {
            "pass_accuracy": pass_accuracy(),
            "duel_effectiveness": duel_effectiveness(preset),
            "shot_effectiveness": shot_effectiveness(),
            "free_kick_effectiveness": free_kick_effectiveness(),
        }
    )


def with_scores(counters: DataFrame, preset: str = CORRECTED) -> DataFrame:
    """Add the metrics, discipline-adjusted performance and contribution.

    For the as-written preset only keys with at least one pass, one duel and
    one on-target shot keep a row (the legacy rules join the three metrics),
    and own goals are 0 because the legacy own-goal test never matches.
    """
    scored = with_metrics(counters, preset)
    if preset == AS_WRITTEN:
        scored = scored.where(
            (F.col("passes") > 0) & (F.col("duels") > 0) & (F.col("shots_on_target") > 0)
        ).withColumn("own_goals", F.lit(0).cast("long"))
    return scored.withColumn("contribution", contribution(preset)).withColumn("performance", performance(preset))
