"""Player metrics as projections over counter columns.

Two presets exist.  ``corrected`` (the default) reads an outcome tag wherever
it sits and keeps every active player, with a metric null when its denominator
is 0.  ``as_written`` applies the legacy rules of the streaming job: a duel's outcome
is decided by its first tag only, and inner joins drop players that lack an
on-target shot or an accurate free kick.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions import r5

CORRECTED = "corrected"
AS_WRITTEN = "as_written"
PRESETS = (CORRECTED, AS_WRITTEN)


def _ratio(numerator: Column, denominator: Column) -> Column:
    return r5(F.try_divide(numerator.cast("double"), denominator.cast("double")))


def pass_accuracy(key_weight: float = 2.0) -> Column:
    """(accurate normal + w * accurate key) / (normal + w * key), rounded."""
    c = F.col
    normal = c("passes") - c("key_passes")
    accurate_normal = c("accurate_normal_passes")
    if key_weight == 2.0:
        numerator = accurate_normal + F.lit(2) * c("accurate_key_passes")
        denominator = normal + F.lit(2) * c("key_passes")
    else:
        numerator = accurate_normal + F.lit(key_weight) * c("accurate_key_passes")
        denominator = normal + F.lit(key_weight) * c("key_passes")
    return _ratio(numerator, denominator)


def duel_effectiveness(preset: str = CORRECTED, neutral_weight: float = 0.5) -> Column:
    """(won + 0.5 * neutral) / duels, rounded; as written reads the first tag."""
    c = F.col
    suffix = "_first" if preset == AS_WRITTEN else ""
    won = c("duels_won" + suffix)
    neutral = c("duels_neutral" + suffix)
    return _ratio(won + F.lit(neutral_weight) * neutral, c("duels"))


def shot_effectiveness(on_target_weight: float = 0.5) -> Column:
    """(goals + 0.5 * (on target - goals)) / shots, rounded."""
    c = F.col
    goals = c("shot_goals")
    return _ratio(goals + F.lit(on_target_weight) * (c("shots_on_target") - goals), c("shots"))


def free_kick_effectiveness() -> Column:
    """(accurate + scored penalties) / (accurate + inaccurate), rounded.

    A scored penalty counts in the numerator twice on purpose, so the value
    lies in [0, 2].
    """
    c = F.col
    accurate = c("free_kicks_accurate")
    return _ratio(accurate + c("penalty_goals"), accurate + c("free_kicks_inaccurate"))


def has_metric_row(metric: str, preset: str = CORRECTED) -> Column:
    """Whether a key gets a row in a single-metric report of that preset."""
    c = F.col
    if metric == "pass_accuracy":
        return c("passes") > 0
    if metric == "duel_effectiveness":
        return c("duels") > 0
    if metric == "shot_effectiveness":
        return (c("shots_on_target") if preset == AS_WRITTEN else c("shots")) > 0
    if metric == "free_kick_effectiveness":
        if preset == AS_WRITTEN:
            return c("free_kicks_accurate") > 0
        return (c("free_kicks_accurate") + c("free_kicks_inaccurate")) > 0
    raise ValueError(f"unknown metric {metric}")


def metric_column(metric: str, preset: str = CORRECTED) -> Column:
    """The named metric as a column of the given preset."""
    if metric == "pass_accuracy":
        return pass_accuracy()
    if metric == "duel_effectiveness":
        return duel_effectiveness(preset)
    if metric == "shot_effectiveness":
        return shot_effectiveness()
    if metric == "free_kick_effectiveness":
        return free_kick_effectiveness()
    raise ValueError(f"unknown metric {metric}")


METRICS = ("pass_accuracy", "duel_effectiveness", "shot_effectiveness", "free_kick_effectiveness")
