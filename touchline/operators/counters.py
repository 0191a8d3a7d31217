"""Per-event flags and the conditional counts every player metric is built on.

All metrics are ratios of conditional counts, so one ``groupBy().agg()`` of
``count_if`` columns replaces a keyed reduction and a join per counter.  Spark
runs it as a partial aggregate on each input partition and a final aggregate
after a single shuffle on the grouping key, so even a key holding a third of
all rows (for example player 0, the "no player" id) is combined map-side
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.tags import (
    ACCURATE,
    DUEL,
    DUEL_NEUTRAL,
    DUEL_WON,
    FOUL,
    FREE_KICK,
    GOAL,
    INACCURATE,
    KEY_PASS,
    OWN_GOAL,
    PASS,
    PENALTY,
    SHOT,
    first_tag_is,
    has_tag,
)

MATCH_PLAYER = ("match_id", "player_id")

# Counter columns, in the order reports list them.
COUNTERS = (
    "events",
    "passes",
    "key_passes",
    "accurate_normal_passes",
    "accurate_key_passes",
    "inaccurate_passes",
    "duels",
    "duels_won",
    "duels_neutral",
    "shots",
    "shots_on_target",
    "shots_off_target",
    "shot_goals",
    "free_kicks_accurate",
    "free_kicks_inaccurate",
    "penalty_goals",
    "fouls",
    "own_goals",
)

# Extra counters for the first-tag duel rule of the as-written preset.
FIRST_TAG_COUNTERS = ("duels_won_first", "duels_neutral_first")


def _code(n: int) -> Column:
    return F.coalesce(F.col("event_code") == F.lit(n), F.lit(False))


def flag_columns(ids: Column | None = None) -> dict[str, Column]:
    """Boolean flags of one event row, keyed by name; none is ever null."""
    ids = F.col("tag_ids") if ids is None else ids
    accurate = has_tag(ids, ACCURATE)
    inaccurate = has_tag(ids, INACCURATE)
    key = has_tag(ids, KEY_PASS)
    goal = has_tag(ids, GOAL)
    penalty = F.coalesce(F.col("sub_event_code") == F.lit(PENALTY), F.lit(False))
    shot_on_target = _code(SHOT) & accurate
    return {
        "pass": _code(PASS),
        "key_pass": _code(PASS) & key,
        "accurate_normal_pass": _code(PASS) & ~key & accurate,
        "accurate_key_pass": _code(PASS) & key & accurate,
        "inaccurate_pass": _code(PASS) & inaccurate,
        "accurate": accurate,
        "inaccurate": inaccurate,
        "duel": _code(DUEL),
        "duel_won": _code(DUEL) & has_tag(ids, DUEL_WON),
        "duel_neutral": _code(DUEL) & has_tag(ids, DUEL_NEUTRAL),
        "duel_won_first": _code(DUEL) & first_tag_is(ids, DUEL_WON),
        "duel_neutral_first": _code(DUEL) & first_tag_is(ids, DUEL_NEUTRAL),
        "shot": _code(SHOT),
        "shot_on_target": shot_on_target,
        "shot_off_target": _code(SHOT) & inaccurate,
        "shot_goal": shot_on_target & goal,
        "free_kick_accurate": _code(FREE_KICK) & accurate,
        "free_kick_inaccurate": _code(FREE_KICK) & inaccurate,
        "penalty_goal": _code(FREE_KICK) & penalty & accurate & goal,
        "foul": _code(FOUL),
        "own_goal": has_tag(ids, OWN_GOAL),
    }


# Which flag each counter counts; ``events`` counts every row.
_COUNTER_FLAG = {
    "passes": "pass",
    "key_passes": "key_pass",
    "accurate_normal_passes": "accurate_normal_pass",
    "accurate_key_passes": "accurate_key_pass",
    "inaccurate_passes": "inaccurate_pass",
    "duels": "duel",
    "duels_won": "duel_won",
    "duels_neutral": "duel_neutral",
    "duels_won_first": "duel_won_first",
    "duels_neutral_first": "duel_neutral_first",
    "shots": "shot",
    "shots_on_target": "shot_on_target",
    "shots_off_target": "shot_off_target",
    "shot_goals": "shot_goal",
    "free_kicks_accurate": "free_kick_accurate",
    "free_kicks_inaccurate": "free_kick_inaccurate",
    "penalty_goals": "penalty_goal",
    "fouls": "foul",
    "own_goals": "own_goal",
}

ALL_COUNTERS = COUNTERS + FIRST_TAG_COUNTERS


def counter_aggregates(names: Sequence[str] = ALL_COUNTERS, ids: Column | None = None) -> list[Column]:
    """Aggregate expressions for the named counters over event rows."""
    flags = flag_columns(ids)
    out = []
    for name in names:
        if name == "events":
            out.append(F.count(F.lit(1)).alias("events"))
        else:
            out.append(F.count_if(flags[_COUNTER_FLAG[name]]).alias(name))
    return out


def player_counters(events: DataFrame, by: Sequence[str] = MATCH_PLAYER, names: Sequence[str] = ALL_COUNTERS) -> DataFrame:
    """Conditional event counts per ``by`` key (one shuffle on that key).

    ``events`` needs ``event_code``, ``sub_event_code`` and ``tag_ids``.
    """
    return events.groupBy(*by).agg(*counter_aggregates(names))


def sum_counters(counters: DataFrame, by: Sequence[str], names: Sequence[str] = ALL_COUNTERS) -> DataFrame:
    """Roll counters up to a coarser key; counts are additive."""
    return counters.groupBy(*by).agg(*[F.sum(n).alias(n) for n in names])
