"""Player scores per match from the event archive.

Every job here derives from one aggregate of conditional counts per
(match_id, player_id) (``player_counters``), followed by projections.  The
flagship ``match_scorecard`` adds the playing-time factor from the first team
sheet with one left join on (match_id, player_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.operators.counters import COUNTERS, flag_columns, player_counters
from touchline.operators.metrics import AS_WRITTEN, CORRECTED, has_metric_row, metric_column
from touchline.operators.roster import first_entries
from touchline.operators.scoring import normalised_contribution, with_scores
from touchline.plans.sqltext import (
    DUEL_FIRST_TAG,
    counters_cte,
    metrics_cte,
    roster_cte,
)
from touchline.sinks.tables import write_table
from touchline.session import new_workspace
from touchline.sources.archive import first_sheets, match_events, read_table, scored_events

KEY = ["match_id", "player_id"]


def counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All counters per (match_id, player_id), rows with a match only."""
    return player_counters(scored_events(spark, data_dir))


def scores(spark: SparkSession, data_dir: str, preset: str = CORRECTED) -> DataFrame:
    """Counters, metrics, contribution and performance per match and player."""
    return with_scores(counters(spark, data_dir), preset)


# --- flags and counters -------------------------------------------------------

_FLAG_OUTPUT = (
    "key_pass", "accurate", "inaccurate", "duel_won", "duel_neutral", "duel_won_first",
    "duel_neutral_first", "shot_on_target", "shot_goal", "penalty_goal", "foul", "own_goal",
)


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived event row, the boolean flags the metrics count."""
    events = match_events(spark, data_dir)
    flags = flag_columns()
    return events.select("id", "match_id", "player_id", "event_code", *[flags[f].alias(f) for f in _FLAG_OUTPUT])


def player_counters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and player, every conditional count the metrics use."""
    return counters(spark, data_dir).select(*KEY, *COUNTERS)


# --- single metrics -----------------------------------------------------------


def _metric_report(spark: SparkSession, data_dir: str, metric: str, preset: str) -> DataFrame:
    return (
        counters(spark, data_dir)
        .where(has_metric_row(metric, preset))
        .select(*KEY, metric_column(metric, preset).alias(metric))
    )


def pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass accuracy per match and player, key passes weighted double."""
    return _metric_report(spark, data_dir, "pass_accuracy", CORRECTED)


def duel_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duel effectiveness: won plus half the neutral duels, over all duels."""
    return _metric_report(spark, data_dir, "duel_effectiveness", CORRECTED)


def duel_effectiveness_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duel effectiveness where only a duel's first tag decides the outcome."""
    return _metric_report(spark, data_dir, "duel_effectiveness", AS_WRITTEN)


def shot_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shot effectiveness: goals 1, other on-target shots 0.5, over shots."""
    return _metric_report(spark, data_dir, "shot_effectiveness", CORRECTED)


def shot_effectiveness_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shot effectiveness only for players with an on-target shot."""
    return _metric_report(spark, data_dir, "shot_effectiveness", AS_WRITTEN)


def free_kick_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-kick effectiveness: accurate kicks plus scored penalties."""
    return _metric_report(spark, data_dir, "free_kick_effectiveness", CORRECTED)


def free_kick_effectiveness_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-kick effectiveness only for players with an accurate free kick."""
    return _metric_report(spark, data_dir, "free_kick_effectiveness", AS_WRITTEN)


# --- discipline, contribution, performance -----------------------------------


def discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fouls and own goals per match and player."""
    return counters(spark, data_dir).select(*KEY, "fouls", "own_goals")


def discipline_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fouls per match and player; own goals 0, as the legacy own-goal test never matches."""
    return counters(spark, data_dir).select(*KEY, "fouls", F.lit(0).cast("long").alias("own_goals"))


_METRIC_COLUMNS = ("pass_accuracy", "duel_effectiveness", "shot_effectiveness", "free_kick_effectiveness")


def contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player contribution per match: four metrics combined over four."""
    return scores(spark, data_dir).select(*KEY, *_METRIC_COLUMNS, "contribution")


def contribution_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three metrics over four, for players with a pass, duel and on-target shot."""
    return scores(spark, data_dir, AS_WRITTEN).select(
        *KEY, "pass_accuracy", "duel_effectiveness", "shot_effectiveness", "contribution"
    )


def performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution reduced by 0.5% per foul and 5% per own goal."""
    return scores(spark, data_dir).select(*KEY, "contribution", "fouls", "own_goals", "performance")


def performance_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy performance: both weights on own goals (always 0), so it equals contribution."""
    return scores(spark, data_dir, AS_WRITTEN).select(*KEY, "contribution", "fouls", "own_goals", "performance")


# --- scorecard with playing-time factors ---------------------------------------


def _with_factor(scored: DataFrame, spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    entries = first_entries(first_sheets(read_table(spark, data_dir, "matches"), ["teams_data"])).select(
        *KEY, "team_id", "squad_role", "factor"
    )
    return scored.join(entries, KEY, how)


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full player scorecard per match (corrected preset), not persisted."""
    joined = _with_factor(scores(spark, data_dir), spark, data_dir)
    return joined.select(
        *KEY,
        "team_id",
        *_METRIC_COLUMNS,
        "fouls",
        "own_goals",
        "contribution",
        "factor",
        normalised_contribution().alias("normalised_contribution"),
        "performance",
    )


def match_scorecard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flagship job: compute the scorecard, write it as a table, return it.

    The table goes to ``output`` or to a fresh folder under the session's
    checkpoint root; the returned frame reads the written table, so later
    actions do not recompute the aggregate.
    """
    path = output or f"{new_workspace(spark, 'match_scorecard')}/scorecard"
    return write_table(scorecard(spark, data_dir), path)


def normalised_contribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution scaled by the playing-time factor (1.0 off the sheet)."""
    joined = _with_factor(scores(spark, data_dir), spark, data_dir)
    return joined.select(*KEY, "contribution", "factor", normalised_contribution().alias("normalised_contribution"))


def normalised_contribution_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-written contribution scaled by the playing-time factor."""
    joined = _with_factor(scores(spark, data_dir, AS_WRITTEN), spark, data_dir)
    return joined.select(*KEY, "contribution", "factor", normalised_contribution().alias("normalised_contribution"))


def contribution_with_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution of rostered players with team, squad role and factor."""
    joined = _with_factor(scores(spark, data_dir), spark, data_dir, how="inner")
    return joined.select(*KEY, "team_id", "squad_role", "factor", "contribution")


def contribution_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` contribution rows in (match_id, player_id) order."""
    head = scores(spark, data_dir).select(*KEY, "contribution").orderBy(*KEY).limit(n)
    rank = F.row_number().over(Window.orderBy(*KEY))
    return head.select(rank.alias("rank"), *KEY, "contribution")


# --- DuckDB reference statements ---------------------------------------------------

_C = counters_cte()
_M = metrics_cte()

PLAYER_COUNTERS_SQL = f"WITH {_C} SELECT match_id, player_id, {', '.join(COUNTERS)} FROM counters"

EVENT_FLAGS_SQL = """
WITH ev AS (SELECT *, coalesce(list_transform(tags, lambda t: t.id), []) AS ids FROM match_events)
SELECT id, match_id, player_id, event_code,
  event_code = 8 AND coalesce(list_contains(ids, 302), false) AS key_pass,
  coalesce(list_contains(ids, 1801), false) AS accurate,
  coalesce(list_contains(ids, 1802), false) AS inaccurate,
  event_code = 1 AND coalesce(list_contains(ids, 703), false) AS duel_won,
  event_code = 1 AND coalesce(list_contains(ids, 702), false) AS duel_neutral,
  event_code = 1 AND coalesce(ids[1] = 703, false) AS duel_won_first,
  event_code = 1 AND coalesce(ids[1] = 702, false) AS duel_neutral_first,
  event_code = 10 AND coalesce(list_contains(ids, 1801), false) AS shot_on_target,
  event_code = 10 AND coalesce(list_contains(ids, 1801), false) AND coalesce(list_contains(ids, 101), false) AS shot_goal,
  event_code = 3 AND coalesce(sub_event_code = 35, false) AND coalesce(list_contains(ids, 1801), false)
    AND coalesce(list_contains(ids, 101), false) AS penalty_goal,
  event_code = 2 AS foul,
  coalesce(list_contains(ids, 102), false) AS own_goal
FROM ev
"""

PASS_ACCURACY_SQL = f"WITH {_C}, {_M} SELECT match_id, player_id, pass_accuracy FROM scores WHERE passes > 0"
DUEL_EFFECTIVENESS_SQL = f"WITH {_C}, {_M} SELECT match_id, player_id, duel_effectiveness FROM scores WHERE duels > 0"
DUEL_EFFECTIVENESS_AS_WRITTEN_SQL = (
    f"WITH {_C} SELECT match_id, player_id, {DUEL_FIRST_TAG} AS duel_effectiveness FROM counters WHERE duels > 0"
)
SHOT_EFFECTIVENESS_SQL = f"WITH {_C}, {_M} SELECT match_id, player_id, shot_effectiveness FROM scores WHERE shots > 0"
SHOT_EFFECTIVENESS_AS_WRITTEN_SQL = (
    f"WITH {_C}, {_M} SELECT match_id, player_id, shot_effectiveness FROM scores WHERE shots_on_target > 0"
)
FREE_KICK_EFFECTIVENESS_SQL = (
    f"WITH {_C}, {_M} SELECT match_id, player_id, free_kick_effectiveness FROM scores "
    "WHERE free_kicks_accurate + free_kicks_inaccurate > 0"
)
FREE_KICK_EFFECTIVENESS_AS_WRITTEN_SQL = (
    f"WITH {_C}, {_M} SELECT match_id, player_id, free_kick_effectiveness FROM scores WHERE free_kicks_accurate > 0"
)
DISCIPLINE_SQL = f"WITH {_C} SELECT match_id, player_id, fouls, own_goals FROM counters"
DISCIPLINE_AS_WRITTEN_SQL = f"WITH {_C} SELECT match_id, player_id, fouls, 0::BIGINT AS own_goals FROM counters"
CONTRIBUTION_SQL = (
    f"WITH {_C}, {_M} SELECT match_id, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness, "
    "free_kick_effectiveness, contribution FROM scores"
)
_AW = f"""
aw AS (
  SELECT match_id, player_id, fouls, pass_accuracy, {DUEL_FIRST_TAG} AS duel_effectiveness, shot_effectiveness
  FROM scores WHERE passes > 0 AND duels > 0 AND shots_on_target > 0
),
aw_scores AS (
  SELECT *, printf('%.5f', (printf('%.5f', pass_accuracy + duel_effectiveness)::DOUBLE + shot_effectiveness) / 4::DOUBLE)::DOUBLE
         AS contribution FROM aw
)"""
CONTRIBUTION_AS_WRITTEN_SQL = (
    f"WITH {_C}, {_M}, {_AW} SELECT match_id, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness, "
    "contribution FROM aw_scores"
)
PERFORMANCE_SQL = f"WITH {_C}, {_M} SELECT match_id, player_id, contribution, fouls, own_goals, performance FROM scores"
PERFORMANCE_AS_WRITTEN_SQL = (
    f"WITH {_C}, {_M}, {_AW} SELECT match_id, player_id, contribution, fouls, 0::BIGINT AS own_goals, "
    "contribution AS performance FROM aw_scores"
)
_R = roster_cte()
_NORMALISED = (
    "CASE WHEN s.contribution * coalesce(f.factor, 1.0::DOUBLE) = 0 THEN 0.0::DOUBLE "
    "ELSE s.contribution * coalesce(f.factor, 1.0::DOUBLE) END"
)
MATCH_SCORECARD_SQL = f"""
WITH {_C}, {_M}, {_R}
SELECT s.match_id, s.player_id, f.team_id, s.pass_accuracy, s.duel_effectiveness, s.shot_effectiveness,
       s.free_kick_effectiveness, s.fouls, s.own_goals, s.contribution, f.factor,
       {_NORMALISED} AS normalised_contribution, s.performance
FROM scores s LEFT JOIN first_entry f USING (match_id, player_id)
"""
NORMALISED_CONTRIBUTION_SQL = f"""
WITH {_C}, {_M}, {_R}
SELECT s.match_id, s.player_id, s.contribution, f.factor, {_NORMALISED} AS normalised_contribution
FROM scores s LEFT JOIN first_entry f USING (match_id, player_id)
"""
NORMALISED_CONTRIBUTION_AS_WRITTEN_SQL = f"""
WITH {_C}, {_M}, {_AW}, {_R}
SELECT s.match_id, s.player_id, s.contribution, f.factor, {_NORMALISED} AS normalised_contribution
FROM aw_scores s LEFT JOIN first_entry f USING (match_id, player_id)
"""
CONTRIBUTION_WITH_TEAM_SQL = f"""
WITH {_C}, {_M}, {_R}
SELECT s.match_id, s.player_id, f.team_id, f.squad_role, f.factor, s.contribution
FROM scores s JOIN first_entry f USING (match_id, player_id)
"""
CONTRIBUTION_PREVIEW_SQL = f"""
WITH {_C}, {_M}
SELECT row_number() OVER (ORDER BY match_id, player_id)::INTEGER AS rank, match_id, player_id, contribution
FROM scores ORDER BY match_id, player_id LIMIT 10
"""
