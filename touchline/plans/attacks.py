"""Jobs on how attacks run: spells of possession, and the danger that passes lead to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions import has_tag, tag_ids
from touchline.functions.tags import ACCURATE, FREE_KICK, GOAL, PASS, SHOT
from touchline.session import new_workspace
from touchline.sinks.tables import write_table
from touchline.sources.archive import read_table

BALL_ACTION = 7
#: The pitch has so many zones along each side.
ZONES = 10


def possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of possession: consecutive events on the ball by one team in one half.

    Duels, fouls and interruptions do not end a spell.  Events delivered twice count once.
    """
    event = ["match_id", "match_period", "id", "player_id", "team_id", "event_sec"]
    tags, code = tag_ids(F.col("tags")), F.col("event_code")
    rows = read_table(spark, data_dir, "match_events").where(
        code.isin(FREE_KICK, BALL_ACTION, PASS, SHOT) & F.col("match_id").isNotNull() & F.col("team_id").isNotNull() & F.col("event_sec").isNotNull()
    )
    events = rows.groupBy(*event).agg(
        F.max(code == PASS).alias("is_pass"),
        F.max(code == SHOT).alias("is_shot"),
        F.max(code.isin(FREE_KICK, SHOT) & has_tag(tags, ACCURATE) & has_tag(tags, GOAL)).alias("is_goal"),
    )
    half = Window.partitionBy("match_id", "match_period").orderBy("event_sec", "id", "player_id", "team_id")
    taken_over = F.coalesce(F.lag("team_id").over(half) != F.col("team_id"), F.lit(True))
    numbered = events.withColumn("taken_over", taken_over.cast("int")).withColumn(
        "possession", F.sum("taken_over").over(half.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("match_id", "match_period", "possession", "team_id").agg(
        F.min("event_sec").alias("start_sec"), F.max("event_sec").alias("end_sec"), F.count("*").alias("events"),
        F.count_if("is_pass").alias("passes"), F.count_if("is_shot").alias("shots"), F.count_if("is_goal").alias("goals"),
    )


def _zone(place: int) -> Column:
    """The pitch zone of an event's position; null if either coordinate is."""
    position = F.get("positions", place)
    along, across = (F.least(F.greatest(F.floor(position[c] / ZONES), F.lit(0)), F.lit(ZONES - 1)) for c in ("x", "y"))
    # least and greatest skip nulls, so they are ruled out here
    return F.when(position["x"].isNotNull() & position["y"].isNotNull(), (along * ZONES + across).cast("int"))


def zone_values(moves: np.ndarray, goals: np.ndarray, passes: np.ndarray) -> np.ndarray:
    """The chance that play from each zone ends in a goal before the ball is lost.

    From a zone come ``moves``, of which ``goals`` score and ``passes`` (a row for each zone) reach
    other zones.  Zones from which no chain of passes leads to a goal are worth nothing; for
    the others the equations have a single solution.
    """
    live = goals > 0
    while (wider := live | (passes[:, live].sum(axis=1) > 0)).sum() > live.sum():
        live = wider
    values = np.zeros(len(moves))
    values[live] = np.linalg.solve(np.diag(moves[live]) - passes[np.ix_(live, live)], goals[live])
    return values


def pass_threat(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Danger of the zones that each player passed from and to, per match.

    The zones' values are learned from all passes and shots, stored below ``path`` as a table with
    one row for each zone, and read back to value the passes.
    """
    tags, code = tag_ids(F.col("tags")), F.col("event_code")
    moves = read_table(spark, data_dir, "match_events").where(code.isin(PASS, SHOT)).select(
        "match_id", "player_id", (code == PASS).alias("is_pass"), has_tag(tags, ACCURATE).alias("accurate"),
        has_tag(tags, GOAL).alias("goal_tag"), _zone(0).alias("start"), _zone(1).alias("end"),
    ).where("start IS NOT NULL AND (NOT is_pass OR end IS NOT NULL)")

    # One row for each pair of zones at most.
    reached = F.when(F.col("is_pass") & F.col("accurate"), F.col("end"))
    counts = moves.groupBy("start", reached.alias("reached")).agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_pass") & F.col("accurate") & F.col("goal_tag")).alias("goals")
    )
    n, goals, passes = np.zeros(ZONES**2), np.zeros(ZONES**2), np.zeros((ZONES**2, ZONES**2))
    for start, end, count, scored in counts.collect():
        n[start] += count
        goals[start] += scored
        if end is not None:
            passes[start, end] += count
    learned = [(zone, float(value)) for zone, value in enumerate(zone_values(n, goals, passes))]
    stored = write_table(spark.createDataFrame(learned, "zone int, value double"), path or f"{new_workspace(spark, 'pass-threat')}/zones")

    before, after = (F.broadcast(stored.select(F.col("zone").alias(side), F.col("value").alias(f"{side}_value"))) for side in ("start", "end"))
    made = moves.where("is_pass AND match_id IS NOT NULL AND player_id IS NOT NULL")
    return made.join(before, "start").join(after, "end").groupBy("match_id", "player_id").agg(
        F.count("*").alias("passes"), F.sum("start_value").alias("value_before"),
        F.sum(F.when(F.col("accurate"), F.col("end_value")).otherwise(0.0)).alias("value_after"),
    )


# --- DuckDB reference statements ---------------------------------------------------

POSSESSIONS_SQL = """
WITH event AS (
  SELECT match_id, match_period, id, player_id, team_id, event_sec,
         bool_or(event_code = 8) AS is_pass, bool_or(event_code = 10) AS is_shot,
         bool_or(event_code IN (3, 10) AND coalesce(list_has_all([t.id for t in tags], [1801, 101]), false)) AS is_goal
  FROM match_events
  WHERE event_code IN (3, 7, 8, 10) AND match_id IS NOT NULL AND team_id IS NOT NULL AND event_sec IS NOT NULL
  GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(lag(team_id) OVER half <> team_id, true)::INTEGER AS taken_over FROM event
  WINDOW half AS (PARTITION BY match_id, match_period
                  ORDER BY event_sec, id NULLS FIRST, player_id NULLS FIRST, team_id)
),
numbered AS (
  SELECT *, (sum(taken_over) OVER half)::INTEGER AS possession FROM marked
  WINDOW half AS (PARTITION BY match_id, match_period
                  ORDER BY event_sec, id NULLS FIRST, player_id NULLS FIRST, team_id
                  ROWS UNBOUNDED PRECEDING)
)
SELECT match_id, match_period, possession, team_id, min(event_sec) AS start_sec, max(event_sec) AS end_sec,
       count(*) AS events, count(*) FILTER (is_pass) AS passes, count(*) FILTER (is_shot) AS shots,
       count(*) FILTER (is_goal) AS goals
FROM numbered GROUP BY ALL
"""
