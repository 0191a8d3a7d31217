"""Jobs that rate and compare: team strengths, goals while on the pitch, players of a kind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions import has_tag, tag_ids
from touchline.functions.tags import ACCURATE, FREE_KICK, GOAL, OWN_GOAL, SHOT
from touchline.plans.playing import stints
from touchline.plans.rosters import sheets
from touchline.plans.sqltext import roster_cte
from touchline.sources.archive import first_sheets, read_table

#: Players compared at once: a task holds two blocks and their similarities.
BLOCK_PLAYERS = 2048
MOST_SIMILAR = 10


def fit_strengths(fixtures: pa.Table) -> pa.Table:
    """Strengths of one season's teams from its ``fixtures``: ``a``, ``b``, ``n`` matches and ``points`` of ``a``.

    A win is one point, a draw half of one.  Newton steps on the logarithms of the strengths; the
    draw that each team gets against an imaginary team of strength 1 keeps them finite.
    """
    count = fixtures.num_rows
    teams, places = np.unique(np.array(fixtures["a"].to_pylist() + fixtures["b"].to_pylist(), object), return_inverse=True)
    a, b = places[:count], places[count:]
    n, points = fixtures["n"].to_numpy().astype(float), fixtures["points"].to_numpy()
    met, won = np.zeros((len(teams), len(teams))), np.full(len(teams), 0.5)
    np.add.at(met, (np.concatenate([a, b]), np.concatenate([b, a])), np.concatenate([n, n]))
    np.add.at(won, np.concatenate([a, b]), np.concatenate([points, n - points]))

    def likelihood(x: np.ndarray) -> float:
        return won @ x - (met * np.logaddexp(x[:, None], x)).sum() / 2 - np.logaddexp(x, 0).sum()

    logs = np.zeros(len(teams))
    for _ in range(100):
        chance, against_one = 1 / (1 + np.exp(logs - logs[:, None])), 1 / (1 + np.exp(-logs))
        missing = won - (met * chance).sum(axis=1) - against_one
        if np.abs(missing).max() < 1e-11 * met.sum():
            break
        bend = met * chance * (1 - chance)
        step = np.linalg.solve(np.diag(bend.sum(axis=1) + against_one * (1 - against_one)) - bend, missing)
        before = likelihood(logs)
        while likelihood(logs + step) < before - 1e-9 * abs(before):
            step /= 2
        logs = logs + step
    season = pa.array([fixtures["season_id"][0].as_py()] * len(teams), pa.int64())
    played = pa.array(met.sum(axis=1).astype(np.int64))
    return pa.table({"season_id": season, "team_id": pa.array(teams, pa.string()), "played": played, "strength": np.exp(logs)})


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of every team per season, by its results and the strength of its opponents.

    A team of strength s takes s / (s + t) of a win from one of strength t on average.  Results are
    counted per pair of opponents first, so a season's task grows with its fixtures and not with
    what was recorded of them.
    """
    first = first_sheets(read_table(spark, data_dir, "matches"), ["received_at", "season_id", "teams_data"])
    teams = first.where(F.size("teams_data") == 2).select(F.col("season_id").cast("long"), F.map_entries("teams_data").alias("teams"))
    a, b = (F.col("teams")[i] for i in (0, 1))
    lead = F.signum((a["value"]["score"] - b["value"]["score"]).cast("double"))
    results = teams.select("season_id", a["key"].alias("a"), b["key"].alias("b"), ((lead + 1) / 2).alias("points")).where("points IS NOT NULL")
    fixtures = results.groupBy("season_id", "a", "b").agg(F.count("*").alias("n"), F.sum("points").alias("points"))
    return fixtures.groupBy("season_id").applyInArrow(fit_strengths, "season_id long, team_id string, played long, strength double")


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals that each player's team scored and conceded while they were on the pitch.

    Stoppage time of the first half counts as its last minute.  Goals delivered twice count once.
    """
    rows = read_table(spark, data_dir, "match_events")
    tags, event = tag_ids(F.col("tags")), ["match_id", "id", "team_id", "match_period", "event_sec"]
    is_goal = F.coalesce(F.col("event_code").isin(SHOT, FREE_KICK), F.lit(False)) & has_tag(tags, ACCURATE) & has_tag(tags, GOAL)
    scored = rows.select(*event, is_goal.alias("goal"), has_tag(tags, OWN_GOAL).alias("own_goal")).where("goal OR own_goal")
    scored = scored.dropna(subset=event).groupBy(*event).agg(F.max("goal").alias("goal"), F.max("own_goal").alias("own_goal"))
    minute = F.when(F.col("match_period") == "1H", F.least(F.col("event_sec") / 60, F.lit(45.0))).when(
        F.col("match_period") == "2H", 45 + F.col("event_sec") / 60
    )
    goals = scored.select("match_id", F.col("team_id").cast("string").alias("by"), minute.alias("minute"), "goal", "own_goal")

    played = stints(sheets(spark, data_dir)).where("went_off IS NULL OR start < went_off")
    played = played.join(rows.select("match_id").distinct(), "match_id", "left_semi")
    seen = goals.withColumnRenamed("match_id", "in_match")
    during = (F.col("match_id") == F.col("in_match")) & (F.col("minute") >= F.col("start")) & (
        F.col("went_off").isNull() | (F.col("minute") < F.col("went_off"))
    )
    ours = F.col("by") == F.col("team_id")
    per_match = played.join(seen, during, "left").groupBy("match_id", "player_id").agg(
        (F.count_if(ours & F.col("goal")) + F.count_if(~ours & F.col("own_goal"))).alias("goals_for"),
        (F.count_if(~ours & F.col("goal")) + F.count_if(ours & F.col("own_goal"))).alias("goals_against"),
    )
    return per_match.groupBy("player_id").agg(
        F.count("*").alias("matches"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against")
    )


def _most_similar(own: pa.Table, others: pa.Table) -> pa.Table:
    """The most similar ones of ``others`` for each player of ``own``, from the roots of their shares of each kind."""
    others = others.sort_by("player_id")  # of equal ones the first stay
    tables = own, others
    kinds = np.unique(np.concatenate([t["kinds"].combine_chunks().flatten().to_numpy(zero_copy_only=False) for t in tables]).astype(str))
    sides = []
    for table in tables:
        rows = np.repeat(np.arange(len(table)), [len(x) for x in table["kinds"]])
        side = np.zeros((len(table), len(kinds)))
        names = table["kinds"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(str)
        side[rows, np.searchsorted(kinds, names)] = table["roots"].combine_chunks().flatten().to_numpy()
        sides.append(side)
    similarity = np.round(sides[0] @ sides[1].T, 6)
    ids, other_ids = (t["player_id"].to_numpy() for t in tables)
    similarity[ids[:, None] == other_ids] = -1
    best = np.argsort(-similarity, axis=1, kind="stable")[:, :MOST_SIMILAR]
    values = np.take_along_axis(similarity, best, axis=1)
    found = values >= 0
    return pa.table({"player_id": np.repeat(ids, found.sum(axis=1)), "similar_player_id": other_ids[best[found]], "similarity": values[found]})


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players who play most like each player, by their shares of each kind of event.

    Players are compared in blocks, and each pair of blocks keeps only its best ten per player.
    """
    rows = read_table(spark, data_dir, "match_events").where("player_id <> 0")
    kind = F.concat_ws("/", *(F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("event_code", "sub_event_code")))
    counts = rows.groupBy("player_id", kind.alias("kind")).agg(F.count("*").alias("n"))
    profiles = counts.groupBy("player_id").agg(F.sum("n").alias("total"), F.collect_list(F.struct("kind", "n")).alias("counts"))
    roots = F.transform("counts", lambda c: F.sqrt(c["n"] / F.col("total")))
    profiles = profiles.select("player_id", F.col("counts.kind").alias("kinds"), roots.alias("roots"))
    blocks = -(-rows.select(F.approx_count_distinct("player_id")).first()[0] // BLOCK_PLAYERS) or 1
    own = F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = profiles.select(own.alias("block"), every.alias("other_block"), "player_id", "kinds", "roots")
    right = profiles.select(every.alias("block"), own.alias("other_block"), "player_id", "kinds", "roots")
    key = ["block", "other_block"]

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            return pa.table({"player_id": pa.array([], pa.int64()), "similar_player_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        return _most_similar(own, others)

    best = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "player_id long, similar_player_id long, similarity double")
    order = Window.partitionBy("player_id").orderBy(F.desc("similarity"), "similar_player_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST_SIMILAR)
    return ranked.select("player_id", "rank", "similar_player_id", "similarity")


# --- DuckDB reference statements ---------------------------------------------------

SIMILAR_PLAYERS_SQL = """
WITH kind AS (
  SELECT player_id, coalesce(event_code::VARCHAR, '-') || '/' || coalesce(sub_event_code::VARCHAR, '-') AS kind, count(*) AS n
  FROM match_events WHERE player_id <> 0 GROUP BY ALL
),
share AS (SELECT player_id, kind, n / sum(n) OVER (PARTITION BY player_id) AS share FROM kind),
common AS (
  SELECT a.player_id, b.player_id AS similar_player_id, sum(sqrt(a.share * b.share)) AS similarity
  FROM share a JOIN share b ON a.kind = b.kind AND a.player_id <> b.player_id GROUP BY ALL
),
player AS (SELECT DISTINCT player_id FROM kind),
pair AS (
  SELECT a.player_id, b.player_id AS similar_player_id, round(coalesce(c.similarity, 0), 6) AS similarity
  FROM player a JOIN player b ON a.player_id <> b.player_id
  LEFT JOIN common c ON c.player_id = a.player_id AND c.similar_player_id = b.player_id
)
SELECT player_id, (row_number() OVER best)::INTEGER AS rank, similar_player_id, similarity FROM pair
WINDOW best AS (PARTITION BY player_id ORDER BY similarity DESC, similar_player_id)
QUALIFY rank <= 10
"""

PLAYER_PLUS_MINUS_SQL = f"""
WITH {roster_cte()},
stint AS (
  SELECT f.match_id, f.player_id, f.team_id,
         CASE WHEN f.squad_role = 'lineup' THEN 0
              ELSE list_min([s.minute for s in t.team.formation.substitutions if s.playerIn = f.player_id AND s.minute IS NOT NULL]) END AS start,
         list_min([s.minute for s in t.team.formation.substitutions if s.playerOut = f.player_id AND s.minute IS NOT NULL]) AS went_off
  FROM first_entry f JOIN teams t ON t.match_id = f.match_id AND t.team_id = f.team_id
  WHERE f.match_id IN (SELECT match_id FROM match_events WHERE match_id IS NOT NULL)
),
scored AS (
  SELECT match_id, team_id::VARCHAR AS team_id,
         CASE match_period WHEN '1H' THEN least(event_sec / 60, 45) WHEN '2H' THEN 45 + event_sec / 60 END AS minute,
         bool_or(coalesce(event_code IN (3, 10) AND list_has_all([t.id for t in tags], [1801, 101]), false)) AS goal,
         bool_or(coalesce(list_contains([t.id for t in tags], 102), false)) AS own_goal
  FROM match_events WHERE id IS NOT NULL AND team_id IS NOT NULL AND event_sec IS NOT NULL
  GROUP BY match_id, id, match_events.team_id, match_period, event_sec
)
SELECT s.player_id, count(DISTINCT s.match_id) AS matches,
       count(*) FILTER (g.goal AND g.team_id = s.team_id) + count(*) FILTER (g.own_goal AND g.team_id <> s.team_id) AS goals_for,
       count(*) FILTER (g.goal AND g.team_id <> s.team_id) + count(*) FILTER (g.own_goal AND g.team_id = s.team_id) AS goals_against
FROM stint s LEFT JOIN scored g
  ON g.match_id = s.match_id AND g.minute >= s.start AND (s.went_off IS NULL OR g.minute < s.went_off)
WHERE s.start IS NOT NULL AND (s.went_off IS NULL OR s.start < s.went_off)
GROUP BY s.player_id
"""
