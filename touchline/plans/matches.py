"""Team reports: the league table and who passes to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions import has_tag, tag_ids
from touchline.functions.tags import PASS
from touchline.sources.archive import first_sheets, read_table

ACCURATE = 1801
_LEAGUE = ("season_id", "competition_id")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of every team per season and competition, from the first received team sheets.

    Matches without exactly two teams and two scores do not count.  Teams equal in points, goal
    difference and goals share a rank.
    """
    sheets = first_sheets(read_table(spark, data_dir, "matches"), ["received_at", *_LEAGUE, "teams_data"])
    teams = sheets.where(F.size("teams_data") == 2).select(*_LEAGUE, F.map_entries("teams_data").alias("teams"))

    def side(own: int, other: int):
        return F.struct(
            F.col("teams")[own]["key"].alias("team_id"),
            F.col("teams")[own]["value"]["score"].cast("long").alias("scored"),
            F.col("teams")[other]["value"]["score"].cast("long").alias("conceded"),
        )

    results = teams.select(*_LEAGUE, F.inline(F.array(side(0, 1), side(1, 0))))
    results = results.where(F.col("scored").isNotNull() & F.col("conceded").isNotNull())
    table = results.groupBy(*_LEAGUE, "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("wins"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("draws"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    ).withColumn("points", 3 * F.col("wins") + F.col("draws"))
    order = Window.partitionBy(*_LEAGUE).orderBy(
        F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for")
    )
    return table.select(
        *_LEAGUE, "team_id", F.rank().over(order).alias("rank"),
        "played", "wins", "draws", "losses", "goals_for", "goals_against", "points",
    )


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed passes between teammates per match: from whom, to whom and how many.

    An accurate pass goes to the player of the very next event of the same half, if that is a
    teammate.  Events delivered twice count once; player 0 stands for nobody.
    """
    event = ["match_id", "id", "player_id", "team_id", "match_period", "event_sec"]
    rows = read_table(spark, data_dir, "match_events").where(
        F.col("match_id").isNotNull() & F.col("team_id").isNotNull() & F.col("event_sec").isNotNull()
    )
    accurate = F.coalesce(F.col("event_code") == PASS, F.lit(False)) & has_tag(tag_ids(F.col("tags")), ACCURATE)
    events = rows.groupBy(*event).agg(F.max(accurate).alias("accurate"))
    half = Window.partitionBy("match_id", "match_period").orderBy("event_sec", "id", "player_id", "team_id")
    links = events.select(
        "match_id", "team_id", "accurate",
        F.col("player_id").alias("from_player"),
        F.lead("player_id").over(half).alias("to_player"),
        F.lead("team_id").over(half).alias("to_team"),
    ).where(
        F.col("accurate") & (F.col("to_team") == F.col("team_id")) & (F.col("from_player") != F.col("to_player"))
        & (F.col("from_player") != 0) & (F.col("to_player") != 0)
    )
    return links.groupBy("match_id", "team_id", "from_player", "to_player").agg(F.count(F.lit(1)).alias("passes"))


# --- DuckDB reference statements ---------------------------------------------------

LEAGUE_TABLE_SQL = """
WITH sheet AS (
  SELECT * FROM matches WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at NULLS LAST) = 1
),
team AS (
  SELECT match_id, season_id, competition_id, unnest(map_entries(teams_data)) AS t
  FROM sheet WHERE cardinality(teams_data) = 2
),
result AS (
  SELECT a.season_id, a.competition_id, a.t.key AS team_id, a.t.value.score AS f, b.t.value.score AS g
  FROM team a JOIN team b ON a.match_id = b.match_id AND a.t.key <> b.t.key
  WHERE a.t.value.score IS NOT NULL AND b.t.value.score IS NOT NULL
),
total AS (
  SELECT season_id, competition_id, team_id, count(*) AS played, count(*) FILTER (f > g) AS wins,
         count(*) FILTER (f = g) AS draws, count(*) FILTER (f < g) AS losses,
         sum(f)::BIGINT AS goals_for, sum(g)::BIGINT AS goals_against
  FROM result GROUP BY ALL
)
SELECT season_id, competition_id, team_id,
       (rank() OVER (PARTITION BY season_id, competition_id
                     ORDER BY 3 * wins + draws DESC, goals_for - goals_against DESC, goals_for DESC))::INTEGER AS rank,
       played, wins, draws, losses, goals_for, goals_against, 3 * wins + draws AS points
FROM total
"""

PASS_NETWORK_SQL = """
WITH event AS (
  SELECT match_id, id, player_id, team_id, match_period, event_sec,
         bool_or(coalesce(event_code = 8 AND list_contains([t.id for t in tags], 1801), false)) AS accurate
  FROM match_events WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND event_sec IS NOT NULL
  GROUP BY ALL
),
following AS (
  SELECT *, lead(player_id) OVER half AS to_player, lead(team_id) OVER half AS to_team FROM event
  WINDOW half AS (PARTITION BY match_id, match_period
                  ORDER BY event_sec, id NULLS FIRST, player_id NULLS FIRST, team_id)
)
SELECT match_id, team_id, player_id AS from_player, to_player, count(*) AS passes
FROM following
WHERE accurate AND to_team = team_id AND player_id <> to_player AND player_id <> 0 AND to_player <> 0
GROUP BY ALL
"""
