"""Season and match reports built on the per-match player scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions import tag_ids, utc_day
from touchline.operators.counters import ALL_COUNTERS, counter_aggregates, sum_counters
from touchline.operators.register import current_register, normalised_role, profile_seed
from touchline.operators.scoring import with_scores
from touchline.plans.scores import scores
from touchline.plans.sqltext import counters_cte, metrics_cte
from touchline.sources.archive import first_sheets, read_table

KEY = ["match_id", "player_id"]
_METRICS = ("pass_accuracy", "duel_effectiveness", "shot_effectiveness", "free_kick_effectiveness")


def team_match_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and team, the players' summed contribution and performance.

    A player's team in a match is the most frequent non-null team_id of their
    events (smallest on a tie), found by ``mode`` in the same aggregate as the
    counters, so no second pass over the events is needed.
    """
    events = read_table(spark, data_dir, "match_events").where(F.col("match_id").isNotNull())
    events = events.withColumn("tag_ids", tag_ids(F.col("tags")))
    counted = events.groupBy(*KEY).agg(*counter_aggregates(), F.mode("team_id", True).alias("team_id"))
    scored = with_scores(counted)
    return scored.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("contribution").alias("total_contribution"),
        F.sum("performance").alias("total_performance"),
    )


def player_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player over the archive: matches, events, goals, discipline, form."""
    return scores(spark, data_dir).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("events").alias("events"),
        F.sum(F.col("shot_goals") + F.col("penalty_goals")).alias("goals"),
        F.sum("fouls").alias("fouls"),
        F.sum("own_goals").alias("own_goals"),
        F.avg("contribution").alias("mean_contribution"),
        F.sum("performance").alias("total_performance"),
    )


def top_performers_per_match(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` best performers of each match (ties broken by player_id).

    The rank filter lets Spark cut each match to its top rows before the
    window's shuffle (a group-limit on the map side).
    """
    order = Window.partitionBy("match_id").orderBy(F.col("performance").desc(), F.col("player_id").asc())
    ranked = scores(spark, data_dir).select("match_id", "player_id", "performance", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= n).select("match_id", "rank", "player_id", "performance")


def rolling_mean(rows: DataFrame, key: str, order: list[str], value: str, size: int) -> DataFrame:
    """Mean of ``value`` over each row and up to ``size - 1`` rows before it.

    Rows are ordered by ``order`` within ``key``.  A plain window partitioned
    by ``key`` would sort all rows of a hot key (player 0 plays every match)
    in one task, so the work is split by (key, UTC day of the first order
    column): each day's rows are windowed on their own, preceded by the
    ``size - 1`` rows that come before the day.  Those are found among the
    last ``size - 1`` rows of each earlier day (a table at most
    ``size - 1`` rows per key and day), so no task ever holds more than one
    key-day plus a few carried rows.  Adds ``window_size`` and ``rolling_mean``.
    """
    back = size - 1
    day = utc_day(F.col(order[0]))
    rows = rows.withColumn("_day", day)
    desc = [F.col(c).desc() for c in order]
    in_day_desc = Window.partitionBy(key, "_day").orderBy(*desc)
    tails = rows.withColumn("_rn", F.row_number().over(in_day_desc)).where(F.col("_rn") <= back)
    by_key = Window.partitionBy(key).orderBy(*order)
    point = F.struct(*order, F.col(value).alias("_v"))
    lags = [F.lag(point, k).over(by_key) for k in range(back, 0, -1)]
    day_first = Window.partitionBy(key, "_day").orderBy(*order)
    carried = (
        tails.withColumn("_prior", F.array(*lags))
        .withColumn("_first", F.row_number().over(day_first) == 1)
        .where(F.col("_first"))
        .select(key, "_day", F.explode(F.filter("_prior", lambda p: p.isNotNull())).alias("p"))
        .select(key, "_day", *[F.col(f"p.{c}").alias(c) for c in order], F.col("p._v").alias(value), F.lit(True).alias("_carried"))
    )
    own = rows.select(key, "_day", *order, value, F.lit(False).alias("_carried"))
    both = own.unionByName(carried)
    frame = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(-back, Window.currentRow)
    result = both.withColumns(
        {
            "window_size": F.count(F.lit(1)).over(frame).cast("int"),
            "rolling_mean": F.avg(value).over(frame),
        }
    )
    return result.where(~F.col("_carried")).drop("_day", "_carried")


def player_form_rolling(spark: SparkSession, data_dir: str, matches_back: int = 5) -> DataFrame:
    """Mean performance over each player's last five matches, kickoff order."""
    kickoff = first_sheets(read_table(spark, data_dir, "matches"), ["date_utc"])
    rows = scores(spark, data_dir).select(*KEY, "performance").join(kickoff, "match_id")
    rolled = rolling_mean(rows, "player_id", ["date_utc", "match_id"], "performance", matches_back)
    return rolled.select(
        "player_id", "match_id", "date_utc", "performance", "window_size", F.col("rolling_mean").alias("form_5")
    )


def role_contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average contribution and performance by role in the current register."""
    register = current_register(read_table(spark, data_dir, "players")).select(
        "player_id", normalised_role(F.col("role")).alias("role")
    )
    rows = scores(spark, data_dir).select("player_id", "contribution", "performance").join(register, "player_id", "left")
    return rows.groupBy("role").agg(
        F.countDistinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("player_matches"),
        F.avg("contribution").alias("mean_contribution"),
        F.avg("performance").alias("mean_performance"),
    )


PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def contribution_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate contribution percentiles per competition.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    even a competition holding most rows is summarised map-side; with
    accuracy 10,000 the rank error is at most 0.01% of the group.
    """
    competition = first_sheets(read_table(spark, data_dir, "matches"), ["competition_id"])
    rows = scores(spark, data_dir).select("match_id", "contribution").join(competition, "match_id", "left")
    q = F.percentile_approx("contribution", list(PERCENTILES), accuracy)
    agg = rows.groupBy("competition_id").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
    names = ("p10", "p25", "p50", "p75", "p90")
    return agg.select("competition_id", "row_count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def daily_active_players_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct players per UTC day of event time.

    HyperLogLog++ sketches merge across partitions, so the distinct count
    needs no shuffle of player ids; 1% relative standard deviation.
    """
    events = read_table(spark, data_dir, "match_events").where(F.col("ts").isNotNull())
    return events.groupBy(utc_day(F.col("ts")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("player_id", rsd).alias("active_players"),
    )


def _player_level(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Counters per (match_id, player_id), null match included, and per player."""
    events = read_table(spark, data_dir, "match_events").withColumn("tag_ids", tag_ids(F.col("tags")))
    per_pair = events.groupBy(*KEY).agg(*counter_aggregates())
    per_player = with_scores(sum_counters(per_pair, ["player_id"], ALL_COUNTERS))
    return per_pair, per_player


def contribution_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-level contribution attached to each match the player is in."""
    per_pair, per_player = _player_level(spark, data_dir)
    pairs = per_pair.where(F.col("match_id").isNotNull()).select("player_id", "match_id")
    return pairs.join(per_player.select("player_id", "contribution"), "player_id").select(
        "player_id", "match_id", "contribution"
    )


def player_contribution_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: the four metrics and contribution over all their events."""
    _, per_player = _player_level(spark, data_dir)
    return per_player.select("player_id", "events", *_METRICS, "contribution")


def registered_player_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered player with matches played and summed contribution."""
    registered = read_table(spark, data_dir, "players").where(F.col("player_id").isNotNull()).select("player_id").distinct()
    totals = scores(spark, data_dir).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("contribution").alias("total_contribution")
    )
    return registered.join(totals, "player_id", "left").select(
        "player_id",
        F.coalesce("matches", F.lit(0).cast("long")).alias("matches"),
        F.coalesce("total_contribution", F.lit(0.0)).alias("total_contribution"),
    )


def player_profile_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered player with a zero starting value, via a SQL view."""
    return profile_seed(spark, read_table(spark, data_dir, "players"))


def events_by_type_and_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per (event type, tag id); untagged rows under tag null."""
    events = read_table(spark, data_dir, "match_events")
    ids = F.array_distinct(F.filter(tag_ids(F.col("tags")), lambda t: t.isNotNull()))
    return (
        events.select("event_code", F.explode_outer(ids).alias("tag_id"))
        .groupBy("event_code", "tag_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def events_with_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived event with kickoff, competition and gameweek of its sheet."""
    events = read_table(spark, data_dir, "match_events").where(F.col("match_id").isNotNull())
    sheet = first_sheets(read_table(spark, data_dir, "matches"), ["date_utc", "competition_id", "gameweek"]).select(
        "match_id", F.lit(True).alias("has_sheet"), "date_utc", "competition_id", "gameweek"
    )
    return events.select("id", "match_id", "player_id", "event_code").join(sheet, "match_id", "left").select(
        "id",
        "match_id",
        "player_id",
        "event_code",
        F.coalesce("has_sheet", F.lit(False)).alias("has_sheet"),
        "date_utc",
        "competition_id",
        "gameweek",
    )


# --- DuckDB reference statements ---------------------------------------------------

_C = counters_cte()
_M = metrics_cte()
_SHEET = """
sheet AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY received_at) AS rn
                 FROM matches WHERE match_id IS NOT NULL) WHERE rn = 1
)"""

TEAM_MATCH_CONTRIBUTION_SQL = f"""
WITH {_C}, {_M},
team_counts AS (
  SELECT match_id, player_id, team_id, count(*) AS n FROM match_events
  WHERE match_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2, 3
),
team AS (
  SELECT match_id, player_id, team_id FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, player_id ORDER BY n DESC, team_id) AS rn FROM team_counts
  ) WHERE rn = 1
)
SELECT s.match_id, t.team_id, count(*)::BIGINT AS players, sum(s.contribution) AS total_contribution,
       sum(s.performance) AS total_performance
FROM scores s LEFT JOIN team t USING (match_id, player_id)
GROUP BY s.match_id, t.team_id
"""

PLAYER_SEASON_TABLE_SQL = f"""
WITH {_C}, {_M}
SELECT player_id, count(*)::BIGINT AS matches, sum(events)::BIGINT AS events,
       sum(shot_goals + penalty_goals)::BIGINT AS goals, sum(fouls)::BIGINT AS fouls,
       sum(own_goals)::BIGINT AS own_goals, avg(contribution) AS mean_contribution,
       sum(performance) AS total_performance
FROM scores GROUP BY player_id
"""

TOP_PERFORMERS_PER_MATCH_SQL = f"""
WITH {_C}, {_M}
SELECT match_id, rank, player_id, performance FROM (
  SELECT match_id, player_id, performance,
         row_number() OVER (PARTITION BY match_id ORDER BY performance DESC, player_id)::INTEGER AS rank
  FROM scores
) WHERE rank <= 3
"""

PLAYER_FORM_ROLLING_SQL = f"""
WITH {_C}, {_M}, {_SHEET}
SELECT s.player_id, s.match_id, sh.date_utc, s.performance,
       count(*) OVER w::INTEGER AS window_size, avg(s.performance) OVER w AS form_5
FROM scores s JOIN sheet sh USING (match_id)
WINDOW w AS (PARTITION BY s.player_id ORDER BY sh.date_utc, s.match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

ROLE_CONTRIBUTION_SUMMARY_SQL = f"""
WITH {_C}, {_M},
reg AS (
  SELECT player_id, lower(trim(role)) AS role FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC) AS rn FROM players
    WHERE player_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT r.role, count(DISTINCT s.player_id)::BIGINT AS players, count(*)::BIGINT AS player_matches,
       avg(s.contribution) AS mean_contribution, avg(s.performance) AS mean_performance
FROM scores s LEFT JOIN reg r USING (player_id)
GROUP BY r.role
"""

_PLAYER_C = counters_cte(where="true", by="match_id, player_id")
_PLAYER_M = metrics_cte(source="per_player")
_PER_PLAYER = """
per_player AS (
  SELECT player_id, sum(events)::BIGINT AS events, sum(passes) AS passes, sum(key_passes) AS key_passes,
    sum(accurate_normal_passes) AS accurate_normal_passes, sum(accurate_key_passes) AS accurate_key_passes,
    sum(duels) AS duels, sum(duels_won) AS duels_won, sum(duels_neutral) AS duels_neutral,
    sum(shots) AS shots, sum(shots_on_target) AS shots_on_target, sum(shot_goals) AS shot_goals,
    sum(free_kicks_accurate) AS free_kicks_accurate, sum(free_kicks_inaccurate) AS free_kicks_inaccurate,
    sum(penalty_goals) AS penalty_goals, sum(fouls) AS fouls, sum(own_goals) AS own_goals
  FROM counters GROUP BY player_id
)"""

CONTRIBUTION_BY_MATCH_SQL = f"""
WITH {_PLAYER_C}, {_PER_PLAYER}, {_PLAYER_M}
SELECT c.player_id, c.match_id, s.contribution
FROM counters c JOIN scores s USING (player_id)
WHERE c.match_id IS NOT NULL
"""

PLAYER_CONTRIBUTION_OVERALL_SQL = f"""
WITH {_PLAYER_C}, {_PER_PLAYER}, {_PLAYER_M}
SELECT player_id, events, pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness, contribution
FROM scores
"""

REGISTERED_PLAYER_CONTRIBUTION_SQL = f"""
WITH {_C}, {_M},
t AS (SELECT player_id, count(*) AS matches, sum(contribution) AS total_contribution FROM scores GROUP BY player_id)
SELECT p.player_id, coalesce(t.matches, 0)::BIGINT AS matches, coalesce(t.total_contribution, 0.0)::DOUBLE AS total_contribution
FROM (SELECT DISTINCT player_id FROM players WHERE player_id IS NOT NULL) p LEFT JOIN t USING (player_id)
"""

PLAYER_PROFILE_SEED_SQL = "SELECT DISTINCT player_id, 0 AS new_col FROM players WHERE player_id IS NOT NULL"

EVENTS_BY_TYPE_AND_TAG_SQL = """
WITH ev AS (
  SELECT event_code, list_distinct(list_filter(coalesce(list_transform(tags, lambda t: t.id), []), lambda x: x IS NOT NULL)) AS ids
  FROM match_events
)
SELECT event_code, tag_id, count(*)::BIGINT AS events FROM (
  SELECT event_code, unnest(ids) AS tag_id FROM ev WHERE len(ids) > 0
  UNION ALL
  SELECT event_code, NULL::INTEGER AS tag_id FROM ev WHERE len(ids) = 0
) GROUP BY event_code, tag_id
"""

EVENTS_WITH_MATCH_SQL = f"""
WITH {_SHEET}
SELECT e.id, e.match_id, e.player_id, e.event_code, s.match_id IS NOT NULL AS has_sheet,
       s.date_utc, s.competition_id, s.gameweek
FROM match_events e LEFT JOIN sheet s USING (match_id)
WHERE e.match_id IS NOT NULL
"""
