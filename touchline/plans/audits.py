"""Data-quality audits across the event archive and the team sheets.

Reconciliations compare what the sheet says with what the events record; the
others find events or substitutions the scoring rules cannot place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.tags import ACCURATE, FREE_KICK, GOAL, OWN_GOAL, SHOT, has_tag, tag_ids
from touchline.operators.roster import first_entries, roster, substitution_problems
from touchline.plans.sqltext import roster_cte
from touchline.sources.archive import first_sheets, read_table

KEY = ["match_id", "player_id"]


def _goal_event(ids) -> F.Column:
    code = F.col("event_code")
    return code.isin(SHOT, FREE_KICK) & has_tag(ids, ACCURATE) & has_tag(ids, GOAL)


def goals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose sheet goals disagree with the match's goal events.

    Candidates are the sheet's players and the players with goal events, in
    matches that have both a sheet and events.
    """
    events = read_table(spark, data_dir, "match_events").where(F.col("match_id").isNotNull())
    ids = tag_ids(F.col("tags"))
    goals = events.groupBy(*KEY).agg(F.count_if(_goal_event(ids)).alias("event_goals"))
    sheets = first_sheets(read_table(spark, data_dir, "matches"), ["teams_data"])
    matches_with_events = goals.select("match_id").distinct()
    listed = (
        first_entries(sheets)
        .join(matches_with_events, "match_id", "left_semi")
        .select(*KEY, F.col("goals").alias("sheet_goals"))
    )
    scored = goals.where(F.col("event_goals") > 0).join(sheets.select("match_id"), "match_id", "left_semi")
    both = listed.join(scored, KEY, "full_outer")
    event_goals = F.coalesce(F.col("event_goals"), F.lit(0).cast("long"))
    return both.where(F.coalesce(F.col("sheet_goals"), F.lit(0)) != event_goals).select(
        *KEY, "sheet_goals", event_goals.alias("event_goals")
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams whose sheet score differs from goals plus opponents' own goals."""
    events = read_table(spark, data_dir, "match_events").where(F.col("match_id").isNotNull())
    ids = tag_ids(F.col("tags"))
    by_team = events.groupBy("match_id", F.col("team_id").cast("string").alias("team_id")).agg(
        F.count_if(_goal_event(ids)).alias("goals"),
        F.count_if(has_tag(ids, OWN_GOAL) & F.col("team_id").isNotNull()).alias("own_goals"),
    )
    per_match = by_team.groupBy("match_id").agg(F.sum("own_goals").alias("match_own_goals"))
    sheets = first_sheets(read_table(spark, data_dir, "matches"), ["teams_data"]).join(
        per_match.select("match_id"), "match_id", "left_semi"
    )
    teams = sheets.select("match_id", F.explode("teams_data").alias("team_id", "team")).select(
        "match_id", "team_id", F.col("team.score").alias("sheet_score")
    )
    joined = teams.join(by_team, ["match_id", "team_id"], "left").join(per_match, "match_id", "left")
    own = F.coalesce(F.col("own_goals"), F.lit(0))
    event_score = (
        F.coalesce(F.col("goals"), F.lit(0)) + F.coalesce(F.col("match_own_goals"), F.lit(0)) - own
    ).cast("long")
    return joined.where(
        F.col("sheet_score").isNull() | (F.col("sheet_score") != event_score)
    ).select("match_id", "team_id", "sheet_score", event_score.alias("event_score"))


def unrostered_event_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with events in a match whose first sheet does not list them."""
    events = read_table(spark, data_dir, "match_events").where(F.col("match_id").isNotNull())
    pairs = events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("events"))
    sheets = first_sheets(read_table(spark, data_dir, "matches"), ["teams_data"])
    listed = roster(sheets).select(*KEY)
    return pairs.join(sheets.select("match_id"), "match_id", "left_semi").join(listed, KEY, "left_anti")


def substitution_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitutions on first sheets that break the playing-time rules."""
    return substitution_problems(first_sheets(read_table(spark, data_dir, "matches"), ["teams_data"]))


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows using event codes or tag ids missing from the code lists."""
    events = read_table(spark, data_dir, "match_events")
    kinds = read_table(spark, data_dir, "event_kinds").select("event_code").distinct()
    tags = read_table(spark, data_dir, "tag_kinds").select(F.col("tag_id").alias("code"))
    codes = (
        events.groupBy("event_code").agg(F.count(F.lit(1)).alias("row_count"))
        .join(kinds, "event_code", "left_anti")
        .select(F.lit("event_code").alias("kind"), F.col("event_code").alias("code"), "row_count")
    )
    distinct_ids = F.array_distinct(F.filter(tag_ids(F.col("tags")), lambda t: t.isNotNull()))
    tag_rows = (
        events.select(F.explode(distinct_ids).alias("code"))
        .groupBy("code").agg(F.count(F.lit(1)).alias("row_count"))
        .join(tags, "code", "left_anti")
        .select(F.lit("tag").alias("kind"), "code", "row_count")
    )
    return codes.unionByName(tag_rows)


def archive_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, event rows, distinct event ids and sheet records held."""
    events = (
        read_table(spark, data_dir, "match_events").where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("event_rows"), F.countDistinct("id").alias("distinct_event_ids"))
    )
    sheets = (
        read_table(spark, data_dir, "matches").where(F.col("match_id").isNotNull())
        .groupBy("match_id").agg(F.count(F.lit(1)).alias("sheet_records"))
    )
    zero = F.lit(0).cast("long")
    return events.join(sheets, "match_id", "full_outer").select(
        "match_id",
        F.coalesce("event_rows", zero).alias("event_rows"),
        F.coalesce("distinct_event_ids", zero).alias("distinct_event_ids"),
        F.coalesce("sheet_records", zero).alias("sheet_records"),
    )


# --- DuckDB reference statements ---------------------------------------------------

_R = roster_cte()
_GOAL = (
    "event_code IN (10, 3) AND coalesce(list_contains(list_transform(tags, lambda t: t.id), 1801), false) "
    "AND coalesce(list_contains(list_transform(tags, lambda t: t.id), 101), false)"
)
_OWN = "coalesce(list_contains(list_transform(tags, lambda t: t.id), 102), false)"

GOALS_RECONCILIATION_SQL = f"""
WITH {_R},
ev AS (SELECT * FROM match_events WHERE match_id IS NOT NULL),
g AS (SELECT match_id, player_id, count(*) FILTER (WHERE {_GOAL})::BIGINT AS event_goals FROM ev GROUP BY 1, 2),
m AS (SELECT DISTINCT match_id FROM ev),
listed AS (SELECT match_id, player_id, goals AS sheet_goals FROM first_entry WHERE match_id IN (SELECT match_id FROM m)),
scored AS (SELECT * FROM g WHERE event_goals > 0 AND match_id IN (SELECT match_id FROM sheet))
SELECT coalesce(l.match_id, s.match_id) AS match_id, coalesce(l.player_id, s.player_id) AS player_id,
       l.sheet_goals, coalesce(s.event_goals, 0)::BIGINT AS event_goals
FROM listed l FULL OUTER JOIN scored s ON l.match_id = s.match_id AND l.player_id = s.player_id
WHERE coalesce(l.sheet_goals, 0) <> coalesce(s.event_goals, 0)
"""

SCORE_RECONCILIATION_SQL = f"""
WITH {_R},
ev AS (SELECT * FROM match_events WHERE match_id IS NOT NULL),
cand AS (SELECT match_id, team_id, team.score AS sheet_score FROM teams WHERE match_id IN (SELECT match_id FROM ev)),
sc AS (
  SELECT c.match_id, c.team_id, c.sheet_score,
    (SELECT count(*) FROM ev e WHERE e.match_id = c.match_id AND e.team_id::VARCHAR = c.team_id AND {_GOAL})
    + (SELECT count(*) FROM ev e WHERE e.match_id = c.match_id AND {_OWN} AND e.team_id IS NOT NULL
       AND e.team_id::VARCHAR <> c.team_id) AS event_score
  FROM cand c
)
SELECT match_id, team_id, sheet_score, event_score::BIGINT AS event_score FROM sc
WHERE sheet_score IS NULL OR sheet_score <> event_score
"""

UNROSTERED_EVENT_PLAYERS_SQL = f"""
WITH {_R}
SELECT match_id, player_id, count(*)::BIGINT AS events FROM match_events e
WHERE match_id IN (SELECT match_id FROM sheet)
  AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.match_id = e.match_id AND r.player_id = e.player_id)
GROUP BY match_id, player_id
"""

SUBSTITUTION_ANOMALIES_SQL = f"""
WITH {_R},
subs AS (
  SELECT match_id, team_id,
         list_transform(list_concat(coalesce(team.formation.bench, []), coalesce(team.formation.lineup, [])), lambda e: e.playerId) AS ids,
         coalesce(team.formation.substitutions, []) AS s
  FROM teams
),
one AS (
  SELECT match_id, team_id, ids, s, unnest(generate_series(1, len(s))) AS pos FROM subs WHERE len(s) > 0
),
flat AS (
  SELECT match_id, team_id, (pos - 1)::INTEGER AS sub_index, s[pos].playerIn AS player_in, s[pos].playerOut AS player_out,
         s[pos].minute AS minute, ids, list_transform(s[1:pos-1], lambda x: x.playerIn) AS earlier_ins
  FROM one
),
probs AS (
  SELECT *, unnest([
    CASE WHEN minute IS NULL THEN 'minute_missing' END,
    CASE WHEN minute > 90 THEN 'past_90' END,
    CASE WHEN NOT coalesce(list_contains(ids, player_in), false) THEN 'in_not_on_sheet' END,
    CASE WHEN NOT coalesce(list_contains(ids, player_out), false) THEN 'out_not_on_sheet' END,
    CASE WHEN coalesce(list_contains(earlier_ins, player_out), false) THEN 'on_then_off' END
  ]) AS problem FROM flat
)
SELECT match_id, team_id, sub_index, player_in, player_out, minute, problem FROM probs WHERE problem IS NOT NULL
"""

UNKNOWN_CODES_REPORT_SQL = """
SELECT 'event_code' AS kind, event_code AS code, count(*)::BIGINT AS row_count FROM match_events
WHERE event_code NOT IN (SELECT event_code FROM event_kinds) GROUP BY event_code
UNION ALL
SELECT 'tag' AS kind, code, count(*)::BIGINT AS row_count FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(tags, lambda t: t.id), lambda x: x IS NOT NULL))) AS code FROM match_events
) WHERE code NOT IN (SELECT tag_id FROM tag_kinds) GROUP BY code
"""

ARCHIVE_MATCH_COVERAGE_SQL = """
WITH e AS (SELECT match_id, count(*) AS event_rows, count(DISTINCT id) AS distinct_event_ids FROM match_events
           WHERE match_id IS NOT NULL GROUP BY 1),
s AS (SELECT match_id, count(*) AS sheet_records FROM matches WHERE match_id IS NOT NULL GROUP BY 1)
SELECT coalesce(e.match_id, s.match_id) AS match_id, coalesce(event_rows, 0)::BIGINT AS event_rows,
       coalesce(distinct_event_ids, 0)::BIGINT AS distinct_event_ids, coalesce(sheet_records, 0)::BIGINT AS sheet_records
FROM e FULL OUTER JOIN s ON e.match_id = s.match_id
"""
