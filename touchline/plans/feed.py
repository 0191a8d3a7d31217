"""Batch reads of the archived live feed (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.counters import player_counters
from touchline.operators.roster import first_entries, roster
from touchline.operators.scoring import normalised_contribution, with_scores
from touchline.plans.sqltext import counters_cte, metrics_cte, roster_cte
from touchline.sources import feed
from touchline.sources.archive import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines, classified."""
    return feed.classify(read_table(spark, data_dir, "feed_lines"))


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's kind under the corrected rule and under the 12-key rule."""
    return lines(spark, data_dir).select("seq", "kind", "kind_as_written")


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event records under the corrected routing rule."""
    return feed.events(lines(spark, data_dir)).drop("arrived_at")


def feed_events_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event records under the 12-key routing rule."""
    return feed.events_as_written(lines(spark, data_dir)).drop("arrived_at")


def feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed match records, marking the first per match in feed order."""
    records = feed.matches(lines(spark, data_dir))
    # The first line per match by a partial-then-final minimum, not a window:
    # a match whose record is resent many times is combined map-side.
    firsts = records.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.min(F.struct("arrived_at", "seq"))["seq"].alias("first_seq")
    )
    first = F.when(F.col("match_id").isNotNull(), F.coalesce(F.col("seq") == F.col("first_seq"), F.lit(False)))
    return records.join(firsts, "match_id", "left").select(
        "seq", "match_id", "date_utc", "competition_id", "gameweek", "team_ids", "n_lineup", first.alias("is_first")
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines with a reason: blank, not_json, not_object, unknown_record."""
    return feed.rejects(lines(spark, data_dir))


def feed_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-second arrival batch: lines, match records, events and rejects."""
    batched = feed.with_batch(lines(spark, data_dir))
    kind = F.col("kind")
    return batched.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == feed.MATCH).alias("match_records"),
        F.count_if(kind == feed.EVENT).alias("events"),
        F.count_if(kind == feed.REJECT).alias("rejects"),
    )


def feed_late_events(spark: SparkSession, data_dir: str, max_lag_seconds: int = 600) -> DataFrame:
    """Events that arrived more than ten minutes after their event time."""
    events = feed.events(lines(spark, data_dir)).where(F.col("ts").isNotNull())
    lag = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return events.select("seq", "match_id", "player_id", "ts", "arrived_at", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > max_lag_seconds
    )


def feed_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rosters with factors from the first match record per match in the feed."""
    first = feed.first_records(feed.matches(lines(spark, data_dir)))
    entries = roster(first.select("match_id", "teams_data", "seq"))
    seqs = first.select("match_id", "seq")
    return entries.join(seqs, "match_id").select(
        "match_id", "team_id", "entry_index", "player_id", "squad_role", "factor", "goals", "seq"
    )


# --- DuckDB reference statements ---------------------------------------------------

_CLASSIFIED = """
classified AS (
  SELECT seq, arrived_at, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_keys(value) END AS keys,
    json_valid(value) AS valid
  FROM feed_lines
),
kinds AS (
  SELECT *,
    CASE WHEN keys IS NULL THEN 'reject'
         WHEN list_contains(keys, 'teamsData') THEN 'match'
         WHEN list_contains(keys, 'eventId') THEN 'event'
         ELSE 'reject' END AS kind,
    CASE WHEN keys IS NULL THEN 'reject'
         WHEN len(list_distinct(keys)) = 12 THEN 'event'
         ELSE 'match' END AS kind_as_written
  FROM classified
)"""

FEED_DECODE_SQL = f"WITH {_CLASSIFIED} SELECT seq, kind, kind_as_written FROM kinds"

FEED_REJECTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT seq, arrived_at,
  CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
       WHEN NOT valid THEN 'not_json'
       WHEN keys IS NULL THEN 'not_object'
       ELSE 'unknown_record' END AS reason,
  length(value)::INTEGER AS length
FROM kinds WHERE kind = 'reject'
"""

FEED_RECORD_COUNTS_SQL = f"""
WITH {_CLASSIFIED}
SELECT make_timestamp((epoch_us(arrived_at) // 2000000) * 2000000) AS batch_start,
  count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE kind = 'match')::BIGINT AS match_records,
  count(*) FILTER (WHERE kind = 'event')::BIGINT AS events,
  count(*) FILTER (WHERE kind = 'reject')::BIGINT AS rejects
FROM kinds GROUP BY 1
"""


def _typed(field: str, sql_type: str, json_types: str = "'BIGINT', 'UBIGINT'") -> str:
    return (
        f"CASE WHEN json_type(value, '$.{field}') IN ({json_types}) "
        f"THEN TRY_CAST(json_extract(value, '$.{field}') AS {sql_type}) END"
    )


def _events_sql(kind_column: str) -> str:
    tag_id = "CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.id') AS INTEGER) END"
    return f"""
WITH {_CLASSIFIED}
SELECT seq,
  {_typed('id', 'BIGINT')} AS id,
  {_typed('matchId', 'BIGINT')} AS match_id,
  {_typed('playerId', 'BIGINT')} AS player_id,
  {_typed('teamId', 'BIGINT')} AS team_id,
  {_typed('eventId', 'INTEGER')} AS event_code,
  {_typed('subEventId', 'INTEGER')} AS sub_event_code,
  coalesce(CASE WHEN json_type(value, '$.tags') = 'ARRAY'
                THEN list_transform(json_extract(value, '$.tags[*]'), lambda t: {tag_id}) END,
           []::INTEGER[]) AS tag_ids,
  json_extract_string(value, '$.matchPeriod') AS match_period,
  {_typed('eventSec', 'DOUBLE', "'BIGINT', 'UBIGINT', 'DOUBLE'")} AS event_sec,
  CASE WHEN json_type(value, '$.ts') = 'VARCHAR' THEN TRY_CAST(json_extract_string(value, '$.ts') AS TIMESTAMPTZ) END AS ts
FROM kinds WHERE {kind_column} = 'event'
"""


FEED_EVENTS_SQL = _events_sql("kind")
FEED_EVENTS_AS_WRITTEN_SQL = _events_sql("kind_as_written")

FEED_LATE_EVENTS_SQL = f"""
WITH e AS ({FEED_EVENTS_SQL})
SELECT e.seq, e.match_id, e.player_id, e.ts, f.arrived_at,
       (epoch_us(f.arrived_at) - epoch_us(e.ts)) / 1000000.0 AS lag_seconds
FROM e JOIN feed_lines f USING (seq)
WHERE e.ts IS NOT NULL AND (epoch_us(f.arrived_at) - epoch_us(e.ts)) / 1000000.0 > 600
"""

# teamsData typed leniently: a mistyped field reads as null, the rest is kept.
TEAMS_DATA_SQL_TYPE = (
    '{"teamsData": "MAP(VARCHAR, STRUCT(teamId BIGINT, side VARCHAR, score INTEGER, formation STRUCT('
    "bench STRUCT(playerId BIGINT, goals VARCHAR, ownGoals VARCHAR, yellowCards VARCHAR, redCards VARCHAR)[], "
    "lineup STRUCT(playerId BIGINT, goals VARCHAR, ownGoals VARCHAR, yellowCards VARCHAR, redCards VARCHAR)[], "
    'substitutions STRUCT(playerIn BIGINT, playerOut BIGINT, minute INTEGER)[])))"}'
)

FEED_MATCH_RECORDS_SQL = f"""
WITH {_CLASSIFIED}
SELECT seq, arrived_at,
  {_typed('wyId', 'BIGINT')} AS match_id,
  CASE WHEN json_type(value, '$.dateutc') = 'VARCHAR'
       THEN try_strptime(json_extract_string(value, '$.dateutc'), '%Y-%m-%d %H:%M:%S') END AS date_utc,
  {_typed('competitionId', 'BIGINT')} AS competition_id,
  {_typed('gameweek', 'INTEGER')} AS gameweek,
  json_transform(value, '{TEAMS_DATA_SQL_TYPE}').teamsData AS teams_data
FROM kinds WHERE kind = 'match'
"""

FEED_MATCHES_SQL = f"""
WITH m AS ({FEED_MATCH_RECORDS_SQL})
SELECT seq, match_id, date_utc, competition_id, gameweek,
  coalesce(list_sort(map_keys(teams_data)), []::VARCHAR[]) AS team_ids,
  coalesce(list_sum(list_transform(map_values(teams_data), lambda t: coalesce(len(t.formation.lineup), 0))), 0)::INTEGER
    AS n_lineup,
  CASE WHEN match_id IS NOT NULL
       THEN row_number() OVER (PARTITION BY match_id ORDER BY arrived_at, seq) = 1 END AS is_first
FROM m
"""

FIRST_FEED_RECORD = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY arrived_at, seq) AS rn
    FROM ({FEED_MATCH_RECORDS_SQL}) WHERE match_id IS NOT NULL
  ) WHERE rn = 1"""

FEED_ROSTERS_SQL = f"""
WITH {roster_cte(FIRST_FEED_RECORD)}
SELECT r.match_id, r.team_id, r.entry_index, r.player_id, r.squad_role, r.factor, r.goals, s.seq
FROM roster r JOIN sheet s USING (match_id)
"""


def feed_match_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full scorecard per match computed in one batch from the feed.

    Events are the feed's event lines (resent lines count again) with a
    match and a player; team and factor come from the player's first entry
    on the match's first record in feed order.  This is the end-of-day
    counterpart of the running live scores, used to check the live table.
    """
    classified = lines(spark, data_dir)
    events = feed.events(classified).where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
    scored = with_scores(player_counters(events))
    first = feed.first_records(feed.matches(classified))
    entries = first_entries(first.select("match_id", "teams_data")).select(
        "match_id", "player_id", "team_id", "factor"
    )
    joined = scored.join(entries, ["match_id", "player_id"], "left")
    return joined.select(
        "match_id", "player_id", "team_id", "pass_accuracy", "duel_effectiveness", "shot_effectiveness",
        "free_kick_effectiveness", "fouls", "own_goals", "contribution", "factor",
        normalised_contribution().alias("normalised_contribution"), "performance",
    )

FEED_MATCH_SCORECARD_SQL = f"""
WITH fe AS (SELECT * FROM ({FEED_EVENTS_SQL}) WHERE match_id IS NOT NULL AND player_id IS NOT NULL),
{counters_cte(where="true", source="fe", ids="tag_ids")}, {metrics_cte()}, {roster_cte(FIRST_FEED_RECORD)}
SELECT s.match_id, s.player_id, f.team_id, s.pass_accuracy, s.duel_effectiveness, s.shot_effectiveness,
       s.free_kick_effectiveness, s.fouls, s.own_goals, s.contribution, f.factor,
       CASE WHEN s.contribution * coalesce(f.factor, 1.0::DOUBLE) = 0 THEN 0.0::DOUBLE
            ELSE s.contribution * coalesce(f.factor, 1.0::DOUBLE) END AS normalised_contribution,
       s.performance
FROM scores s LEFT JOIN first_entry f USING (match_id, player_id)
"""
