"""Loading and maintaining the archive tables.

Loads write their tables under a folder (by default a fresh one below the
session's checkpoint root) and return what they wrote, read back.  Keyed
tables are maintained by rebuilding only the partitions a delivery touches
(see ``touchline.sinks.tables.upsert_partitions``), so a rerun of the same
delivery leaves them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import tag_ids, utc_text
from touchline.operators.counters import player_counters
from touchline.operators.numbering import number_within
from touchline.operators.register import REGISTER_COLUMNS, current_register, latest_revisions
from touchline.operators.scoring import with_scores
from touchline.plans.sqltext import counters_cte, metrics_cte
from touchline.session import new_workspace
from touchline.sinks.tables import upsert_partitions, write_table
from touchline.sources.archive import read_table

# --- events ---------------------------------------------------------------------

EVENT_COLUMNS = (
    "id", "match_id", "player_id", "team_id", "event_code", "sub_event_code",
    "tag_ids", "match_period", "event_sec", "ts",
)
NO_MATCH = "no_match"
UNKNOWN_EVENT_CODE = "unknown_event_code"


def label_event_rows(events: DataFrame, event_kinds: DataFrame) -> DataFrame:
    """Add ``tag_ids`` and ``reason`` (null for rows that load cleanly)."""
    known = event_kinds.select("event_code").distinct().withColumn("known_code", F.lit(True))
    labelled = events.withColumn("tag_ids", tag_ids(F.col("tags"))).join(known, "event_code", "left")
    reason = (
        F.when(F.col("match_id").isNull(), F.lit(NO_MATCH))
        .when(F.col("known_code").isNull(), F.lit(UNKNOWN_EVENT_CODE))
    )
    return labelled.withColumn("reason", reason).drop("known_code")


def event_archive_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load events into a typed events table, quarantining unplaceable rows.

    Rows with a null match_id or an unknown event code go, with the reason,
    to ``{root}/quarantine``; every other row goes to ``{root}/events``.  The
    two writes use complementary filters on the same deterministic label, so
    every input row lands in exactly one table; repeated rows are kept.  Two
    plain writes (the input is scanned twice, columns pruned) avoid the
    per-task sort that a single write partitioned by status would need.
    """
    root = root or new_workspace(spark, "event_archive_load")
    labelled = label_event_rows(read_table(spark, data_dir, "match_events"), read_table(spark, data_dir, "event_kinds"))
    labelled.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    loaded = labelled.where(F.col("reason").isNull()).drop("reason")
    return write_table(loaded, f"{root}/events").select(*EVENT_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows written by ``event_archive_load``."""
    return spark.read.parquet(f"{root}/quarantine")


# --- team sheets --------------------------------------------------------------------

SHEET_COLUMNS = ("received_at", "label", "date_utc", "competition_id", "season_id", "gameweek", "venue")


def current_sheets(matches: DataFrame) -> DataFrame:
    """Per match: the first received record, record count and latest arrival."""
    cols = [c for c in matches.columns if c != "match_id"]
    agg = matches.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.min_by(F.struct(*cols), F.col("received_at")).alias("first"),
        F.countDistinct("received_at").alias("records"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select(
        "match_id",
        *[F.col(f"first.{c}").alias(c) for c in SHEET_COLUMNS],
        F.array_sort(F.map_keys("first.teams_data")).alias("team_ids"),
        "records",
        "last_received_at",
        F.col("first.teams_data").alias("teams_data"),
    )


def match_archive_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current sheet per match (first received) and a table of later revisions."""
    root = root or new_workspace(spark, "match_archive_load")
    matches = read_table(spark, data_dir, "matches")
    current = write_table(current_sheets(matches), f"{root}/sheets")
    firsts = current.select("match_id", F.col("received_at").alias("first_received_at"))
    revisions = matches.join(firsts, "match_id").where(F.col("received_at") > F.col("first_received_at"))
    write_table(revisions.drop("first_received_at"), f"{root}/revisions")
    return current.select("match_id", *SHEET_COLUMNS, "team_ids", "records", "last_received_at")


# --- player register ----------------------------------------------------------------

REGISTER_BUCKETS = 16


def upsert_register(incoming_players: DataFrame, path: str, buckets: int = REGISTER_BUCKETS) -> DataFrame:
    """Merge profile revisions into the player table at ``path``.

    The table is partitioned by a hash bucket of player_id; a delivery
    rewrites only its buckets, each keeping the latest revision per player.
    Merging in any batching or order, or twice, gives the same table.
    """
    incoming = current_register(incoming_players).withColumn(
        "bucket", F.pmod(F.xxhash64("player_id"), F.lit(buckets)).cast("int")
    )

    def merge(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new if existing is None else existing.unionByName(new)
        return latest_revisions(both)

    return upsert_partitions(incoming, path, "bucket", merge).select(*REGISTER_COLUMNS)


def player_register_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all profile revisions into a fresh player table and return it."""
    root = root or new_workspace(spark, "player_register_upsert")
    return upsert_register(read_table(spark, data_dir, "players"), f"{root}/players")


# --- score table ------------------------------------------------------------------------

SCORE_COLUMNS = (
    "match_id", "player_id", "pass_accuracy", "duel_effectiveness", "shot_effectiveness",
    "free_kick_effectiveness", "fouls", "own_goals", "contribution", "performance",
)
SCORE_BUCKETS = 64


def deliver_matches(events: DataFrame, path: str, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Merge the scores of a delivery of whole matches into the score table.

    Each delivered match replaces all of its rows (players missing from a
    re-delivery lose theirs); matches not in the delivery are untouched.  The
    table is partitioned by a hash bucket of match_id.
    """
    scored = with_scores(
        player_counters(events.where(F.col("match_id").isNotNull()).withColumn("tag_ids", tag_ids(F.col("tags"))))
    )
    rows = scored.select(*SCORE_COLUMNS).withColumn(
        "match_bucket", F.pmod(F.xxhash64("match_id"), F.lit(buckets)).cast("int")
    )

    def merge(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        if existing is None:
            return new
        return existing.join(new.select("match_id").distinct(), "match_id", "left_anti").unionByName(new)

    return upsert_partitions(rows, path, "match_bucket", merge).select(*SCORE_COLUMNS)


def scorecard_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Deliver the event archive to a fresh score table and return the table."""
    root = root or new_workspace(spark, "scorecard_upsert")
    return deliver_matches(read_table(spark, data_dir, "match_events"), f"{root}/scores")


# --- replayable feed export ------------------------------------------------------------

_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_NULLS_KEPT = {"ignoreNullFields": "false"}


def replay_lines(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Feed lines per match: its first sheet, then its events, as JSON text."""
    events = events.where(F.col("match_id").isNotNull())
    with_events = events.select("match_id").distinct()
    cols = [c for c in matches.columns if c != "match_id"]
    sheets = (
        matches.where(F.col("match_id").isNotNull())
        .join(with_events, "match_id", "left_semi")
        .groupBy("match_id")
        .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("s"))
    )
    sheet_json = F.to_json(
        F.struct(
            F.col("match_id").alias("wyId"),
            F.col("s.label").alias("label"),
            utc_text(F.col("s.date_utc"), "yyyy-MM-dd HH:mm:ss").alias("dateutc"),
            F.col("s.competition_id").alias("competitionId"),
            F.col("s.season_id").alias("seasonId"),
            F.col("s.gameweek").alias("gameweek"),
            F.col("s.venue").alias("venue"),
            F.col("s.teams_data").alias("teamsData"),
        ),
        _NULLS_KEPT,
    )
    event_json = F.to_json(
        F.struct(
            F.col("id"),
            F.col("match_id").alias("matchId"),
            F.col("player_id").alias("playerId"),
            F.col("team_id").alias("teamId"),
            F.col("event_code").alias("eventId"),
            F.col("sub_event_code").alias("subEventId"),
            F.col("event_name").alias("eventName"),
            F.col("sub_event_name").alias("subEventName"),
            F.transform("tags", lambda t: F.struct(t["id"].alias("id"))).alias("tags"),
            F.col("match_period").alias("matchPeriod"),
            F.col("event_sec").alias("eventSec"),
            utc_text(F.col("ts"), _ISO_MICROS).alias("ts"),
        ),
        _NULLS_KEPT,
    )
    none = F.lit(None)
    lines = sheets.select(
        "match_id", F.lit(0).alias("part"), none.cast("string").alias("match_period"),
        none.cast("double").alias("event_sec"), none.cast("long").alias("id"),
        F.lit("match").alias("kind"), sheet_json.alias("value"),
    ).unionByName(
        events.select(
            "match_id", F.lit(1).alias("part"), "match_period", "event_sec", "id",
            F.lit("event").alias("kind"), event_json.alias("value"),
        )
    )
    order = [
        F.col("part"),
        F.col("match_period").asc_nulls_last(),
        F.col("event_sec").asc_nulls_last(),
        F.col("id"),
        F.col("value"),
    ]
    minute = F.floor(F.col("event_sec") / F.lit(60.0))
    numbered = number_within(lines, "match_id", order, [F.col("part"), F.col("match_period"), minute], "line_no")
    return numbered.select("match_id", "line_no", "kind", "value")


def feed_replay_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the archive as a replayable feed (text, one JSON object per line).

    Lines are numbered per match in (period, minute) buckets so that a very
    large match is spread over many tasks.  The text files are written after
    a range sort on (match_id, line_no), which keeps each match's lines
    together and in order (a large match spans consecutive files).  The
    numbered lines are also kept as a Parquet table, which is what this
    returns.
    """
    root = root or new_workspace(spark, "feed_replay_export")
    lines = replay_lines(read_table(spark, data_dir, "match_events"), read_table(spark, data_dir, "matches"))
    table = write_table(lines, f"{root}/lines")
    table.orderBy("match_id", "line_no").select("value").write.mode("overwrite").text(f"{root}/feed")
    return table


# --- DuckDB reference statements ---------------------------------------------------

EVENT_ARCHIVE_LOAD_SQL = """
SELECT id, match_id, player_id, team_id, event_code, sub_event_code,
       coalesce(list_transform(tags, lambda t: t.id), []) AS tag_ids, match_period, event_sec, ts
FROM match_events
WHERE match_id IS NOT NULL AND event_code IN (SELECT event_code FROM event_kinds)
"""

MATCH_ARCHIVE_LOAD_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY received_at) AS rn
                 FROM matches WHERE match_id IS NOT NULL) WHERE rn = 1
),
s AS (
  SELECT match_id, count(DISTINCT received_at)::BIGINT AS records, max(received_at) AS last_received_at
  FROM matches WHERE match_id IS NOT NULL GROUP BY match_id
)
SELECT f.match_id, f.received_at, f.label, f.date_utc, f.competition_id, f.season_id, f.gameweek, f.venue,
       list_sort(map_keys(f.teams_data)) AS team_ids, s.records, s.last_received_at
FROM f JOIN s USING (match_id)
"""

PLAYER_REGISTER_UPSERT_SQL = """
SELECT player_id, updated_at, name, short_name, birth_area,
       coalesce(try_strptime(birth_date, '%Y-%m-%d'), try_strptime(birth_date, '%d/%m/%Y'))::DATE AS birth_date,
       foot, role, height, weight, passport_area, current_team_id
FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC) AS rn
      FROM players WHERE player_id IS NOT NULL)
WHERE rn = 1
"""

SCORECARD_UPSERT_SQL = f"WITH {counters_cte()}, {metrics_cte()} SELECT {', '.join(SCORE_COLUMNS)} FROM scores"

FEED_REPLAY_EXPORT_SQL = """
WITH ev AS (SELECT * FROM match_events WHERE match_id IS NOT NULL),
sheet AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY received_at) AS rn
                 FROM matches WHERE match_id IN (SELECT match_id FROM ev)) WHERE rn = 1
),
lines AS (
  SELECT match_id, 0 AS part, NULL::VARCHAR AS match_period, NULL::DOUBLE AS event_sec, NULL::BIGINT AS id, 'match' AS kind,
    to_json(struct_pack(wyId := match_id, label := label, dateutc := strftime(date_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
      competitionId := competition_id, seasonId := season_id, gameweek := gameweek, venue := venue,
      teamsData := teams_data))::VARCHAR AS value
  FROM sheet
  UNION ALL
  SELECT match_id, 1, match_period, event_sec, id, 'event',
    to_json(struct_pack(id := id, matchId := match_id, playerId := player_id, teamId := team_id, eventId := event_code,
      subEventId := sub_event_code, eventName := event_name, subEventName := sub_event_name,
      tags := list_transform(tags, lambda t: struct_pack(id := t.id)), matchPeriod := match_period,
      eventSec := event_sec, ts := strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')))::VARCHAR
  FROM ev
)
SELECT match_id,
  row_number() OVER (PARTITION BY match_id ORDER BY part, match_period, event_sec NULLS LAST, id, value) AS line_no,
  kind, value
FROM lines
"""
