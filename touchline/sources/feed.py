"""Decoding the live JSON feed.

The feed is a sequence of text lines (``seq``, ``arrived_at``, ``value``).  A
line is a record only if, apart from surrounding white space, it is exactly one
JSON object.  Two routing rules exist:

* corrected: an object with key ``teamsData`` is a match record, else one with
  key ``eventId`` is an event; anything else is rejected;
* as written: an object with exactly 12 distinct top-level keys is an event,
  any other object a match record (so a 13-key event is taken for a match).

Everything is evaluated by Spark's JSON expressions in the JVM; the same
functions serve batch reads of an archived feed and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.functions import batch_start, is_single_json_value, tag_ids, top_level_keys, utc_timestamp_from_text
from touchline.functions.jsontext import STRICT_JSON, evaluated_once
from touchline.functions.timeutil import iso_timestamp

MATCH = "match"
EVENT = "event"
REJECT = "reject"

# Reject reasons, in the order they are tested.
BLANK = "blank"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
UNKNOWN_RECORD = "unknown_record"

EVENT_KEY_COUNT = 12

#: Event fields as a line has them; texts keep their own type, so that numbers are told apart.
_EVENT_LINE = T.StructType(
    [T.StructField(f.name, T.VariantType()) if f.name in ("matchPeriod", "ts") else f for f in schemas.FEED_EVENT]
)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``kind_as_written`` and ``reason`` to feed lines."""
    value = F.col("value")

    def route(keys: Column) -> Column:
        def has_key(name: str) -> Column:
            return F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))

        is_object = keys.isNotNull()
        kind = F.when(has_key("teamsData"), F.lit(MATCH)).when(has_key("eventId"), F.lit(EVENT)).otherwise(F.lit(REJECT))
        by_count = F.when(F.size(F.array_distinct(keys)) == EVENT_KEY_COUNT, F.lit(EVENT)).otherwise(F.lit(MATCH))
        blank = F.coalesce(F.regexp_like(value, F.lit(r"^\s*$")), F.lit(True))
        reason = (
            F.when(kind != F.lit(REJECT), F.lit(None).cast("string"))
            .when(is_object, F.lit(UNKNOWN_RECORD))
            .when(blank, F.lit(BLANK))
            .when(is_single_json_value(value), F.lit(NOT_OBJECT))
            .otherwise(F.lit(NOT_JSON))
        )
        return F.struct(
            kind.alias("kind"), F.when(is_object, by_count).otherwise(F.lit(REJECT)).alias("kind_as_written"), reason.alias("reason")
        )

    routed = lines.withColumn("route", evaluated_once(top_level_keys(value), route))
    return routed.select(*lines.columns, "route.kind", "route.kind_as_written", "route.reason")


def typed_events(lines: DataFrame) -> DataFrame:
    """Parse event lines into typed columns (mistyped fields become null)."""
    e = F.from_json(F.col("value"), _EVENT_LINE, STRICT_JSON)

    def text(field: str) -> Column:
        # A number or an object could be read as text too; only a JSON string counts.
        value = F.col(f"e.{field}")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    parsed = lines.select("seq", "arrived_at", "value", e.alias("e"))
    return parsed.select(
        "seq",
        "arrived_at",
        F.col("e.id").alias("id"),
        F.col("e.matchId").alias("match_id"),
        F.col("e.playerId").alias("player_id"),
        F.col("e.teamId").alias("team_id"),
        F.col("e.eventId").alias("event_code"),
        F.col("e.subEventId").alias("sub_event_code"),
        tag_ids(F.col("e.tags")).alias("tag_ids"),
        text("matchPeriod").alias("match_period"),
        F.col("e.eventSec").alias("event_sec"),
        iso_timestamp(text("ts")).alias("ts"),
    )


def events(lines: DataFrame) -> DataFrame:
    """Typed events of classified lines under the corrected rule."""
    return typed_events(lines.where(F.col("kind") == F.lit(EVENT)))


def events_as_written(lines: DataFrame) -> DataFrame:
    """Typed events of classified lines under the 12-key rule."""
    return typed_events(lines.where(F.col("kind_as_written") == F.lit(EVENT)))


def _lineup_total(teams: Column) -> Column:
    values = F.coalesce(F.map_values(teams), F.array())
    return F.aggregate(
        values, F.lit(0), lambda acc, t: acc + F.size(F.coalesce(t["formation"]["lineup"], F.array()))
    )


def typed_matches(lines: DataFrame) -> DataFrame:
    """Parse match-record lines into typed columns."""
    m = F.from_json(F.col("value"), schemas.FEED_MATCH, STRICT_JSON)
    parsed = lines.select("seq", "arrived_at", m.alias("m"))
    teams = F.col("m.teamsData")
    return parsed.select(
        "seq",
        "arrived_at",
        F.col("m.wyId").alias("match_id"),
        utc_timestamp_from_text(F.col("m.dateutc")).alias("date_utc"),
        F.col("m.competitionId").alias("competition_id"),
        F.col("m.gameweek").alias("gameweek"),
        F.coalesce(F.array_sort(F.map_keys(teams)), F.array().cast("array<string>")).alias("team_ids"),
        _lineup_total(teams).alias("n_lineup"),
        teams.alias("teams_data"),
    )


def matches(lines: DataFrame) -> DataFrame:
    """Typed match records of classified lines under the corrected rule."""
    return typed_matches(lines.where(F.col("kind") == F.lit(MATCH)))


def first_records(records: DataFrame) -> DataFrame:
    """The first match record per match_id in feed order (arrived_at, seq)."""
    cols = [c for c in records.columns if c != "match_id"]
    first = F.min_by(F.struct(*cols), F.struct("arrived_at", "seq")).alias("r")
    return records.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(first).select("match_id", "r.*")


def rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason and length in characters."""
    return lines.where(F.col("kind") == F.lit(REJECT)).select(
        "seq", "arrived_at", "reason", F.length("value").alias("length")
    )


def with_batch(df: DataFrame, seconds: int = 2) -> DataFrame:
    """Add ``batch_start``: arrival time truncated to the batch width."""
    return df.withColumn("batch_start", batch_start(F.col("arrived_at"), seconds))
