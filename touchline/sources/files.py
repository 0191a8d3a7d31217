"""Readers for archive files kept outside Parquet.

* Event and match archives stored as JSON: either one JSON array of records
  per file or one record per line.  Spark's JSON reader splits array files
  into one row per element when ``multiLine`` is on.
* The player register as CSV with a header row, read with a fixed schema
  (column names as the provider writes them) and renamed to the register's
  snake-case columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.functions import tag_ids, utc_timestamp_from_text
from touchline.functions.timeutil import iso_timestamp
from touchline.sources.json_arrays import array_elements


def read_json_archive(spark: SparkSession, path: str, schema: T.StructType | str, arrays: bool = True, split: bool = False) -> DataFrame:
    """Read JSON archive files with a fixed schema (mistyped fields -> null).

    ``split`` reads each array with many tasks.  It pays for files that are too large for one.
    """
    if arrays and split:
        return array_elements(spark, path).select(F.from_json("value", schema).alias("record")).select("record.*")
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if arrays:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def read_event_archive(spark: SparkSession, path: str, arrays: bool = True, split: bool = False) -> DataFrame:
    """Archived events in feed form, typed like the ``match_events`` table."""
    raw = read_json_archive(spark, path, schemas.FEED_EVENT, arrays, split)
    return raw.select(
        F.col("id"),
        F.col("matchId").alias("match_id"),
        F.col("playerId").alias("player_id"),
        F.col("teamId").alias("team_id"),
        F.col("eventId").alias("event_code"),
        F.col("subEventId").alias("sub_event_code"),
        F.col("eventName").alias("event_name"),
        F.col("subEventName").alias("sub_event_name"),
        F.col("tags"),
        tag_ids(F.col("tags")).alias("tag_ids"),
        F.col("matchPeriod").alias("match_period"),
        F.col("eventSec").alias("event_sec"),
        iso_timestamp(F.col("ts")).alias("ts"),
    )


def read_match_archive(spark: SparkSession, path: str, arrays: bool = True, split: bool = False) -> DataFrame:
    """Archived match records in feed form, typed like the ``matches`` table."""
    raw = read_json_archive(spark, path, schemas.FEED_MATCH, arrays, split)
    return raw.select(
        F.col("wyId").alias("match_id"),
        F.col("label"),
        utc_timestamp_from_text(F.col("dateutc")).alias("date_utc"),
        F.col("competitionId").alias("competition_id"),
        F.col("seasonId").alias("season_id"),
        F.col("gameweek"),
        F.col("venue"),
        F.col("teamsData").alias("teams_data"),
    )


# Provider layout of the player CSV, in file order.
PLAYERS_CSV = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("birthArea", T.StringType()),
        T.StructField("birthDate", T.StringType()),
        T.StructField("foot", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("passportArea", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("Id", T.LongType()),
    ]
)

_PLAYER_CSV_NAMES = {
    "Id": "player_id",
    "name": "name",
    "birthArea": "birth_area",
    "birthDate": "birth_date",
    "foot": "foot",
    "role": "role",
    "height": "height",
    "passportArea": "passport_area",
    "weight": "weight",
}


def read_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read player CSV files (header row, fixed schema) as register columns.

    As with any CSV, an empty text field reads back as null.
    """
    raw = (
        spark.read.schema(PLAYERS_CSV)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(*[F.col(src).alias(dst) for src, dst in _PLAYER_CSV_NAMES.items()])
