"""Archive tables: on-ball events, team sheets, the player register, code lists.

Each table is one Parquet dataset under a data folder.  Readers select only the
columns a job needs so that Parquet column pruning (including the nested
``tags.id`` field) reaches the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import tag_ids


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One archive table by name from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events with the tags flattened to ``tag_ids`` (null -> [])."""
    events = read_table(spark, data_dir, "match_events")
    return events.withColumn("tag_ids", tag_ids(F.col("tags")))


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event columns the player metrics read, rows with a match only."""
    return (
        read_table(spark, data_dir, "match_events")
        .where(F.col("match_id").isNotNull())
        .select("match_id", "player_id", "event_code", "sub_event_code", tag_ids(F.col("tags")).alias("tag_ids"))
    )


def first_sheets(matches: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The authoritative team sheet per match: its earliest received record.

    Records equal in (match_id, received_at) are copies, so the choice among
    ties does not matter.  One partial-then-final aggregate per match; pass
    ``columns`` to carry only the sheet fields a job needs (the map of teams
    makes the aggregate sort-based, so a narrower buffer matters).
    """
    wanted = [c for c in (columns or matches.columns) if c != "match_id"]
    first = F.min_by(F.struct(*wanted), F.col("received_at")).alias("sheet")
    return matches.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(first).select("match_id", "sheet.*")
