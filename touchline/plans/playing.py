"""Jobs on shots and on time on the pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import has_tag, tag_ids
from touchline.functions.tags import ACCURATE, GOAL, SHOT
from touchline.operators.counters import player_counters
from touchline.operators.expected_goals import ShotModel, fit, shot_place
from touchline.operators.roster import first_entries
from touchline.plans.rosters import sheets
from touchline.session import new_workspace
from touchline.sinks.tables import write_table
from touchline.sources.archive import read_table

FULL_TIME = 90
_MODEL = "base double, depth_weight double, offset_weight double"


def shot_expected_goals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every archived shot with its expected goals, by a model learned from all of them.

    The model is stored below ``path`` as a table of one row, and read back to score the shots.  It
    has no row, and the expected goals are null, if no finite model fits best.
    """
    depth, offset = shot_place()
    tags = tag_ids(F.col("tags"))
    shots = read_table(spark, data_dir, "match_events").where(F.col("event_code") == SHOT).select(
        "id", "match_id", "player_id", (has_tag(tags, ACCURATE) & has_tag(tags, GOAL)).alias("is_goal"), depth.alias("depth"), offset.alias("offset")
    )
    shots = shots.where(F.col("depth").isNotNull() & F.col("offset").isNotNull())
    model = fit(shots)
    rows = [(model.base, model.depth_weight, model.offset_weight)] if model else []
    stored = write_table(spark.createDataFrame(rows, _MODEL), path or f"{new_workspace(spark, 'shot-model')}/model").first()
    expected = ShotModel(*stored).chance(F.col("depth"), F.col("offset")) if stored else F.lit(None).cast("double")
    return shots.select("id", "match_id", "player_id", "is_goal", expected.alias("expected_goals"))


def stints(first_sheets: DataFrame) -> DataFrame:
    """From which minute (``start``) each player was on the pitch, and when they ``went_off`` (null: never).

    A player counts by their first entry on the sheet.  Line-up players start at 0, others when they
    first come on; who never does has no row.
    """
    teams = first_sheets.select("match_id", F.explode("teams_data").alias("team_id", "team"))
    changes = teams.select("match_id", "team_id", F.explode("team.formation.substitutions").alias("s"))

    def first_minute(player: str, name: str) -> DataFrame:
        return changes.groupBy("match_id", "team_id", F.col(f"s.{player}").alias("player_id")).agg(F.min("s.minute").alias(name))

    key = ["match_id", "team_id", "player_id"]
    entries = first_entries(first_sheets).select(*key, "squad_role")
    timed = entries.join(first_minute("playerIn", "came_on"), key, "left").join(first_minute("playerOut", "went_off"), key, "left")
    start = F.when(F.col("squad_role") == "lineup", 0).otherwise(F.col("came_on"))
    return timed.select(*key, start.alias("start"), "went_off").where("start IS NOT NULL")


def playing_time(first_sheets: DataFrame) -> DataFrame:
    """``minutes`` on the pitch per (match_id, player_id), held within 0 to 90, for those who played at all."""

    def held(minute):
        return F.least(F.greatest(minute, F.lit(0)), F.lit(FULL_TIME))

    minutes = held(F.coalesce("went_off", F.lit(FULL_TIME))) - held(F.col("start"))
    return stints(first_sheets).select("match_id", "player_id", minutes.cast("long").alias("minutes")).where("minutes > 0")


def player_per90_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's goals, shots, key passes, duels won and fouls per 90 minutes on the pitch."""
    events = read_table(spark, data_dir, "match_events").withColumn("tag_ids", tag_ids(F.col("tags")))
    names = ["events", "shot_goals", "penalty_goals", "shots", "key_passes", "duels_won", "fouls"]
    counted = player_counters(events.where(F.col("match_id").isNotNull()), names=names)
    played = playing_time(sheets(spark, data_dir)).join(counted.select("match_id").distinct(), "match_id", "left_semi")
    totals = {"goals": F.col("shot_goals") + F.col("penalty_goals"), **{n: F.col(n) for n in names[3:]}}
    summed = played.join(counted, ["match_id", "player_id"], "left").groupBy("player_id").agg(
        F.count("*").alias("matches"), F.sum("minutes").alias("minutes"), *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in totals.items())
    )
    return summed.select("player_id", "matches", "minutes", *((F.lit(90) * F.col(n) / F.col("minutes")).alias(f"{n}_per90") for n in totals))
