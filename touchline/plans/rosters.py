"""Rosters from the first team sheet of each match, and the roster store.

Every roster job starts from ``first_sheets`` (one partial-then-final
aggregate on match_id over the sheets table) and then works inside each sheet
row, so apart from that aggregate nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.roster import (
    roster,
    roster_csv_line,
    roster_head,
    roster_json_text,
    squad_list,
)
from touchline.plans.sqltext import roster_cte
from touchline.session import new_workspace
from touchline.sinks.tables import path_exists
from touchline.sources.archive import first_sheets, read_table

ENTRY_KEY = ["match_id", "team_id", "entry_index"]


def sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received team sheet per match."""
    return first_sheets(read_table(spark, data_dir, "matches"), ["teams_data"])


def roster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per squad member of each match's first sheet."""
    return roster(sheets(spark, data_dir)).select(*ENTRY_KEY, "player_id", "squad_role", "factor", "goals")


def roster_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster entries as the side file's headerless CSV lines."""
    entries = roster(sheets(spark, data_dir))
    return entries.select(*ENTRY_KEY, roster_csv_line(entries).alias("line"))


def roster_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster entries as JSON objects (playerId, contri, teamId, goals)."""
    return roster(sheets(spark, data_dir)).select(*ENTRY_KEY, roster_json_text().alias("json"))


def squad_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, the comma-separated distinct player ids of its sheet."""
    return squad_list(sheets(spark, data_dir))


def roster_head_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two roster entries of each match."""
    return roster_head(sheets(spark, data_dir), 2)


# --- roster store ------------------------------------------------------------

STORE_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("factor", T.DoubleType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("goals", T.StringType()),
        T.StructField("entry_index", T.IntegerType()),
        T.StructField("match_id", T.LongType()),
    ]
)


# Written for a missing value, so that empty goals text ("") stays distinct from null.
NULL_MARKER = "\\N"


def write_roster_store(entries: DataFrame, path: str) -> None:
    """Write roster entries as headerless CSV, one partition per match_id.

    Each line holds player, factor, team, goals text and the entry's index in its
    team list.  Only the partitions of the matches written are replaced (dynamic
    partition overwrite), so rewriting a match never duplicates its entries and
    other matches stay untouched.
    """
    (
        entries.select(
            "player_id",
            "factor",
            "team_id",
            F.col("goals_text").alias("goals"),
            "entry_index",
            "match_id",
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "false")
        .option("nullValue", NULL_MARKER)
        .partitionBy("match_id")
        .csv(path)
    )


def read_roster_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the roster store back with its fixed schema."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).option("header", "false").option("nullValue", NULL_MARKER).csv(path)


def roster_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every match's roster to the store and return the store's rows."""
    path = path or f"{new_workspace(spark, 'roster_store')}/rosters"
    write_roster_store(roster(sheets(spark, data_dir)), path)
    return read_roster_store(spark, path).select(*ENTRY_KEY, "player_id", "factor", "goals")


# --- DuckDB reference statements ---------------------------------------------------

_R = roster_cte()

ROSTER_SQL = f"WITH {_R} SELECT match_id, team_id, entry_index, player_id, squad_role, factor, goals FROM roster"

ROSTER_CSV_SQL = f"""
WITH {_R}
SELECT match_id, team_id, entry_index,
       player_id::VARCHAR || ',' ||
       CASE WHEN squad_role = 'bench' AND NOT substituted THEN '0' ELSE factor::VARCHAR END || ',' ||
       team_id || ',' || coalesce(goals_text, 'None') || ',' AS line
FROM roster
"""

SQUAD_LIST_SQL = f"""
WITH {_R},
ordered AS (
  SELECT match_id, player_id, min(team_id || lpad(entry_index::VARCHAR, 10, '0')) AS first_pos
  FROM roster GROUP BY match_id, player_id
)
SELECT s.match_id, coalesce(count(o.player_id), 0)::INTEGER AS players,
       coalesce(string_agg(o.player_id::VARCHAR, ',' ORDER BY o.first_pos), '') AS player_ids
FROM sheet s LEFT JOIN ordered o USING (match_id)
GROUP BY s.match_id
"""

ROSTER_HEAD_SQL = f"""
WITH {_R}
SELECT match_id, rank, team_id, entry_index, player_id FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY team_id, entry_index)::INTEGER AS rank FROM roster
) WHERE rank <= 2
"""

ROSTER_STORE_SQL = f"WITH {_R} SELECT match_id, team_id, entry_index, player_id, factor, goals_text AS goals FROM roster"

ROSTER_JSON_SQL = f"""
WITH {_R}
SELECT match_id, team_id, entry_index,
       to_json(struct_pack(playerId := player_id, contri := factor, teamId := team_id, goals := goals_text))::VARCHAR
         AS json
FROM roster
"""
