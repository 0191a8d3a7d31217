"""A hand-built match (id 100) with known scores under both presets.

The rows are made up for the tests: seven players, 35 events and one team
sheet with substitutions that cover on-then-off, a minute past 90 and an
unused substitute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from touchline.schemas import TEAMS_DATA

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("event_code", T.IntegerType()),
        T.StructField("sub_event_code", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("sub_event_name", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StructType([T.StructField("id", T.IntegerType())]))),
        T.StructField("positions", T.ArrayType(T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())]))),
        T.StructField("match_period", T.StringType()),
        T.StructField("event_sec", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("date_utc", T.TimestampType()),
        T.StructField("competition_id", T.LongType()),
        T.StructField("season_id", T.LongType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("venue", T.StringType()),
        T.StructField("teams_data", TEAMS_DATA),
    ]
)

PASS, DUEL, SHOT, FREE_KICK, FOUL, OTHER = 8, 1, 10, 3, 2, 7

# (player, team, event code, sub-event code, tag ids)
EVENTS = [
    *[(1, 10, PASS, 80, tags) for tags in ([1801], [1801], [1802], [302, 1801], [302, 1802])],
    *[(1, 10, DUEL, 10, tags) for tags in ([703, 1801], [702, 1801], [701, 1802], [601, 703, 1801])],
    *[(1, 10, SHOT, 100, tags) for tags in ([101, 1801], [1801], [1802])],
    (1, 10, FREE_KICK, 31, [1801]),
    (1, 10, FREE_KICK, 31, [1802]),
    (1, 10, FREE_KICK, 35, [101, 1801]),
    (1, 10, FOUL, 20, []),
    (1, 10, FOUL, 20, []),
    (1, 10, OTHER, 70, [102]),
    (2, 10, PASS, 80, [1801]),
    (2, 10, DUEL, 10, [703]),
    (2, 10, SHOT, 100, [101, 1802]),
    *[(4, 10, PASS, 80, tags) for tags in ([1801], [1801], [1802])],
    *[(4, 10, DUEL, 10, tags) for tags in ([703], [703], [701])],
    (4, 10, SHOT, 100, [1801]),
    (7, 20, DUEL, 10, []),
    (7, 20, FREE_KICK, 35, [1801]),
    (8, 20, FREE_KICK, 31, []),
    (9, 20, FREE_KICK, 35, [101, 1801]),
    (99, 20, PASS, 80, [1801]),
    (99, 20, DUEL, 10, [702]),
    (99, 20, SHOT, 100, [101, 1801]),
]

KICKOFF = dt.datetime(2024, 1, 1, 15, 0, 0)


def event_rows():
    rows = []
    for i, (player, team, code, sub, tags) in enumerate(EVENTS):
        rows.append(
            (i + 1, 100, player, team, code, sub, "x", "", [{"id": t} for t in tags], None, "1H", float(i),
             KICKOFF + dt.timedelta(seconds=i))
        )
    return rows


def _entry(player, goals):
    return {"playerId": player, "goals": goals, "ownGoals": "0", "yellowCards": "0", "redCards": "0"}


def team(team_id, lineup, bench, subs, score):
    return {
        "teamId": team_id,
        "side": "home" if team_id == 10 else "away",
        "score": score,
        "formation": {
            "bench": [_entry(p, "null") for p in bench],
            "lineup": [_entry(p, "0") for p in lineup],
            "substitutions": [{"playerIn": a, "playerOut": b, "minute": m} for a, b, m in subs],
        },
    }


SHEET = {
    "10": team(10, [1, 2, 3], [4, 5, 6], [(4, 2, 60), (5, 4, 80)], 2),
    "20": team(20, [7, 8], [9], [(9, 8, 93)], 1),
}

EXPECTED_FACTOR = {1: 1.05, 2: 60 / 90, 3: 1.05, 4: 80 / 90, 5: 10 / 90, 6: 0.0, 7: 1.05, 8: 93 / 90, 9: -3 / 90}

# player: (pass, duel, shot, free kick, fouls, own goals, contribution, normalised, performance)
EXPECTED_CORRECTED = {
    1: (0.57143, 0.625, 0.5, 1.0, 2, 1, 0.67411, 0.70782, 0.63366),
    2: (1.0, 1.0, 0.0, None, 0, 0, 0.5, 0.33333, 0.5),
    4: (0.66667, 0.66667, 0.5, None, 0, 0, 0.45833, 0.40740, 0.45833),
    7: (None, 0.0, None, 1.0, 0, 0, 0.25, 0.2625, 0.25),
    8: (None, None, None, None, 0, 0, 0.0, 0.0, 0.0),
    9: (None, None, None, 2.0, 0, 0, 0.5, -0.01667, 0.5),
    99: (1.0, 0.5, 1.0, None, 0, 0, 0.625, 0.625, 0.625),
}

# player: (duel as written, contribution, normalised, performance)
EXPECTED_AS_WRITTEN = {
    1: (0.375, 0.36161, 0.37969, 0.36161),
    4: (0.66667, 0.45833, 0.40740, 0.45833),
    99: (0.5, 0.625, 0.625, 0.625),
}


def write_golden(spark: SparkSession, folder: str) -> str:
    """Write the golden match as match_events and matches tables."""
    spark.createDataFrame(event_rows(), EVENT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/match_events.parquet")
    sheet = [(100, KICKOFF - dt.timedelta(hours=1), "A - B", KICKOFF, 1, 2024, 1, "Ground", SHEET)]
    spark.createDataFrame(sheet, MATCH_SCHEMA).write.mode("overwrite").parquet(f"{folder}/matches.parquet")
    return folder
