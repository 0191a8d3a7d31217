"""Fixed schemas of the feed records and of the stored roster entries."""

from pyspark.sql import types as T

FEED_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TAG = T.StructType([T.StructField("id", T.IntegerType())])

# An on-ball event as the feed sends it (12 keys).  ``ts`` is kept as text and
# parsed afterwards so that a malformed time nulls only that field.
FEED_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("matchId", T.LongType()),
        T.StructField("playerId", T.LongType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("eventId", T.IntegerType()),
        T.StructField("subEventId", T.IntegerType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("subEventName", T.StringType()),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("matchPeriod", T.StringType()),
        T.StructField("eventSec", T.DoubleType()),
        T.StructField("ts", T.StringType()),
    ]
)

SQUAD_ENTRY = T.StructType(
    [
        T.StructField("playerId", T.LongType()),
        T.StructField("goals", T.StringType()),
        T.StructField("ownGoals", T.StringType()),
        T.StructField("yellowCards", T.StringType()),
        T.StructField("redCards", T.StringType()),
    ]
)

SUBSTITUTION = T.StructType(
    [
        T.StructField("playerIn", T.LongType()),
        T.StructField("playerOut", T.LongType()),
        T.StructField("minute", T.IntegerType()),
    ]
)

TEAM = T.StructType(
    [
        T.StructField("teamId", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField(
            "formation",
            T.StructType(
                [
                    T.StructField("bench", T.ArrayType(SQUAD_ENTRY)),
                    T.StructField("lineup", T.ArrayType(SQUAD_ENTRY)),
                    T.StructField("substitutions", T.ArrayType(SUBSTITUTION)),
                ]
            ),
        ),
    ]
)

TEAMS_DATA = T.MapType(T.StringType(), TEAM)

# A match record as the feed sends it.
FEED_MATCH = T.StructType(
    [
        T.StructField("wyId", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("dateutc", T.StringType()),
        T.StructField("competitionId", T.LongType()),
        T.StructField("seasonId", T.LongType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("venue", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("teamsData", TEAMS_DATA),
    ]
)

# A roster entry in the partitioned CSV store: player, factor, team, goals.
ROSTER_CSV = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("factor", T.DoubleType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("goals", T.StringType()),
        T.StructField("entry_index", T.IntegerType()),
    ]
)
