"""Live jobs in which a later line corrects an earlier one.

Lines with the same event id are one event, of which the last line in feed order (arrival time, then
line number) counts.  Lines may land in any order, be sent again, or move an event to another match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from touchline.functions.tags import ACCURATE, FREE_KICK, GOAL, OWN_GOAL, SHOT, has_tag
from touchline.sinks.merge_log import MergeLog
from touchline.sources import feed
from touchline.streaming.live import BATCH_TRIGGER, Outputs

NO_ID = "no_id"
_ORDER = ("record.arrived_at", "record.seq")


# --- the feed landed in the archive -----------------------------------------------


def archived_events(out: Outputs) -> MergeLog:
    """One row per event id: its last line's values (``record``) and how many lines had it."""
    last = F.max_by("record", F.struct(*_ORDER)).alias("record")
    return MergeLog(out.results, ["id"], [last, F.sum("deliveries").alias("deliveries")])


def archived_sheets(out: Outputs) -> MergeLog:
    """One row per match: its first record in feed order."""
    return MergeLog(out.rosters, ["match_id"], [F.min_by("record", F.struct(*_ORDER)).alias("record")])


def quarantine(out: Outputs) -> MergeLog:
    """Lines that are no records or lack an id, by line number, with the reason."""
    return MergeLog(out.rejects, ["seq"], [F.first(c).alias(c) for c in ("arrived_at", "reason", "length")])


def start_archive_sync(lines: DataFrame, out: Outputs, trigger: str = BATCH_TRIGGER) -> StreamingQuery:
    """Keep ``archived_events``, ``archived_sheets`` and ``quarantine`` current as lines arrive."""

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        events, matches = feed.events(batch), feed.matches(batch)
        nameless = [df.where(df[key].isNull()).select("seq") for df, key in ((events, "id"), (matches, "match_id"))]
        unnamed = batch.join(nameless[0].union(nameless[1]), "seq", "left_semi").withColumn("reason", F.lit(NO_ID))
        unusable = batch.where(F.col("kind") == feed.REJECT).unionByName(unnamed)
        quarantine(out).append(unusable.select("seq", "arrived_at", "reason", F.length("value").alias("length")), batch_id)
        for rows, key, log, count in ((matches, "match_id", archived_sheets(out), []), (events, "id", archived_events(out), ["deliveries"])):
            record = F.struct(*(c for c in rows.columns if c != key)).alias("record")
            named = rows.where(F.col(key).isNotNull()).select(key, record, *(F.lit(1).cast("long").alias(c) for c in count))
            log.append(named.groupBy(key).agg(*log.merges), batch_id)
        batch.unpersist()

    return (
        feed.classify(lines).writeStream.option("checkpointLocation", out.checkpoint("archive"))
        .trigger(processingTime=trigger)
        .foreachBatch(add)
        .start()
    )


# --- the score of every match -------------------------------------------------------

#: What an event means for the score: its match and team, whether it is a goal or an own goal, and
#: for these its time.
_MEANING = ["match_id", "team_id", "goal", "own_goal", "at"]
_MEANING_TYPE = "match_id long, team_id long, goal boolean, own_goal boolean, at timestamp"


#: Events are dealt to so many groups, each with one state, as a call for each event would take most of the time.
STATE_GROUPS = 1 << 14


def _replace_meanings(key: tuple[Any, ...], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take back what a group's events meant before their last lines, and add what they mean now.

    The state has the id of each event and the order and meaning of its last line so far; a meaning is
    JSON text, or null for an event without match or team.
    """
    known = {event: line for event, *line in zip(*state.get)} if state.exists else {}
    before = {}
    for frame in frames:
        for event, *line in zip(*(frame[c].tolist() for c in ("id", "arrived", "seq", "meaning"))):
            last = known.get(event)
            if last is None or line[:2] > last[:2]:
                before.setdefault(event, last[2] if last else None)
                known[event] = line
    if before:
        state.update((list(known), *(list(column) for column in zip(*known.values()))))
    changes = [change for event, old in before.items() if old != known[event][2] for change in ((old, -1), (known[event][2], 1))]
    yield pd.DataFrame([c for c in changes if c[0] is not None], columns=["meaning", "n"])


def match_events_counted(out: Outputs) -> MergeLog:
    """How many events of each meaning count now."""
    return MergeLog(out.results, _MEANING, [F.sum("n").alias("n")])


def start_scoreboard(lines: DataFrame, out: Outputs, trigger: str = BATCH_TRIGGER) -> StreamingQuery:
    """Keep the score of every match current, corrected and resent lines included; ``scoreboard`` reads it."""
    tags = F.col("tag_ids")
    goal = F.coalesce(F.col("event_code").isin(SHOT, FREE_KICK), F.lit(False)) & has_tag(tags, ACCURATE) & has_tag(tags, GOAL)
    own_goal = has_tag(tags, OWN_GOAL)
    placed = F.col("match_id").isNotNull() & F.col("team_id").isNotNull()
    at = F.when(goal | own_goal, F.unix_micros("ts"))
    meaning = F.to_json(F.struct("match_id", "team_id", goal.alias("goal"), own_goal.alias("own_goal"), at.alias("at")))
    events = feed.events(feed.classify(lines)).where(F.col("id").isNotNull())
    changes = (
        events.select("id", F.unix_micros("arrived_at").alias("arrived"), "seq", F.when(placed, meaning).alias("meaning"))
        .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(STATE_GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(
            _replace_meanings, "meaning string, n long", "ids array<long>, arrived array<long>, seqs array<long>, meanings array<string>",
            "update", GroupStateTimeout.NoTimeout,
        )
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        read = F.from_json("meaning", "match_id long, team_id long, goal boolean, own_goal boolean, at long")
        rows = batch.select(read.alias("m"), "n").select("m.*", "n").withColumn("at", F.timestamp_micros("at"))
        log = match_events_counted(out)
        log.append(rows.groupBy(*_MEANING).agg(*log.merges), batch_id)

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", out.checkpoint("scoreboard"))
        .trigger(processingTime=trigger)
        .foreachBatch(add)
        .start()
    )


def scoreboard(spark: SparkSession, out: Outputs) -> DataFrame | None:
    """``score`` and ``last_goal_at`` per (match_id, team_id) with an event, or None before the first batch.

    An own goal counts for every other team of its match that has an event.
    """
    counted = match_events_counted(out).read(spark)
    if counted is None:
        return None
    counted = counted.where("n > 0")
    teams = counted.groupBy("match_id", "team_id").agg(
        F.sum(F.when(F.col("goal"), F.col("n")).otherwise(0)).alias("goals"), F.max(F.when(F.col("goal"), F.col("at"))).alias("goal_at")
    )
    # A match has few teams, so the own goals of all of them fit into each team's row.
    own = counted.where("own_goal").groupBy("match_id", "team_id").agg(F.sum("n").alias("n"), F.max("at").alias("at"))
    own = own.groupBy("match_id").agg(F.collect_list(F.struct("team_id", "n", "at")).alias("own"))
    others = F.filter(F.coalesce("own", F.array().cast(own.schema["own"].dataType)), lambda o: o["team_id"] != F.col("team_id"))
    gifts = F.aggregate(others, F.lit(0).cast("long"), lambda total, o: total + o["n"])
    last = F.greatest("goal_at", F.array_max(F.transform(others, lambda o: o["at"])))
    return teams.join(own, "match_id", "left").select(
        "match_id", "team_id", (F.col("goals") + gifts).alias("score"), last.alias("last_goal_at")
    )
