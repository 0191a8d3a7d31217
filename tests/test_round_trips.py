"""Round trips: roster JSON, the roster store and the replay export."""

import json

import pytest
from pyspark.sql import functions as F

from touchline.operators.roster import roster
from touchline.plans import loads, rosters
from touchline.plans.rosters import read_roster_store, write_roster_store
from touchline.sources.archive import first_sheets, read_table


def test_roster_json_parses_back(spark, odd):
    entries = {(r.match_id, r.team_id, r.entry_index): r for r in rosters.roster_report(spark, odd).collect()}
    texts = roster(first_sheets(read_table(spark, odd, "matches"))).select(
        "match_id", "team_id", "entry_index", "goals_text"
    ).collect()
    goals = {(r.match_id, r.team_id, r.entry_index): r.goals_text for r in texts}
    for r in rosters.roster_json(spark, odd).collect():
        obj = json.loads(r.json)
        key = (r.match_id, r.team_id, r.entry_index)
        assert set(obj) == {"playerId", "contri", "teamId", "goals"}
        assert obj["playerId"] == entries[key].player_id
        assert obj["contri"] == entries[key].factor
        assert obj["teamId"] == r.team_id
        assert obj["goals"] == goals[key]


def test_roster_store_rewrites_only_its_partitions(spark, odd, tmp_path):
    path = str(tmp_path / "store")
    entries = roster(first_sheets(read_table(spark, odd, "matches")))
    write_roster_store(entries, path)
    first = sorted(read_roster_store(spark, path).collect())
    some = entries.where(F.col("match_id") == entries.select(F.min("match_id")).first()[0])
    write_roster_store(some, path)
    write_roster_store(some, path)
    assert sorted(read_roster_store(spark, path).collect()) == first


def test_replay_export_lines(spark, odd):
    lines = loads.feed_replay_export(spark, odd)
    per_match = lines.groupBy("match_id").agg(F.count("*").alias("n"), F.max("line_no").alias("top"),
                                              F.min("line_no").alias("low"))
    assert per_match.where((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0
    events = read_table(spark, odd, "match_events").where(F.col("match_id").isNotNull()).count()
    assert lines.where(F.col("kind") == "event").count() == events
    for r in lines.where(F.col("kind") == "event").limit(200).collect():
        obj = json.loads(r.value)
        assert list(obj) == ["id", "matchId", "playerId", "teamId", "eventId", "subEventId", "eventName",
                             "subEventName", "tags", "matchPeriod", "eventSec", "ts"]
        assert obj["ts"] is None or obj["ts"].endswith("Z")
    sheets = lines.where(F.col("kind") == "match").collect()
    assert all(r.line_no == 1 for r in sheets)
    assert all("teamsData" in json.loads(r.value) for r in sheets)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_load_splits_every_row_once(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    root = str(tmp_path / "load")
    loaded = loads.event_archive_load(spark, data_dir, root).count()
    quarantined = loads.quarantine_table(spark, root)
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert loaded + quarantined.count() == read_table(spark, data_dir, "match_events").count()


def test_replay_text_files_keep_matches_together_in_order(spark, odd, tmp_path):
    root = str(tmp_path / "export")
    loads.feed_replay_export(spark, odd, root)
    files = sorted((tmp_path / "export" / "feed").glob("part-*"))
    seen, previous, line_of = [], None, {}
    for path in files:
        for text in path.read_text().splitlines():
            obj = json.loads(text)
            match = obj.get("matchId", obj.get("wyId"))
            if match != previous:
                assert match not in seen, "a match's lines are split"
                seen.append(match)
                previous = match
            line_of[match] = line_of.get(match, 0) + 1
    table = {r.match_id: r.n for r in loads.feed_replay_export(spark, odd).groupBy("match_id").count()
             .withColumnRenamed("count", "n").collect()}
    assert line_of == table


def test_sheet_load_keeps_revisions_and_is_stable_on_rerun(spark, odd, tmp_path):
    root = str(tmp_path / "sheets")
    first = sorted(tuple(r) for r in loads.match_archive_load(spark, odd, root).collect())
    revisions = spark.read.parquet(f"{root}/revisions").count()
    total = read_table(spark, odd, "matches").where(F.col("match_id").isNotNull()).count()
    assert revisions == total - len(first)
    again = sorted(tuple(r) for r in loads.match_archive_load(spark, odd, root).collect())
    assert again == first
    assert spark.read.parquet(f"{root}/revisions").count() == revisions


def test_roster_store_keeps_goals_text_exactly(spark, tmp_path):
    # Made-up entries whose goals text is missing, empty, "null" and a number.
    rows = [(1, 0.0, "10", None, 0, 5), (2, 1.05, "10", "", 1, 5), (3, 1.05, "10", "null", 2, 5), (4, 0.5, "20", "2", 0, 5)]
    entries = spark.createDataFrame(
        rows, "player_id long, factor double, team_id string, goals_text string, entry_index int, match_id long"
    )
    path = str(tmp_path / "store")
    write_roster_store(entries, path)
    got = {r.player_id: (r.goals, r.factor, r.team_id) for r in read_roster_store(spark, path).collect()}
    assert got == {1: (None, 0.0, "10"), 2: ("", 1.05, "10"), 3: ("null", 1.05, "10"), 4: ("2", 0.5, "20")}
