"""Corrected, resent and late feed lines, and the tables that live jobs add to.  All lines are made up."""

import datetime
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.plans import live as plans
from touchline.sinks import merge_log
from touchline.sinks.merge_log import MergeLog
from touchline.streaming import corrections, live

START = datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.timezone.utc)
SCHEMA = "seq long, arrived_at timestamp, value string"


def event(id, match, team, code=8, tags=(), second=0):
    return json.dumps({"id": id, "matchId": match, "teamId": team, "playerId": 7, "eventId": code,
                       "tags": [{"id": t} for t in tags], "ts": f"2024-01-01T12:00:{second:02d}Z"})


def at(second):
    return START.replace(tzinfo=None) + datetime.timedelta(seconds=second)


GOAL, OWN = (1801, 101), (102,)
LINES = [
    event(1, 5, 10), event(2, 5, 20), event(3, 5, 10, 10, GOAL, 3), event(3, 5, 10, 10, GOAL, 3),  # resent
    event(4, 5, 20, 10, GOAL, 4), event(4, 5, 20, 10, (1801,), 4),  # the goal is taken back
    event(5, 5, 20, 8, OWN, 5), event(6, 5, 10, 3, GOAL, 6), event(6, 6, 10, 3, GOAL, 6),  # moved to another match
    event(7, 6, 30), event(7, None, 30), event(None, 5, 10, 10, GOAL, 9), event(8, 5, None, 1, OWN, 9),
    "not json", json.dumps({"teamsData": {}, "wyId": 5, "gameweek": 1}), json.dumps({"teamsData": {}, "wyId": 5, "gameweek": 2}),
    json.dumps({"teamsData": {}}), json.dumps({"x": 1}),
]
SCORES = {(5, 10): (2, at(5)), (5, 20): (0, None), (6, 10): (1, at(6))}


def land(spark, folder, numbers):
    rows = [(i, START + datetime.timedelta(seconds=i // 2), LINES[i]) for i in numbers]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")


@pytest.mark.parametrize("seed", [0, 1])
def test_scoreboard_and_archive_in_any_order_and_after_a_stop(spark, tmp_path, seed):
    order = list(range(len(LINES)))
    random.Random(seed).shuffle(order)
    folder, scores, archive = str(tmp_path / "data"), str(tmp_path / "scores"), str(tmp_path / "archive")
    for part in (order[:5], order[5:12], order[12:]):
        land(spark, folder, part)
        board = plans.live_scoreboard(spark, folder, root=scores)  # each call resumes where the last one stopped
        events = plans.feed_archive_sync(spark, folder, root=archive)
    assert {(r.match_id, r.team_id): (r.score, r.last_goal_at) for r in board.collect()} == SCORES
    got = {r.id: (r.match_id, r.team_id, r.seq, r.deliveries, list(r.tag_ids)) for r in events.collect()}
    assert got == {1: (5, 10, 0, 1, []), 2: (5, 20, 1, 1, []), 3: (5, 10, 3, 2, [1801, 101]), 4: (5, 20, 5, 2, [1801]), 5: (5, 20, 6, 1, [102]),
                   6: (6, 10, 8, 2, [1801, 101]), 7: (None, 30, 10, 2, []), 8: (5, None, 12, 1, [102])}
    out = live.Outputs(archive)
    sheets = corrections.archived_sheets(out).read(spark).select("match_id", "record.gameweek").collect()
    assert [tuple(r) for r in sheets] == [(5, 1)]
    unusable = corrections.quarantine(out).read(spark).orderBy("seq").select("seq", "reason").collect()
    assert [tuple(r) for r in unusable] == [(11, "no_id"), (13, "not_json"), (16, "no_id"), (17, "unknown_record")]


def test_merging_folders_keeps_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_log, "FOLD_EVERY", 3)
    log = MergeLog(str(tmp_path / "log"), ["k"], [F.sum("n").alias("n")])
    assert log.read(spark) is None
    for batch in [0, 1, 1, 2, 3, 4, 5, 5]:  # two of them are repeated after a failure
        log.append(spark.createDataFrame([(batch % 2, 10**batch), (7, 1)], "k long, n long"), batch)
    assert {r.k: r.n for r in log.read(spark).collect()} == {0: 10101, 1: 101010, 7: 6}
    assert (tmp_path / "log" / "folded" / "upto=2").exists()


def test_a_trigger_writes_what_changed(spark, tmp_path):
    """Bytes written follow a trigger's own lines, not what the day already holds."""
    source, out = tmp_path / "landing", live.Outputs(str(tmp_path / "out"))
    for part in range(6):
        rows = [(part * 1000 + i, START + datetime.timedelta(seconds=part), event(i, 1, 1, 8).replace('"playerId": 7', f'"playerId": {part * 500 + i}')) for i in range(500)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{source}/part-{part}")
    lines = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{source}/part-*")
    plans.run_until_drained([live.start_match_scores(lines, out, trigger="0 seconds")])
    sizes = [sum(f.stat().st_size for f in folder.glob("*.parquet")) for folder in sorted((tmp_path / "out" / "results" / "changes").glob("batch=*"))]
    assert len(sizes) == 6 and max(sizes) < 1.3 * min(sizes)
    assert live.match_scores(spark, out).count() == 3000
    assert not list((tmp_path / "out" / "checkpoints" / "scores").glob("state/*"))  # nothing is held between triggers


def test_events_of_a_group_share_a_state():
    class State:  # made up for the test: keeps what it is given
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def changes(*lines):
        frame = pd.DataFrame(lines, columns=["id", "arrived", "seq", "meaning"])
        return [tuple(x) for f in corrections._replace_meanings((0,), iter([frame]), state) for x in f.itertuples(index=False)]

    assert changes((1, 5, 1, "a"), (2, 5, 2, "b"), (3, 5, 3, None)) == [("a", 1), ("b", 1)]
    assert changes((1, 4, 9, "late"), (2, 6, 4, "c"), (3, 6, 5, "d")) == [("b", -1), ("c", 1), ("d", 1)]
