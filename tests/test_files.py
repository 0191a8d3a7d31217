"""Readers for JSON array archives and the player CSV, on small made-up files."""

import json

from touchline.sources.files import read_event_archive, read_match_archive, read_players_csv


def test_event_archive_arrays_and_lines(spark, tmp_path):
    # Made-up events: one well formed, one with a mistyped sub-event and no tags.
    events = [
        {"id": 1, "matchId": 7, "playerId": 3, "teamId": 1, "eventId": 8, "subEventId": 80, "eventName": "Pass",
         "subEventName": "Short pass", "tags": [{"id": 1801}, {"id": 302}], "matchPeriod": "1H", "eventSec": 1.5,
         "ts": "2024-05-05T19:30:04.968479Z"},
        {"id": 2, "matchId": 7, "playerId": 4, "teamId": 1, "eventId": 1, "subEventId": "", "eventName": "Duel",
         "subEventName": "", "tags": None, "matchPeriod": "1H", "eventSec": 2, "ts": None},
    ]
    (tmp_path / "arrays").mkdir()
    (tmp_path / "arrays" / "a.json").write_text(json.dumps(events, indent=2))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_text("\n".join(json.dumps(e) for e in events))
    for folder, arrays, split in (("arrays", True, False), ("arrays", True, True), ("lines", False, False)):
        rows = sorted(read_event_archive(spark, str(tmp_path / folder), arrays, split).collect(), key=lambda r: r.id)
        assert [r.id for r in rows] == [1, 2]
        assert rows[0].tag_ids == [1801, 302] and rows[1].tag_ids == []
        assert rows[1].sub_event_code is None and rows[1].event_sec == 2.0
        assert rows[0].ts is not None and rows[1].ts is None


def test_times_without_a_zone_are_utc(spark, tmp_path):
    # Made-up events: the same instant with and without a zone.
    times = ["2024-05-05T19:30:04Z", "2024-05-05T19:30:04", "2024-05-05T21:30:04+02:00", "yesterday"]
    (tmp_path / "a.json").write_text(json.dumps([{"id": i, "ts": t} for i, t in enumerate(times)]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = read_event_archive(spark, str(tmp_path)).selectExpr("id", "unix_seconds(ts) AS seconds").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.seconds for r in rows] == [1714937404] * 3 + [None]


def test_match_archive(spark, tmp_path):
    # A made-up match record whose substitutions field is not a list.
    record = {"wyId": 9, "label": "A - B", "dateutc": "2024-05-05 19:30:00", "competitionId": 1, "seasonId": 2,
              "gameweek": 3, "venue": None, "status": "Played",
              "teamsData": {"10": {"teamId": 10, "formation": {"bench": [], "lineup": [{"playerId": 5, "goals": "0"}],
                                                                "substitutions": "null"}}}}
    (tmp_path / "m.json").write_text(json.dumps([record]))
    r = read_match_archive(spark, str(tmp_path / "m.json")).first()
    assert r.match_id == 9 and r.gameweek == 3
    assert r.teams_data["10"]["formation"]["substitutions"] is None
    assert r.teams_data["10"]["formation"]["lineup"][0]["playerId"] == 5
    assert r.date_utc.isoformat().startswith("2024-05-05T19:30")


def test_players_csv(spark, tmp_path):
    # A made-up player file in the provider's column order.
    text = "name,birthArea,birthDate,foot,role,height,passportArea,weight,Id\n" \
           "Ana Lima,Riverside,1999-01-02,left,Forward,170,Riverside,60,11\n" \
           "Bo Kim,,,right,Goalkeeper,x,Hills,80,12\n"
    (tmp_path / "p.csv").write_text(text)
    rows = sorted(read_players_csv(spark, str(tmp_path / "p.csv")).collect(), key=lambda r: r.player_id)
    assert rows[0].name == "Ana Lima" and rows[0].height == 170 and rows[0].player_id == 11
    assert rows[1].birth_area is None and rows[1].height is None and rows[1].weight == 80
