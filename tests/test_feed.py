"""Feed decoding against a brute-force reading of each line with json.loads."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from touchline.plans import feed as plans
from touchline.sources import feed


def _python_kind(value: str):
    if value.strip() == "":
        return "reject", "reject", "blank"
    try:
        obj = json.loads(value)
    except ValueError:
        return "reject", "reject", "not_json"
    if not isinstance(obj, dict):
        return "reject", "reject", "not_object"
    kind = "match" if "teamsData" in obj else "event" if "eventId" in obj else "reject"
    as_written = "event" if len(obj) == 12 else "match"
    return kind, as_written, (None if kind != "reject" else "unknown_record")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_agrees_with_json_loads(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = duckdb.sql(f"SELECT seq, value FROM '{data_dir}/feed_lines.parquet'").fetchall()
    expected = {seq: _python_kind(v) for seq, v in lines}
    kinds = {r.seq: (r.kind, r.kind_as_written) for r in plans.feed_decode(spark, data_dir).collect()}
    reasons = {r.seq: r.reason for r in plans.feed_rejects(spark, data_dir).collect()}
    assert len(kinds) == len(expected)
    for seq, (kind, as_written, reason) in expected.items():
        assert kinds[seq] == (kind, as_written), seq
        assert reasons.get(seq) == reason, seq


def test_odd_lines_are_routed(spark):
    # Lines made up for the test: two objects on one line, an array, a
    # truncated record, a 13-key event and an object of neither kind.
    event = {k: 1 for k in ["id", "matchId", "playerId", "teamId", "eventId", "subEventId", "eventName",
                            "subEventName", "tags", "matchPeriod", "eventSec", "ts"]}
    thirteen = dict(event, positions=[])
    values = ['{"a":1}{"b":2}', "[1]", '{"eventId": 1', json.dumps(thirteen), '{"x": 1}', "  ", json.dumps(event)]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, arrived_at timestamp, value string")
    got = [(r.kind, r.kind_as_written, r.reason) for r in feed.classify(df).orderBy("seq").collect()]
    assert got == [
        ("reject", "reject", "not_json"),
        ("reject", "reject", "not_object"),
        ("reject", "reject", "not_json"),
        ("event", "match", None),
        ("reject", "match", "unknown_record"),
        ("reject", "reject", "blank"),
        ("event", "event", None),
    ]


def test_mistyped_fields_read_as_null(spark):
    # A made-up event with an empty-text sub-event, null tags and a bad time.
    value = json.dumps({"id": 5, "matchId": 7, "playerId": 9, "teamId": 1, "eventId": 8, "subEventId": "",
                        "eventName": "Pass", "subEventName": "", "tags": None, "matchPeriod": "1H",
                        "eventSec": 3, "ts": "not a time"})
    df = feed.classify(spark.createDataFrame([(1, None, value)], "seq long, arrived_at timestamp, value string"))
    r = feed.events(df).first()
    assert (r.id, r.match_id, r.player_id, r.event_code) == (5, 7, 9, 8)
    assert r.sub_event_code is None and r.tag_ids == [] and r.ts is None and r.event_sec == 3.0


def test_lines_that_are_not_quite_json(spark):
    # Lines made up for the test: each is read leniently by default.
    values = ["{'eventId':8}", '{"eventId":8,"eventSec":NaN}', '{"eventId":8},{"end":"1"}]', '{"eventId":8}]', "null", '"x"']
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, arrived_at timestamp, value string")
    assert [r.reason for r in feed.classify(df).orderBy("seq").collect()] == ["not_json"] * 4 + ["not_object"] * 2
    odd = ['{"eventId":8,"eventSec":"NaN","matchPeriod":5,"x":{"matchPeriod":"1H"}}', '{"eventId":8,"eventSec":"Infinity","ts":{"a":"b"}}']
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(odd)], "seq long, arrived_at timestamp, value string")
    got = feed.events(feed.classify(df)).collect()
    assert [(r.event_code, r.event_sec, r.match_period, r.ts) for r in got] == [(8, None, None, None)] * 2


def ints(x):
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def test_typed_events_match_python(spark, sf001):
    lines = duckdb.sql(f"SELECT seq, value FROM '{sf001}/feed_lines.parquet'").fetchall()
    expected = {}
    for seq, v in lines:
        kind = _python_kind(v)[0]
        if kind == "event":
            o = json.loads(v)
            tags = o.get("tags") if isinstance(o.get("tags"), list) else []
            expected[seq] = (ints(o.get("matchId")), ints(o.get("playerId")), ints(o.get("eventId")),
                             ints(o.get("subEventId")), [t.get("id") if isinstance(t, dict) else None for t in tags])
    got = {r.seq: (r.match_id, r.player_id, r.event_code, r.sub_event_code, list(r.tag_ids))
           for r in plans.feed_events(spark, sf001).collect()}
    assert got == expected


def test_late_events_and_counts(spark, sf001):
    late = plans.feed_late_events(spark, sf001)
    assert late.where(F.col("lag_seconds") <= 600).count() == 0
    counts = plans.feed_record_counts(spark, sf001).agg(F.sum("lines").alias("n")).first().n
    assert counts == duckdb.sql(f"SELECT count(*) FROM '{sf001}/feed_lines.parquet'").fetchall()[0][0]
