"""Live jobs: feed layouts, late files, resumed runs, printed batches; strict feed fields."""

import datetime

import pytest
from pyspark.sql import functions as F

from touchline.functions.timeutil import utc_text
from touchline.plans import live as plans
from touchline.sources import feed
from touchline.sources.archive import read_table

# Made up for the tests.
LINE = '{{"id":{id},"matchId":1,"playerId":7,"teamId":1,"eventId":8,"subEventId":85,"eventName":"Pass","subEventName":"x","tags":[{{"id":1801}}],"matchPeriod":{period},"eventSec":1.0,"ts":{ts}}}'


@pytest.mark.parametrize("job", [plans.live_contribution_batches, plans.live_normalised_performance])
def test_late_files_and_both_layouts_count_in_full(spark, data_root, tmp_path, job):
    """A folder whose newest file lands first, read in two runs, gives what one file gives."""
    lines = read_table(spark, f"{data_root}/sf0.001", "feed_lines")
    middle = lines.approxQuantile("seq", [0.75], 0.0)[0]
    folder, root = str(tmp_path / "data"), str(tmp_path / "out")
    lines.where(F.col("seq") > middle).write.parquet(f"{folder}/feed_lines.parquet")
    job(spark, folder, root=root)
    lines.where(F.col("seq") <= middle).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
    got, expected = job(spark, folder, root=root), job(spark, f"{data_root}/sf0.001")
    assert expected.count() > 0
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        plans.stream_match_scores(spark, str(tmp_path))


def test_legacy_batches_and_their_preview(spark, tmp_path, capsys):
    """One made-up batch with a pass, a won duel and a goal: (1 + 1 + 1) / 4."""
    first = LINE.format(id=1, period='"1H"', ts='"2024-01-01T10:00:00Z"')
    duel = first.replace('"eventId":8', '"eventId":1').replace("1801", "703")
    shot = first.replace('"eventId":8', '"eventId":10').replace('{"id":1801}', '{"id":1801},{"id":101}')
    at = datetime.datetime(2024, 1, 1, 10, tzinfo=datetime.timezone.utc)
    rows = [(k, at, value) for k, value in enumerate([first, duel, shot])]
    spark.createDataFrame(rows, "seq long, arrived_at timestamp, value string").write.parquet(f"{tmp_path}/feed_lines.parquet")
    got = plans.live_contribution_batches_as_written(spark, str(tmp_path)).collect()
    assert [tuple(r)[1:] for r in got] == [(7, 1.0, 1.0, 1.0, 0.75)]
    assert "player_id=7" in capsys.readouterr().out


def test_mistyped_feed_fields_are_null(spark):
    cases = [
        ('"1H"', '"2024-01-01T10:00:00Z"', "1H", 1704103200), ("1", "2024", None, None), ('{"a":1}', '"12:30:00"', None, None),
        ('"2H"', '"2024-01-01T10:00:00"', "2H", 1704103200), ("null", '"2024-01-01"', None, None),
    ]
    rows = [(k, None, LINE.format(id=k, period=c[0], ts=c[1])) for k, c in enumerate(cases)]
    lines = spark.createDataFrame(rows, "seq long, arrived_at timestamp, value string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = feed.typed_events(lines).orderBy("seq").select("match_period", F.unix_seconds("ts")).collect()
        times = spark.range(2).select(utc_text(F.timestamp_seconds(F.lit(1730626200) + F.col("id")), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [c[2:] for c in cases]
    assert [r.t for r in times] == ["2024-11-03 09:30:00", "2024-11-03 09:30:01"]
