"""Keyed tables: any batching, any order and reruns give the same table."""

import shutil

import pytest
from pyspark.sql import functions as F

from touchline.plans import loads, scores
from touchline.sinks import tables
from touchline.sources.archive import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_register_merge_is_order_free_and_idempotent(spark, odd, tmp_path):
    players = read_table(spark, odd, "players")
    whole = _sorted(loads.upsert_register(players, str(tmp_path / "a")))
    newer = players.where(F.col("updated_at") >= F.lit("2023-01-01").cast("timestamp"))
    older = players.where(~(F.col("updated_at") >= F.lit("2023-01-01").cast("timestamp")) | F.col("updated_at").isNull())
    path = str(tmp_path / "b")
    loads.upsert_register(newer, path)
    loads.upsert_register(older, path)
    result = loads.upsert_register(newer, path)
    assert _sorted(result) == whole


def test_score_table_redelivery_replaces_matches(spark, odd, tmp_path):
    events = read_table(spark, odd, "match_events")
    path = str(tmp_path / "scores")
    bucket = F.pmod(F.xxhash64("match_id"), F.lit(2))
    loads.deliver_matches(events.where(bucket == 1), path)
    loads.deliver_matches(events.where(bucket == 0), path)
    loads.deliver_matches(events.where(bucket == 1), path)
    table = loads.deliver_matches(events.where(bucket == 0), path)
    expected = scores.scorecard(spark, odd).select(*loads.SCORE_COLUMNS)
    assert _sorted(table) == _sorted(expected)
    # A re-delivery without one player removes that player's row.
    match_id, player_id = table.select("match_id", "player_id").orderBy("match_id", "player_id").first()
    before = table.count()
    partial = events.where((F.col("match_id") == match_id) & (F.col("player_id") != player_id))
    after = loads.deliver_matches(partial, path)
    assert after.where((F.col("match_id") == match_id) & (F.col("player_id") == player_id)).count() == 0
    assert after.count() == before - 1


def test_replacement_stopped_half_way_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")

    def deliver(rows):
        new = spark.createDataFrame(rows, "id long, value string, part int")
        return tables.upsert_partitions(
            new, path, "part",
            lambda old, new: new if old is None else old.join(new.select("id"), "id", "left_anti").unionByName(new),
        )

    deliver([(1, "a", 0), (2, "b", 0), (3, "c", 1)])

    def stop(*args):  # the old files are gone and the new ones are not there yet
        shutil.rmtree(f"{path}/part=0")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            deliver([(2, "B", 0)])
    expected = [(1, "a", 0), (2, "B", 0), (3, "c", 1)]
    assert _sorted(deliver([(2, "B", 0)])) == expected  # the retry
    assert _sorted(deliver([(3, "C", 1)])) == [*expected[:2], (3, "C", 1)]  # the old copy is not applied again
