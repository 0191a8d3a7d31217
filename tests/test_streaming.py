"""Live jobs: exact results however the feed is cut, and safe restarts."""

import pytest
from pyspark.sql import functions as F

from touchline.operators.counters import counter_aggregates
from touchline.operators.scoring import with_scores
from touchline.plans import live as plans
from touchline.plans import feed as feed_plans
from touchline.sources import feed
from touchline.sources.archive import read_table
from touchline.streaming import live


def _stage(spark, data_dir, folder, parts):
    """Split the feed into ``parts`` files in feed order (made-up landing)."""
    lines = read_table(spark, data_dir, "feed_lines")
    bounds = lines.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    return folder


def _rows(df, cols):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect())


MATCH_COLS = ["match_id", "player_id", "pass_accuracy", "duel_effectiveness", "shot_effectiveness",
              "free_kick_effectiveness", "fouls", "own_goals", "contribution", "performance"]


def _batch_match_scores(spark, data_dir):
    events = feed_plans.feed_events(spark, data_dir).where(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
    return with_scores(events.groupBy("match_id", "player_id").agg(*counter_aggregates())).select(*MATCH_COLS)


def test_match_scores_equal_one_batch_computation(spark, sf001):
    assert _rows(plans.stream_match_scores(spark, sf001), MATCH_COLS) == _rows(_batch_match_scores(spark, sf001), MATCH_COLS)


def test_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    source = _stage(spark, sf001, str(tmp_path / "landing"), 3)
    out = live.Outputs(str(tmp_path / "out"))

    def run(max_files):
        lines = spark.readStream.schema(live.schemas.FEED_LINE).option("maxFilesPerTrigger", max_files).parquet(
            f"{source}/part-*")
        q = live.start_match_scores(lines, out, trigger="1 second")
        plans.run_until_drained([q])

    run(1)
    run(1)  # restart over the same checkpoint: nothing new to add
    got = live.match_scores(spark, out)
    assert _rows(got, MATCH_COLS) == _rows(_batch_match_scores(spark, sf001), MATCH_COLS)


BATCH_COLS = ["batch_start", "player_id", "pass_accuracy", "duel_effectiveness", "shot_effectiveness",
              "free_kick_effectiveness", "contribution"]


def test_batch_scores_do_not_depend_on_micro_batches(spark, sf001, tmp_path):
    source = _stage(spark, sf001, str(tmp_path / "landing"), 4)
    out = live.Outputs(str(tmp_path / "out"))
    lines = spark.readStream.schema(live.schemas.FEED_LINE).option("maxFilesPerTrigger", 1).parquet(f"{source}/part-*")
    plans.run_until_drained([live.start_batch_scores(lines, out, preview_rows=0)])
    got = live.batch_scores(spark, out)
    events = feed.with_batch(feed_plans.feed_events(spark, sf001).join(
        read_table(spark, sf001, "feed_lines").select("seq", "arrived_at"), "seq"))
    expected = with_scores(
        events.where(F.col("player_id").isNotNull()).groupBy("batch_start", "player_id").agg(*counter_aggregates())
    ).select(*BATCH_COLS)
    assert _rows(got, BATCH_COLS) == _rows(expected, BATCH_COLS)


def test_window_scores_equal_batch(spark, sf001):
    got = plans.stream_window_scores(spark, sf001)
    events = feed_plans.feed_events(spark, sf001).where(F.col("ts").isNotNull() & F.col("player_id").isNotNull())
    counted = events.groupBy(F.window("ts", "15 minutes").alias("w"), "player_id").agg(*counter_aggregates())
    expected = with_scores(counted.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end")))
    cols = ["window_start", "window_end", "player_id", "events", "pass_accuracy", "duel_effectiveness",
            "shot_effectiveness", "free_kick_effectiveness", "contribution"]
    assert _rows(got, cols) == _rows(expected.select(*cols), cols)


def test_normalised_performance_applies_arrived_rosters(spark, sf001):
    got = plans.live_normalised_performance(spark, sf001)
    rows = got.collect()
    assert rows
    rosters = {(r.match_id, r.player_id): r for r in feed_plans.feed_rosters(spark, sf001).collect()}
    for r in rows:
        expected = r.contribution * (r.factor if r.factor is not None else 1.0)
        assert r.normalised_contribution == pytest.approx(expected, abs=1e-12)
        if r.factor is not None:
            assert (r.match_id, r.player_id) in rosters


NORMALISED_COLS = ["batch_start", "match_id", "player_id", "contribution", "fouls", "own_goals", "factor",
                   "normalised_contribution", "performance"]


@pytest.mark.parametrize("parts", [7])
def test_normalised_performance_does_not_depend_on_micro_batches(spark, data_root, tmp_path, parts):
    from tests.helpers import duck, rows_of

    data_dir = f"{data_root}/sf0.1"
    source = _stage(spark, data_dir, str(tmp_path / "landing"), parts)
    out = live.Outputs(str(tmp_path / "out"))
    lines = spark.readStream.schema(live.schemas.FEED_LINE).option("maxFilesPerTrigger", 1).parquet(f"{source}/part-*")
    plans.run_until_drained([live.start_normalised_performance(lines, out, trigger="1 second", preview_rows=0)])
    got = live.normalised_performance(spark, out).select(*NORMALISED_COLS).toPandas()
    expected = duck(data_dir).execute(plans.LIVE_NORMALISED_PERFORMANCE_SQL).df()
    assert rows_of(got) == rows_of(expected)
