"""Approximate reports within their stated error, and plan shape checks."""

import math

from pyspark.sql import functions as F

from touchline.plans import reports, scores
from touchline.sources.archive import first_sheets, read_table


def test_percentiles_are_values_of_the_right_rank(spark, sf001):
    comp = first_sheets(read_table(spark, sf001, "matches")).select("match_id", "competition_id")
    values = {}
    for r in scores.contribution(spark, sf001).join(comp, "match_id", "left").collect():
        values.setdefault(r.competition_id, []).append(r.contribution)
    for r in reports.contribution_percentiles_approx(spark, sf001).collect():
        group = sorted(values[r.competition_id])
        n = len(group)
        assert r.row_count == n
        for q, got in zip((0.1, 0.25, 0.5, 0.75, 0.9), (r.p10, r.p25, r.p50, r.p75, r.p90)):
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks, got
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_daily_active_players_within_five_percent(spark, sf001):
    events = read_table(spark, sf001, "match_events").where(F.col("ts").isNotNull())
    exact = {r.d: r.n for r in events.groupBy(F.to_date("ts").alias("d")).agg(F.countDistinct("player_id").alias("n")).collect()}
    for r in reports.daily_active_players_approx(spark, sf001).collect():
        assert math.isclose(r.active_players, exact[r.event_day], rel_tol=0.05)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_shuffle_without_python(spark, sf001):
    plan = _plan(scores.performance(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    scan = [line for line in _plan(scores.pass_accuracy(spark, sf001)).splitlines() if "FileScan" in line][0]
    assert "positions" not in scan and "event_name" not in scan
    assert "IsNotNull(match_id)" in scan


def test_rolling_mean_split_by_day_equals_plain_rolling(spark):
    import datetime as dt
    import random

    from touchline.plans.reports import rolling_mean

    # Made-up rows: key 0 is hot (many rows, several per day, ties on time).
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for key, n in ((0, 400), (1, 9), (2, 1)):
        for i in range(n):
            when = start + dt.timedelta(hours=rng.randrange(0, 24 * 20))
            rows.append((key, i, when, rng.random()))
    df = spark.createDataFrame(rows, "k long, m long, t timestamp, v double")
    got = {(r.k, r.m): (r.window_size, r.rolling_mean) for r in rolling_mean(df, "k", ["t", "m"], "v", 5).collect()}
    expected = {}
    for key in (0, 1, 2):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(ordered):
            frame = ordered[max(0, i - 4): i + 1]
            expected[(key, r[1])] = (len(frame), sum(x[3] for x in frame) / len(frame))
    assert got.keys() == expected.keys()
    for k, (size, mean) in expected.items():
        assert got[k][0] == size
        assert abs(got[k][1] - mean) < 1e-12


def test_player_team_is_most_frequent_then_smallest(spark, tmp_path):
    import datetime as dt

    from tests.golden import EVENT_SCHEMA

    # Made-up events: player 1 ties teams 20 and 10 (and has more null team
    # rows), player 2 has only null teams, player 3 mostly team 30.
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i, (player, team) in enumerate([(1, 20), (1, 20), (1, 10), (1, 10), (1, None), (1, None), (1, None),
                                        (2, None), (3, 30), (3, 30), (3, 5)]):
        rows.append((i, 1, player, team, 8, 80, "Pass", "", [{"id": 1801}], None, "1H", float(i), t))
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "match_events.parquet"))
    got = {r.team_id: r.players for r in reports.team_match_contribution(spark, str(tmp_path)).collect()}
    assert got == {10: 1, None: 1, 30: 1}
