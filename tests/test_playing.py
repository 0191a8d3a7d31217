"""Expected goals and figures per 90 minutes on hand-made matches.  All players and events are made up."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.expected_goals import fit
from touchline.plans import playing

EVENT = "id long, match_id long, team_id long, player_id long, event_code int, sub_event_code int, tags array<struct<id:int>>, positions array<struct<x:int,y:int>>"


def shots(spark, rows):
    return spark.createDataFrame(rows, "depth double, offset double, is_goal boolean")


def test_fit_finds_the_most_likely_model(spark):
    r = random.Random(1)
    rows = []
    for _ in range(3000):
        depth, offset = r.randrange(40), r.randrange(30)
        rows.append((float(depth), float(offset), r.random() < 1 / (1 + math.exp(-(1 - 0.1 * depth - 0.05 * offset)))))
    model = fit(shots(spark, rows))
    chances = [1 / (1 + math.exp(-(model.base + model.depth_weight * d + model.offset_weight * o))) for d, o, _ in rows]
    # At the maximum, what is expected equals what happened, also when weighted by either distance.
    for weight in (lambda d, o: 1, lambda d, o: d, lambda d, o: o):
        assert sum(weight(d, o) * (p - g) for (d, o, g), p in zip(rows, chances)) == pytest.approx(0, abs=1e-6)
    assert (model.base, model.depth_weight, model.offset_weight) == pytest.approx((1, -0.1, -0.05), abs=0.3)


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0, False)], [(1.0, 2.0, True)] * 2, [(float(d), 3.0, d < 5) for d in range(10)]])
def test_no_finite_model(spark, rows):
    assert fit(shots(spark, rows)) is None


def test_shots_from_one_place(spark, tmp_path):
    tags = {True: [(1801,), (101,)], False: None}
    rows = [(i, None, 1, 7, 10, None, tags[i == 2], [(90, 40)]) for i in range(4)]
    rows += [(9, 1, 1, 7, 10, None, tags[True], None), (9, 1, 1, 7, 8, None, tags[True], [(1, 1)])]
    spark.createDataFrame(rows, EVENT).write.parquet(f"{tmp_path}/match_events.parquet")
    got = playing.shot_expected_goals(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r.id, r.is_goal, round(r.expected_goals, 9)) for r in got] == [(i, i == 2, 0.25) for i in range(4)]


def test_expected_goals_add_up(spark, sf001):
    total = playing.shot_expected_goals(spark, sf001).agg(F.sum("expected_goals"), F.count_if("is_goal")).first()
    assert total[1] > 0 and total[0] == pytest.approx(total[1], abs=1e-6)


def test_figures_per_90_minutes(spark, tmp_path):
    """1 and 5 start; 2 comes on at 60 for 1, goes off at 80; 3 comes on at 95; 4 stays on the bench."""
    def squad(*ids):
        return [(i, "0", "0", "0", "0") for i in ids]

    team = {"10": (10, "home", 1, (squad(2, 3, 4), squad(1, 5), [(2, 1, 60), (9, 2, 80), (3, 5, 95), (2, 9, None)]))}
    sheet = [(m, datetime.datetime(2024, 1, 1), t) for m, t in ((1, team), (2, team), (3, {"10": (10, "home", 1, (None, squad(1), None))}))]
    kind = spark.createDataFrame([], schemas.TEAM).schema.simpleString()
    spark.createDataFrame(sheet, f"match_id long, received_at timestamp, teams_data map<string,{kind}>").write.parquet(f"{tmp_path}/matches.parquet")
    goal, won = [(1801,), (101,)], [(703,)]
    events = [(1, 1, 10, 1, 10, None, goal, None), (2, 1, 10, 1, 1, None, won, None), (3, 1, 10, 2, 2, None, None, None),
              (4, 3, 10, 1, 3, 35, goal, None), (5, 1, 10, 3, 2, None, None, None), (6, None, 10, 1, 2, None, None, None)]
    spark.createDataFrame(events, EVENT).write.parquet(f"{tmp_path}/match_events.parquet")
    got = {r.player_id: tuple(r)[1:] for r in playing.player_per90_table(spark, str(tmp_path)).collect()}
    # Match 2 has no events; match 3 has no substitutions.
    assert got == {1: (2, 150, 90 * 2 / 150, 90 / 150, 0, 90 / 150, 0), 2: (1, 20, 0, 0, 0, 0, 4.5), 5: (1, 90, 0, 0, 0, 0, 0)}
