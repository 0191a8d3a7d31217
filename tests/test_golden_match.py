import pytest

from touchline.plans import rosters, scores
from tests.golden import (
    EXPECTED_AS_WRITTEN,
    EXPECTED_CORRECTED,
    EXPECTED_FACTOR,
    write_golden,
)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-5


def test_factors(spark, golden):
    got = {r.player_id: r.factor for r in rosters.roster_report(spark, golden).collect()}
    assert got.keys() == EXPECTED_FACTOR.keys()
    for player, factor in EXPECTED_FACTOR.items():
        assert got[player] == pytest.approx(factor, abs=1e-12)


def test_corrected_scorecard(spark, golden):
    rows = {r.player_id: r for r in scores.scorecard(spark, golden).collect()}
    assert rows.keys() == EXPECTED_CORRECTED.keys()
    for player, exp in EXPECTED_CORRECTED.items():
        r = rows[player]
        got = (r.pass_accuracy, r.duel_effectiveness, r.shot_effectiveness, r.free_kick_effectiveness,
               r.fouls, r.own_goals, r.contribution, r.normalised_contribution, r.performance)
        assert all(_close(g, e) for g, e in zip(got, exp)), (player, got, exp)
    assert rows[99].factor is None and rows[99].team_id is None
    assert rows[1].team_id == "10"


def test_as_written_presets(spark, golden):
    contrib = {r.player_id: r for r in scores.contribution_as_written(spark, golden).collect()}
    norm = {r.player_id: r for r in scores.normalised_contribution_as_written(spark, golden).collect()}
    perf = {r.player_id: r for r in scores.performance_as_written(spark, golden).collect()}
    assert contrib.keys() == EXPECTED_AS_WRITTEN.keys()
    for player, (duel, c, n, p) in EXPECTED_AS_WRITTEN.items():
        assert _close(contrib[player].duel_effectiveness, duel)
        assert _close(contrib[player].contribution, c)
        assert _close(norm[player].normalised_contribution, n)
        assert _close(perf[player].performance, p)
    shots = {r.player_id for r in scores.shot_effectiveness_as_written(spark, golden).collect()}
    kicks = {r.player_id for r in scores.free_kick_effectiveness_as_written(spark, golden).collect()}
    assert shots == {1, 4, 99}
    assert kicks == {1, 7, 9}
    assert {r.own_goals for r in scores.discipline_as_written(spark, golden).collect()} == {0}


def test_metric_ranges_and_null_rules(spark, golden):
    for r in scores.contribution(spark, golden).collect():
        assert 0.0 <= r.contribution <= 1.25
        if r.pass_accuracy is not None:
            assert 0.0 <= r.pass_accuracy <= 1.0
        if r.free_kick_effectiveness is not None:
            assert 0.0 <= r.free_kick_effectiveness <= 2.0


def test_roster_csv_lines(spark, golden):
    lines = {(r.team_id, r.entry_index): r.line for r in rosters.roster_csv(spark, golden).collect()}
    assert lines[("10", 0)] == "4,0.8888888888888888,10,null,"
    assert lines[("10", 2)] == "6,0,10,null,"
    assert lines[("10", 3)] == "1,1.05,10,0,"
    assert lines[("20", 0)] == "9,-0.03333333333333333,20,null,"
