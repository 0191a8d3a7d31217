"""Team strengths and the danger of passes against what defines them."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from touchline.plans import attacks, ratings
from tests.helpers import duck

RESULTS_SQL = """
WITH sheet AS (
  SELECT * FROM matches WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at NULLS LAST) = 1
)
SELECT season_id, map_keys(teams_data) AS teams, [t.score for t in map_values(teams_data)] AS scores
FROM sheet WHERE cardinality(teams_data) = 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_teams_win_what_their_strengths_promise(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = ratings.team_strengths(spark, data_dir).collect()
    strength = {(r.season_id, r.team_id): r.strength for r in rows}
    won, expected, played = defaultdict(lambda: 0.5), defaultdict(float), defaultdict(int)
    for season, teams, scores in duck(data_dir).execute(RESULTS_SQL).fetchall():
        if None in scores:
            continue
        for (team, own), (other, theirs) in (zip(teams, scores), reversed(list(zip(teams, scores)))):
            key = season, team
            played[key] += 1
            won[key] += (own > theirs) + (own == theirs) / 2
            expected[key] += strength[key] / (strength[key] + strength[season, other])
    assert {(r.season_id, r.team_id): r.played for r in rows} == played
    for key, s in strength.items():
        assert won[key] == pytest.approx(expected[key] + s / (s + 1), abs=1e-7)


def test_strengths_of_swapped_results_are_inverse():
    def table(points):
        return pa.table({"season_id": [None] * 3, "a": ["x", "x", "y"], "b": ["y", "z", "z"], "n": [500, 1, 2], "points": points})

    one, other = (ratings.fit_strengths(table(p))["strength"].to_numpy() for p in ([500.0, 1.0, 1.5], [0.0, 0.0, 0.5]))
    assert one * other == pytest.approx(1, rel=1e-7)


def test_values_of_zones():
    """From zone 0 half score; 1 passes to 0 or loses the ball; 2 and 3 only pass to each other."""
    passes = np.zeros((4, 4))
    passes[1, 0], passes[2, 3], passes[3, 2] = 3, 1, 1
    assert attacks.zone_values(np.array([2.0, 4, 1, 1]), np.array([1.0, 0, 0, 0]), passes).tolist() == [0.5, 0.375, 0, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pass_threat_by_repeated_passing(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    events = duck(data_dir).execute("SELECT match_id, player_id, event_code, [t.id for t in tags], positions FROM match_events WHERE event_code IN (8, 10)").fetchall()

    def zone(positions, k):
        place = positions[k] if positions and len(positions) > k else None
        if place is None or place["x"] is None or place["y"] is None:
            return None
        return tuple(min(max(math.floor(place[c] / 10), 0), 9) for c in "xy")

    moves = [(m, p, code == 8, tags or [], zone(at, 0), zone(at, 1)) for m, p, code, tags, at in events]
    moves = [x for x in moves if x[4] and (x[5] or not x[2])]
    n, goals, reached, value = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(float)
    for _, _, is_pass, tags, start, end in moves:
        n[start] += 1
        goals[start] += not is_pass and 1801 in tags and 101 in tags
        if is_pass and 1801 in tags:
            reached[start, end] += 1
    for _ in range(2000):  # from zero upwards to the smallest solution
        sums = defaultdict(float, goals)
        for (start, end), count in reached.items():
            sums[start] += count * value[end]
        value = defaultdict(float, {z: sums[z] / n[z] for z in n})
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for match, player, is_pass, tags, start, end in moves:
        if is_pass and match is not None and player is not None:
            row = expected[match, player]
            row[0] += 1
            row[1] += value[start]
            row[2] += value[end] if 1801 in tags else 0
    got = {(r.match_id, r.player_id): list(r)[2:] for r in attacks.pass_threat(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, abs=1e-6)
