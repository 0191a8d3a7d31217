"""League table and pass network on small tables worked out by hand."""

from touchline.plans import matches


def test_league_ranks_and_uncounted_matches(spark, tmp_path):
    schema = (
        "match_id long, received_at long, season_id long, competition_id long, "
        "teams_data map<string, struct<score: int>>"
    )
    rows = [
        (1, 1, 7, 3, {"a": (2,), "b": (0,)}),
        (1, 2, 7, 3, {"a": (0,), "b": (5,)}),  # a later record of the same match
        (2, 1, 7, 3, {"c": (2,), "d": (0,)}),
        (3, 1, 7, 3, {"b": (1,), "d": (1,)}),
        (4, 1, 7, 3, {"a": (1,), "d": (None,)}),  # no result
        (5, 1, 7, 3, {"a": (1,)}),  # no opponent
        (6, 1, 7, 3, None),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "matches.parquet"))
    table = {r.team_id: tuple(r)[3:] for r in matches.league_table(spark, str(tmp_path)).collect()}
    assert table == {
        "a": (1, 1, 1, 0, 0, 2, 0, 3), "c": (1, 1, 1, 0, 0, 2, 0, 3),
        "b": (3, 2, 0, 1, 1, 1, 3, 1), "d": (3, 2, 0, 1, 1, 1, 3, 1),
    }


def test_passes_go_to_the_next_teammate(spark, tmp_path):
    schema = (
        "match_id long, id long, player_id long, team_id long, match_period string, event_sec double, "
        "event_code int, tags array<struct<id: int>>"
    )
    good, bad = [(1801,)], [(1802,)]
    rows = [
        (1, 1, 10, 5, "1H", 1.0, 8, good),
        (1, 1, 10, 5, "1H", 1.0, 8, good),  # delivered twice
        (1, 2, 11, 5, "1H", 2.0, 8, good),  # next is an opponent
        (1, 3, 20, 6, "1H", 3.0, 8, good),  # next is the same player
        (1, 4, 20, 6, "1H", 4.0, 8, bad),
        (1, 5, 21, 6, "1H", 5.0, 8, good),  # next is nobody
        (1, 6, 0, 6, "1H", 6.0, 8, good),
        (1, 7, 22, 6, "1H", 7.0, 8, good),  # the half ends
        (1, 8, 23, 6, "2H", 1.0, 8, None),
        (1, 9, 10, 5, "2H", 2.0, 8, good),
        (1, 10, 11, 5, "2H", 3.0, 1, None),
    ]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "match_events.parquet"))
    assert [tuple(r) for r in matches.pass_network(spark, str(tmp_path)).collect()] == [(1, 5, 10, 11, 2)]
