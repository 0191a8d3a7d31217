"""Properties of the scoring aggregate on generated events (made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import tag_ids
from touchline.operators.counters import ALL_COUNTERS, player_counters, sum_counters
from touchline.operators.scoring import with_scores

TAGS = [101, 102, 302, 601, 701, 702, 703, 1801, 1802]
CODES = [1, 2, 3, 7, 8, 10]

event = st.tuples(
    st.integers(1, 3),  # match
    st.integers(0, 4),  # player
    st.sampled_from(CODES),
    st.sampled_from([None, 31, 35]),
    st.one_of(st.none(), st.lists(st.sampled_from(TAGS), max_size=5)),
    st.booleans(),  # which half of a split the row goes to
)

SCHEMA = "match_id long, player_id long, event_code int, sub_event_code int, tags array<struct<id:int>>, half boolean"


def _frame(spark, rows):
    data = [(m, p, c, s, None if t is None else [{"id": x} for x in t], h) for m, p, c, s, t, h in rows]
    return spark.createDataFrame(data, SCHEMA).withColumn("tag_ids", tag_ids(F.col("tags")))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60))
def test_counters_add_up_over_any_split(spark, rows):
    df = _frame(spark, rows)
    whole = {tuple(r[:2]): tuple(r[2:]) for r in player_counters(df).select("match_id", "player_id", *ALL_COUNTERS).collect()}
    halves = player_counters(df.where("half")).unionByName(player_counters(df.where("NOT half")))
    summed = sum_counters(halves, ["match_id", "player_id"]).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in summed} == whole


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60), st.integers(1, 7))
def test_scores_independent_of_order_and_partitioning(spark, rows, parts):
    a = with_scores(player_counters(_frame(spark, rows))).select("match_id", "player_id", "contribution", "performance")
    b = with_scores(player_counters(_frame(spark, list(reversed(rows))).repartition(parts))).select(
        "match_id", "player_id", "contribution", "performance")
    assert sorted(a.collect()) == sorted(b.collect())
    for r in a.collect():
        assert 0.0 <= r.contribution <= 1.25
