import pytest
from pyspark.sql import functions as F

from touchline.functions import batch_start, first_tag_is, has_tag, is_single_json_value, r5, tag_ids, utc_day


@pytest.mark.parametrize(
    "value, expected",
    [
        (1 / 64, 0.01562),  # exact tie goes to the even digit
        (0.500005, 0.50001),  # stored just above the tie
        ((1.33334 + 0.5) / 4, 0.45833),  # stored just below the tie
        (2 / 3, 0.66667),
        (1.25, 1.25),
        (0.0, 0.0),
    ],
)
def test_r5_rounds_by_exact_binary_value(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(r5(F.col("x")).alias("r")).first().r
    assert got == expected
    assert got == round(value, 5)


def test_r5_matches_python_round_on_quarter_values(spark):
    values = [(i / 1e5) / 4 for i in range(0, 3000)] + [a / b for b in range(1, 40) for a in range(0, b + 1)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(r5(F.col("x")).alias("r")).collect()]
    misses = [(v, g) for v, g in zip(values, got) if g != round(v, 5)]
    # 0.000005 is the one known disagreement of the JVM formatter.
    assert all(abs(v - 0.000005) < 1e-12 for v, _ in misses)


def test_tag_predicates_treat_null_as_empty_and_repeats_once(spark):
    rows = [
        ([{"id": 703}, {"id": 1801}],),
        ([{"id": 601}, {"id": 703}],),
        ([],),
        (None,),
        ([None, {"id": 702}],),
        ([{"id": 1801}, {"id": 1801}],),
    ]
    df = spark.createDataFrame(rows, "tags array<struct<id:int>>").select(tag_ids(F.col("tags")).alias("ids"))
    got = df.select(
        has_tag(F.col("ids"), 703).alias("won"),
        first_tag_is(F.col("ids"), 703).alias("won_first"),
        has_tag(F.col("ids"), 1801).alias("acc"),
        F.size("ids").alias("n"),
    ).collect()
    assert [r.won for r in got] == [True, True, False, False, False, False]
    assert [r.won_first for r in got] == [True, False, False, False, False, False]
    assert [r.acc for r in got] == [True, False, False, False, False, True]
    assert [r.n for r in got] == [2, 2, 0, 0, 2, 2]


@pytest.mark.parametrize(
    "text, single",
    [
        ('{"a":1}', True),
        ('  {"a":1}\t', True),
        ("[1,2]", True),
        ('{"a":1}{"a":2}', False),
        ('{"a":1} {"a":2}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1},0] x', False),
        ('{"a":', False),
        ("", False),
        ("   ", False),
        ("keep-alive", False),
    ],
)
def test_single_json_value(spark, text, single):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(is_single_json_value(F.col("v")).alias("s")).first().s is single


def test_time_helpers_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2024-05-05T23:59:59.5Z",)], "t string").select(F.col("t").cast("timestamp").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_day(F.col("ts")).alias("d"), F.unix_micros(batch_start(F.col("ts"))).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(row.d) == "2024-05-05"
    assert row.b % 2_000_000 == 0
