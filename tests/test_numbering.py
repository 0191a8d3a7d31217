import random

from pyspark.sql import functions as F

from touchline.operators.numbering import number_within


def test_bucketed_numbering_equals_plain_row_number(spark):
    # Made-up rows: group 1 is hot, buckets include nulls, order keys tie.
    rng = random.Random(11)
    rows = []
    for g, n in ((1, 600), (2, 15), (3, 1)):
        for i in range(n):
            sec = None if rng.random() < 0.05 else rng.random() * 300
            rows.append((g, rng.choice(["1H", "2H"]), sec, rng.randrange(50), f"v{i}"))
    df = spark.createDataFrame(rows, "g long, period string, sec double, id long, v string")
    order = [F.col("period").asc_nulls_last(), F.col("sec").asc_nulls_last(), F.col("id"), F.col("v")]
    got = {(r.g, r.v): r.row_no for r in number_within(
        df, "g", order, [F.col("period"), F.floor(F.col("sec") / 60)]).collect()}
    expected = {}
    for g in (1, 2, 3):
        mine = [r for r in rows if r[0] == g]
        mine.sort(key=lambda r: (r[1], r[2] is None, r[2] or 0.0, r[3], r[4]))
        for i, r in enumerate(mine):
            expected[(g, r[4])] = i + 1
    assert got == expected


def test_rows_are_shuffled_once(spark):
    df = spark.range(100).selectExpr("id % 3 AS g", "id AS v").hint("merge")
    plan = number_within(df, "g", [F.col("v")], [F.floor(F.col("v") / 10)])._jdf.queryExecution().executedPlan().toString()
    # The rows, their numbers by bucket, these by group and back by bucket.
    assert plan.count("Exchange hashpartitioning") == 4
