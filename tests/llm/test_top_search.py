"""Exact top-k search against a comparison of all vectors.  All vectors are made up."""

import random

import numpy as np
import pytest

from touchline.llm import top_search

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"  # the last two clash with added names


def expected(rows, k, scale=64):
    """(query_id, rank, vec_id, score) of every query, by comparing it with every other row."""
    whole = [(i, [int(np.floor(scale * float(np.float32(x)))) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for n, (query, v) in enumerate(whole):
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for m, (i, w) in enumerate(whole) if m != n)
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, k, parts=3, **options):
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(parts)
    found = top_search.top_products(table, table["vec_id"] % 20 == 0, k, **options)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("block", [7, 2048])
def test_same_as_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(top_search, "BLOCK_ROWS", block)
    r = random.Random(5)
    rows = [(i, [r.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[40][1]) for i in range(150)]  # a third of all are one vector
    rows += [(20, rows[3][1]), (20, rows[3][1]), (None, rows[1][1]), (600, None), (620, [1.0, None]), (640, [float("nan")] * 8),
             (660, [float("inf")] * 8), (680, []), (700, [0.5, -0.5, 0.5])]
    assert search(spark, rows, 20, shard_rows=100) == expected(rows, 20)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(3 ** min(i, 17)), 2.0**20 + i, -1.0]) for i in range(30)]
    assert search(spark, rows, 5, scale=1) == expected(rows, 5, scale=1)


def test_fewer_rows_than_asked_for_and_none(spark):
    assert search(spark, [(0, [1.0]), (1, [2.0]), (2, [2.0])], 20) == [(0, 1, 1, 8192), (0, 2, 2, 8192)]
    assert search(spark, [(0, [1.0])], 20) == [] and search(spark, [], 20) == []


def test_scores_beyond_64_bits_become_the_nearest_long(spark):
    assert [x[3] for x in search(spark, [(0, [1e30]), (1, [1e30]), (2, [-1e30])], 2)] == [2**63 - 1, -(2**63) + 1]
