"""Periodic runs of words against a search of every stretch.  All texts are made up."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from touchline.llm import jobs, word_runs


def brute_runs(words):
    """(start, length, period) of every run, by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = end
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looped(r, size):
    """Random words with stretches that repeat."""
    words = []
    while len(words) < size:
        unit = [f"w{r.randrange(4)}" for _ in range(r.randrange(1, 9))]
        words += (unit * r.choice([1, 1, 2, 5, 9]))[: r.randrange(1, 60)]
    return words


def test_runs_of_several_texts_equal_a_full_search():
    r = random.Random(1)
    for _ in range(150):
        texts = [looped(r, r.randrange(0, 120)) if r.random() < 0.9 else [] for _ in range(6)]
        names = sorted({w for t in texts for w in t})
        ids = np.array([names.index(w) for t in texts for w in t], np.int64)
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        expected = [[i + f, i + n + f, q] for t, f in zip(texts, first) for i, n, q in brute_runs(t)]
        assert word_runs.runs_of(ids, first).tolist() == expected


@pytest.mark.parametrize("tests", [5, 1 << 21])
def test_report(spark, monkeypatch, tests):
    monkeypatch.setattr(word_runs, "_TESTS", tests)
    r = random.Random(2)
    texts = [None, "", " \t", "a", "a a a a a", "b \x0b b\nb b\r b b ", "é\x85é é\x85é é\x85é é\x85é é\x85é é\x85é", "x " * 20_000, "ab\xa0 " * 7]
    texts += ["\n ".join(looped(r, r.randrange(300))) for _ in range(60)] * 2
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string, best string")
    got = {x.doc_id: tuple(x)[1:] for x in jobs.word_run_report(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words) if i != 7 else [(0, 20_000, 1)]
        start, length, period = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        digests = [sha256(t.encode()).hexdigest() for t in ("".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for k, w in enumerate(words) if k not in gone))]
        assert got[i] == (len(runs), start, length, period, 1000 * length // period if runs else None, *digests), text
    assert jobs.word_run_report(docs.limit(0)).count() == 0
