"""Spelling variants against a comparison of all pairs of words.  All words are made up."""

import random
import re
from collections import Counter

import pytest

from touchline.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    def lower(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("cell, leaf", [(1 << 14, 32), (8, 2)])  # one cell for each length, or many
def test_same_as_comparing_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    r = random.Random(3)
    letters = "abcdeéÉà×"
    words = ["".join(r.choices(letters, k=r.randrange(5, 9))) for _ in range(60)] + ["a" * 3000, "a" * 3001, "abcabc", "cbacba"]
    for _ in range(400):
        word = r.choice(words)
        place, new = r.randrange(len(word)), r.choice(["", r.choice(letters), word[0] + r.choice(letters)])
        words.append(word[:place] + new + word[place + 1 :])
    texts = [None, "", "12 ..", "ABCABC abcabc " * 90, "abcabd " * 17, "abcab " * 9, "abcdabd " * 5, "aaabcab " * 5]
    texts += [r.choice([" ", "1", "Ā"]).join([w] * r.choice([2, 5, 5, 7, 30, 160])) for w in words]
    docs = spark.createDataFrame([(t, "x", "y") for t in texts], "text string, word string, n string")
    assert {tuple(x) for x in spelling.spelling_variants(docs).collect()} == expected(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
