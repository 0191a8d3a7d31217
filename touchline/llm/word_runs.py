"""Periodic runs of words, found on a grammar of the text.

Re-Pair turns word ids into a grammar: the most frequent pair of neighbouring symbols becomes a new
symbol, until no pair occurs twice.  Pairs that do not overlap more frequent ones are replaced in
the same round.  What is left of each text is then joined two by two, so that every text has one
root.  A run of the text crosses the boundary between the two halves of exactly one of the symbols
that span it.  So each symbol is searched once, at its boundary only and in one of its places; what
is found there holds in all places where the symbol stands, and pieces of longer runs are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text_arrays import map_text, mixed

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Periods tried at once, which bounds the memory for a very long text.
_TESTS = 1 << 21
RUNS = "array<struct<start: long, length: long, period: long>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_ids(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a column of texts, their ids, and each text's first word (with the total at the end).

    Words are separated by spaces and the control characters from tab to carriage return.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(column, "").cast(pa.large_string()))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    seen = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    words = words.filter(full)
    return words, words.dictionary_encode().indices.to_numpy().astype(np.int64), seen[np.concatenate([[0], ends])]


def _replaced(keys: np.ndarray, joined: np.ndarray, turn: int) -> np.ndarray:
    """Where to replace pairs in this round: the most frequent ones, and no two that overlap.

    Pairs are counted in buckets, so a few that occur once are replaced too.
    """
    hashes = mixed(keys + np.uint64(turn))
    bits = len(keys).bit_length() + 2
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    counts = np.bincount(buckets[joined], minlength=1 << bits)[buckets]
    rank = np.where(joined & (counts > 1), counts << 32 | (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64), -1)
    # A stretch of one symbol holds the same pair over and over: it is taken at every other place.
    starts = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
    value, size = rank[starts], np.diff(np.append(starts, len(rank)))
    before, after = np.concatenate([[-1], value[:-1]]), np.concatenate([value[1:], [-1]])
    best = (value >= 0) & (value > before) & (value > after)
    starts, size = starts[best], size[best]
    if size.max(initial=1) == 1:
        return starts
    number = (size + 1) // 2
    return np.repeat(starts - 2 * (np.cumsum(number) - number), number) + 2 * np.arange(number.sum())


def grammar(ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of a grammar of all texts, round by round, each with the places where it stands.

    Yields (symbol, start, boundary, end), one entry for each place: symbols are numbered within
    the round, and the rest are word numbers.
    """
    starts = np.arange(len(ids) + 1)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    symbols, unused = ids, ids.max(initial=0) + 1
    repeating, turn = True, 0
    while True:
        joined = texts[1:] == texts[:-1]
        if not joined.any():
            return
        if repeating:
            turn += 1
            keys = (symbols[:-1] * (unused + 1) + symbols[1:]).view(np.uint64)
            at = _replaced(keys, joined, turn)
            names = np.unique(keys[at], return_inverse=True)[1]
            repeating = len(at) > 0
        if not repeating:  # no pair occurs twice: join neighbours from each text's first symbol on
            begins = np.concatenate([[True], ~joined])
            place = np.arange(len(texts)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            at = np.flatnonzero(joined & (place[:-1] % 2 == 0))
            names = np.arange(len(at))
        yield names, starts[at], starts[at + 1], starts[at + 2]
        symbols = symbols.copy()
        symbols[at] = unused + names
        unused += names.max() + 1
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, texts, starts = symbols[kept], texts[kept], starts[np.append(kept, True)]


def _boundary_runs(
    ids: np.ndarray, sums: np.ndarray, powers: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """(index, first word, last word + 1, period) of the runs that cross ``middle`` within each ``start`` to ``end``.

    Half of such a run lies on one side of the boundary, with two periods or more.
    """
    tries = (end - start) // LEAST_PERIODS
    index = np.repeat(np.arange(len(start)), tries)
    period = np.arange(len(index)) - np.repeat(np.cumsum(tries) - tries, tries) + 1
    found = []
    for side in (-1, 1):
        near = middle[index] - (side < 0)  # the word beside the boundary, and the one a period further
        inside = (middle[index] - 2 * period >= start[index]) if side < 0 else (middle[index] + 2 * period <= end[index])
        at = np.flatnonzero(inside)
        at = at[ids[near[at]] == ids[near[at] + side * period[at]]]
        p = period[at]
        left = middle[index[at]] - (2 * p if side < 0 else 0)
        one, two = (sums[left + p] - sums[left]) * powers[p], sums[left + 2 * p] - sums[left + p]
        found.append(np.stack([index[at], p, left])[:, one == two])
    found = np.concatenate(found, axis=1)
    found = found[:, np.lexsort([found[1], found[2] < middle[found[0]], found[0]])]
    known = (-1, 0, 0, 0)
    for i, p, left in found.T.tolist():
        # Two periods inside a run of a smaller period are a multiple of that.
        if known[0] == i and known[1] < p and known[2] <= left and left + 2 * p <= known[3]:
            continue
        a, c = start[i], end[i]
        breaks = np.flatnonzero(ids[a : c - p] != ids[a + p : c]) + a
        nth = np.searchsorted(breaks, left)
        if nth < len(breaks) and breaks[nth] < left + p:
            continue  # different words with equal sums
        low = int(breaks[nth - 1]) + 1 if nth else int(a)
        high = int(breaks[nth]) + p if nth < len(breaks) else int(c)
        known = (i, p, low, high)
        if low < middle[i] < high and high - low >= max(LEAST_WORDS, LEAST_PERIODS * p):
            yield i, low, high, p


def runs_of(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows of (first word, last word + 1, period), by first word and period."""
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(ids), _BASE)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(ids.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    pieces = []
    for names, start, middle, end in grammar(ids, first):
        order = np.flatnonzero(end - start >= LEAST_WORDS)
        order = order[np.argsort(names[order], kind="stable")]
        firsts = np.flatnonzero(np.diff(names[order], prepend=-1))
        lasts = np.append(firsts[1:], len(order))
        size = (end - start)[order[firsts]]
        shares = np.cumsum(size // LEAST_PERIODS) // _TESTS
        for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(shares)) + 1):
            at = order[firsts[part]]  # one place of each symbol
            for i, low, high, period in _boundary_runs(ids, sums, powers, start[at], middle[at], end[at]):
                moved = start[order[firsts[part[i]] : lasts[part[i]]]] - start[at[i]]
                pieces.append(np.stack([low + moved, high + moved, np.full(len(moved), period)], axis=1))
    if not pieces:
        return np.empty((0, 3), np.int64)
    found = np.concatenate(pieces)
    # Of each period, pieces of a longer run go; of equal stretches, the smallest period stays.
    found = found[np.lexsort([-found[:, 1], found[:, 0], found[:, 2]])]
    reach = np.maximum.accumulate(found[:, 1] + found[:, 2] * (len(ids) + 1))
    found = found[np.concatenate([[True], reach[1:] > reach[:-1]])]
    found = found[np.lexsort([found[:, 2], found[:, 1], found[:, 0]])]
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])]
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def _run_columns(part: pa.RecordBatch) -> list:
    """Each text's runs, and the text without their repeats."""
    words, ids, first = word_ids(part.column("text"))
    found = runs_of(ids, first)
    owner = np.searchsorted(first, found[:, 0], "right") - 1
    runs: list[list[dict[str, int]]] = [[] for _ in range(part.num_rows)]
    repeated = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeated, found[:, 0] + found[:, 2], 1)
    np.add.at(repeated, found[:, 1], -1)
    for text, (low, high, period) in zip(owner.tolist(), found.tolist()):
        runs[text].append({"start": low - int(first[text]), "length": high - low, "period": period})
    kept = np.cumsum(repeated)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[first]
    lists = pa.LargeListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept)))
    return [runs, pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())]


def find_word_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stretches of words that repeat at least four times, and each text without the repeats.

    ``docs`` has ``text``.  Adds ``runs``, an array of (start, length, period) in words, numbered
    from 0, and ``collapsed``, the text's words joined by single spaces, without those that repeat
    the first period of a run.  A run has six words or more, ``period`` is its smallest one, and no
    neighbouring word continues it.  Runs are in order of start, then period.  A null or empty text
    has no runs and collapses to an empty one.  ``keep`` names the columns of ``docs`` to return
    (all by default); a column that has an added name is replaced.
    """
    return map_text(docs, {"runs": RUNS, "collapsed": "string"}, lambda: _run_columns, keep=keep)


def strongest_run() -> Column:
    """The run with the most periods (start, length, period); of equal ones the first, then the shortest period."""
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n")))
    best = F.array_max(ranked)
    return F.when(F.size("runs") > 0, F.struct((-best["s"]).alias("start"), best["n"].alias("length"), (-best["p"]).alias("period")))
