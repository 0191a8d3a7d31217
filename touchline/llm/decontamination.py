"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words that occurs in a test item.  A document's words are
streamed through it while it tracks the longest run of words that ends here and occurs in an
item.  A run is a leak when it is ``window`` words long, or covers a whole shorter item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text_arrays import flat_bytes, map_text, without_clashes, words_of

#: Bytes of item text in one automaton, which is broadcast; more items make more automata.
BLOCK_BYTES = 4 << 20


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, texts: list[str | None], ids: list[str | None], window: int):
        self.window = window
        found = words_of(*flat_bytes(pa.array(texts, pa.string())))
        self.vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        items = [numbers[a:b].tolist() for a, b in zip(found.first, found.first[1:])]
        pairs = [np.array(x[:-1]) * len(self.vocabulary) + np.array(x[1:]) for x in items if len(x) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
        self.shortest = min([window, *(len(x) for x in items if x)])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark(items, ids)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the item that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        state = self._add({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        return state

    def _add(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, state: int, word: int) -> int:
        """Take the shorter runs of ``state`` into a state of their own."""
        copy = self._add(dict(self.next[state]), self.link[state], self.length[last] + 1)
        self.link[state] = copy
        while last != -1 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _mark(self, items: list[list[int]], ids: list[str | None]) -> None:
        """Note which items each window belongs to, and where whole short items end."""
        self.owners: dict[int, set[str | None]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for words, item in zip(items, ids):
            state = 0
            for k, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                if k >= self.window:
                    self.owners.setdefault(state, set()).add(item)
            if 0 < len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), item))
        # The nearest state on the way to the root, itself included, at which a short item ends.
        self.ending = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ending[state] = state if state in self.short else self.ending[self.link[state]]

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges long enough to hold a leak whose neighbours all occur side by side in items."""
        if not len(hashes) or not len(self.vocabulary):
            return
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == hashes
        self.numbers = numbers
        joined = np.zeros(len(hashes), bool)  # to the word before
        if len(self.pairs):
            both = np.flatnonzero(known[1:] & known[:-1])
            keys = numbers[both] * len(self.vocabulary) + numbers[both + 1]
            joined[both + 1] = self.pairs[np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)] == keys
        joined[first[:-1][first[:-1] < len(hashes)]] = False
        starts = np.flatnonzero(known & ~joined)
        breaks = np.append(np.flatnonzero(~joined), len(hashes))
        ends = breaks[np.searchsorted(breaks, starts, "right")]
        long = ends - starts >= self.shortest
        yield from zip(starts[long].tolist(), ends[long].tolist())

    def leaks(self, start: int, end: int) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Leaked word ranges of one run, and the items they come from."""
        state = length = 0
        spans, items = [], set()
        for at, word in enumerate(self.numbers[start:end].tolist(), start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            reach = 0
            if length >= self.window:
                reach, whole = self.window, state
                while self.length[self.link[whole]] >= self.window:
                    whole = self.link[whole]
                items |= self.owners[whole]
            ending = self.ending[state]
            while ending > 0:
                for size, item in self.short[ending]:
                    if size <= length:
                        reach = max(reach, size)
                        items.add(item)
                ending = self.ending[self.link[ending]]
            if reach:
                if spans and spans[-1][1] >= at - reach:
                    spans[-1] = (min(spans[-1][0], at - reach), at)
                else:
                    spans.append((at - reach, at))
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Items in blocks of bounded size; repeated and empty ones change nothing."""
    texts, ids, size = [], [], 0
    for row in items.select("text", F.col("item_id").cast("string")).where("text is not null").toLocalIterator():
        texts.append(row[0])
        ids.append(row[1])
        size += len(row[0].encode())
        if size >= block_bytes:
            yield texts, ids
            texts, ids, size = [], [], 0
    if texts:
        yield texts, ids


def find_leaks(
    docs: DataFrame, items: DataFrame, window: int = 10, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with what its texts share with the test items (``item_id``, ``text``).

    Adds ``n_words``, ``leak_words`` (start and end of each leaked word range, one after the
    other), ``leak_bytes`` (the same ranges as UTF-8 offsets) and ``leak_items`` (distinct item
    ids, in no order).  Words are compared with A-Z lower-cased.  Null texts have no words,
    items without words or text never match, an item without an id leaks but is not listed.
    A column of ``docs`` that has an added name is replaced.
    """
    spark = docs.sparkSession
    added = {"n_words": "long", "leak_words": "array<long>", "leak_bytes": "array<long>", "leak_items": "array<string>"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    out = docs.select(*dict.fromkeys(["text", *keep]))
    done = False
    for texts, ids in _blocks(items, block_bytes):
        automaton = spark.sparkContext.broadcast(ItemAutomaton(texts, ids, window))
        out = map_text(out, added, lambda shared=automaton, more=done: _scanner(shared.value, more))
        done = True
    if not done:
        out = map_text(out, added, lambda: _scanner(ItemAutomaton([], [], window), False))
    return out.select(*keep, *added)


def _scanner(automaton: ItemAutomaton, more: bool):
    """``more``: the slice already holds what other automata found, to be added to."""

    def scan(part: pa.RecordBatch) -> list:
        data, offsets = flat_bytes(part.column("text"))
        words = words_of(data, offsets)
        first = words.first
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str | None]] = {}
        if more:
            before = zip(part.column("leak_words").to_pylist(), part.column("leak_items").to_pylist())
            for row, (flat, names) in enumerate(before):
                if flat:
                    spans[row] = [(a + first[row], b + first[row]) for a, b in zip(flat[::2], flat[1::2])]
                    items[row] = set(names)
        for start, end in automaton.runs(words.hashes, first):
            found, names = automaton.leaks(start, end)
            if found:
                row = int(words.rows[start])
                spans.setdefault(row, []).extend(found)
                items.setdefault(row, set()).update(names)
        in_words, in_bytes = [], []
        for row in range(part.num_rows):
            merged = _merged(spans.get(row, []))
            in_words.append([int(x - first[row]) for ab in merged for x in ab])
            in_bytes.append([int(x - offsets[row]) for a, b in merged for x in (words.starts[a], words.ends[b - 1])])
        names = [sorted(x for x in items.get(row, ()) if x is not None) for row in range(part.num_rows)]
        return [np.diff(first), in_words, in_bytes, names]

    return scan


def leaked_words() -> Column:
    """Number of words of a ``find_leaks`` row that are part of a leak."""
    sizes = F.transform("leak_words", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)


def without_leaks(docs: DataFrame, items: DataFrame, window: int = 10, coverage: float = 1.0) -> DataFrame:
    """``docs`` with leaked passages cut out of their texts.

    A document of which leaks cover the share ``coverage`` of all words, or more, is dropped;
    one without a leak is left as it is.  With ``coverage=0`` every document with a leak goes.
    """
    docs, own_columns = without_clashes(docs, ["n_words", "leak_words", "leak_bytes", "leak_items"])
    found = find_leaks(docs, items, window)
    share = leaked_words() / F.col("n_words")
    kept = found.where((F.size("leak_words") == 0) | (share < coverage))

    def cutter():
        def cut(part: pa.RecordBatch) -> list:
            texts = part.column("text").to_pylist()
            for row, flat in enumerate(part.column("leak_bytes").to_pylist()):
                if flat:
                    raw, edges = texts[row].encode(), [0, *flat, None]
                    texts[row] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            return [texts]

        return cut

    if coverage > 0:
        kept = map_text(kept, {"text": "string"}, cutter)
    return kept.select(*own_columns)
