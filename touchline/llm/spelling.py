"""Spelling variants: words that differ by one letter, and the common word that each rare one stands for.

A word is a point whose coordinates count its letters.  Putting in or taking out a letter moves the
point by one step, replacing a letter by two at most.  For each pair of word lengths, a k-d tree over
the longer words finds the points that near: a branch is left out if its box is too far away.  What
is left is compared letter by letter.  The upper levels of each tree are cells that Spark tasks
work on; a word is kept in one cell and looked up in all cells that its box test allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import stored
from touchline.llm.text_arrays import flat_bytes

#: Words of one length in a cell, and their letters in all.
CELL_WORDS, CELL_LETTERS = 1 << 14, 1 << 22
#: The vocabulary is sampled down to so many words to place the cells; only their balance depends on it.
SAMPLE_WORDS = 50_000
LEAF_WORDS = 32
#: Letters share so many counters, which keeps the distances above true.
COUNTERS = 32
_PAIRS = 1 << 22


@dataclass
class Node:
    """A box of letter counts that holds either two smaller boxes or a leaf's words."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    counter: int = -1
    most: int = 0
    below: Node | None = None
    above: Node | None = None

    def near(self, points: np.ndarray, chosen: np.ndarray, taken: int) -> Iterator[tuple[Node, np.ndarray]]:
        """Leaves that may hold a chosen point after one letter came in and ``taken`` (0 or 1) went out."""
        at = points[chosen]
        fits = (np.maximum(self.low - at, 0).sum(axis=1) <= 1) & (np.maximum(at - self.high, 0).sum(axis=1) <= taken)
        chosen = chosen[fits]
        if len(chosen) and self.below is None:
            yield self, chosen
        elif len(chosen):
            yield from self.below.near(points, chosen, taken)
            yield from self.above.near(points, chosen, taken)


def box_tree(points: np.ndarray, leaf: int, tight: bool = True) -> Node:
    """A k-d tree of ``points``, halved where a letter's count splits them most evenly.

    With ``tight``, boxes end where their points do; without, they fill all space, so that points
    that are not in the tree have a leaf too.  Equal points stay together, whatever their number.
    """
    root = Node(np.full(COUNTERS, -1, np.int16), np.full(COUNTERS, 1 << 14, np.int16), np.arange(len(points)))
    waiting = [root]
    while waiting:
        node = waiting.pop()
        own = points[node.members]
        if tight and len(own):
            node.low, node.high = own.min(axis=0), own.max(axis=0)
        if len(own) <= leaf:
            continue
        cuts = np.vstack([np.zeros(COUNTERS, np.int16), np.ones(COUNTERS, np.int16), np.partition(own, len(own) // 2, axis=0)[len(own) // 2] - 1])
        shares = np.stack([(own <= cut).mean(axis=0) for cut in cuts])
        best = np.abs(shares - 0.5).argmin()
        if shares.flat[best] in (0, 1):
            continue
        node.counter, node.most = int(best % COUNTERS), int(cuts.flat[best])
        side = own[:, node.counter] <= node.most
        node.below = Node(node.low, node.high.copy(), node.members[side])
        node.above = Node(node.low.copy(), node.high, node.members[~side])
        node.below.high[node.counter] = node.most
        node.above.low[node.counter] = node.most + 1
        waiting += [node.below, node.above]
    return root


def letter_counts(words: pa.Array) -> np.ndarray:
    """How often each word has the letters of each counter."""
    data, offsets = flat_bytes(words)
    lead = (data & 0xC0) == 0xC0  # the letters beyond ASCII take two bytes, of which the second tells them apart
    rows = np.repeat(np.arange(len(words)), np.diff(offsets))[~lead]
    slots = rows * COUNTERS + (data[~lead] & (COUNTERS - 1))
    counts = np.bincount(slots, minlength=len(words) * COUNTERS).reshape(len(words), COUNTERS)
    return np.minimum(counts, 1 << 13).astype(np.int16)


def _letters(words: list[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length)


def _halves(letters: np.ndarray, first: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums that are equal for words with equal letters before ``first``, and from ``second`` on."""
    factors = np.cumprod(np.full(letters.shape[1], 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    head = letters[:, :first].astype(np.uint64) @ factors[:first]
    return head, letters[:, second:].astype(np.uint64) @ factors[: letters.shape[1] - second]


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become the same rows of ``b`` by replacing one letter, or by putting one in if ``b`` is longer."""
    length, more = a.shape[1], b.shape[1] - a.shape[1]
    same_before = np.logical_and.accumulate(a == b[:, :length], axis=1).sum(axis=1)
    same_after = np.logical_and.accumulate((a == b[:, more:])[:, ::-1], axis=1).sum(axis=1)
    return same_before + same_after >= length if more else same_before + same_after == length - 1


def _near_pairs(words: list[bytes], points: np.ndarray, kept: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (asked, kept) pairs of words that are one letter apart; each side has words of one length."""
    if not len(kept) or not len(asked):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    length, more = len(words[asked[0]]), len(words[kept[0]]) - len(words[asked[0]])
    short, long = _letters([words[i] for i in asked], length), _letters([words[i] for i in kept], length + more)
    # One half of the shorter word is the same in both.
    heads, tails = _halves(short, length // 2, length // 2)
    kept_heads, kept_tails = _halves(long, length // 2, length // 2 + more)
    pairs = []
    for leaf, near in box_tree(points[kept], LEAF_WORDS).near(points[asked], np.arange(len(asked)), 1 - more):
        for part in np.array_split(near, -(-len(near) * len(leaf.members) // _PAIRS)):
            half = (heads[part, None] == kept_heads[leaf.members]) | (tails[part, None] == kept_tails[leaf.members])
            i, j = np.nonzero(half)
            pairs.append(np.stack([part[i], leaf.members[j]]))
    found = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    step = max(1, _PAIRS // length)
    right = [one_letter_apart(short[x[0]], long[x[1]]) for x in (found[:, k : k + step] for k in range(0, found.shape[1], step))]
    found = found[:, np.concatenate(right)] if right else found
    return asked[found[0]], kept[found[1]]


def _search_cell(group: pa.Table) -> pa.Table:
    """Near words within a cell: how many each word has, and the most frequent one."""
    group = group.take(pc.sort_indices(group, [("word", "ascending")])).combine_chunks()  # in code-point order
    texts = group.column("word").combine_chunks()
    n, kept, sizes = (group.column(c).to_numpy() for c in ("n", "kept", "size"))
    words, points = [w.encode("latin-1") for w in texts.to_pylist()], letter_counts(texts)
    longest = group.column("length")[0].as_py()
    same, shorter = np.flatnonzero(sizes == longest), np.flatnonzero(sizes < longest)
    stored_here = np.flatnonzero(kept)
    one, other = _near_pairs(words, points, stored_here, same)
    short, long = _near_pairs(words, points, stored_here, shorter)
    owner, near = np.concatenate([one, short, long]), np.concatenate([other, long, short])
    order = np.lexsort([near, -n[near], owner])
    owner, near = owner[order], near[order]
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    best, number = np.full(len(n), -1), np.bincount(owner, minlength=len(n))
    best[owner[firsts]] = near[firsts]
    told = np.flatnonzero(kept | (number > 0))
    forms = pa.array(best[told], mask=best[told] < 0)
    return pa.table({"word": texts.take(told), "n": n[told], "n_near": number[told], "near_n": pa.array(n).take(forms), "near_word": texts.take(forms)})


def word_counts(docs: DataFrame, least_letters: int) -> DataFrame:
    """``word`` and its number ``n`` in all texts: runs of Latin letters, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return counts.groupBy(F.translate("run", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _cells(vocabulary: DataFrame) -> dict[int, Node]:
    """For each frequent word length, a tree whose leaves are the cells."""
    total = vocabulary.count()
    one_in = max(1, total // SAMPLE_WORDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = letter_counts(batch.column("word"))
            yield pa.RecordBatch.from_arrays([batch.column("size"), pa.array([p.tobytes() for p in points], pa.binary())], names=["size", "point"])

    sampled = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word", F.length("word").alias("size"))
    table = sampled.mapInArrow(count, "size int, point binary").toArrow()
    sizes = table["size"].to_numpy()
    points = np.frombuffer(b"".join(table["point"].to_pylist()), np.int16).reshape(len(sizes), COUNTERS)
    trees = {}
    for size in np.unique(sizes).tolist():
        words = min(CELL_WORDS, CELL_LETTERS // size)
        tree = box_tree(points[sizes == size], max(8, words // one_in), tight=False)
        waiting, number = [tree], 0
        while waiting:  # leaves get a number each, in place of the sampled words
            node = waiting.pop()
            node.members = np.array([number])
            number += node.below is None
            waiting += [node.below, node.above] if node.below else []
        trees[size] = tree
    return trees


def _dealt(vocabulary: DataFrame, trees: dict[int, Node]) -> DataFrame:
    """Each word once for every cell where it is kept or looked up."""
    whole = box_tree(np.empty((0, COUNTERS), np.int16), 1, tight=False)
    whole.members = np.array([0])

    def home(tree: Node, points: np.ndarray) -> np.ndarray:
        cells, waiting = np.zeros(len(points), np.int64), [(tree, np.arange(len(points)))]
        while waiting:
            node, chosen = waiting.pop()
            if node.below is None:
                cells[chosen] = node.members[0]
            else:
                side = points[chosen, node.counter] <= node.most
                waiting += [(node.below, chosen[side]), (node.above, chosen[~side])]
        return cells

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sizes = letter_counts(batch.column("word")), batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == size)
                homes = home(trees.get(size, whole), points[chosen])
                for more in (0, 1):
                    for leaf, near in trees.get(size + more, whole).near(points, chosen, 1 - more):
                        cell = leaf.members[0]
                        kept = homes[np.searchsorted(chosen, near)] == cell if more == 0 else np.zeros(len(near), bool)
                        part = batch.take(pa.array(near))
                        places = [pa.array(np.full(len(near), v, np.int32)) for v in (size + more, cell)]
                        yield pa.RecordBatch.from_arrays([*part.columns, *places, pa.array(kept)], names=["word", "n", "size", "length", "cell", "kept"])

    sized = vocabulary.select("word", "n", F.length("word").alias("size"))
    return sized.mapInArrow(deal, "word string, n long, size int, length int, cell int, kept boolean")


def _roots(links: DataFrame) -> DataFrame:
    """Where each chain of forms (``word`` to ``root``) ends.  Every round doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(onward, "root", "left"), "spelling-roots")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Frequent words of ``docs`` (``text``) with the word that each is a spelling variant of.

    Words are runs of Latin letters, A-Z in lower case, with ``least_letters`` and ``least_count``
    occurrences or more.  Two words are near if they differ by one letter put in, taken out or
    replaced.  Returns one row for each word: ``word``; its number ``n``; ``n_near``, how many near
    words it has; ``form``, the most frequent near word (of equal ones the first by code points) if
    it occurs ``ratio`` times as often as the word, or more, else null; ``form_n``, the number of the
    form; and ``root``, where following forms from the word ends (the word itself without a form).
    ``ratio`` is above 1.  Null and empty texts have no words.
    """
    vocabulary = stored(word_counts(docs, least_letters).where(F.col("n") >= least_count), "spelling-words")
    dealt = _dealt(vocabulary, _cells(vocabulary))
    found = dealt.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n long, n_near long, near_n long, near_word string")
    best = F.min(F.when(F.col("near_n").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))))
    words = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    variant = -F.col("best.n") >= ratio * F.col("n")
    words = words.select("word", "n", "n_near", F.when(variant, F.col("best.word")).alias("form"), F.when(variant, -F.col("best.n")).alias("form_n"))
    words = stored(words, "spelling-forms")
    roots = _roots(words.where("form is not null").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
