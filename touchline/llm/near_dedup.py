"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is a distribution over its shingles (five consecutive words), weighted by how often
each occurs.  In ProbMinHash every shingle sends out arrivals of a Poisson process with its
weight as the rate, each to a random register; a register keeps the shingle that arrives first.
A shingle stops once its next arrival is later than all registers' first ones.  Two documents
agree in a register with a probability equal to their probability Jaccard similarity.

Candidates come in two steps.  Documents that agree in a band of registers are compared with the
band's most typical document, which links most near copies at a cost that grows with the documents,
not with the pairs in a group.  Their rarest shingles then find every link that is left between the
groups so far: two similar documents cannot differ in all of them.  Documents that share one are
compared by small bitmaps first, block by block, and only pairs that these leave open become rows
whose texts are fetched.  Each shingle flips one bit of a bitmap, so two documents differ in at least
as many shingles as their bitmaps do in bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.tables import short_lived, stored, whole_if_small
from touchline.llm.text_arrays import flat_bytes, give_back_memory, map_text, mixed, slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Every fifth register starts a band of 8.  A pair of similarity 0.8 meets in one of them 99 times in
#: 100, and documents that only share a passage seldom do.
BANDS, BAND_STEP, BAND_WIDTH = 25, 5, 8
REGISTERS = BANDS * BAND_STEP
#: Shingles are counted in so many buckets; the counts only order them, from rare to common.
COUNT_BUCKETS = 1 << 16
_SHARE_BITS = 24
#: Bits that tell which keys may be needed, 16 or more for each key between these limits (8 and 32 MB in all).
LEAST_SLOTS, MOST_SLOTS = 1 << 26, 1 << 28
#: Bits of a document's small bitmap.  Its wide one has two bits or more for each shingle.
BITMAP_BITS = 1024
#: Bits of a shingle's hash that name the bucket in which it is looked for in other documents.
_BUCKET_BITS = 10
#: Documents under one shingle that are compared at once; more are split into blocks.
BLOCK_ROWS = 1024
#: Pairs whose wide bitmaps are compared in one task.
CELL_PAIRS = 10_000


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, count) of each distinct shingle of each text, by row and hash.

    A text of fewer than five words, but not none, is one shingle.
    """
    words = words_of(*flat_bytes(column))
    counts = np.diff(words.first)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    rows = np.concatenate([words.rows, np.full(SHINGLE_WORDS, -1)])
    n = len(words.hashes)
    hashes = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        same = rows[k : k + n] == words.rows
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + np.where(same, padded[k : k + n], np.uint64(k + 1))
    whole = rows[SHINGLE_WORDS - 1 : SHINGLE_WORDS - 1 + n] == words.rows
    short = words.first[:-1][(counts > 0) & (counts < SHINGLE_WORDS)]
    whole[short] = True
    # Row and hash in one integer sort several times faster than two; slices hold few rows.
    bits = np.uint64(max(1, int(len(counts)).bit_length()))
    keys = words.rows[whole].astype(np.uint64) << (np.uint64(64) - bits) | mixed(hashes[whole]) >> bits
    keys.sort()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    found = keys[starts]
    weights = np.diff(np.append(starts, len(keys)))
    # The row's bits are cut off, so that a text's hashes do not depend on its neighbours.
    return (found >> (np.uint64(64) - bits)).astype(np.int64), (found << bits) >> np.uint64(24), weights


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """ProbMinHash signatures, ``n_rows`` by ``REGISTERS`` (0 for a text without shingles)."""
    earliest = np.full(n_rows * REGISTERS, np.inf)
    holder = np.zeros(n_rows * REGISTERS, np.uint64)
    active, time, turn = np.arange(len(rows)), np.zeros(len(rows)), 0
    while len(active):
        turn += 1
        random = mixed(hashes[active] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn))
        uniform = ((random >> np.uint64(24)).astype(np.float64) + 1) / 2.0**40
        time = time - np.log(uniform) / weights[active]
        slot = rows[active] * REGISTERS + (random & np.uint64(0xFFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(earliest, slot, time)
        first = earliest[slot] == time
        holder[slot[first]] = hashes[active[first]]
        latest = earliest.reshape(n_rows, REGISTERS).max(axis=1)
        going = time < latest[rows[active]]
        active, time = active[going], time[going]
    return holder.reshape(n_rows, REGISTERS)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each bucket occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = shingles(part.column("text"))[1]
                total += np.bincount((hashes % np.uint64(COUNT_BUCKETS)).astype(np.int64), minlength=COUNT_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(COUNT_BUCKETS, np.int64)
    for bucket, n in sums.collect():  # one row for each bucket
        out[bucket] = n
    return out


def _rarest(
    rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, counts: np.ndarray, similarity: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's rarest shingles, and how far its shingles are from common ones on average.

    Of each text come as many shingles as hold more than ``1 - similarity`` of its weight.  Each is
    an integer of its hash and, in the lowest bits, the share of the weight that is rarer still.
    """
    common = counts[(hashes % np.uint64(COUNT_BUCKETS)).astype(np.int64)]
    totals = np.bincount(rows, weights, n_rows)
    oddness = -np.bincount(rows, weights * np.log1p(common), n_rows) / np.maximum(totals, 1)
    order = np.lexsort([hashes, common, rows])
    sums = np.cumsum(weights[order]) - weights[order]
    edges = np.searchsorted(rows, np.arange(n_rows + 1))
    filled = edges[:-1] < edges[1:]
    begins = np.zeros(n_rows)
    begins[filled] = sums[edges[:-1][filled]]
    rarer = (sums - begins[rows]) / totals[rows]
    chosen = rarer <= 1 - similarity + 1e-9
    packed = hashes[order] << np.uint64(_SHARE_BITS) | (rarer * (1 << _SHARE_BITS)).astype(np.uint64)
    cuts = np.searchsorted(rows[chosen], np.arange(n_rows + 1))
    packed = packed[chosen].view(np.int64)
    return [packed[i:j] for i, j in zip(cuts, cuts[1:])], oddness


def _bitmaps(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A bitmap for each text in which each shingle flips one bit; ``sizes`` are powers of two."""
    edges = np.concatenate([[0], np.cumsum(sizes)])
    places = edges[rows] + (mixed(hashes) & (sizes[rows] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(places, minlength=edges[-1]) & 1).astype(bool)).tobytes()
    return [packed[i:j] for i, j in zip(edges // 8, edges[1:] // 8)]


def _sketch_columns(part: pa.RecordBatch, counts: np.ndarray, similarity: float) -> list:
    """Content digest (two longs), band keys, rarest shingles, oddness, two bitmaps, numbers of distinct and of all shingles.

    There are no keys for a text without words.
    """
    rows, hashes, weights = shingles(part.column("text"))
    n = part.num_rows
    marks = signatures(rows, hashes, weights, n)
    digests = []
    for salt in (np.uint64(1), np.uint64(2)):
        sums = np.zeros(n, np.uint64)
        np.add.at(sums, rows, mixed(mixed(hashes + salt) * weights.astype(np.uint64)))
        digests.append(sums.view(np.int64))
    keys = np.empty((n, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(n, band + 1, np.uint64)
        for j in range(band * BAND_STEP, band * BAND_STEP + BAND_WIDTH):
            key = mixed(key ^ marks[:, j % REGISTERS])
        keys[:, band] = key
    distinct = np.bincount(rows, minlength=n)
    bands = [k if d else None for k, d in zip(keys.view(np.int64), distinct)]
    totals = np.bincount(rows, weights, n).astype(np.int64)
    wide = 1 << np.ceil(np.log2(np.maximum(2 * distinct, BITMAP_BITS))).astype(np.int64)
    bitmaps = [_bitmaps(rows, hashes, sizes) for sizes in (np.full(n, BITMAP_BITS), wide)]
    return [*digests, bands, *_rarest(rows, hashes, weights, n, counts, similarity), *bitmaps, distinct, totals]


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets (sorted hashes, counts)."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = a[1][in_a].astype(float), b[1][in_b].astype(float)
    order = np.argsort(-x / y, kind="stable")
    x, y = x[order], y[order]
    # For each shared shingle: the sum over all others of the larger of their two relative weights.
    above = np.cumsum(x) + a[1].sum() - x.sum()
    below = y.sum() - np.cumsum(y) + b[1].sum() - y.sum()
    return float(np.sum(1 / (above / x + below / y)))


def _similarity_columns(part: pa.RecordBatch) -> list:
    sides = []
    for name in ("text", "other_text"):
        rows, hashes, weights = shingles(part.column(name))
        edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
        sides.append([(hashes[i:j], weights[i:j]) for i, j in zip(edges, edges[1:])])
    return [[probability_jaccard(a, b) for a, b in zip(*sides)]]


def _mark_places(marks: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word that stands for each mark, and its two bits in there."""
    hashes = mixed(marks.view(np.uint64))
    one = np.uint64(1)
    return (hashes & np.uint64(slots // 64 - 1)).view(np.int64), one << (hashes >> np.uint64(58)) | one << (hashes >> np.uint64(52) & np.uint64(63))


def _mark_bits(wanted: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test of integers that is true for every ``mark`` in ``wanted``, and for few others.

    It only keeps most rows that are not needed out of a shuffle; the join after it decides.
    """
    slots = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (16 * wanted.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, bits = _mark_places(batch.column("mark").to_numpy(), slots)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(bits.view(np.int64))], names=["place", "bits"])

    placed = wanted.select("mark").mapInArrow(place, "place long, bits long")
    table = placed.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(slots // 64, np.uint64)
    filled[table["place"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    shared = wanted.sparkSession.sparkContext.broadcast(filled)

    def test(marks: np.ndarray) -> np.ndarray:
        places, bits = _mark_places(marks, slots)
        return shared.value[places] & bits == bits

    return test


def _with_marks(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``mark`` is not in ``wanted``."""
    test = _mark_bits(wanted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(test(batch.column("mark").to_numpy())))

    return texts.mapInArrow(choose, texts.schema)


def _with_keys(nodes: DataFrame, keys: DataFrame, name: str, shift: int = 0) -> DataFrame:
    """``nodes`` with those integers of their lists ``name``, and few others, that are a ``mark`` in ``keys`` without their lowest bits."""
    test, place = _mark_bits(keys), nodes.columns.index(name)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(name)
            values = column.flatten()
            kept = test((values.to_numpy().view(np.uint64) >> np.uint64(shift)).view(np.int64))
            ends = np.concatenate([[0], np.cumsum(kept)])[column.offsets.to_numpy() - column.offsets[0].as_py()]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.filter(pa.array(kept)))
            yield batch.set_column(place, name, lists).filter(pa.array(np.diff(ends) > 0))
        give_back_memory()

    return nodes.mapInArrow(choose, nodes.schema)


def _with_small(rows: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined to a table that is nearly always small; they stay where they are if it is."""
    return rows.join(whole_if_small(other), key, how)


def leaves_room(apart: np.ndarray, sizes: tuple[np.ndarray, np.ndarray], totals: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Whether documents that differ in ``apart`` shingles or more can have ``similarity``.

    ``sizes`` are their numbers of distinct shingles, whose difference tells how many of ``apart``
    each one has alone.  If a shares the part X of its weight with b, and b the part Y with a, their
    similarity is at most 1 / (1/X + 1/Y - 1).
    """
    more = sizes[0] - sizes[1]
    shared = [np.maximum(1 - np.maximum(apart + x, 0) / 2 / total, 1e-9) for x, total in zip((more, -more), totals)]
    return 1 / shared[0] + 1 / shared[1] <= 1 + 1 / similarity + 1e-6


def can_be_similar(a: tuple[bytes, int, int], b: tuple[bytes, int, int], similarity: float) -> bool:
    """Whether two documents (wide bitmap, distinct shingles, weight) leave room for ``similarity``."""
    maps = [np.frombuffer(x[0], np.uint64) for x in (a, b)]
    length = min(len(x) for x in maps)
    one, two = (np.bitwise_xor.reduce(x.reshape(-1, length)) for x in maps)
    return bool(leaves_room(np.bitwise_count(one ^ two).sum(dtype=np.int64), (a[1], b[1]), (a[2], b[2]), similarity))


def _open_to_both(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (``node``, ``other``) without those that the wide bitmaps rule out.

    Pairs are dealt to cells by the smallest node that the first of the two is paired with, so most
    pairs of a crowd share a cell, and a bitmap goes once to each cell, not once to each pair.
    """
    pairs = stored(pairs, "near-candidates")
    both_ways = pairs.union(pairs.select("other", "node"))
    crowds = both_ways.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("crowd"))
    tagged = pairs.join(crowds, "node")
    # Both sides of a large crowd are split, so that each part has about CELL_PAIRS pairs.
    parts = tagged.groupBy("crowd").agg(F.ceil(F.sqrt(F.count("*") / CELL_PAIRS)).alias("parts"))
    cells = max(1, -(-pairs.count() // CELL_PAIRS))
    sides = [F.pmod(F.xxhash64(c), F.col("parts")) for c in ("node", "other")]
    cell = F.pmod(F.xxhash64("crowd", *sides), F.lit(cells)).alias("cell")
    dealt = stored(tagged.join(parts, "crowd").select(cell, "node", "other"), "near-cells")
    needed = dealt.select("cell", "node").union(dealt.select("cell", "other")).distinct()
    maps = _with_marks(nodes.select("node", "wide", "size", "total", F.xxhash64("node").alias("mark")), needed.select(F.xxhash64("node").alias("mark")))

    def choose(pairs: pa.Table, maps: pa.Table) -> pa.Table:
        known = dict(zip(maps["known"].to_pylist(), zip(*(maps[c].to_pylist() for c in ("wide", "size", "total")))))
        possible = [can_be_similar(known[a], known[b], similarity) for a, b in zip(pairs["node"].to_pylist(), pairs["other"].to_pylist())]
        return pairs.select(["node", "other"]).filter(pa.array(possible, pa.bool_()))

    with_maps = needed.join(maps, "node").select(F.col("cell").alias("place"), F.col("node").alias("known"), "wide", "size", "total")
    return dealt.groupBy("cell").cogroup(with_maps.groupBy("place")).applyInArrow(choose, "node long, other long")


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``node``, ``other``) that are similar, as links (``a``, ``b``)."""
    with short_lived(pairs.sparkSession, "near-verified") as keep:
        pairs = keep(_open_to_both(pairs, nodes, similarity), "pairs")
        ends = pairs.select("node").union(pairs.select("other")).distinct()
        wanted = keep(nodes.join(ends, "node").select("node", "doc_id", "mark"), "wanted")
        # Rows that repeat id and text fetch the same text.
        found = keep(_with_marks(texts, wanted).join(wanted, ["doc_id", "mark"]).select("node", "text").dropDuplicates(["node"]), "texts")
        both = pairs.join(found, "node").join(found.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other")
        scored = map_text(both, {"similarity": "double"}, lambda: _similarity_columns, keep=["node", "other"])
        return stored(scored.where(F.col("similarity") >= similarity).select(F.col("node").alias("a"), F.col("other").alias("b")), "near-links")


def band_pairs(nodes: DataFrame) -> DataFrame:
    """Each node with the most typical one of every band it is in."""
    keys = nodes.select("node", "oddness", F.explode("bands").alias("mark"))
    typical = keys.groupBy("mark").agg(F.min_by("node", "oddness").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    typical = stored(typical, "near-bands")
    shared = _with_keys(nodes.select("node", "bands"), typical, "bands").select("node", F.explode("bands").alias("mark"))
    pairs = shared.join(typical, "mark").where("node <> other")
    return pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def open_pairs(cell: np.ndarray, alone: np.ndarray, block: np.ndarray, root: np.ndarray, least: np.ndarray, bits: np.ndarray,
               size: np.ndarray, total: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one cell (a sorted column) and different roots that may be similar.

    ``least`` is at least 1 / the part of its weight that a document shares, as it shares nothing rarer
    than the first shingle it shares.  ``bits`` tell in how many shingles two rows differ at least.
    ``alone`` marks cells of a single block; in others, rows of the same block have met before.
    """
    limit = 1 + 1 / similarity + 1e-6
    ends = np.searchsorted(cell, cell, "right")
    first, found = np.arange(len(cell)), []
    for step in range(1, len(cell)):
        first = first[first + step < ends[first]]
        if not len(first):
            break
        a, b = first, first + step
        near = (root[a] != root[b]) & (least[a] + least[b] <= limit) & (alone[a] | (block[a] != block[b]))
        a, b = a[near], b[near]
        possible = leaves_room(np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64), (size[a], size[b]), (total[a], total[b]), similarity)
        found.append(np.stack([a[possible], b[possible]]))
    return tuple(np.concatenate(found, axis=1)) if found else (first[:0], first[:0])


def shared_shingles(nodes: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles that can be the first one that two similar nodes share, as ``mark``.

    What is rarer in either node is not shared, so the two smallest shares of rarer weight must leave
    room for ``similarity``.  Most shingles occur in one document only.  So each task sends its shingles
    as sorted 32-bit integers and the shares as bytes, rounded down, a binary value for each bucket,
    which takes a fraction of what a row for each would.
    """
    low = 64 - _SHARE_BITS - _BUCKET_BITS
    limit = 1 + 1 / similarity + 1e-6

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.sort(batch.column("rarest").flatten().to_numpy().view(np.uint64))
            marks = values >> np.uint64(_SHARE_BITS)
            shares = (values >> np.uint64(_SHARE_BITS - 8)).astype(np.uint8)
            edges = np.searchsorted(marks, np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint64) << np.uint64(low))
            rest = (marks & np.uint64((1 << low) - 1)).astype(np.uint32)
            filled = np.flatnonzero(np.diff(edges))
            packed = [pa.array([x[edges[k] : edges[k + 1]].tobytes() for k in filled], pa.binary()) for x in (rest, shares)]
            yield pa.RecordBatch.from_arrays([pa.array(filled), *packed], names=["bucket", "packed", "shares"])

    def find(table: pa.Table) -> pa.Table:
        marks, shares = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("packed", np.uint32), ("shares", np.uint8)))
        values = np.sort(marks.astype(np.int64) << 8 | shares)
        marks, least = values >> 8, 1 / (1 - (values & 255) / 256)
        # Equal marks stand by share, so the smallest two of each are neighbours.
        possible = (marks[1:] == marks[:-1]) & (least[1:] + least[:-1] <= limit)
        return pa.table({"mark": np.unique(marks[1:][possible]) | table["bucket"][0].as_py() << low})

    packed = nodes.select("rarest").mapInArrow(pack, "bucket long, packed binary, shares binary")
    return packed.groupBy("bucket").applyInArrow(find, "mark long")


def remaining_pairs(nodes: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """All pairs of nodes in different groups that can be similar, by their rarest shingles and bitmaps."""
    key = F.shiftrightunsigned("shingle", _SHARE_BITS).alias("mark")
    shared = _with_keys(nodes.select("node", "rarest"), stored(shared_shingles(nodes, similarity), "near-shared"), "rarest", _SHARE_BITS)
    root = F.coalesce("root", "node").alias("root")
    crossing = _with_small(shared, roots, "node", "left").select(root, F.explode("rarest").alias("shingle"))
    crossing = crossing.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    crossing = stored(crossing.where("low < high").select("mark", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "near-shingles")
    share = F.col("shingle").bitwiseAND((1 << _SHARE_BITS) - 1) / float(1 << _SHARE_BITS)
    filed = _with_small(_with_keys(nodes.select("node", "rarest", "bitmap", "size", "total"), crossing, "rarest", _SHARE_BITS), roots, "node", "left")
    filed = filed.select("node", root, "bitmap", "size", "total", F.explode("rarest").alias("shingle"))
    filed = filed.select("*", key, (1 / (1 - share)).alias("least")).drop("shingle")
    # Only shingles with several blocks are looked up, and they are few; any others that came along match nothing.
    dealt = _with_small(filed, crossing.where("blocks > 1"), "mark", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each pair of blocks meets in one cell; a single block meets itself.
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("mark", F.least("block", "with"), F.greatest("block", "with")).alias("cell")
    columns = ["node", "root", "least", "bitmap", "size", "total", "block", (F.col("block") == F.col("with")).alias("alone")]
    cells = dealt.select(cell, *columns).repartition("cell").sortWithinPartitions("cell")

    def choose(table: pa.Table) -> pa.RecordBatch:
        values = {c: table.column(c).to_numpy() for c in ("cell", "node", "root", "least", "size", "total", "block", "alone")}
        bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(table), -1)
        a, b = open_pairs(*(values[c] for c in ("cell", "alone", "block", "root", "least")), bits, values["size"], values["total"], similarity)
        ends = np.unique(np.sort(np.stack([values["node"][a], values["node"][b]]), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["node", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:  # the last cell of a batch may go on in the next one
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            last = int(np.searchsorted(cells_of := waiting.column("cell").to_numpy(), cells_of[-1])) if len(waiting) else 0
            if last:
                yield choose(waiting.slice(0, last))
                waiting = waiting.slice(last)
        if waiting is not None and len(waiting):
            yield choose(waiting)
        give_back_memory()

    return cells.mapInArrow(compare, "node long, other long").distinct()


def _grouped_rows(docs: DataFrame, similarity: float) -> DataFrame:
    """Rows of ``docs`` that have an id: ``doc_id``, ``mark`` (a hash of the text), ``row`` (a number) and ``root``."""
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).where("doc_id is not null")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(named))
    added = {"high": "long", "low": "long", "bands": "array<long>", "rarest": "array<long>", "oddness": "double", "bitmap": "binary", "wide": "binary", "size": "long", "total": "long"}

    def prepare():
        return lambda part: _sketch_columns(part, counts.value, similarity)

    sketches = map_text(named, added, prepare, keep=["doc_id", "mark"])
    sketches = stored(sketches.withColumn("row", F.monotonically_increasing_id()), "near-sketches")
    worded = sketches.where("bands is not null")
    classes = worded.groupBy("high", "low").agg(F.min("row").alias("node"))
    members = stored(worded.select("doc_id", "mark", "row", "high", "low").join(classes, ["high", "low"]).drop("high", "low"), "near-members")
    nodes = _with_small(worded, members.where("row <> node").select("row"), "row", "left_anti").withColumnRenamed("row", "node")
    links = _verified(band_pairs(nodes), nodes, named, similarity)
    more = _verified(remaining_pairs(nodes, components(links), similarity), nodes, named, similarity)
    rooted = members.join(components(links.unionByName(more)), "node", "left")
    alone = sketches.where("bands is null").select("doc_id", "mark", "row", F.col("row").alias("root"))
    return rooted.select("doc_id", "mark", "row", F.coalesce("root", "node").alias("root")).unionByName(alone)


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's group of near copies, from ``doc_id`` (an integer) and ``text``.

    Returns ``doc_id``, ``group_id`` (the smallest doc_id of the group) and ``group_size``, one
    row for each row of ``docs``.  Groups are the connected components of all links of
    ``similarity`` or more.  Documents with the same shingles in the same shares are one node,
    whatever their number.  Texts without a word (null and empty ones too) stand alone, and so
    does a row without an id.  Rows that repeat an id are grouped by their own texts.
    """
    rows = stored(_grouped_rows(docs, similarity).select("doc_id", "root"), "near-rows")
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    unnamed = docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    return rows.join(groups, "root").select("doc_id", "group_id", "group_size").unionByName(unnamed)


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest doc_id.

    Rows that repeat an id stay or go by their own texts; rows that repeat both id and text stay
    or go together.
    """
    rows = stored(_grouped_rows(docs, similarity), "near-rows")
    kept = rows.groupBy("root").agg(F.min("doc_id").alias("least"))
    kept = rows.join(kept, "root").where("doc_id = least").groupBy("root", "doc_id").agg(F.min("mark").alias("kept_mark"))
    copies = rows.join(kept.select("root", F.col("doc_id").alias("kept_id"), "kept_mark"), "root")
    copies = copies.where("doc_id <> kept_id or mark <> kept_mark").select(F.col("doc_id").alias("copy_id"), "mark").distinct()
    copies = whole_if_small(stored(copies, "near-copies"))  # texts then stay where they are read
    return docs.join(copies, (docs["doc_id"] == copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["mark"]), "left_anti")
