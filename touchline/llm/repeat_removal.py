"""Removal of passages that an earlier document already has, by suffix arrays.

A passage repeats when ``LENGTH`` consecutive bytes of it also start in a document with a smaller
id.  No machine could sort all suffixes of a large corpus, so equal strings are brought together
first: every string of that length is filed under the smallest hash of the 24-byte pieces in it
(its anchor), which equal strings share.  Neighbouring strings under one anchor form a segment.

1. Documents are laid down in slabs of a few megabytes.
2. Each slab sends its anchors to buckets that tell which ones recur, and whether always in the
   same segment or in different ones.
3. Each slab sends digests of its segments under recurring anchors to the buckets, and their
   texts where they differ.  A bucket sorts the suffixes of the distinct texts and reads repeats
   off neighbours with common prefixes.  Where an anchor has very many texts, as at the edges of a
   common passage, its strings go to buckets of their own hashes instead.
4. Each slab cuts the repeats out of its texts.

Slabs and buckets have a fixed size; their number grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.suffix_sort import sorted_suffixes
from touchline.llm.tables import stored
from touchline.llm.text_arrays import flat_bytes, mixed, slices

LENGTH = 50
PIECE = 24
SLAB_BYTES = 2 << 20
#: Corpus bytes for each bucket; about one in fourteen bytes starts an anchor.
BUCKET_BYTES = 3 << 20
#: Different segment texts under one anchor that a bucket sorts at most.
CROWD = 2000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_CACHED_BYTES = 64 << 10
_LAST_ID = np.iinfo(np.int64).max
#: What a bucket is told about a segment: to compare its digest (0), to sort its text, or that it repeats.
_SORTED, _KNOWN = 1, 2


class Segments(NamedTuple):
    """Runs of starting positions whose strings share an anchor, for the documents of a slab."""

    starts: np.ndarray  # first byte
    ends: np.ndarray  # end of the last string, exclusive
    docs: np.ndarray  # index of the document
    anchors: np.ndarray
    digests: np.ndarray  # of the segment's text
    content: np.ndarray  # number of that digest among the slab's distinct ones


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _segments_at(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends, documents, anchors and text digests of segments."""
    n = len(data) - LENGTH + 1
    values = _BYTE_VALUES[data]
    wide = {1: values}
    for size in (1, 2, 4, 8):
        part = wide[size]
        wide[2 * size] = part[:-size] * _power(size) + part[size:]
    least = wide[16][: len(data) - PIECE + 1] * _power(8) + wide[8][16 : 16 + len(data) - PIECE + 1]
    span, size = LENGTH - PIECE + 1, 1  # pieces in a string
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[span - size : span - size + n])
    valid = np.ones(n, bool)
    for cut in offsets[1:-1].tolist():  # no string crosses into the next document
        valid[max(0, cut - LENGTH + 1) : cut] = False
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    for cut in offsets[1:-1].tolist():
        if cut < n:
            begins[cut] = valid[cut]
    starts = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(~valid | begins), n)
    ends = stops[np.searchsorted(stops, starts, "right")] + LENGTH - 1
    docs = np.searchsorted(offsets, starts, "right") - 1
    anchors = mixed(least[starts])
    # Running sums give each segment's digest; with anchor and length it tells texts apart.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(_BASE, len(data)), dtype=np.uint64)])
    # Sums weigh a segment by where it stands; multiplying up to a common power undoes that.
    digests = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return starts, ends, docs, anchors, mixed(digests ^ anchors + (ends - starts).astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    return _power_table(base, max(17, n.bit_length()))[:n]


@lru_cache(8)
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, np.uint64(base))]), dtype=np.uint64)


def segments_of(data: np.ndarray, offsets: np.ndarray) -> Segments:
    """All segments of a slab, worked out for a few documents at a time, as fits a core's cache."""
    parts, row = [], 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CACHED_BYTES, "right")) - 1)
        low, high = offsets[row], offsets[stop]
        if high - low >= LENGTH:
            starts, ends, docs, *marks = _segments_at(data[low:high], offsets[row : stop + 1] - low)
            parts.append((starts + low, ends + low, docs + row, *marks))
        row = stop
    if not parts:
        none = np.empty(0, np.int64)
        return Segments(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    starts, ends, docs, anchors, digests = map(np.concatenate, zip(*parts))
    return Segments(starts, ends, docs, anchors, digests, np.unique(digests, return_inverse=True)[1])


def _firsts(segments: Segments, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each distinct segment text, one segment of the smallest id; and that id."""
    order = np.lexsort([ids[segments.docs], segments.content])
    content = segments.content[order]
    chosen = order[np.flatnonzero(np.concatenate([[True], content[1:] != content[:-1]]))] if len(order) else order
    return chosen, ids[segments.docs[chosen]]


def _packed(data: bytes, level: int = 3) -> bytes:
    """Compressed, with the length in front."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", level).compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _byte_planes(numbers: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second ones; compresses well."""
    return _packed(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes())


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(_unpacked(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Slab:
    def __init__(self, row: dict):
        self.number = row["slab"]
        self.ids = np.array([_LAST_ID if x is None else x for x in row["doc_ids"]], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)]).astype(np.int64)
        self.raw = _unpacked(row["data"])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.segments = segments_of(self.data, self.offsets)
        self.first, self.first_ids = _firsts(self.segments, self.ids)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):  # one slab at a time
            yield batch.slice(k, 1).to_pylist()[0]


def _lay_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLAB_BYTES):
            data, offsets = flat_bytes(part.column("text"))
            row = {
                "slab": uuid.uuid4().hex, "doc_ids": part.column("doc_id").to_pylist(),
                "sizes": np.diff(offsets).tolist(), "data": _packed(data.tobytes(), 6),
            }
            yield pa.RecordBatch.from_pylist([row], _SLAB_SCHEMA)


_SLAB_SCHEMA = pa.schema({"slab": pa.string(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "data": pa.binary()})
_SLAB = "slab string, doc_ids array<long>, sizes array<long>, data binary"


def _by_bucket(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indexes of the anchors of each bucket."""
    places = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(places, kind="stable")
    cuts = np.flatnonzero(np.diff(places[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(places[part[0]]), part


def _string_digests(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Digests of the strings of ``LENGTH`` bytes at ``positions``."""
    out = np.empty(len(positions), np.uint64)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for k in range(0, len(positions), 1 << 16):
        part = positions[k : k + (1 << 16)]
        padded = np.zeros((len(part), -(-LENGTH // 8) * 8), np.uint8)
        padded[:, :LENGTH] = strings[part]
        digest = np.full(len(part), _BASE, np.uint64)
        for word in padded.view(np.uint64).T:
            digest = mixed(digest ^ word)
        out[k : k + (1 << 16)] = digest
    return out


def _string_rows(slab: _Slab, part: np.ndarray, buckets: int) -> Iterator[tuple[str, int, bytes, bytes]]:
    """The strings of some segments, as segments of their own, for the buckets of their digests.

    Of each string go only those of the slab's smallest id.  The others are repeats already; they
    go, as ranges, to one bucket that hands them back.
    """
    chosen = slab.first[part]
    starts, content = slab.segments.starts[chosen], slab.segments.content[chosen]
    counts = slab.segments.ends[chosen] - starts - LENGTH + 1
    which = np.repeat(np.arange(len(part)), counts)
    offsets = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    digests, ids = _string_digests(slab.data, starts[which] + offsets), slab.first_ids[part][which]
    order = np.lexsort([ids, digests])
    begins = np.concatenate([[True], digests[order][1:] != digests[order][:-1]])
    late = np.empty(len(order), bool)
    late[order] = ids[order] > ids[order[begins]][np.cumsum(begins) - 1]
    early = np.flatnonzero(~late)
    for bucket, x in _by_bucket(digests[early], buckets):
        x = early[x]
        same = np.zeros(len(x), np.int64)
        numbers = np.array([content[which[x]], same + LENGTH, ids[x], digests[x].view(np.int64), same, offsets[x]], "<i8")
        yield slab.number, bucket, _byte_planes(numbers.ravel()), _packed(b"")
    late = np.flatnonzero(late)
    if len(late):
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(late) > 1) | (np.diff(which[late]) > 0)]))
        first, last = late[begins], late[np.append(begins[1:], len(late)) - 1]
        same = np.zeros(len(first), np.int64)
        numbers = np.array([content[which[first]], offsets[last] - offsets[first] + LENGTH, same + _LAST_ID, same, same + _KNOWN, offsets[first]], "<i8")
        yield slab.number, int(slab.number, 16) % buckets, _byte_planes(numbers.ravel()), _packed(b"")


def _recurring(slabs: DataFrame, buckets: int, crowd: int) -> DataFrame:
    """For each slab, its anchors (their upper halves, packed) that recur.

    ``same`` lists those whose segments all have one text, ``crowded`` those with more than
    ``crowd`` texts, ``mixed`` the others.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in map(_Slab, _rows(batches)):
            anchors, digests = slab.segments.anchors[slab.first], slab.segments.digests[slab.first]
            rows = []
            for bucket, part in _by_bucket(anchors, buckets):
                # Anchor and digest, half of each, in one integer; steps between them are smaller.
                short = np.sort(anchors[part] >> np.uint64(32) << np.uint64(32) | digests[part] >> np.uint64(32))
                rows.append((slab.number, bucket, _byte_planes(np.diff(short, prepend=np.uint64(0)))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["slab", "bucket", "anchors"])

    def match(table: pa.Table) -> pa.Table:
        sent = [np.cumsum(_from_planes(x, np.uint64), dtype=np.uint64) for x in table["anchors"].to_pylist()]
        pairs = np.sort(np.concatenate(sent))
        anchors = pairs >> np.uint64(32)
        again = anchors[1:] == anchors[:-1]
        mixed_ones = _distinct(anchors[1:][again & (pairs[1:] != pairs[:-1])])
        recurring = _distinct(anchors[1:][again])
        held, texts = np.unique(_distinct(pairs) >> np.uint64(32), return_counts=True)
        crowded_ones = held[texts > crowd]
        same, other, crowded = [], [], []
        for x in sent:
            mine = x >> np.uint64(32)
            mine = mine[_among(mine, recurring)]
            blend = _among(mine, mixed_ones)
            same.append(mine[~blend].astype("<u4").tobytes())
            many = _among(mine, crowded_ones)
            other.append(mine[blend & ~many].astype("<u4").tobytes())
            crowded.append(mine[blend & many].astype("<u4").tobytes())
        columns = [table["slab"], table["bucket"], *(pa.array(x, pa.binary()) for x in (same, other, crowded))]
        found = pa.array([any(x) for x in zip(same, other, crowded)])
        return pa.table(columns, names=["slab", "bucket", "same", "mixed", "crowded"]).filter(found)

    sent = slabs.mapInArrow(send, "slab string, bucket long, anchors binary")
    return sent.groupBy("bucket").applyInArrow(match, "slab string, bucket long, same binary, mixed binary, crowded binary")


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _repeats(slabs: DataFrame, recurring: DataFrame, buckets: int) -> DataFrame:
    """For each slab, byte ranges of its segments that an earlier document has too."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            slab = _Slab(row)
            segments, anchors = slab.segments, slab.segments.anchors[slab.first]
            wanted = {x["bucket"]: [np.frombuffer(x[k], "<u4") for k in ("same", "mixed", "crowded")] for x in row["recurring"]}
            rows, crowded = [], []
            for bucket, part in _by_bucket(anchors, buckets):
                if bucket not in wanted:
                    continue
                short = (anchors[part] >> np.uint64(32)).astype(np.uint32)
                crowded.append(part[_among(short, wanted[bucket][2])])
                differs = _among(short, wanted[bucket][1])
                sent = differs | _among(short, wanted[bucket][0])
                part, differs = part[sent], differs[sent]
                if not len(part):
                    continue
                chosen = slab.first[part]
                starts, ends = segments.starts[chosen], segments.ends[chosen]
                text = b"".join([slab.raw[a:b] for a, b in zip(starts[differs].tolist(), ends[differs].tolist())])
                digests = segments.digests[chosen].view(np.int64)
                numbers = np.array([segments.content[chosen], ends - starts, slab.first_ids[part], digests, differs, np.zeros(len(part), np.int64)], "<i8")
                rows.append((slab.number, bucket, _byte_planes(numbers.ravel()), _packed(text)))
            if any(map(len, crowded)):
                rows.extend(_string_rows(slab, np.concatenate(crowded), buckets))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["slab", "bucket", "segments", "text"])

    def sort(table: pa.Table) -> pa.Table:
        parts = [_from_planes(x, np.int64).reshape(6, -1) for x in table["segments"].to_pylist()]
        content, lengths, ids, digests, kinds, offsets = np.concatenate(parts, axis=1)
        slab = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
        order = np.lexsort([ids, digests])
        begins = np.concatenate([[True], np.diff(digests[order]) != 0])
        text = np.empty(len(order), np.int64)  # number of each segment's text
        text[order] = np.cumsum(begins) - 1
        first = order[begins]  # the segment of each text with the smallest id
        whole = np.flatnonzero((ids > ids[first][text]) | (kinds == _KNOWN))
        found = [(whole, offsets[whole], offsets[whole] + lengths[whole])]
        differs = kinds == _SORTED
        data = np.frombuffer(b"".join(map(_unpacked, table["text"].to_pylist())), np.uint8)
        if len(data):
            places = np.cumsum(lengths * differs) - lengths * differs
            sorted_once = first[differs[first]]
            sizes = lengths[sorted_once]
            ends = np.cumsum(sizes)
            distinct = data[np.repeat(places[sorted_once] - (ends - sizes), sizes) + np.arange(ends[-1])]
            owners, starts, stops = _late_ranges(distinct, ends, ids[sorted_once])
            # Other segments with that text and the same id share its ranges.
            alike = np.flatnonzero((ids == ids[first][text]) & differs)
            alike = alike[np.argsort(text[alike], kind="stable")]
            which, each = _matches(text[sorted_once][owners], text[alike])
            found.append((alike[which], starts[each] - (ends - sizes)[owners[each]], stops[each] - (ends - sizes)[owners[each]]))
        segment, start, stop = map(np.concatenate, zip(*found))
        by_slab = np.argsort(slab[segment], kind="stable")
        ranges = np.array([content[segment], start, stop], "<i8")[:, by_slab]
        cuts = np.searchsorted(slab[segment][by_slab], np.arange(len(parts) + 1))
        packed = [ranges[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        out = pa.table({"slab": table["slab"], "repeats": pa.array(packed, pa.binary())})
        return out.filter(pa.array([len(x) > 0 for x in packed]))

    known = recurring.groupBy("slab").agg(F.collect_list(F.struct("bucket", "same", "mixed", "crowded")).alias("recurring"))
    sent = slabs.join(known, "slab").mapInArrow(send, "slab string, bucket long, segments binary, text binary")
    return sent.groupBy("bucket").applyInArrow(sort, "slab string, repeats binary")


def _matches(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal keys, as indexes into ``sorted_keys`` and into ``keys``."""
    low = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, "right") - low
    each = np.repeat(np.arange(len(keys)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[each], each


def _late_ranges(data: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of strings that also start in one of a smaller id: their string, start and end."""
    order, common = sorted_suffixes(data, ends, LENGTH)
    owner = np.searchsorted(ends, order, "right")
    groups = np.flatnonzero(~common)
    earliest = np.minimum.reduceat(ids[owner], groups)
    late = ids[owner] > np.repeat(earliest, np.diff(np.append(groups, len(order))))
    positions = np.sort(order[late])
    joined = np.searchsorted(ends, positions, "right")
    if not len(positions):
        return positions, positions, positions
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(positions) > 1) | (np.diff(joined) > 0)]))
    return joined[begins], positions[begins], positions[np.append(begins[1:], len(positions)) - 1] + LENGTH


def _covered(slab: _Slab, repeats: list[bytes]) -> np.ndarray:
    """Which bytes of a slab are part of a repeat."""
    segments = slab.segments
    edges = np.zeros(len(slab.data) + 1, np.int32)
    # A segment whose text an earlier document of the slab has is a repeat as a whole.
    ids = np.empty(len(slab.first), np.int64)
    ids[segments.content[slab.first]] = slab.first_ids
    later = slab.ids[segments.docs] > ids[segments.content]
    np.add.at(edges, segments.starts[later], 1)
    np.add.at(edges, segments.ends[later], -1)
    # The others share what was found for the one that was sent.
    if repeats:
        content, start, end = np.concatenate([np.frombuffer(x, "<i8").reshape(3, -1) for x in repeats], axis=1)
        own = np.flatnonzero(~later)
        own = own[np.argsort(segments.content[own], kind="stable")]
        which, each = _matches(content, segments.content[own])
        at = segments.starts[own[which]]
        np.add.at(edges, at + start[each], 1)
        np.add.at(edges, at + end[each], -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, an integer, and ``text``) without repeated passages.

    Returns ``doc_id``, ``spans`` (start and end of each removed run of bytes, one after the
    other) and ``kept`` (the remaining UTF-8 bytes; a cut can fall inside a character).  What
    repeats is judged on the texts as they came.  Null texts count as empty.  Rows that repeat an
    id are one document to each other, and null ids count as one that is greater than all others.
    """
    laid = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    slabs = stored(laid.mapInArrow(_lay_down, _SLAB), "slabs")
    size = slabs.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    buckets = max(8, size // BUCKET_BYTES)
    repeats = _repeats(slabs, _recurring(slabs, buckets, crowd), buckets)
    repeats = repeats.groupBy("slab").agg(F.collect_list("repeats").alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            slab = _Slab(row)
            removed = _covered(slab, row["repeats"] or [])
            spans, kept = [], []
            for a, b in zip(slab.offsets, slab.offsets[1:]):
                mask = removed[a:b]
                spans.append(np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))))
                kept.append(slab.data[a:b][~mask].tobytes())
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "kept"])

    return slabs.join(repeats, "slab", "left").mapInArrow(cut, "doc_id long, spans array<long>, kept binary")
