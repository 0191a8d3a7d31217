"""Lossless compression of token ids by an adaptive context-mixing range coder.

Ids are cut into blocks of fixed length.  Each block starts from the same table of its section's
id frequencies and carries a checksum, so it can be read on its own with that table.  For every id
three predictions compete: the id that last followed the two ids before it (order 2), the one that
last followed the id before it (order 1), and the frequencies of single ids (order 0).  The shares
of the two guesses follow how often each has been right in the block; the frequencies get the rest.
All blocks of a section advance together, one id at a time, as rows of numpy arrays.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
#: Slots of a block's memory of what followed a context.
CONTEXTS = 512
#: Ids must be smaller: the coder's 64 bits hold a guess's share and an id's share.
MOST_IDS = 1 << 24
_GUESS_BITS = 12  # the guesses' shares are counted in fractions of this power of two
_ALL = 1 << _GUESS_BITS
_WORD, _LEAST = np.uint64(16), np.uint64(1 << 48)


class _Frequencies:
    """The ids of a section in ascending order and their shares of ``1 << bits``, each at least one."""

    def __init__(self, names: np.ndarray, shares: np.ndarray):
        self.names = names
        self.bits = np.uint64(_share_bits(len(names)))
        self.shares = shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares

    def packed(self) -> bytes:
        """The table as bytes: steps between ids, then shares, each by byte place."""
        table = np.stack([np.diff(self.names, prepend=0), self.shares.astype(np.int64)]).astype("<u4")
        return zlib.compress(table.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes())

    @classmethod
    def unpacked(cls, table: bytes) -> _Frequencies:
        planes = np.frombuffer(zlib.decompress(table), np.uint8).reshape(2, 4, -1)
        steps, shares = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)
        return cls(np.cumsum(steps), shares)


def _share_bits(distinct: int) -> int:
    """Bits of the shares' total: rare ids, which get more than their due, take an eighth of it at most."""
    return max(12, distinct.bit_length() + 3)


def _count(ids: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
    """The frequencies of ``ids``, and each id's place among them."""
    counts = np.bincount(ids)
    names = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int64)
    places[names] = np.arange(len(names))
    spare = (1 << _share_bits(len(names))) - len(names)
    return _Frequencies(names, 1 + counts[names] * spare // max(1, len(ids))), places.take(ids)


def _mask(flags: np.ndarray) -> np.ndarray:
    """All bits where true, none elsewhere.  Masks choose several times faster than ``np.where``."""
    return -flags.astype(np.int64)


class _Guesses:
    """What followed the last contexts of each block, and the shares that these guesses get.

    A block's range is split into order 0, order 1 and order 2, from low to high.
    """

    def __init__(self, blocks: int):
        self.memory = np.arange(blocks) * CONTEXTS
        self.seen = [np.full(blocks * CONTEXTS, -1, np.int32) for _ in range(2)]
        self.trust = [np.full(blocks, 1 << 12) for _ in range(2)]  # of 1 << 16
        self.last = self.before = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """Look up what followed the contexts, and share out the probability."""
        pair = self.last * 40503 + self.before * 30011
        self.slots = (self.last & (CONTEXTS - 1)) + self.memory, (pair >> 5 & (CONTEXTS - 1)) + self.memory
        self.one, self.two = (seen.take(slot).astype(np.int64) for seen, slot in zip(self.seen, self.slots))
        self.known = ~(self.one >> 63), ~(self.two >> 63)
        self.share_two = self.trust[1] >> 4 & self.known[1]
        self.below_two = _ALL - self.share_two
        self.share_one = self.below_two * self.trust[0] >> 16 & self.known[0] & _mask(self.one != self.two)
        self.below_one = self.below_two - self.share_one

    def interval(self, rest: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the share of order 0 (where the mask ``rest`` is set), order 2 (``two``) or order 1."""
        one = ~(rest | two)
        start = self.below_two & two | self.below_one & one
        size = self.share_two & two | self.share_one & one | self.below_one & rest
        return start.view(np.uint64), size.view(np.uint64)

    def learn(self, places: np.ndarray) -> None:
        """Take in the ids that came."""
        for guess, known, trust, seen, slot in zip((self.one, self.two), self.known, self.trust, self.seen, self.slots):
            trust += (_mask(guess == places) & 60500) + 1500 - trust >> 4 & known
            seen[slot] = places
        self.last, self.before = places, self.last


def _blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids as rows of ``BLOCK_IDS``, the last one filled up with zeros, and their lengths."""
    count = max(1, -(-len(ids) // BLOCK_IDS))
    rows = np.zeros(count * BLOCK_IDS, np.int64)
    rows[: len(ids)] = ids
    lengths = np.full(count, BLOCK_IDS)
    lengths[-1] = len(ids) - (count - 1) * BLOCK_IDS
    return rows.reshape(count, BLOCK_IDS), lengths


def _checksums(ids: np.ndarray) -> list[bytes]:
    """The CRC-32 of each block's ids as 32-bit integers."""
    packed = memoryview(ids.astype("<u4").tobytes())
    cuts = range(0, max(1, len(packed)), 4 * BLOCK_IDS)
    return [zlib.crc32(packed[k : k + 4 * BLOCK_IDS]).to_bytes(4, "little") for k in cuts]


def encode_section(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """The table of the ids' frequencies, and the ids in blocks of bytes, each with its checksum in front."""
    if len(ids) and ids.max() >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    table, places = _count(ids)
    rows, lengths = _blocks(places)
    n, guesses = len(rows), _Guesses(len(rows))
    low, width = np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    room = 3 * BLOCK_IDS + 2  # an id takes three words at most; one more for a first carry, one for the end
    # The blocks' first words come first, then their second ones, and so on.
    out, at = np.zeros(room * n, np.int32), np.arange(n) + n

    for value in np.ascontiguousarray(rows.T[: lengths.max()]):
        guesses.predict()
        two = _mask(value == guesses.two)
        rest = ~(_mask(value == guesses.one) | two)
        start, size = guesses.interval(rest, two)
        width >>= np.uint64(_GUESS_BITS)
        step = start * width
        width *= size
        unit, rest = width >> table.bits, rest.view(np.uint64)
        step += table.starts.take(value) * unit & rest
        width = table.shares.take(value) * unit & rest | width & ~rest
        low += step
        carried = low < step
        if carried.any():
            out[at[carried] - n] += 1  # carries are settled at the end
        small = np.flatnonzero(width < _LEAST)
        while len(small):
            out[at[small]] = low[small] >> np.uint64(48)
            at[small] += n
            low[small] <<= _WORD
            width[small] <<= _WORD
            small = small[width[small] < _LEAST]
        guesses.learn(value)
    end = low + (_LEAST - np.uint64(1))  # one word more names a point inside the last interval
    out[at[end < low] - n] += 1
    out[at] = end >> np.uint64(48)
    ends = at // n + 1
    out = np.ascontiguousarray(out.reshape(room, n)[: ends.max()].T)
    while (over := out >> 16).any():
        out &= 0xFFFF
        out[:, :-1] += over[:, 1:]
    words = out.astype("<u2")
    return table.packed(), [check + words[k, 1 : ends[k]].tobytes() for k, check in enumerate(_checksums(ids))]


def decode_section(table: bytes, packed: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of ``encode_section``; a block that fails its checksum is an error."""
    n = len(packed)
    rows, lengths = _blocks(np.zeros(count, np.int64))
    if len(rows) != n:
        raise ValueError("the number of blocks does not match the number of ids")
    if not count:
        return rows[0, :0]
    words = np.zeros((n, max(map(len, packed)) // 2 + 4), np.uint64)
    for k, block in enumerate(packed):
        words[k, : (len(block) - 4) // 2] = np.frombuffer(block, "<u2", offset=4)
    known, guesses, at = _Frequencies.unpacked(table), _Guesses(n), np.arange(n) + 4 * n
    # The id that holds each point of the shares; what is left at the end belongs to none.
    holders = np.repeat(np.arange(len(known.names), dtype=np.int32), known.shares.astype(np.int64))
    last_point = np.uint64(len(holders) - 1)
    code = words[:, 0] << np.uint64(48) | words[:, 1] << np.uint64(32) | words[:, 2] << _WORD | words[:, 3]
    width, words = np.full(n, ~np.uint64(0)), words.T.ravel()  # first words first
    columns = np.zeros((BLOCK_IDS, n), np.int64)

    for k in range(int(lengths.max())):
        guesses.predict()
        width >>= np.uint64(_GUESS_BITS)
        point = np.minimum(code // width, np.uint64(_ALL - 1)).view(np.int64)
        two, rest = _mask(point >= guesses.below_two), _mask(point < guesses.below_one)
        start, size = guesses.interval(rest, two)
        code -= start * width
        width *= size
        unit = width >> known.bits
        place = holders.take(np.minimum(code // unit, last_point).view(np.int64)).astype(np.int64)
        value = place & rest | guesses.two & two | guesses.one & ~(rest | two)
        rest = rest.view(np.uint64)
        code -= known.starts.take(place) * unit & rest
        width = known.shares.take(place) * unit & rest | width & ~rest
        small = np.flatnonzero(width < _LEAST)
        while len(small):
            code[small] = code[small] << _WORD | words.take(at[small], mode="clip")
            at[small] += n
            width[small] <<= _WORD
            small = small[width[small] < _LEAST]
        columns[k] = value
        guesses.learn(value)
    # A damaged block may decode to anything, so its places are kept within the table.
    ids = known.names.take(columns.T.reshape(-1)[:count], mode="clip")
    for k, (block, check) in enumerate(zip(packed, _checksums(ids))):
        if check != block[:4]:
            raise ValueError(f"block {k} is damaged: its ids do not match their checksum")
    return ids
