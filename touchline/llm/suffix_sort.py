"""Two-stage suffix sorting of byte strings.

Only suffixes smaller than their successors are sorted directly.  The others follow in one scan
over the first characters: what precedes an already sorted suffix takes the next free place in
the bucket of its own first character.
"""

from __future__ import annotations

import numpy as np


def _words_at(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each position, its next ``depth`` bytes as big-endian 64-bit words, the first word first.

    Bytes beyond ``depth`` or the end of the data are zero.
    """
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):  # words of 2, 4 and then 8 bytes
        padded[:-width] = padded[:-width] << np.uint64(8 * width) | padded[width:]
    words = []
    for start in range(0, depth, 8):
        word = padded[start : start + len(data)]
        spare = max(0, start + 8 - depth)
        words.append(word >> np.uint64(8 * spare) if spare else word)
    return words


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` in the order of the ``depth`` bytes that start there.

    ``data`` holds strings that end at ``ends`` (ascending, the last is its length); positions
    nearer to their string's end than ``depth`` are left out.  Also returns, for each position
    in that order, whether all ``depth`` bytes are common with the one before.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64), np.empty(0, bool)
    closing = np.zeros(n, bool)
    closing[ends[ends > 0] - 1] = True
    # The successor of a string's last byte is its end, which is smaller than any byte.
    rises = np.zeros(n, np.int8)
    rises[:-1] = np.sign(np.diff(data.astype(np.int16)))
    rises[closing] = -1
    turns = np.flatnonzero(rises)  # equal neighbours are decided by the next difference
    smaller = rises[turns[np.searchsorted(turns, np.arange(n))]] > 0
    words = _words_at(data, depth)
    direct = np.flatnonzero(smaller)
    direct = direct[np.lexsort([w[direct] for w in reversed(words)])]
    split = np.searchsorted(data[direct], np.arange(257))
    before = np.full(n, -1, np.int16)  # the byte before, if it belongs to the same string
    before[1:] = np.where(closing[:-1], -1, data[:-1])
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(sources: np.ndarray, above: int) -> None:
        """Give the predecessors of sorted suffixes that start with more than ``above`` their places."""
        chars = before[sources]
        chosen = sources[chars > above] - 1
        chars = chars[chars > above].astype(np.uint8)
        order = np.argsort(chars, kind="stable")
        edges = np.searchsorted(chars[order], np.arange(257))
        for char in np.unique(chars).tolist():
            induced[char].append(chosen[order[edges[char] : edges[char + 1]]])

    last = np.flatnonzero(closing)
    for char in np.unique(data[last]).tolist():
        induced[char].append(last[data[last] == char])
    out = []
    for char in range(256):
        found = induced[char]
        fresh = np.concatenate(found) if found else np.empty(0, np.int64)
        bucket = [fresh]
        while len(fresh):  # runs of the same character
            fresh = fresh[before[fresh] == char] - 1
            bucket.append(fresh)
        whole = np.concatenate([*bucket, direct[split[char] : split[char + 1]]])
        out.append(whole)
        if len(whole):
            induce(whole, char)
    order = np.concatenate(out)
    order = order[ends[np.searchsorted(ends, order, "right")] - order >= depth]
    common = np.ones(len(order), bool)
    common[:1] = False
    for word in words:
        check = np.flatnonzero(common)
        common[check] = word[order[check]] == word[order[check - 1]]
    return order, common
