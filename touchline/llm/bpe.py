"""Byte-level BPE encoding and decoding.

A text is split into words; each word starts as one token for each byte, and the adjacent pair
of the lowest rank is merged, the leftmost first, until no pair can be.  The ranks of a word's
adjacent pairs are the leaves of a segment tree whose root is the next merge; a merge changes
three leaves and their ancestors.  The trees of all new words of a slice are worked on together.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from touchline.llm.text_arrays import map_text, once_in_stage

#: Contractions, words, numbers and symbol runs with the space before them, and white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces that words never cross: what stands between white space, with the space before it.
#: They are cut out much faster than words are.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE_PATTERN = f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
#: Pieces whose ids a task remembers; beyond it, it starts anew.
REMEMBERED_PIECES = 1 << 19
_NEVER = np.int64(1) << np.int64(62)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class RememberedIds:
    """Ids of pieces of text, each piece encoded once.

    They are kept in a few large arrays: small objects would take several times the memory, and
    Python returns little of it to the system when they go.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        """``encode`` gives the packed 32-bit little-endian ids of distinct pieces."""
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        packed = self.encode(pieces.to_numpy(zero_copy_only=False).tolist())
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(packed), "<u4")])
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def joined(self, pieces: pa.Array, offsets: np.ndarray) -> list[bytes]:
        """The packed ids of each text, whose pieces lie between two of the ``offsets``."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.clear()
        distinct = pieces.dictionary_encode()
        names = distinct.dictionary
        found, known = pc.index_in(names, value_set=self.pieces), len(self.pieces)
        new = names.filter(found.is_null())
        if len(new):
            self._learn(new)
        index = np.array(found.fill_null(-1))
        index[index < 0] = np.arange(known, known + len(new))
        place = index[distinct.indices.to_numpy()]
        lengths = np.diff(self.ends)[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[place] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[offsets]).tolist()
        return [ids[i:j] for i, j in zip(cuts, cuts[1:])]


class ByteBpe:
    """A byte-level BPE vocabulary, from the text of its ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("expects a byte-level vocabulary without normaliser and prefix space")
        alphabet, vocabulary = byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first = np.array([vocabulary[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([[vocabulary[a], vocabulary[b]] for a, b in merges], np.int64)
        self.size = max(self.bytes_of) + 1
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.words, self.pieces = regex.compile(WORD_PATTERN), re.compile(PIECE_PATTERN)
        lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(self.size)])
        self.spelling = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(self.size)), np.uint8)
        self.spelled, self.lengths = np.cumsum(lengths) - lengths, lengths
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known = RememberedIds(self.encode_pieces)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or a huge number."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NEVER >> np.int64(32))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word, by segment trees over its pair ranks."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw])
        widths = np.int64(2) << np.ceil(np.log2(np.maximum(lengths, 2)) - 1).astype(np.int64)
        out: list[bytes] = [b""] * len(words)
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            room = max(1, (1 << 17) // int(width))
            for start in range(0, len(chosen), room):
                some = chosen[start : start + room]
                for i, ids in zip(some, self._merge([raw[i] for i in some], lengths[some], int(width))):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], lengths: np.ndarray, width: int) -> list[bytes]:
        """Merge words of up to ``width`` bytes, a power of two."""
        n = len(words)
        inside = np.arange(width) < lengths[:, None]
        # One more column stands for "no token" before the first and after the last one.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][inside] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        following = np.tile(np.arange(1, width + 2), (n, 1))
        following[np.arange(n), lengths - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        place = np.arange(width)

        def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = np.where((left >= 0) & (right >= 0), self._ranks(left, right), _NEVER >> np.int64(32))
            return (rank << np.int64(32)) | at

        tree = np.full((n, 2 * width), _NEVER, np.int64)
        tree[:, width : 2 * width] = leaf(ids[:, :width], ids[:, 1:], place)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < _NEVER)
        while len(row):
            root = tree[row, 1]
            at, rank = root & np.int64(0xFFFFFFFF), root >> np.int64(32)
            gone = following[row, at]
            after, prior = following[row, gone], before[row, at]
            ids[row, at] = self.merged[rank]
            ids[row, gone] = -1
            following[row, at] = after
            before[row, after] = at
            tree[row, width + gone] = _NEVER
            tree[row, width + at] = leaf(ids[row, at], ids[row, after], at)
            held = prior < width
            tree[row[held], width + prior[held]] = leaf(ids[row[held], prior[held]], ids[row[held], at[held]], prior[held])
            for node, rows in ((width + gone, row), (width + at, row), (width + prior[held], row[held])):
                level = width
                while level > 1:
                    node, level = node >> 1, level >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            row = row[tree[row, 1] < _NEVER]
        kept = ids[:, :width] >= 0
        packed = ids[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The packed ids of each piece, whose words are encoded once each."""
        split = [self.words.findall(p) for p in pieces]
        words = list({w for parts in split for w in parts})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        return [b"".join([ids[w] for w in parts]) for parts in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as packed 32-bit integers; null counts as empty."""
        # Every second part is a special token.
        parts = [self.cuts.split(text) if self.cuts and self.cuts.search(text) else [text] for text in (t or "" for t in texts)]
        split = [self.pieces.findall(part) for row in parts for part in row[::2]]
        offsets = np.cumsum([0, *map(len, split)])
        ids = iter(self.known.joined(pa.array(chain.from_iterable(split), pa.large_string()), offsets))
        return [b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(ids) for i, p in enumerate(row)) for row in parts]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        shift = self.spelled[ids] - (np.cumsum(lengths) - lengths)
        return self.spelling[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes().decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary_path: str, keep: list[str] | None = None, digests: bool = False) -> DataFrame:
    """``docs`` with the ids of each whole text: ``n_tokens`` and ``ids`` (packed 32-bit integers).

    ``digests`` gives ``ids_sha256`` and, of the text decoded again, ``decoded_sha256`` in place
    of the ids.  Strings of special tokens in a text become those tokens.  The vocabulary file is
    read here and sent to the tasks, so executors need not have it.  Null counts as empty.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        bpe = once_in_stage(ByteBpe, shared.value)

        def work(part: pa.RecordBatch) -> list:
            ids = bpe.encode(part.column("text").to_pylist())
            counts = [len(x) // 4 for x in ids]
            if not digests:
                return [counts, ids]
            again = [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]
            return [counts, [hashlib.sha256(x).hexdigest() for x in ids], again]

        return work

    added = {"ids_sha256": "string", "decoded_sha256": "string"} if digests else {"ids": "binary"}
    return map_text(docs, {"n_tokens": "long"} | added, prepare, keep=keep)


def decode_texts(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with ``text`` decoded from ``ids`` (packed 32-bit integers); null ids give an empty text."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        bpe = once_in_stage(ByteBpe, shared.value)
        bpe.known.clear()  # an encoding task may have run in this process; another one needs the memory now
        return lambda part: [[bpe.decode(x or b"") for x in part.column("ids").to_pylist()]]

    return map_text(encoded, {"text": "string"}, prepare, text="ids")
