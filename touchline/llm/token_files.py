"""Token-id files: a corpus as compressed ids in the order of its documents.

A token file set is a Parquet dataset whose rows are sections: whole documents of about four
million ids, cut into blocks that ``id_coder`` packs with one table of frequencies.  ``part`` and ``section`` order the
sections; ``doc_ids`` and ``lengths`` list their documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.bpe import RememberedIds
from touchline.llm.id_coder import decode_section, encode_section
from touchline.llm.text_arrays import flat_bytes, slices

SECTION_IDS = 4 << 20
#: What is cut from the letter before it.  Apostrophes stay, as contractions are tokens of their own.
PUNCTUATION = "!\"#$%&()*+,-./:;<=?@[]^_{|}~"
_CODES = np.arange(256)
_PUNCTUATION, _LETTER = np.isin(_CODES, list(PUNCTUATION.encode())), (_CODES >= 97) & (_CODES <= 122)
#: Stands between words that are encoded together.
BORDER, WORDS_AT_ONCE = "|", 256
SECTION = "part long, section long, doc_ids array<long>, lengths array<long>, frequencies binary, blocks array<binary>"


class WordTokenizer:
    """Encodes with a ``tokenizers`` vocabulary, each distinct word once.

    Right for vocabularies that lower all letters and drop white space, whose tokens never cross
    it nor the border between a word and the punctuation after it.
    """

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.border_ids = self.library.encode(BORDER, add_special_tokens=False).ids
        self.unnormalised = Tokenizer(self.library.model)
        self.unnormalised.pre_tokenizer = self.library.pre_tokenizer
        normaliser = self.library.normalizer
        kept = [c for c in map(chr, range(0x21, 0x100)) if not normaliser or normaliser.normalize_str(c) == c]
        #: Whether normalising leaves a word as it is: letters up to U+00FF neither compose nor change places.
        self.steady = re.compile(f"[{re.escape(''.join(kept))}]*").fullmatch
        self.words = RememberedIds(self._encode_words)

    def _lowered(self, text: str) -> str:
        """The text with A-Z lowered, unless that could change its ids.

        It could where a letter composes with the accent after it in one case only.
        """
        lowered = text.encode().lower().decode()
        return lowered if is_normalized("NFC", text) and is_normalized("NFC", lowered) else text

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_groups(self, library: Tokenizer, words: list[str]) -> list[bytes]:
        """The ids of each word.  Words go to the library many at a time, with a border between them."""
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        texts = [f" {BORDER} ".join(group) for group in groups]
        found: list[bytes] = []
        for group, encoded in zip(groups, library.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            borders = 4 * np.flatnonzero(ids == self.border_ids[0])
            if len(self.border_ids) > 1 or len(borders) != len(group) - 1:  # a word holds the border itself
                found += self._encode_each(group)
                continue
            packed = ids.tobytes()
            found += [packed[i:j] for i, j in zip([0, *(borders + 4).tolist()], [*borders.tolist(), len(packed)])]
        return found

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, normalised only where that can change them."""
        steady = [w for w in words if self.steady(w)]
        found = dict(zip(steady, self._encode_groups(self.unnormalised, steady)))
        others = [w for w in words if w not in found]
        found.update(zip(others, self._encode_groups(self.library, others)))
        return [found[w] for w in words]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as packed 32-bit integers; null counts as empty."""
        texts = [text or "" for text in texts]
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.special)]
        specials = self._encode_each([texts[i] for i in whole])
        for i in whole:
            texts[i] = ""
        words = pc.split_pattern(_spaced(pa.array(map(self._lowered, texts), pa.large_string())), " ")
        found = self.words.joined(words.values, words.offsets.to_numpy())
        for i, packed in zip(whole, specials):
            found[i] = packed
        return found


def _spaced(texts: pa.Array) -> pa.Array:
    """The texts with spaces for line feeds, and one between a lower-case letter and the punctuation after it."""
    data, offsets = flat_bytes(texts)
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0xA0) & (data[1:] <= 0xB6)  # à to ö
    cuts = np.flatnonzero(letter[:-1] & _PUNCTUATION[data[1:]]) + 1
    data = np.insert(np.where(data == 10, np.uint8(32), data), cuts, 32)
    offsets = offsets + np.searchsorted(cuts, offsets)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


@cache
def _loaded(spec: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python process, so that they share the words it knows."""
    return WordTokenizer(spec)


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of ``doc_id`` (an integer).

    ``end_id`` follows each document.  Null texts count as empty, null ids come first, and rows
    that repeat an id stand together.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        tokenizer, part, number = _loaded(shared.value), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[bytes] = []

        def section() -> pa.RecordBatch:
            frequencies, blocks = encode_section(np.frombuffer(b"".join(ids), "<u4").astype(np.int64))
            row = {
                "part": part, "section": number, "doc_ids": names, "lengths": [len(x) // 4 for x in ids],
                "frequencies": frequencies, "blocks": blocks,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema({
            "part": pa.int64(), "section": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
            "frequencies": pa.binary(), "blocks": pa.list_(pa.binary()),
        })
        size = 0
        for batch in batches:
            for piece in slices(batch, "text"):
                for name, packed in zip(piece.column("doc_id").to_pylist(), tokenizer.encode(piece.column("text").to_pylist())):
                    names.append(name)
                    ids.append(packed + end)
                    size += len(packed) // 4 + 1
                    if size >= SECTION_IDS:
                        yield section()
                        names, ids, size, number = [], [], 0, number + 1
        if names:
            yield section()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, SECTION).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are packed 32-bit integers; ``checksums`` gives their CRC-32 (``ids_crc32``) instead.
    """
    sections = spark.read.schema(SECTION).parquet(path)
    count = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # Offsets of parts, and of sections within their part: sums over rows that stand for millions of ids.
    sizes = sections.select("part", "section", count.alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_ids"))
    before = F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(
        F.sum("n").over(Window.partitionBy("part").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = sizes.withColumn("within", within).join(parts.select("part", before.alias("before")), "part")
    offsets = offsets.select("part", "section", (F.col("before") + F.col("within")).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # one section at a time
                row = batch.slice(k, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                packed = decode_section(row["frequencies"], row["blocks"], int(lengths.sum())).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                ids = [packed[4 * a : 4 * b] for a, b in zip(ends - lengths, ends)]
                last = pa.array(list(map(zlib.crc32, ids)), pa.int64()) if checksums else pa.array(ids, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ids), pa.int64()),
                        pa.array([row["section"]] * len(ids), pa.int64()), pa.array(ends - lengths), pa.array(lengths), last,
                    ],
                    names=["doc_id", "part", "section", "inside", "n_tokens", result],
                )

    result = "ids_crc32" if checksums else "ids"
    kind = "long" if checksums else "binary"
    read = sections.mapInArrow(unpack, f"doc_id long, part long, section long, inside long, n_tokens long, {result} {kind}")
    return read.join(offsets, ["part", "section"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", result)
