"""Texts as numpy arrays: bounded slices of Arrow batches, words and their hashes.

Python tasks get Arrow record batches.  ``map_text`` cuts them into slices of a few
megabytes of text, so that a task's memory depends on the longest text, not on the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes that a task works on at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

#: Bytes that Spark sends to a Python task at once.  The default of 64 MB is held several times over.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start: long, length: long, period: long>>": pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])),
}

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
LOWER = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
#: Bytes of words: digits, letters and every byte of a character beyond ASCII.
IN_WORD = ((_CODES >= 48) & (_CODES <= 57)) | _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (splitmix64's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and each row's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of several texts in order: byte range, row and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each row's first word, with the total at the end


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of word bytes, hashed with A-Z lower-cased; no word crosses a row."""
    inside = IN_WORD[data]
    if not inside.any():
        none = np.empty(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    cuts = offsets[1:][offsets[1:] > 0] - 1
    stops[cuts] = inside[cuts]
    ends = np.flatnonzero(stops) + 1
    lengths = ends - starts
    packed = np.cumsum(lengths) - lengths
    place = np.arange(packed[-1] + lengths[-1]) - np.repeat(packed, lengths)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(lengths.max() - 1, _BASE)]), dtype=np.uint64)
    hashes = mixed(np.add.reduceat(_BYTE_VALUES[LOWER[data[inside]]] * powers[place], packed))
    first = np.searchsorted(starts, offsets)
    return Words(starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), hashes, first)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices that hold up to ``limit`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


Made = TypeVar("Made")
_of_stage: dict[tuple, object] = {}


def once_in_stage(make: Callable[[str], Made], spec: str) -> Made:
    """``make(spec)``, made once for all tasks of a stage that run in this Python process."""
    key = (_stage(), make, spec)
    if key not in _of_stage:
        _of_stage[key] = make(spec)
    return _of_stage[key]


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


def _forget_other_stages() -> None:
    for key in [k for k in _of_stage if k[0] != _stage()]:
        del _of_stage[key]


def give_back_memory() -> None:
    """Return free memory to the system.  Python processes wait for their next task with all that they hold."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def map_text(
    df: DataFrame,
    added: dict[str, str],
    prepare: Callable[[], Callable[[pa.RecordBatch], list]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns ``added`` (name to type), computed slice by slice in Python.

    ``prepare`` runs once in each task and returns the function that gives a slice's new
    columns, in the order of ``added``.  ``keep`` names the columns of ``df`` to return (all
    by default).  A column of ``df`` that has an added name is replaced.  The session's limit for
    Arrow batches is lowered to ``BATCH_BYTES``, and stays so.
    """
    conf = df.sparkSession.conf
    if int(conf.get(_BATCH_SETTING).rstrip("b")) > BATCH_BYTES:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    new_fields = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    schema = T.StructType([*(df.schema[c] for c in kept), *new_fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_other_stages()
        work = prepare()
        give_back_memory()
        for batch in batches:
            for part in slices(batch, text):
                new = [pa.array(v, ARROW_TYPES[k]) for v, k in zip(work(part), added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=[*kept, *added])
        give_back_memory()

    return df.mapInArrow(run, schema)


def without_clashes(df: DataFrame, added: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with other names for columns called like one in ``added``, and expressions that undo it."""
    taken = {name.lower() for name in added}
    names = {c: c for c in df.columns}
    for c in df.columns:
        while names[c].lower() in taken:
            names[c] += "_"
        taken.add(names[c].lower())
    return df.toDF(*names.values()), [F.col(f"`{new}`").alias(old) for old, new in names.items()]
