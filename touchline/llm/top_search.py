"""Exact search for the vectors with the largest inner products.

Vectors are packed into blocks, and a block of queries meets a block of candidates in one matrix
product.  Each such tile gives every query its best few scores.  Lists of the same queries are
merged within a task as tiles arrive, then before the exchange, and at last once per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import stored

#: Vectors in a block; a tile of scores holds the square of it at most.
BLOCK_ROWS = 2048
#: Candidates that meet the same copy of a query block.  More of them mean fewer copies.
SHARD_ROWS = 1 << 18

_COLUMNS = ["ids", "rows", "asked", "width", "vectors"]
_BLOCK = "ids binary, rows binary, asked binary, width int, vectors binary"
_FOUND = "query_row long, query_id long, vec_id long, score long"
_NONE = np.iinfo(np.int64).min


class Block(NamedTuple):
    """Vectors with their ids, row numbers and whether each is a query."""

    ids: np.ndarray
    rows: np.ndarray
    asked: np.ndarray
    vectors: np.ndarray

    def packed(self) -> pa.RecordBatch:
        """A record of the block, ordered by id."""
        order = np.lexsort([self.rows, self.ids])
        small = np.abs(self.vectors).max(initial=0) < 1 << 24  # whole numbers that 32-bit floats hold
        vectors = self.vectors[order].astype(np.float32 if small else np.float64)
        values = [self.ids[order].tobytes(), self.rows[order].tobytes(), self.asked[order].tobytes(), vectors.shape[1], vectors.tobytes()]
        kinds = [pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=_COLUMNS)

    @staticmethod
    def opened(ids: bytes, rows: bytes, asked: bytes, width: int, vectors: bytes) -> Block:
        ids = np.frombuffer(ids, np.int64)
        kind = np.float32 if len(vectors) == 4 * len(ids) * width else np.float64
        return Block(ids, np.frombuffer(rows, np.int64), np.frombuffer(asked, bool), np.frombuffer(vectors, kind).reshape(len(ids), width))

    def taken(self, chosen: np.ndarray | slice) -> Block:
        return Block(*(x[chosen] for x in self))


def _read_block(batch: pa.RecordBatch, scale: float) -> Block:
    """Rows that take part, with ``floor(scale * x)`` of their components."""
    column = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    ends = np.cumsum(lengths)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    usable = column.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - lengths])
    vectors = np.zeros((len(column), int(lengths.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(scale * flat)
    names = ("vec_id", "row", "is_query")
    return Block(*(batch.column(c).to_numpy(zero_copy_only=False) for c in names), vectors).taken(usable)


def _bundled(parts: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    """Full blocks from parts of any size; a change of the vectors' length starts a new block."""
    waiting: list[Block] = []
    for part in parts:
        while len(part.ids):
            if waiting and waiting[0].vectors.shape[1] != part.vectors.shape[1]:
                yield Block(*map(np.concatenate, zip(*waiting))).packed()
                waiting = []
            room = BLOCK_ROWS - sum(len(w.ids) for w in waiting)
            waiting.append(part.taken(slice(room)))
            if len(part.ids) >= room:
                yield Block(*map(np.concatenate, zip(*waiting))).packed()
                waiting = []
            part = part.taken(slice(room, None))
    if waiting:
        yield Block(*map(np.concatenate, zip(*waiting))).packed()


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits become the nearest long.

    Missing components of the shorter vectors count as 0.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if bound < 1 << 24:  # every partial sum is a whole number that a 32-bit float holds
        return a.astype(np.float32, copy=False) @ b.astype(np.float32, copy=False).T
    if bound < 1 << 53:
        return a.astype(np.float64) @ b.astype(np.float64).T
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    scores = whole[0] @ whole[1].T if width else np.zeros((len(a), len(b)), object)
    return np.clip(scores, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


def tile_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` largest scores (all, if fewer); of equal ones the first columns."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
    above, ties = scores > least, scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | ties & (np.cumsum(ties, axis=1) <= room))[1].reshape(len(scores), k)


class BestLists:
    """The best candidates so far of each query in a block."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.scores = self.found = np.empty((len(queries.ids), 0), np.int64)

    def add(self, candidates: Block) -> None:
        scores = products(self.queries.vectors, candidates.vectors)
        columns = tile_best(scores, self.k + 1)  # one more than needed, as the query's own row may be among them
        best = np.take_along_axis(scores, columns, 1).astype(np.int64)
        best[candidates.rows[columns] == self.queries.rows[:, None]] = _NONE
        scores, found = np.hstack([self.scores, best]), np.hstack([self.found, candidates.ids[columns]])
        order = np.lexsort([found, ~scores])[:, : self.k]
        self.scores, self.found = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)

    def listed(self) -> pa.RecordBatch:
        width, real = self.scores.shape[1], (self.scores != _NONE).ravel()
        columns = [np.repeat(self.queries.rows, width), np.repeat(self.queries.ids, width), self.found.ravel(), self.scores.ravel()]
        return pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], names=["query_row", "query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding`` (an array of numbers); components are
    compared as ``floor(scale * x)``, so scores are whole numbers.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores are ranked by ``vec_id``.  A query never finds
    its own row, but it finds another row with the same id.  Rows without an id, and vectors that
    are null or hold a null or non-finite component, take no part.  Vectors of different lengths
    are compared over the components that both have; an empty one scores 0 with all.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("row")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _bundled(_read_block(batch, scale) for batch in batches)

    def opened(batches: Iterator[pa.RecordBatch], prefix: str = "") -> Iterator[Block]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield Block.opened(*(batch.column(prefix + c)[i].as_py() for c in _COLUMNS))

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _bundled(block.taken(block.asked) for block in opened(batches))

    blocks = stored(rows.mapInArrow(pack, _BLOCK), "vector-blocks")
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-n_bytes // 8 // shard_rows), min(n_blocks, 4 * cores))
    # A task reads enough blocks for its queries to fill blocks of their own.
    queries = blocks.coalesce(max(1, n_blocks // 16)).mapInArrow(pack_queries, _BLOCK)
    copies = queries.select(*(F.col(c).alias(f"query_{c}") for c in _COLUMNS), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    candidates = blocks.withColumn("shard", F.pmod(F.xxhash64("rows"), F.lit(shards)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for queries, candidates in zip(opened([batch], "query_"), opened([batch])):
                if best is None or not np.array_equal(best.queries.rows, queries.rows):
                    if best is not None:
                        yield best.listed()
                    best = BestLists(queries, k)
                best.add(candidates)
        if best is not None:
            yield best.listed()

    found = copies.join(candidates, "shard").drop("shard").mapInArrow(search, _FOUND)
    place = F.row_number().over(Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
