"""Keyed tables that a stream keeps current by adding what each micro-batch changed.

A micro-batch writes one folder with partial rows: counts of its own lines, or the newest record it
holds.  Rows of equal keys are merged when the table is read, by sums, minima or the like, so the
order of arrival does not matter, no trigger reads or rewrites earlier rows, and no state is held
between triggers.  A batch that is repeated after a failure replaces its own folder, so nothing is
lost or counted twice.  Once the folders outweigh the rows merged so far, they are merged into one
new table; the work of that stays in proportion to what was written.  Folders that were merged are
not read again and can be deleted by a retention job.  A table takes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.sinks.tables import file_system, path_exists

#: Batches between two looks at whether the folders are worth merging.
FOLD_EVERY = 64


@dataclass
class MergeLog:
    """A table at ``path`` with one row for each value of ``keys`` once its rows are merged.

    ``merges`` are aggregates that keep the name and type of the column they merge.
    """

    path: str
    keys: Sequence[str]
    merges: Sequence[Column]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch; the same batch again replaces them."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            self.fold(rows.sparkSession, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The merged table, or None before the first batch."""
        last, parts = self._parts(spark)
        if last is not None:
            parts = [f"{self.path}/folded/upto={last}", *parts]
        if not parts:
            return None
        rows = spark.read.parquet(parts[0]).schema
        return spark.read.schema(rows).parquet(*parts).groupBy(*self.keys).agg(*self.merges)

    def fold(self, spark: SparkSession, batch_id: int) -> None:
        """Merge all folders up to ``batch_id`` into one table if they outweigh the last one."""
        last, parts = self._parts(spark)
        if sum(_size(spark, p) for p in parts) >= (0 if last is None else _size(spark, f"{self.path}/folded/upto={last}")):
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/folded/upto={batch_id}")

    def _parts(self, spark: SparkSession) -> tuple[int | None, list[str]]:
        """The last merged table and the folders written since; those not yet complete are left out."""
        last = max(_numbers(spark, f"{self.path}/folded"), default=None)
        batches = sorted(n for n in _numbers(spark, f"{self.path}/changes") if last is None or n > last)
        return last, [f"{self.path}/changes/batch={n}" for n in batches]


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete tables below ``path``, whose folders are named ``<word>=<number>``."""
    if not path_exists(spark, path):
        return []
    fs, folder = file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return [int(n.partition("=")[2]) for n in names if "=" in n and path_exists(spark, f"{path}/{n}/_SUCCESS")]


def _size(spark: SparkSession, path: str) -> int:
    fs, folder = file_system(spark, path)
    return fs.getContentSummary(folder).getLength()
