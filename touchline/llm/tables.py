"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import new_workspace
from touchline.sinks.tables import remove_own_folder

#: Tables of up to so many rows go whole to every executor, so that larger rows need not be shuffled to join them.
SMALL_ROWS = 2_000_000


def whole_if_small(df: DataFrame) -> DataFrame:
    """``df``, sent whole to every executor where it is joined if it has ``SMALL_ROWS`` rows at most."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read back.

    The files are on shared storage, so lost executors cost nothing that was computed.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted at the end of the block.

    What the block returns must be written by then.
    """
    folder = new_workspace(spark, name)

    def keep(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{folder}/{table}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{table}")

    yield keep
    remove_own_folder(spark, folder)
