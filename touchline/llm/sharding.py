"""Consistent sharding with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.  The shards
take turns: each claims its most preferred free slot until none is left.  All shards end up
with as many slots, give or take one, and when a shard goes, few other slots change hands.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, over a hundred times the usual number of shards, so that shards differ by under 1 %.
TABLE_SIZE = 16381
MAX_TABLE_SIZE = 1 << 20


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot; ``shards`` are names, in any order."""
    if not 0 < len(set(shards)) == len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"needs distinct shard names, at most one for each of up to {MAX_TABLE_SIZE} slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, so that each preference order covers every slot")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    start = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    owner, tried, free = [-1] * size, [0] * len(shards), size
    while True:
        for i in turns:
            while owner[slot := (start[i] + tried[i] * step[i]) % size] >= 0:
                tried[i] += 1
            owner[slot] = i
            free -= 1
            if not free:
                return owner


def table_frame(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows (``slot``, ``shard``)."""
    if any("," in name for name in shards):
        raise ValueError("shard names must not hold a comma")
    owners = ",".join(shards[i] for i in fill_table(shards, size))
    return spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "shard"))


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a key, by its text; null keys share one slot."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(size)).cast("int")


def assign_shards(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` (replaced if there).

    Rows are placed by ``key`` alone, so repeated keys share a shard, and a row's source or
    group does not matter: a key that few rows share spreads any hot source over all shards.
    The lookup table has ``size`` rows, which bounds what is broadcast.
    """
    placed = df.drop("shard").withColumn("slot", slot_of(F.col(key), size))
    table = F.broadcast(table_frame(df.sparkSession, shards, size))
    return placed.join(table, "slot").select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard")


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:04d}" for i in range(n)]
