"""Parquet tables: plain writes and keyed upserts by partition overwrite.

Without a table format that supports MERGE, a keyed upsert is expressed with
Spark's dynamic partition overwrite: only the partitions that an incoming batch
touches are rebuilt (old rows of those partitions merged with the new ones) and
replaced; every other partition stays untouched.  The merged partitions are
first written to a folder of their own below ``<table>_staging``, because Spark
refuses to overwrite a path it is reading in the same job, and the staging copy
also cuts the lineage.  Rewriting a partition from the same inputs gives the
same files' contents, so reruns are idempotent.

The staged copy also makes an interrupted replacement safe: the next upsert
finds a complete copy that was never marked as applied and puts it in place
before it reads the table.  A table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Marks a staged copy whose partitions are all in the table.
_APPLIED = "_APPLIED"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder (any Hadoop file system)."""
    fs, hpath = file_system(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created earlier in the same run."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return the read-back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def _staging_root(path: str) -> str:
    return f"{path.rstrip('/')}_staging"


def _put_in_place(spark: SparkSession, staging: str, path: str, partition_col: str, schema: T.StructType) -> None:
    """Replace the partitions of ``path`` that ``staging`` holds, and mark the copy as applied."""
    (
        read_partitioned(spark, staging, schema)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    fs, mark = file_system(spark, f"{staging}/{_APPLIED}")
    fs.create(mark, True).close()


def _finish_interrupted(spark: SparkSession, path: str, partition_col: str, schema: T.StructType) -> None:
    """Apply a complete staged copy that an interrupted upsert left behind.

    Its folder stays, marked as applied, as it belongs to another run.  Incomplete copies are
    passed over: the table was not touched yet when they were written.
    """
    root = _staging_root(path)
    if not path_exists(spark, root):
        return
    fs, hpath = file_system(spark, root)
    for status in fs.listStatus(hpath):
        staging = status.getPath().toString()
        if path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{staging}/{_APPLIED}"):
            _put_in_place(spark, staging, path, partition_col, schema)


def upsert_partitions(
    incoming: DataFrame,
    path: str,
    partition_col: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Rebuild only the partitions ``incoming`` touches and return the table.

    ``merge(existing, incoming)`` gets the current rows of the touched
    partitions (``None`` for a new table) and returns their new content, with
    the same columns as ``incoming``.
    """
    spark = incoming.sparkSession
    schema = incoming.schema
    _finish_interrupted(spark, path, partition_col, schema)
    existing = None
    if path_exists(spark, path):
        touched = incoming.select(partition_col).distinct()
        existing = read_partitioned(spark, path, schema).join(touched, partition_col, "left_semi")
    merged = merge(existing, incoming).select(*schema.fieldNames())
    if existing is None:
        # A new table: nothing is read from ``path``, so write it directly.
        merged.write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return read_partitioned(spark, path, schema)
    staging = f"{_staging_root(path)}/{uuid.uuid4().hex}"
    merged.write.partitionBy(partition_col).parquet(staging)
    _put_in_place(spark, staging, path, partition_col, schema)
    remove_own_folder(spark, staging)
    return read_partitioned(spark, path, schema)
