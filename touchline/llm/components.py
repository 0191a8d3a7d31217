"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node of each neighbourhood.

    ``large``: each node's larger neighbours; else each node and its smaller neighbours.
    Smallest nodes come from a partial aggregate and a join, so a hub with any number of
    neighbours is never gathered in one task.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = edges.join(least, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    others = linked.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with the smallest node of its component.

    Returns ``node`` and ``root``, one row for each node that has a link to another.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "component-links")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))
