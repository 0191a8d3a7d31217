"""Gap-free numbering of rows within large groups.

``row_number()`` over a window partitioned by the group sorts each group in a
single task, which breaks down when one group holds a large share of all rows.
Here each group is first cut into ordered buckets (a coarser version of the
row order), rows are numbered within their bucket, and each bucket's offset is
the number of rows in the group's earlier buckets, taken from a small table of
bucket counts.  The result equals a plain ``row_number()`` over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    buckets: Sequence[Column],
    name: str = "row_no",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``group`` by ``order``.

    ``buckets`` must coarsen ``order``: sorting by the bucket columns
    ascending with nulls last never contradicts sorting by ``order``.  Null
    bucket values are matched null-safely.
    """
    # As one struct, in which nulls are equal, the bucket is a plain join key: rows stay where the window put them.
    names = [f"b{i}" for i in range(len(buckets))]
    tagged = df.withColumn("_bucket", F.struct(*(b.alias(n) for n, b in zip(names, buckets))))
    numbered = tagged.withColumn("_pos", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
    sizes = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = [F.col(f"_bucket.{n}").asc_nulls_last() for n in names]
    before = Window.partitionBy(group).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, [group, "_bucket"], "left")
    number = (F.col("_offset") + F.col("_pos")).cast("long").alias(name)
    return joined.select(*df.columns, number)
