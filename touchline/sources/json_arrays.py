"""Large JSON arrays, each file read by many tasks.

Spark's JSON reader takes a file that holds one array as a single value, so one task reads all of
it.  Here the file is read as text that is cut at every ``}``, which Spark splits among tasks like
lines.  Whether a cut ends an element follows from the quotes and braces before it.  Each task counts
them in its part of the file, and the parts' totals, one row for each, tell how each part starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _opened(text: Column) -> Column:
    """Opening braces outside of strings, in text without escapes that starts outside of one."""
    return F.regexp_count(F.regexp_replace(text, '"[^"]*("|$)', ""), F.lit(r"\{"))


def array_elements(spark: SparkSession, path: str) -> DataFrame:
    """The objects of the JSON arrays at ``path``, each as text in ``value``.

    Objects may be nested, hold any strings and go on from one part of the file to the next.  What
    else an array holds, such as null or numbers, has no row, and neither has an object that is cut off.
    """
    source = spark.read.option("lineSep", "}").text(path)
    pieces = source.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
    )
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    pieces = pieces.withColumn("quotes", F.regexp_count(plain, F.lit('"'))).withColumns(
        {"opened_outside": _opened(plain), "opened_inside": _opened(F.concat(F.lit('"'), plain))}
    )
    so_far = Window.partitionBy("file", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("quotes_so_far", F.sum("quotes").over(so_far))

    def depth_change(quotes_before: Column) -> Column:
        """By how much a piece and the brace after it go deeper, if the part starts after ``quotes_before``."""
        ends_inside = (quotes_before + F.col("quotes_so_far")) % 2
        starts_inside = (quotes_before + F.col("quotes_so_far") - F.col("quotes")) % 2
        return F.when(starts_inside == 1, F.col("opened_inside")).otherwise(F.col("opened_outside")) - (1 - ends_inside)

    # One row for each part of a file.
    totals = pieces.groupBy("file", "part").agg(
        F.sum("quotes").alias("quotes"), F.sum(depth_change(F.lit(0))).alias("outside"), F.sum(depth_change(F.lit(1))).alias("inside")
    )
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    deeper = F.when(F.col("odd") == 1, F.col("inside")).otherwise(F.col("outside"))
    starts = starts.withColumn("deeper", deeper).select(
        "file", "part", "odd", F.coalesce(F.sum("deeper").over(earlier), F.lit(0)).alias("depth")
    )
    placed = pieces.join(starts, ["file", "part"]).withColumn("change", depth_change(F.col("odd")))
    placed = placed.withColumn("depth", F.col("depth") + F.sum("change").over(so_far))
    closes = (F.col("depth") == 0) & ((F.col("odd") + F.col("quotes_so_far")) % 2 == 0)
    placed = placed.select("file", "part", "place", "value", closes.cast("int").alias("closes"))

    # Elements are numbered within the part they end in; the rest of a part belongs to a later one's first.
    placed = placed.withColumn("number", F.sum("closes").over(so_far) - F.col("closes"))
    ends = placed.groupBy("file", "part").agg(F.sum("closes").alias("closed"))
    ends = ends.withColumn("before", F.coalesce(F.sum("closed").over(earlier), F.lit(0))).select("file", "part", "before")
    elements = placed.join(ends, ["file", "part"]).groupBy("file", (F.col("before") + F.col("number")).alias("element")).agg(
        F.array_sort(F.collect_list(F.struct("part", "place", "value"))).alias("pieces"), F.max("closes").alias("whole")
    )
    text = F.concat(F.array_join("pieces.value", "}"), F.lit("}"))
    return elements.where("whole = 1").select(F.regexp_replace(text, r"^[^{]*", "").alias("value"))
