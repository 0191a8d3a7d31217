"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its content says so (at the first sentence end past a minimal length), so
equal passages give equal chunks.  Chunk texts are shuffled once, each distinct one once per
task, to verify that chunk identifiers name one text each.  From then on a document is its
recipe, the ordered list of its chunks' identifiers: recipes are a hundredth of the texts, and
two texts are equal exactly when their recipes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Chunk lengths in characters: at least the first (but for a text's end), at most the second.
CHUNK_LENGTHS = (512, 4096)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def chunks(text: Column) -> Column:
    """The text in content-defined pieces, in order; an empty text has none."""
    least, most = CHUNK_LENGTHS
    return F.regexp_extract_all(text, F.lit(f"(?s).{{{least},{most - 1}}}?[.!?\\n]|.{{1,{most}}}"), F.lit(0))


def _identifier(chunk: Column, seed: int) -> tuple[Column, Column]:
    """128 bits in two longs."""
    return F.xxhash64(F.lit(seed), chunk), F.xxhash64(chunk, F.lit(seed), F.length(chunk))


def _ambiguous(texts: DataFrame, seed: int) -> DataFrame:
    """Identifiers that stand for more than one distinct chunk text."""
    high, low = _identifier(F.col("chunk"), seed)
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(high.alias("high"), low.alias("low"), "chunk").distinct()
    return distinct.groupBy("high", "low").count().where("count > 1")


def recipes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``recipe``, the verified identifiers of its text's chunks in order.

    Null counts as an empty text.  Should an identifier stand for two chunk texts, all are
    made anew from the next seed, until each is unambiguous.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    seed = 0
    while not _ambiguous(texts, seed).isEmpty():
        seed += 1
    ids = F.transform(chunks(F.coalesce("text", F.lit(""))), lambda c: F.array(*_identifier(c, seed)))
    return docs.withColumn("recipe", F.flatten(ids))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts, compared with A-Z lower-cased.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``keep_id`` (the group's largest doc_id,
    which stays), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.  Null and
    empty texts form one group.  A repeated doc_id gives as many rows; all those of the largest
    id are kept.  A null doc_id never wins over another.
    """
    lower = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    slim = recipes(lower).select("doc_id", "recipe", F.sha2("text", 256).alias("text_sha256"))
    groups = slim.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return slim.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the largest doc_id.

    Only identifiers and digests are joined back; texts stay where they are read.  Rows that
    repeat both id and text are reduced to one; the same id with another text is another document.
    """
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    kept = exact_groups(docs).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows"))
    kept = kept.select(F.col("doc_id").alias("kept_id"), "text_sha256", "rows")

    def rows(condition: str) -> DataFrame:
        chosen = kept.where(condition)
        return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["kept_id"]) & (digest == chosen["text_sha256"]), "left_semi")

    mark = "_".join(["digest", *docs.columns])  # longer than any column's name
    repeated = rows("rows > 1").withColumn(mark, digest).dropDuplicates(["doc_id", mark]).drop(mark)
    return rows("rows = 1").unionByName(repeated)
