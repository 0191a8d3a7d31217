"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept.  All but the last return the
columns of the documents table.  ``run`` writes each stage's result as Parquet in the shared
folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, exact_dedup, language_id, near_dedup
from touchline.llm.tables import stored
from touchline.llm.text_arrays import without_clashes

#: Four languages of equal probability would score 0.25; only texts near that are rejected.
LEAST_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill ``lang`` where it is missing.

    Null and letterless texts go.  If no document has a language there is nothing to learn from, and all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    docs, own_columns = without_clashes(docs, ["lang_pred", "score"])
    found = language_id.identify(docs, model)
    sure = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return sure.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*own_columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for letter case."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most of their five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or all words, of a benchmark item.

    The whole document goes, as what surrounds a leaked question is often its answer.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.without_leaks(docs, items, coverage=0)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text (packed 32-bit integers), and the text decoded from them.

    The ids are stored in between, so that encoding and decoding do not need memory at the same time.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs, path, keep=["doc_id", "lang", "source"])
    return bpe.decode_texts(stored(encoded, "pipeline-token-ids"), path)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
