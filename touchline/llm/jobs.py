"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, exact_dedup, html_text, language_id, near_dedup, repeat_removal, secret_scan, sharding, spelling, top_search, word_runs
from touchline.llm import token_files as token_file_set
from touchline.session import new_workspace

SHARDS = 128
#: The id that closes each document in token files.
END_OF_DOCUMENT = 2


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, evenly spread whatever its source or length."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, "doc_id", sharding.shard_names(SHARDS))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dedup.near_groups(_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts, letter case aside: which row stays and how many there are."""
    return exact_dedup.exact_groups(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from two thirds of them.

    A third of the documents, by the CRC of their ids, is held out to measure the model.
    """
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language_id.identify(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items, and from which."""
    found = decontamination.find_leaks(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"]
    )
    items = F.array_sort("leak_items")
    return found.select(
        "doc_id",
        "n_words",
        decontamination.leaked_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leak_words") > 0).alias("contaminated"),
    )


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(_documents(spark, data_dir), path, keep=["doc_id"], digests=True)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and where each one stands."""
    found = secret_scan.find_secrets(_documents(spark, data_dir), keep=["doc_id"])
    base = tuple(rule.kind for rule in secret_scan.BASE_RULES)
    return found.select(
        "doc_id",
        *(secret_scan.number_of(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(secret_scan.span_text(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_text().alias("spans"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files; where each one stands, read from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{new_workspace(spark, 'token-files')}/ids"
    token_file_set.write_token_files(_documents(spark, data_dir), path, vocabulary, END_OF_DOCUMENT)
    return token_file_set.read_token_files(spark, path, checksums=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    found = html_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    found = repeat_removal.remove_repeats(_documents(spark, data_dir))
    removed = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most like every twentieth one, by exact comparison with all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_search.top_products(vectors, vectors["vec_id"] % 20 == 0, k=20, scale=64)


def word_run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words each document has, the strongest one, and digests of all and of the text without repeats."""
    found = word_runs.find_word_runs(docs, keep=["doc_id"]).withColumn("best", word_runs.strongest_run())
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of the documents and the more common word that each is a variant of."""
    return spelling.spelling_variants(docs)
