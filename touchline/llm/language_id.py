"""Language identification by sparse logistic regression on character n-grams.

Features are the TF-IDF weights of hashed character bigrams and trigrams.  Document frequencies
are counted over all training documents.  A multinomial logistic regression is fitted to a
bounded sample by the follow-the-regularised-leader rule with elastic-net penalties, which leaves
most weights at zero; a temperature, fitted on a part of the sample that the weights have not
seen, makes its probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text_arrays import flat_bytes, map_text, slices

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
#: Texts that the weights are fitted on; frequencies are counted over all training texts.
SAMPLE_ROWS = 4000
#: Texts of each language that are used in any case, if there are as many.
LANGUAGE_ROWS = 50
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower case if it is a letter, else a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for c in range(0x323B0):
        if (s := chr(c)).isalpha():
            table[c] = ord(low) if len(low := s.lower()) == 1 else c
    return table


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all bigrams and trigrams that hold a letter.

    Returns an array of (position, order), with ``BUCKETS`` where there is no such n-gram, each
    row's first position (with the total at the end), and whether each row has a letter.
    """
    data, offsets = flat_bytes(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = begins[offsets]
    chars = _letters()[points]
    seen = np.concatenate([[0], np.cumsum(chars != _SPACE)])
    lettered = seen[edges[1:]] > seen[edges[:-1]]
    n = len(chars)
    out = np.full((n, 2), BUCKETS, np.int32)
    code = chars * np.uint32(0x9E3779B1)
    for order in (2, 3):
        if n < order:
            break
        key = code[: n - order + 1].copy()
        solid = chars[: n - order + 1] != _SPACE
        for k in range(1, order):
            key = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA77) + code[k : n - order + 1 + k]
            solid |= chars[k : n - order + 1 + k] != _SPACE
        key = (key ^ (key >> np.uint32(13))) * np.uint32(0xC2B2AE3D)
        out[: n - order + 1, order - 2] = np.where(solid, key >> np.uint32(32 - BUCKET_BITS), BUCKETS)
        for back in range(1, order):  # n-grams that would reach into the next row
            late = edges[1:] - back
            out[late[late >= edges[:-1]], order - 2] = BUCKETS
    return out, edges, lettered


def _row_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, count) of the n-grams of each text."""
    buckets, edges, _ = ngram_buckets(column)
    rows = np.repeat(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), 2)
    flat = buckets.ravel()
    keys = (rows[flat < BUCKETS] << BUCKET_BITS) | flat[flat < BUCKETS]
    keys.sort()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts] >> BUCKET_BITS, keys[starts] & (BUCKETS - 1), np.diff(np.append(starts, len(keys)))


def _packed_counts(part: pa.RecordBatch) -> list:
    """Each text's buckets and then their counts, as 32-bit integers."""
    row, bucket, count = _row_counts(part.column("text"))
    edges = np.searchsorted(row, np.arange(part.num_rows + 1))
    return [[np.concatenate([bucket[a:b], count[a:b]]).astype(np.int32).tobytes() for a, b in zip(edges, edges[1:])]]


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs, with the number of texts at the end."""

    def count(batches):
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total[:BUCKETS] += np.bincount(_row_counts(part.column("text"))[1], minlength=BUCKETS)
                total[BUCKETS] += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in sums.collect():  # one row for each bucket
        out[bucket] = n
    return out


@dataclass
class LanguageModel:
    """Weights (bucket by language), already multiplied by inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        buckets, edges, lettered = ngram_buckets(pc.fill_null(column, ""))
        logits = np.tile(self.bias, (len(column), 1))
        filled = np.flatnonzero(np.diff(edges))
        if len(filled):
            table = np.vstack([self.weights, np.zeros(len(self.languages), np.float32)])
            values = table[buckets[:, 0]] + table[buckets[:, 1]]
            sums = np.add.reduceat(values, edges[filled], axis=0, dtype=np.float64)
            count = np.add.reduceat((buckets < BUCKETS).sum(axis=1), edges[filled])
            logits[filled] += sums / np.maximum(count, 1)[:, None]
        scores = _softmax(logits / self.temperature)
        best = scores.argmax(axis=1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
        return names, np.where(lettered, scores[np.arange(len(best)), best], 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int,
    epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01,
) -> np.ndarray:
    """Weights (features by labels) of a multinomial logistic regression.

    Each example gives feature numbers and values.  The proximal rule keeps, for each weight, the
    sum of its gradients and of their squares; the weight follows in closed form from both.
    """
    size = 1 + max(int(x[0].max()) for x in examples)
    z, n = np.zeros((size, n_labels)), np.zeros((size, n_labels))

    def solved(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            w = solved(at)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return solved(slice(None))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature of the least log loss."""
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model to ``labelled`` (``doc_id``, ``text``, ``lang``); null texts or langs do not count.

    The weights are fitted on ``sample_rows`` texts, those whose id and length hash lowest, and on
    the first ``LANGUAGE_ROWS`` of each language in that order, so that rare languages are learned too.
    Of rows that share id, length and language one is used.  Without labelled text the model has no
    languages and finds all texts unknown.
    """
    known = labelled.where("text is not null and lang is not null")
    frequencies = document_frequencies(known)
    if not frequencies[BUCKETS]:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    inverse = np.log((1 + frequencies[BUCKETS]) / (1 + frequencies[:BUCKETS])) + 1
    ranked = known.select(F.xxhash64("doc_id", F.length("text")).alias("rank"), "lang", "text")
    limit = ranked.select("rank").orderBy("rank").limit(sample_rows).agg(F.max("rank")).first()[0]
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    edges = ranked.select("lang", "rank").withColumn("place", place).where(F.col("place") <= LANGUAGE_ROWS)
    edges = edges.groupBy("lang").agg(F.max("rank").alias("edge"))  # one row for each language
    sampled = ranked.join(F.broadcast(edges), "lang").where(F.col("rank") <= F.greatest("edge", F.lit(limit)))
    sampled = sampled.groupBy("rank", "lang").agg(F.min("text").alias("text"))
    sample = map_text(sampled, {"counts": "binary"}, lambda: _packed_counts, keep=["rank", "lang"]).toPandas()
    sample = sample.sort_values(["rank", "lang"])
    sample = sample[(np.arange(len(sample)) < sample_rows) | (sample.groupby("lang").cumcount() < LANGUAGE_ROWS)]
    languages = sorted(set(sample["lang"]))
    labels = np.array([languages.index(x) for x in sample["lang"]])
    examples = []
    for packed in sample["counts"]:
        bucket, count = np.frombuffer(packed, np.int32).reshape(2, -1)
        values = 10 * count / max(1, count.sum()) * inverse[bucket]
        examples.append((np.append(bucket, BUCKETS), np.append(values, 0.1)))  # the last feature is the bias
    unseen = max(1, len(examples) // 5)
    fitted = follow_the_leader(examples[unseen:] or examples, labels[unseen:] if len(examples) > 1 else labels, len(languages))
    weights = np.zeros((BUCKETS + 1, len(languages)))
    weights[: len(fitted)] = fitted
    logits = np.array([v @ weights[at] for at, v in examples[:unseen]])
    scaled = 10 * inverse[:, None] * weights[:BUCKETS]
    return LanguageModel(languages, scaled.astype(np.float32), 0.1 * weights[BUCKETS], _fit_temperature(logits, labels[:unseen]))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A text that is null or has no letter gets ``und`` and 0.  The model is broadcast; its size
    is fixed by the number of buckets and languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        return lambda part: list(shared.value.predict(part.column("text")))

    return map_text(docs, {"lang_pred": "string", "score": "double"}, prepare, keep=keep)
