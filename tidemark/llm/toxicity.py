"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The model is trained with FTRL-proximal: every weight has its own learning rate and an
L1 penalty keeps most at exactly zero, so the weights are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import LOWER, WORD_CHARS, Words, annotate, mix, split_words, text_blocks
from tidemark.sources.tables import read_table

BUCKETS = 1 << 20
#: Most labelled documents to train on, taken by a hash of their id.
MAX_TRAINING_DOCS = 12_000
EPOCHS = 5
RATE, SMOOTHING, L1, L2 = 2.0, 1.0, 8.0, 0.0
TOXIC_FROM = 0.7


def hashed_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, sorted by text: the text, and the feature's bucket."""
    text, h = words.text_of(), words.hashes
    owners, features = [text], [h]
    for gap in (1, 2):  # neighbours, and words with one between them
        same = text[gap:] == text[:-gap]
        owners.append(text[gap:][same])
        features.append(mix(h[:-gap] * np.uint64(3) + h[gap:] * np.uint64(5) + np.uint64(gap))[same])
    both = np.unique(np.concatenate(owners).astype(np.uint64) << np.uint64(32) | np.concatenate(features) % np.uint64(BUCKETS))
    return (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Model(NamedTuple):
    """Weights by bucket; most are zero."""
    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(BUCKETS)
        out[self.buckets] = self.weights
        return out


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> Model:
    """FTRL-proximal over ``(buckets, label)`` examples, in their order. The last bucket of the state is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BUCKETS, 0, L1), 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(epochs):
        for buckets, label in examples:
            at = np.append(buckets, BUCKETS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / RATE * w
            n[at] += slope * slope
    final = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(final[:-1])
    return Model(float(final[-1]), used, final[used])


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Model:
    """Fit on at most ``max_docs`` labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    Rows without an id, label or text are left out. Without any label every score is one half."""
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, upto, data, offsets in text_blocks(batch.column(2)):
                text, buckets = hashed_features(split_words(LOWER[data], offsets, WORD_CHARS))
                cuts = np.searchsorted(text, np.arange(upto - row + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, upto - row), batch.column(1).slice(row, upto - row),
                    pa.array([buckets[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], names=["doc_id", "toxic", "buckets"])

    def fit_rows(rows: pa.Table) -> pa.Table:
        order = np.argsort(mix(rows.column("doc_id").to_numpy().astype(np.uint64)), kind="stable")
        packed, label = rows.column("buckets").to_pylist(), rows.column("toxic").to_pylist()
        model = fit([(np.frombuffer(packed[i], np.int32), label[i]) for i in order.tolist()])
        return pa.table({"bucket": pa.array(np.append(model.buckets, BUCKETS), pa.int64()), "weight": np.append(model.weights, model.bias)})

    examples = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "toxic", "text") \
        .mapInArrow(features, "doc_id long, toxic int, buckets binary")
    # One task sees all examples: there are at most max_docs, and each step needs the state left by the one before.
    found = examples.groupBy().applyInArrow(fit_rows, "bucket long, weight double").orderBy("bucket").collect()
    if not found:
        return Model(0.0, np.empty(0, np.int64), np.empty(0))
    return Model(found[-1]["weight"], np.array([r["bucket"] for r in found[:-1]], np.int64), np.array([r["weight"] for r in found[:-1]]))


def score_toxicity(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns and ``score``, from 0 to 1. Null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        if not dense:
            dense.append(shared.value.dense())
        owner, buckets = hashed_features(split_words(LOWER[data], offsets, WORD_CHARS))
        total = np.bincount(owner, weights=dense[0][buckets], minlength=len(offsets) - 1) + shared.value.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

    return annotate(docs, text, score, T.StructType([T.StructField("score", T.DoubleType())]), keep)


def held_out() -> Column:
    """A third of all documents, by id, from which no label is learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model of the labels of the documents not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
