"""Quality classifier: logistic regression on hashed word n-grams.

Weights are learned by follow-the-regularised-leader updates (McMahan et al.,
"Ad Click Prediction", KDD 2013) on a bounded sample of labelled documents. Scoring is a sparse
dot product per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.text import split_words


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(text), lambda w: F.xxhash64(w))


def _features(words: np.ndarray, bits: int) -> np.ndarray:
    """Buckets of all words and of all neighbouring pairs in their order.

    Words that follow themselves also share one bucket, whatever the word: repetition tells of quality by itself.
    """
    words = words.view(np.uint64)
    first, second = words[:-1], words[1:]
    mixed = np.concatenate([words * np.uint64(0x9E3779B97F4A7C15), (first * np.uint64(0x165667B19E3779F9) + second) * np.uint64(0xC2B2AE3D27D4EB4F),
                            np.zeros(np.count_nonzero(first == second), np.uint64)])
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _length(features: int) -> float:
    """What a document's counts are divided by, so that long texts don't outweigh short ones."""
    return max(1, features) ** 0.25


def _rows(column: pa.ListArray) -> Iterator[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def train(texts: DataFrame, bits: int = 18, learners: int = 2, passes: int = 3, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights by bucket, then the bias, from rows of (text, label).

    Each learner sees its share of the rows in a fixed order, ``passes`` times; their weights are
    averaged. The result has 2 ** bits + 1 numbers, whatever the number of rows.
    """
    buckets = 1 << bits

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.unique(_features(words, bits), return_counts=True), label)
                    for batch in batches for words, label in zip(_rows(batch.column("words")), batch.column("label").to_pylist())]
        z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)
        for _ in range(passes if examples else 0):
            for (index, counts), label in examples:
                index = np.append(index, buckets)
                value = np.append(counts / _length(counts.sum()), 1.0)
                weight = _weights(z[index], n[index], alpha, beta, l1, l2)
                gradient = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - label) * value
                z[index] += gradient - (np.sqrt(n[index] + gradient ** 2) - np.sqrt(n[index])) / alpha * weight
                n[index] += gradient ** 2
        weight = _weights(z, n, alpha, beta, l1, l2)
        if examples:  # bucket -1 counts the learners that had any
            used = np.flatnonzero(weight)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, used)), pa.array(np.append(1.0, weight[used]))], names=["bucket", "weight"])

    order = F.xxhash64("text")
    rows = texts.select(_word_hashes(F.col("text")).alias("words"), F.col("label").cast("double").alias("label"), order.alias("order"))
    learned = (rows.repartition(learners, "order").sortWithinPartitions("order").select("words", "label")
               .mapInArrow(learn, "bucket long, weight double").groupBy("bucket").agg(F.sum("weight").alias("weight")).toPandas())
    weights = np.zeros(buckets + 2)
    weights[learned["bucket"].to_numpy(np.int64)] = learned["weight"]
    return weights[:-1] / max(1.0, weights[-1])


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every document: how likely label 1 is. NULL and empty texts get the bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        bits = (len(weights) - 1).bit_length() - 1
        for batch in batches:
            sums = []
            for words in _rows(batch.column("words")):
                index = _features(words, bits)
                sums.append(weights[index].sum() / _length(len(index)) + weights[-1])
            chance = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    rows = documents.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    return rows.mapInArrow(products, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def classify_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 10_000,
                     threshold: float = 0.3) -> DataFrame:
    """Every document with held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Learns from about ``sample_rows`` labelled documents at most, chosen by a hash of the id among those
    that aren't held out. Labels without an id or a value are ignored; without any label every score is 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    rate = min(1.0, sample_rows / max(1, usable.count()))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.where(chance < rate).groupBy("doc_id").agg(F.avg(label).alias("label"))
    # The sample's size is bounded by its rate, so the texts stay where they are read.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    scored = score(documents, train(texts))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
