"""The classifier on labels that it hasn't seen."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm.quality_classifier import _features, classify_quality, score, train
from tests.llm.rows import SCHEMA, make_documents, odd_texts


def test_held_out_accuracy(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = classify_quality(documents, labels).join(labels, "doc_id").where("held_out")
    right = {r.quality: r.right for r in scored.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.8


def test_odd_rows_and_no_labels(spark):
    documents = make_documents(spark, odd_texts())
    labels = spark.createDataFrame([(None, 1), (1, None), (5, 1), (5, 0), (7, 0), (999, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        rows = classify_quality(documents, given).collect()
        assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert classify_quality(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_order_of_neighbours_counts():
    buckets = lambda *words: set(_features(np.array(words, np.int64), 20).tolist())
    assert buckets(1, 2) != buckets(2, 1) and len(buckets(1, 2) & buckets(2, 1)) == 2
    assert len(buckets(5, 5) & buckets(9, 9)) == 1


def test_weights_and_scores_equal_plain_updates(spark):
    """One learner and one pass over made-up texts, restated one number at a time."""
    texts = [("good plain words here", 1), ("bad bad bad words", 0), ("plain good text", 1), ("bad text here here", 0)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    hashed = rows.select("doc_id", "label", F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("words")).orderBy(F.xxhash64("text")).collect()
    features = {r.doc_id: _features(np.array(r.words, np.int64), 10).tolist() for r in hashed}
    value = lambda own, b: own.count(b) / len(own) ** 0.25 if b < 1024 else 1.0
    z, n = [0.0] * 1025, [0.0] * 1025
    weight = lambda b: 0.0 if abs(z[b]) <= 0.02 else -(z[b] - math.copysign(0.02, z[b])) / ((1 + math.sqrt(n[b])) / 1.0 + 0.1)
    for r in hashed:
        own = features[r.doc_id]
        used = sorted(set(own)) + [1024]
        before = {b: weight(b) for b in used}
        error = 1 / (1 + math.exp(-sum(before[b] * value(own, b) for b in used))) - r.label
        for b in used:
            g = error * value(own, b)
            z[b] += g - (math.sqrt(n[b] + g * g) - math.sqrt(n[b])) * before[b]
            n[b] += g * g
    weights = train(rows, bits=10, learners=1, passes=1)
    assert weights == pytest.approx([weight(b) for b in range(1025)])
    for r in score(rows, weights).collect():
        own = features[r.doc_id]
        assert r.score == pytest.approx(1 / (1 + math.exp(-sum(weight(b) * value(own, b) for b in {*own, 1024}))))
