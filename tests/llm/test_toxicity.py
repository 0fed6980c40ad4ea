"""Toxic words and documents: the chain against all taggings, learning on labels that weren't seen, and odd rows."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from lakeworks.llm.toxicity import find_toxic, tag_chances
from tests.llm.rows import SCHEMA, make_documents, odd_texts


def test_chances_equal_a_sum_over_all_taggings():
    odds, follows = np.array([0, 0.3, 5, 0.01, 2, 0, 1e-6, 40, 3, 0]), np.array([[3.0, 0.4], [0.5, 2.0]])
    chances, pairs, total = np.zeros(len(odds)), np.zeros((2, 2)), 0.0
    for tags in product((0, 1), repeat=len(odds)):
        weight = np.prod(np.where(tags, odds, 1)) * np.prod([follows[a, b] for a, b in zip(tags, tags[1:])])
        chances += weight * np.array(tags)
        total += weight
        for a, b in zip(tags, tags[1:]):
            pairs[a, b] += weight
    found = tag_chances(odds, follows)
    assert np.allclose(found[0], chances / total) and np.allclose(found[1], pairs / total)
    # A word that is certainly clean on either side makes repeats independent, however the words are cut into pieces.
    long = tag_chances(np.tile(odds, 300), follows)[0].reshape(300, -1)[1:-1]
    assert np.allclose(long, long[0])


def test_held_out_accuracy(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = find_toxic(documents, labels).join(labels, "doc_id").where("held_out")
    right = {r.toxic: r.right for r in scored.groupBy("toxic").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.99 and right[1] > 0.8


def test_spans_and_odd_rows(spark):
    # Made-up texts: "grobbel" and its forms stand for toxic words.
    texts = [f"{a} {b} the end of it" for a in ("one", "two", "red", "old", "new") for b in ("day", "sun", "sea", "hill", "tree", "bird")]
    toxic = [t.replace("the", "Grobbelig,") for t in texts]
    documents = make_documents(spark, texts + toxic + odd_texts())
    labels = spark.createDataFrame([(i, int(i >= len(texts))) for i in range(2 * len(texts))] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in find_toxic(documents, labels).collect()}
    assert len(found) == documents.count()
    for i, text in enumerate(texts + toxic):
        assert found[i].predicted == (i >= len(texts))
        assert [(texts + toxic)[i][s.start:s.stop] for s in found[i].spans] == ["Grobbelig,"] * (i >= len(texts))
    assert all(not r.predicted for i, r in found.items() if i >= 2 * len(texts))
    assert all(r.score < 0.01 for r in find_toxic(documents, labels.limit(0)).collect())
    assert find_toxic(spark.createDataFrame([], SCHEMA), labels).count() == 0
