"""The language model's frequencies against plain Python, and its gain on texts it hasn't seen."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm.language_model import exchange_classes, likeliest_classes, score_texts
from tests.llm.rows import SCHEMA, make_documents, odd_texts, whitespace_words


def tokens(text):
    return whitespace_words("".join(c.lower() if c.isascii() else c for c in text or "")) + ["\n"]


@pytest.mark.parametrize("share", [4e-6, 0.02])
def test_frequencies_equal_plain_python(spark, share):
    texts = odd_texts() + odd_texts(4) + ["never seen before"] * 3
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    counts = Counter(t for i, text in enumerate(texts) if not held[i] for t in tokens(text))
    total = sum(counts.values())
    documents = make_documents(spark, texts)
    rows = score_texts(documents.unionByName(documents.where(F.lit(False))), classes=4, share=share, movable_share=0.05).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        expected = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(expected) and r.score < 0


def test_classes_beat_frequencies_on_unseen_texts(spark, mid_dir):
    scored = score_texts(spark.read.parquet(f"{mid_dir}/documents.parquet")).where("held_out")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_exchange_finds_alternating_classes():
    """Words 0-3 are always followed by words 4-7, and the other way round."""
    pairs = np.zeros((9, 9))
    pairs[:4, 4:8] = pairs[4:8, :4] = np.arange(1, 17).reshape(4, 4)
    own = exchange_classes(pairs, 8, 2)
    assert len(set(own[:4])) == len(set(own[4:8])) == 1 and own[0] != own[4]


def test_words_join_the_class_of_their_neighbours(spark):
    """Classes 0 and 1 alternate. Word a stands among class 1, as class 0 does, and word b among class 0."""
    neighbours = spark.createDataFrame([("a", 1, 3), ("a", 4, 3), ("b", 0, 2), ("b", 3, 2)], "word string, slot long, n long")
    pairs = np.array([[0, 50, 1], [50, 0, 1], [1, 1, 0]])
    assert dict(map(tuple, likeliest_classes(neighbours, pairs, 2).collect())) == {"a": 0, "b": 1}


def test_neighbours_are_shuffled_once(spark, capsys):
    neighbours = spark.createDataFrame([("a", 1, 3)], "word string, slot long, n long")
    likeliest_classes(neighbours, np.ones((3, 3)), 2).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("share", [4e-6, 0.01])
def test_rare_words_are_classed_by_neighbours(spark, share):
    """Made-up texts in which rare words with one ending stand where a frequent word does: between 'left' and 'up', or 'right' and 'down'."""
    sides = [("left", "up", "alpha"), ("right", "down", "beta")]
    texts = [f"{before} {often} {after} {before} {often}{i % 40}xx {after} " * 5 for i in range(400) for before, after, often in sides]
    documents = make_documents(spark, texts)
    joined, apart = (score_texts(documents, classes=8, share=share, movable_share=0.05, min_count=n).agg(F.sum("score")).first()[0] for n in (5, 10**9))
    assert joined > apart + 100


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
