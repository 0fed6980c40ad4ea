"""Ranked search against a plain scan of all documents."""

import math

import pytest
import regex

from lakeworks.operators.word_index import build_word_index, search_words
from lakeworks.plans.document_search import document_search, searchable_documents


def plain_search(documents, phrase):
    words = lambda text: [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]
    texts = {key: words(text) for key, text in documents.items()}
    mean, scores = sum(map(len, texts.values())) / len(texts), {}
    for term in set(words(phrase)):
        n = sum(term in text for text in texts.values())
        for key, text in texts.items():
            if f := text.count(term):
                hits, score = scores.get(key, (0, 0.0))
                scores[key] = hits + f, score + math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(text) / mean)
    return scores


def check(found, expected):
    found = {(r.file_id, r.path): (r.hits, r.score) for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and found[k][1] == pytest.approx(expected[k][1]) for k in expected)


def test_scores_equal_a_plain_scan(spark, odd_dir, scratch):
    documents = {(r.file_id, r.path): r.text for r in searchable_documents(spark, odd_dir).collect()}
    expected = plain_search(documents, "French data")
    assert expected
    check(document_search(spark, odd_dir, index_path=f"{scratch}/index"), expected)
    # The second search finds its index, so it needs no documents.
    again = search_words(spark, f"{scratch}/index", "data... FRENCH, data")
    check(again, expected)
    assert all("/index/" in f for f in again.inputFiles())


def test_odd_documents(spark, scratch):
    texts = {(1, "a"): "Éa x2 ÉA-b", (2, "b"): "", (3, "c"): None, (None, "d"): "b b b ̈b 日本", (4, "a"): "éa"}
    rows = spark.createDataFrame([(*k, t) for k, t in texts.items()], "file_id long, path string, text string")
    build_word_index(rows, f"{scratch}/index", parts=3)
    for phrase in ("éa", "B éa", "日本 b", "nothing", "", "?!"):
        check(search_words(spark, f"{scratch}/index", phrase, parts=3), plain_search(texts, phrase))
    build_word_index(rows.limit(0), f"{scratch}/none")
    assert search_words(spark, f"{scratch}/none", "éa").count() == 0
