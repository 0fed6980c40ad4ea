"""Repeated passages against a table of all windows in plain Python."""

from collections import Counter

import pytest

from lakeworks.llm.byte_passages import remove_repeated_bytes
from lakeworks.llm.repeats import Bytes, equal_windows, repeated_spans
from lakeworks.llm.word_passages import remove_repeated_passages
from tests.llm.rows import SCHEMA, make_documents, odd_texts, whitespace_words


def cover(symbols, size, repeated):
    gone = set()
    for i in range(len(symbols) - size + 1):
        if repeated(symbols[i:i + size]):
            gone.update(range(i, i + size))
    return gone


def texts():
    found = odd_texts() + odd_texts(2)
    return found + [found[14][500:9000] + "x " + found[14][3000:5000], "In. " * 400, "In. " * 130, "ab" * 250, found[7] + found[14][:2500]]


@pytest.mark.parametrize("large_bucket", [5000, 2])
def test_words_equal_all_windows(spark, large_bucket):
    words = {i: [w.encode() for w in whitespace_words(t)] for i, t in enumerate(texts())}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k:k + 50]), i)
    found = remove_repeated_passages(make_documents(spark, texts()), large_bucket=large_bucket, together_bytes=3000)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()}
    for i, own in words.items():
        gone = cover(own, 50, lambda w: first[tuple(w)] < i)
        assert got[i] == (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())


@pytest.mark.parametrize("large_bucket", [5000, 2])
def test_bytes_equal_all_windows(spark, large_bucket):
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    often = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    found = remove_repeated_bytes(make_documents(spark, texts()), large_bucket=large_bucket, together_bytes=3000)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    for i, own in data.items():
        gone = cover(own, 400, lambda w: often[w] > 1)
        spans = sum(k - 1 not in gone for k in gone)
        assert got[i] == (len(own), len(gone), spans, bytes(b for k, b in enumerate(own) if k not in gone))


def test_repeated_rows_and_empty_tables(spark):
    documents = make_documents(spark, ["w%d " % i * 60 for i in range(3)] + [" ".join(map(str, range(300)))])
    twice = documents.unionByName(documents)
    assert {r.n_removed for r in remove_repeated_passages(twice).collect()} == {0}
    assert all(r.n_removed == r.n_bytes for r in remove_repeated_bytes(twice).where("n_bytes >= 400").collect())
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty).count() == remove_repeated_passages(empty).count() == 0


def test_many_identical_rows(spark):
    """Rows that repeat a document as a whole cost no more than copies with ids of their own."""
    text = " ".join(f"w{i}" for i in range(600))
    rows = spark.createDataFrame([(7, text)] * 2000 + [(8, text[:2000]), (9, "unlike " * 3), (9, "unlike " * 3)], "doc_id long, text string")
    found = remove_repeated_bytes(rows).groupBy("doc_id", "n_bytes", "n_removed").count().collect()
    assert {tuple(r) for r in found} == {(7, len(text), len(text), 2000), (8, 2000, 2000, 1), (9, 21, 0, 2)}
    words = {(r.doc_id, r.n_removed > 0) for r in remove_repeated_passages(rows).collect()}
    assert words == {(7, False), (8, True), (9, False)}


def test_copies_are_not_compared_again(spark):
    """Forty copies of a text and one text that ends otherwise: only the pieces around the difference meet."""
    text = " ".join(f"w{i}" for i in range(2000))
    compared = spark.sparkContext.accumulator(0)

    def counted(numbers, first, *rest):
        compared.add(len(first))
        return equal_windows(numbers, first, *rest)

    documents = make_documents(spark, [text] * 40 + [text[:5000] + " and another end"])
    spans = repeated_spans(documents, Bytes, 400, 64, after_first_document=False, large_bucket=5000, together_bytes=1 << 21, compare_windows=counted)
    assert {r.doc_id: r.stop for r in spans.selectExpr("doc_id", "inline(spans)").groupBy("doc_id").agg({"stop": "max"}).toDF("doc_id", "stop").collect()} \
        == {i: len(text) for i in range(40)} | {40: 5000}
    assert 2 <= compared.value < 10
