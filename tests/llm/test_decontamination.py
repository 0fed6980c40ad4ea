"""Benchmark matches against a scan of every document for every window."""

import re

from lakeworks.llm.decontamination import contaminated_words, decontaminate
from tests.llm.rows import SCHEMA, make_documents, odd_texts


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def scanned(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        n = min(10, len(theirs))
        for window in {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(item)
    return len(own), len(hit), sorted(map(str, found))


def test_matches_equal_a_full_scan(spark):
    texts = odd_texts()
    items = [(1, None), (2, "..."), (3, "One"), (10, " ".join(texts[7].split()[20:34])), (11, texts[14][:700]), (12, "same same same"),
             (11, texts[14][:700]), (13, "no one i"), (14, " ".join(texts[7].split()[3:10])), (15, "words that occur nowhere at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = make_documents(spark, texts)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contaminated_words(documents, benchmark).collect()}
    expected = {i: scanned(t, items) for i, t in enumerate(texts)}
    assert got == expected
    clean = decontaminate(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in expected.items() if not x[1]}


def test_empty_tables(spark):
    documents, benchmark = make_documents(spark, odd_texts()), spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contaminated_words(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contaminated_words(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
