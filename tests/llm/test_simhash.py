"""Fingerprints and groups against all pairs in plain Python."""

import random

import numpy as np
import xxhash

from lakeworks.llm.simhash import anchors, drop_near_duplicates, near_duplicates, near_fingerprints
from tests.llm.rows import SCHEMA, make_documents, odd_texts, whitespace_words


def fingerprint(text):
    words = whitespace_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups(prints):
    root = {i: i for i in prints}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_groups_equal_all_pairs(spark):
    texts = odd_texts()
    texts += [texts[14] + f" w{i}" for i in range(12)]
    documents = make_documents(spark, texts)
    expected = {i: fingerprint(t) for i, t in enumerate(texts)}
    got = near_duplicates(documents).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == expected
    assert {r.doc_id: r.component_id for r in got} == groups(expected)
    kept = drop_near_duplicates(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(expected).values()))


def test_every_near_pair_meets(spark):
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(40)]
    prints = {p ^ sum(1 << b for b in pick.sample(range(64), k)) for p in base for k in (0, 1, 2, 2, 3, 4)}
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    got = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a > b and ((a ^ b) % 2 ** 64).bit_count() <= 2}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    own, _ = anchors(np.array(signed), 2, visits=False)
    assert len(own) == len(signed)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
