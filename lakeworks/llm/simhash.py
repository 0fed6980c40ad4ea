"""SimHash near-duplicates: 64-bit fingerprints of texts, linked where few bits differ.

Fingerprints are compared only where they meet at an anchor. Anchors are the
words of a covering code: two blocks of 23 bits, each in the perfect binary Golay code,
of which every block is within 3 bits of exactly one word. A fingerprint
lives at its own anchor and visits each anchor within the covering radius plus
the maximum distance; two near fingerprints always meet, for the one visits where the other lives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.text import document_key, join_documents, lower_ascii, split_words
from lakeworks.operators.components import connected_components
from lakeworks.session import stored

GOLAY_BITS = 23
GOLAY_RADIUS = 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code.
GOLAY_POLYNOMIAL = 0b110001110101
BLOCK = (1 << GOLAY_BITS) - 1


def _majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes, as a signed number."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("hashes")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        prints = [_majority_bits(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
            names=["doc_id", "text_hash", "fingerprint"])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every document.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    rows = documents.select(*document_key(documents), split_words(lower_ascii(F.col("text"))).alias("words"))
    last = F.greatest(F.size("words") - (shingle_words - 1), F.least(F.size("words"), F.lit(1)))
    hashes = F.slice(F.transform("words", lambda w, i: F.xxhash64(
        F.concat_ws(" ", w, *(F.get("words", i + k) for k in range(1, shingle_words))))), F.lit(1), last)
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text_hash", hashes.alias("hashes")).mapInArrow(
        _fingerprint_batches, f"doc_id {doc_type}, text_hash long, fingerprint long")


@lru_cache(maxsize=1)
def _golay_patterns(distance: int):
    """Bit patterns that lead from a block to code words, by the block's remainder and the distance they use up.

    Returns each single bit's remainder, the patterns, and where each (remainder, distance) starts and ends in them.
    """
    bits, rest = [], 1
    for _ in range(GOLAY_BITS):
        bits.append(rest)
        rest <<= 1
        rest ^= GOLAY_POLYNOMIAL if rest >> 11 else 0
    rows = []
    for weight in range(GOLAY_RADIUS + distance + 1):
        for flips in combinations(range(GOLAY_BITS), weight):
            remainder = 0
            for k in flips:
                remainder ^= bits[k]
            rows.append((remainder, max(0, weight - GOLAY_RADIUS), sum(1 << k for k in flips)))
    table = np.array(sorted(rows), np.int64)
    keys = table[:, 0] * (distance + 1) + table[:, 1]
    edges = np.searchsorted(keys, np.arange(2048 * (distance + 1) + 1))
    return np.array(bits), table[:, 2], edges


def _remainders(blocks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    rest = np.zeros(len(blocks), np.int64)
    for k, value in enumerate(bits):
        rest ^= ((blocks >> k) & 1) * value
    return rest


def anchors(prints: np.ndarray, distance: int, visits: bool) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, anchor): its own anchor, or with ``visits`` all within reach."""
    bits, patterns, edges = _golay_patterns(distance)
    first, second = prints & BLOCK, (prints >> GOLAY_BITS) & BLOCK
    keys = [_remainders(block, bits) * (distance + 1) for block in (first, second)]
    index, found = [], []
    for a in range(distance + 1 if visits else 1):
        for b in range(distance + 1 - a if visits else 1):
            start_a, start_b = edges[keys[0] + a], edges[keys[1] + b]
            n_b = edges[keys[1] + b + 1] - start_b
            n = (edges[keys[0] + a + 1] - start_a) * n_b
            own = np.repeat(np.arange(len(prints)), n)
            turn = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
            left = first[own] ^ patterns[start_a[own] + turn // n_b[own]]
            right = second[own] ^ patterns[start_b[own] + turn % n_b[own]]
            index.append(own)
            found.append(left | right << GOLAY_BITS)
    return np.concatenate(index), np.concatenate(found)


def _at_anchors(prints: DataFrame, distance: int, visits: bool) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for start in range(0, len(values), 4096):
                part = values[start:start + 4096]
                index, anchor = anchors(part, distance, visits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[index])], names=["anchor", "fingerprint"])
    return prints.select("fingerprint").mapInArrow(assign, "anchor long, fingerprint long")


def near_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(src, dst): every pair of distinct fingerprints at most ``max_distance`` bits apart, once."""
    homes = _at_anchors(prints, max_distance, visits=False).withColumnRenamed("fingerprint", "dst")
    visits = _at_anchors(prints, max_distance, visits=True).withColumnRenamed("fingerprint", "src")
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    return visits.join(homes, "anchor").where((F.col("src") > F.col("dst")) & near).select("src", "dst")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Columns: doc_id, text_hash, fingerprint, root (a fingerprint that names the group) and component_id, the
    smallest doc_id of the group. Groups are the connected components of near fingerprints, so equal texts are always together.
    NULL and empty texts share fingerprint 0. A NULL id names a group only if the group has no other id.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = stored(connected_components(near_fingerprints(distinct, max_distance)), "fingerprint-groups")
    groups = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root"), "first")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(stored(groups.join(smallest, "root").drop("first"), "fingerprint-groups"), "fingerprint")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    groups = near_duplicates(documents, shingle_words, max_distance)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best")
    kept = stored(groups.groupBy("root").agg(best).select("best.doc_id", "best.text_hash"), "group-representatives")
    rows = join_documents(documents.select(F.struct("*").alias("document"), *document_key(documents)), kept, "left_semi")
    # Rows that repeat the chosen one are still there.
    return rows.dropDuplicates(["doc_id", "text_hash"]).select("document.*")
