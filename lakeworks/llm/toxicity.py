"""Toxicity: a linear-chain conditional random field that tags toxic words.

Words are tagged clean or toxic (Lafferty et al., "Conditional Random Fields", ICML 2001). A word's features are its
own hash and those of its first and last letters, so that other forms of a toxic stem are found. Labels say only which
documents are toxic; the words that tell them apart are marked first, and the field learns from these marks.
A document's score comes from the chances of its words.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.quality_classifier import held_out

WORD = re.compile(r"\S+")
MARKS = re.compile(r"[\W_]+")
#: Bytes of a word's beginnings and of its ending that are features beside the word itself.
STEMS, ENDING = (4, 5, 6, 7, 8), 4
FEATURES = 2 + len(STEMS)


def word_features(words: list[str], buckets: int) -> np.ndarray:
    """A row for each word: the numbers of its features below ``buckets``, a power of two.

    Only letters and digits count, in lower case.
    """
    data = [(w if w.isalnum() else MARKS.sub("", w)).lower().encode() for w in words]
    first = np.array(data, "S8").view("<u8")
    keys = [np.array([crc32(d) for d in data], np.uint64), np.array([d[-ENDING:] for d in data], f"S{ENDING}").view("<u4").astype(np.uint64),
            *(first & np.uint64(2 ** (8 * n) - 1) for n in STEMS)]
    mixed = [(key + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - buckets.bit_length()) for i, key in enumerate(keys)]
    return np.stack(mixed, axis=1).astype(np.int64)


def chain_odds(odds: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """How much likelier each word is toxic than clean, given itself and all words before it.

    ``odds`` are those of each word alone; 0 is a word that is certainly clean, as is what stands before the first. The words are cut into pieces, and all pieces
    advance together: first to learn what each makes of any beginning, then with the real one.
    """
    length = 1 + int(len(odds) ** 0.5 / 4)
    steps = np.append(odds, np.zeros(-len(odds) % length)).reshape(-1, length).T
    (a, b), (c, d) = follows
    clean, toxic = np.tile([[1.0], [0.0]], steps.shape[1]), np.tile([[0.0], [1.0]], steps.shape[1])
    for odd in steps:
        for state in (clean, toxic):
            state[:] = state[0] * a + state[1] * c, (state[0] * b + state[1] * d) * odd
        total = clean.sum(axis=0) + toxic.sum(axis=0) + 1e-300
        clean /= total
        toxic /= total
    starts, start = np.empty(steps.shape[1]), 0.0
    for i, (p, q, r, s) in enumerate(np.concatenate([clean, toxic]).T.tolist()):
        starts[i] = start
        start = (q + start * s) / max(p + start * r, 1e-300)
    found = np.empty_like(steps)
    for i, odd in enumerate(steps):
        starts = found[i] = (b + starts * d) / (a + starts * c) * odd
    return found.T.ravel()[:len(odds)]


def tag_chances(odds: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chance that each word is toxic, how often each tag is expected after each one), by forward and backward passes."""
    before, after = chain_odds(odds, follows), chain_odds(odds[::-1], follows.T)[::-1]
    both = before * after / np.maximum(odds, 1e-300)
    pairs = np.stack([np.ones(len(odds) - 1), after[1:], before[:-1], before[:-1] * after[1:]]) * follows.reshape(4, 1)
    return np.where(odds > 0, both / (1 + both), 0), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def document_signs(chances: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per document: one, the log odds of its most toxic word, and the logarithm of how many toxic words are expected."""
    top = np.clip(np.maximum.reduceat(chances, edges), 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(edges)), np.log(top / (1 - top)), np.log(np.add.reduceat(chances, edges) + 1e-6)], axis=1)


class Texts(NamedTuple):
    """Texts as numbers of distinct words, with their features. Number 0 comes before each text and is always clean."""

    features: np.ndarray
    numbers: np.ndarray
    edges: np.ndarray


def read_texts(texts: Iterable[str], buckets: int) -> Texts:
    known: defaultdict[str, int] = defaultdict(count(1).__next__, {"": 0})
    numbers, edges = array("q"), []
    for text in texts:
        edges.append(len(numbers))
        numbers.append(0)
        numbers.extend(map(known.__getitem__, text.split()))
    return Texts(word_features(list(known), buckets), np.array(numbers, np.int64), np.array(edges, np.int64))


def mark_words(texts: Texts, toxic: np.ndarray, buckets: int, least: float = 3, purity: float = 10) -> np.ndarray:
    """Which distinct words tell toxic documents apart.

    Takes the feature that most toxic documents have, ``purity`` times its use in clean ones set against it. Documents that have
    it then count half, so that features of others come next and copies of one document don't bring in all its words. Ends when a
    feature explains less than ``least`` documents more than it costs.
    """
    owner = np.repeat(np.arange(len(texts.edges)), np.diff(texts.edges, append=len(texts.numbers)))
    seen = np.unique(owner * len(texts.features) + texts.numbers)
    owner, word = np.divmod(seen[seen % len(texts.features) > 0], len(texts.features))
    cost = purity * np.bincount(texts.features[word[~toxic[owner]]].ravel(), minlength=buckets)
    word, owner = word[toxic[owner]], owner[toxic[owner]]
    owner, feature = np.divmod(np.unique((owner[:, None] * buckets + texts.features[word]).ravel()), buckets)
    pure = cost[feature] < np.bincount(feature, minlength=buckets)[feature]
    owner, feature = owner[pure], feature[pure]
    marked, share = np.zeros(buckets, bool), np.ones(len(toxic))
    while len(owner):
        gain = np.bincount(feature, share[owner], buckets) - cost
        gain[marked] = 0
        best = int(gain.argmax())
        if gain[best] < least:
            break
        marked[best] = True
        share[owner[feature == best]] /= 2
    return marked[texts.features].any(axis=1)


def learn_tags(texts: Texts, tags: np.ndarray, buckets: int, passes: int = 3, texts_a_step: int = 64, rate: float = 0.5,
               decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """(weights, follows) under which the given tags of all words are likely, by steps of falling size (AdaGrad)."""
    weights, follows = np.zeros(buckets + 1), np.zeros((2, 2))
    weights[-1] = -4
    squares, follow_squares = np.full(buckets + 1, 1e-2), np.full((2, 2), 1e-2)
    stops = np.append(texts.edges, len(texts.numbers))
    for at in list(range(0, len(texts.edges), texts_a_step)) * passes:
        rows = slice(stops[at], stops[min(at + texts_a_step, len(texts.edges))])
        numbers, own = texts.numbers[rows], tags[rows]
        used, word = np.unique(numbers, return_inverse=True)
        features = texts.features[used]
        odds = np.exp(np.clip(weights[features].sum(axis=1) + weights[-1], -30, 30))[word] * (numbers > 0)
        chances, pairs = tag_chances(odds, np.exp(follows))
        wrong = np.bincount(word, chances - own, len(used)) / texts_a_step
        touched, place = np.unique(features, return_inverse=True)
        touched = np.append(touched, buckets)
        step = np.append(np.bincount(place.ravel(), np.repeat(wrong, FEATURES)), wrong.sum()) + decay * weights[touched]
        squares[touched] += step ** 2
        weights[touched] -= rate * step / np.sqrt(squares[touched])
        seen = np.bincount(2 * own[:-1] + own[1:], minlength=4).reshape(2, 2)
        slope = (pairs - seen) / texts_a_step
        follow_squares += slope ** 2
        follows -= rate * slope / np.sqrt(follow_squares)
    return weights, np.exp(follows)


def _regression(signs: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps with a slight pull to zero."""
    found = np.zeros(signs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(signs @ found, -30, 30)))
        slope = signs.T @ (chance - labels) + 0.1 * found
        found -= np.linalg.solve((signs.T * (chance * (1 - chance))) @ signs + 0.1 * np.eye(len(found)), slope)
    return found


class Tagger(NamedTuple):
    """Weights of word features and their sum's offset, chances of one tag after another (rows: the tag before), and of the document score."""

    weights: np.ndarray
    follows: np.ndarray
    document: np.ndarray

    def word_chances(self, texts: Texts) -> np.ndarray:
        """How likely each word is toxic."""
        odds = np.exp(np.clip(self.weights[texts.features].sum(axis=1) + self.weights[-1], -30, 30))
        return tag_chances(odds[texts.numbers] * (texts.numbers > 0), self.follows)[0]


def fit(texts: list[str], toxic: np.ndarray, bits: int) -> Tagger:
    """A tagger from texts of which only the whole is labelled."""
    read = read_texts(texts, 1 << bits)
    tags = mark_words(read, toxic, 1 << bits)[read.numbers] & np.repeat(toxic, np.diff(read.edges, append=len(read.numbers)))
    tagger = Tagger(*learn_tags(read, tags.astype(np.int64), 1 << bits), np.zeros(3))
    return tagger._replace(document=_regression(document_signs(tagger.word_chances(read), read.edges), toxic))


def train(texts: DataFrame, bits: int = 21) -> Tagger:
    """A tagger from rows of (text, label), which one task reads in a fixed order; the caller bounds their number.

    Without any row no word is toxic.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(text, label) for batch in batches for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]
        if rows:
            tagger = fit([text for text, _ in rows], np.array([label for _, label in rows]) >= 0.5, bits)
            values = np.concatenate([tagger.document, tagger.follows.ravel(), tagger.weights])
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(values[used])], names=["at", "value"])

    rows = texts.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))
    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(learn, "at long, value double").toPandas())
    values = np.zeros((1 << bits) + 8)
    values[[0, 3, -1]] = -10, 1, -10
    values[found["at"].to_numpy(np.int64)] = found["value"]
    return Tagger(values[7:], values[3:7].reshape(2, 2), values[:3])


def tag_documents(documents: DataFrame, tagger: Tagger, least: float = 0.5, batch_characters: int = 1 << 21) -> DataFrame:
    """(doc_id, score, spans) of every document: how likely it is toxic, and where its toxic words are.

    ``spans`` holds (start, stop, chance) for each word that is toxic with a chance of ``least`` or more, in characters from 0. A
    NULL text is empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("chance", pa.float64())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in batches:
            texts, start, characters = batch.column("text").to_pylist(), 0, 0
            for stop, text in enumerate(texts, 1):
                characters += len(text)
                if characters < batch_characters and stop < len(texts):
                    continue
                read = read_texts(texts[start:stop], len(tagger.weights) - 1)
                chances = tagger.word_chances(read)
                scores = 1 / (1 + np.exp(-np.clip(document_signs(chances, read.edges) @ tagger.document, -35, 35)))
                spans: list[list[dict]] = [[] for _ in scores]
                hits = np.flatnonzero(chances >= least)
                owners = np.searchsorted(read.edges, hits, side="right") - 1
                for owner in np.unique(owners):
                    words = {int(at - read.edges[owner] - 1): float(chances[at]) for at in hits[owners == owner]}
                    spans[owner] = [{"start": m.start(), "stop": m.end(), "chance": words[i]}
                                    for i, m in enumerate(WORD.finditer(texts[start + owner])) if i in words]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(scores)), pa.array(scores), pa.array(spans, span)],
                                                 names=["doc_id", "score", "spans"])
                start, characters = stop, 0

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(tag, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double, "
                                "spans array<struct<start:bigint,stop:bigint,chance:double>>")


def find_toxic(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 6_000, threshold: float = 0.5) -> DataFrame:
    """Every document with held_out, score (0 to 1), predicted (1 from ``threshold`` on) and spans.

    Learns from about ``sample_rows`` labelled documents at most, chosen by a hash of the id among those that aren't held out; one task
    holds them. Labels without an id or a value are ignored.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    rate = min(1.0, sample_rows / max(1, usable.count()))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.where(chance < rate).groupBy("doc_id").agg(F.avg(label).alias("label"))
    # The sample's size is bounded by its rate, so the texts stay where they are read.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    tagged = tag_documents(documents, train(texts))
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
