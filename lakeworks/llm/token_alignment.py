"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte, both can be cut: the tokens
between two such places form a group, and every token of the one is linked with every token of the other.
Over a corpus, the pairs that most documents link show how to carry embeddings or logits from one
vocabulary to the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lakeworks.session import stored

#: U+2581, which stands for a space inside pieces.
SPACE_MARK = "▁"
#: A single space between other characters. Neither tokenizer has a token that goes on past it.
SAFE_CUT = re.compile(f"(?<=[^ {SPACE_MARK}]) (?=[^\\s{SPACE_MARK}])")
#: A space at which a text can't be cut.
UNSAFE_SPACE = re.compile(f" [\\s{SPACE_MARK}]|{SPACE_MARK} |^ | \\Z")
#: Characters that keep a word from standing beside a safe cut.
EDGES = frozenset(chain(map(chr, range(9, 14)), " \x1c\x1d\x1e\x1f\x85\xa0", SPACE_MARK))
#: Groups with more links than this are counted by their distinct ids.
LARGE_GROUP = 4096


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if chr(b) in pre_tokenizers.ByteLevel.alphabet()]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens of both encodings end, given each token's bytes: the byte, and how many tokens of either end by then."""
    a_ends = {end: i for i, end in enumerate(np.cumsum(a_sizes).tolist(), 1)}
    b_ends = {end: i for i, end in enumerate(np.cumsum(b_sizes).tolist(), 1)}
    both = sorted(a_ends.keys() & b_ends.keys())
    return np.array(both, np.int64), np.array([a_ends[e] for e in both], np.int64), np.array([b_ends[e] for e in both], np.int64)


def link_groups(a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, rows of (a, b, count)): all links within each group, in the order of the groups.

    A small group has a row for each link, a large one a row for each pair of its distinct ids.
    """
    a_starts, b_starts = np.append(0, a_stops)[:-1], np.append(0, b_stops)[:-1]
    width, sizes = b_stops - b_starts, (a_stops - a_starts) * (b_stops - b_starts)
    large = np.flatnonzero(sizes > LARGE_GROUP)
    sizes[large] = 0
    group = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.stack([a[a_starts[group] + at // width[group]], b[b_starts[group] + at % width[group]], np.ones(len(group), np.int64)], axis=1)
    for g in large:
        x, n = np.unique(a[a_starts[g]:a_stops[g]], return_counts=True)
        y, m = np.unique(b[b_starts[g]:b_stops[g]], return_counts=True)
        more = np.stack([np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(n, m).ravel()], axis=1)
        place = np.searchsorted(group, g)
        group, rows = np.insert(group, place, np.full(len(more), g)), np.insert(rows, place, more, axis=0)
    return group, rows


class Aligned(NamedTuple):
    """How many ids of either kind a text has, its groups as text (``a1,a2|b1;a3|b2``) and their number, and its links."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


NOTHING = Aligned(0, 0, 0, "", b"")


class Aligner:
    """Aligns texts word by word, each distinct word once.

    A word here is what stands between two safe cuts, with the space before it. Its links are (a, b, count) in
    64-bit numbers.
    """

    def __init__(self, byte_level: str, pieces: bytes, cached_words: int = 400_000):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, vocabulary = byte_letters(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        names = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(SPACE_MARK, " ").encode() for i, name in names]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self.shown = {mark: np.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))], object) for mark in ",|;"}
        self.cached_words = cached_words
        self.words: dict[str, Aligned | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Align words as one text with a safe cut between any two; None is kept for a word whose tokens don't give back its bytes."""
        text = " ".join(words)
        a, b, expected = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text, num_threads=1), (" " + text).encode()
        if b"".join([self.a_bytes[t] for t in a]) != expected or b"".join([self.b_bytes[t] for t in b]) != expected:
            half = len(words) // 2
            if half:
                self._learn(words[:half])
                self._learn(words[half:])
            else:
                self.words[text] = None
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends, a_stops, b_stops = common_ends(self.a_sizes[a], self.b_sizes[b])
        # Each group's ids one after the other, those of the first tokenizer before those of the second.
        flat = np.empty(len(a) + len(b), object)
        for ids, stops, others, last in ((a, a_stops, np.append(0, b_stops)[:-1], "|"), (b, b_stops, a_stops, ";")):
            shown = self.shown[","][ids]
            shown[stops - 1] = self.shown[last][ids[stops - 1]]
            flat[np.arange(len(ids)) + np.repeat(others, np.diff(stops, prepend=0))] = shown
        flat = flat.tolist()
        group, links = link_groups(a, b, a_stops, b_stops)
        lengths = np.array([len(w.encode()) + 1 for w in words])
        stops = np.searchsorted(ends, np.cumsum(lengths)) + 1  # groups that end with or before each word
        edges = np.stack([np.append(0, a_stops)[stops], np.append(0, b_stops)[stops], stops, np.searchsorted(group, stops)], axis=1).tolist()
        data, before = links.tobytes(), (0, 0, 0, 0)
        for word, edge in zip(words, edges):
            self.words[word] = Aligned(edge[0] - before[0], edge[1] - before[1], edge[2] - before[2],
                                       "".join(flat[before[0] + before[1]:edge[0] + edge[1]]), data[24 * before[3]:24 * edge[3]])
            before = edge

    def align(self, texts: list[str]) -> list[Aligned]:
        """Each text's alignment. One that is empty, or that its tokens don't give back, has nothing."""
        split = [SAFE_CUT.split(text) if UNSAFE_SPACE.search(text) else text.split(" ") if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)) - self.words.keys())
        alone = [w for w in new if w[0] in EDGES or w[-1] in EDGES]
        together = list(set(new).difference(alone))
        for group in [*([w] for w in alone), *(together[i:i + 500] for i in range(0, len(together), 500))]:
            self._learn(group)
        found = []
        for words in split:
            parts = list(map(self.words.__getitem__, words))
            if not parts or None in parts:
                found.append(NOTHING)
                continue
            n_a, n_b, n_groups, groups, links = zip(*parts)
            found.append(Aligned(sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], b"".join(links)))
        if len(self.words) > self.cached_words:  # frequent words come early and stay
            for word in new:
                del self.words[word]
        return found


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a worker process, with the words it knows."""
    return Aligner(byte_level, pieces)


def _document_pairs(aligned: list[Aligned]) -> tuple[np.ndarray, np.ndarray]:
    """(documents' first rows, rows of (a, b, count)): each document's links, a pair of ids once."""
    links = np.frombuffer(b"".join([x.links for x in aligned]), np.int64).reshape(-1, 3)
    owner = np.repeat(np.arange(len(aligned)), [len(x.links) // 24 for x in aligned])
    pairs, at = np.unique(links[:, 0] << 32 | links[:, 1], return_inverse=True)
    found, at = np.unique(owner * max(1, len(pairs)) + at, return_inverse=True)
    owner, pair = np.divmod(found, max(1, len(pairs)))
    counts = np.bincount(at, links[:, 2], len(found)).astype(np.int64)
    return np.searchsorted(owner, np.arange(len(aligned) + 1)), np.stack([pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF, counts], axis=1)


PAIRS = "array<struct<a:int,b:int,n:bigint>>"


def align_documents(documents: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None,
                    batch_characters: int = 1 << 21) -> DataFrame:
    """Every document's alignment, as (row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs).

    The first tokenizer, a byte-level one, encodes a space and the text; the second, a sentencepiece model, puts that space
    itself. Special tokens' strings are plain text. ``pairs`` holds each linked pair of ids once with its
    number of links; ``groups_sha256`` is a digest of the groups, as ``Aligned`` writes them. A text that is NULL or empty, or that
    the tokens of either don't give back byte for byte, has zeros and an empty string. The files default to byte_bpe_50k.json
    and piece_bpe_32k.model in the folder that TOKENIZER_DIR names. ``row`` tells documents apart once the result is stored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, \
            open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        files = documents.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(*files.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, start, characters = batch.column("text").to_pylist(), 0, 0
            for stop, text in enumerate(texts, 1):
                characters += len(text)
                if characters < batch_characters and stop < len(texts):
                    continue
                found = aligner.align(texts[start:stop])
                edges, pairs = _document_pairs(found)
                n_links = np.add.reduceat(np.append(pairs[:, 2], 0), edges[:-1]) * (np.diff(edges) > 0)
                links = pa.StructArray.from_arrays([pa.array(pairs[:, 0], pa.int32()), pa.array(pairs[:, 1], pa.int32()), pa.array(pairs[:, 2])], names=["a", "b", "n"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(found))), batch.column("doc_id").slice(start, len(found)),
                     *(pa.array([x[i] for x in found], pa.int64()) for i in range(3)), pa.array(n_links, pa.int64()),
                     pa.array([sha256(x.groups.encode()).hexdigest() if x.groups else "" for x in found], pa.string()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), links)],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])
                row, start, characters = row + len(found), stop, 0

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, "
                                   f"n_groups long, n_links long, groups_sha256 string, pairs {PAIRS}")


def link_tokens(documents: DataFrame, share: float = 1e-6, **settings) -> tuple[DataFrame, DataFrame]:
    """The documents' alignments measured against the whole corpus, and the corpus's pairs of ids.

    Pairs are (a, b, documents, best): how many documents link them, and whether no other pair of the same ``a`` has more.
    Documents gain n_best, their links that are best pairs, and count_sum, the sum of ``documents`` over their links.

    Pairs with at least ``share`` of all documents' pairs, of which there are 1 / share at most, go to every task as a table. The
    others are joined. ``settings`` are those of ``align_documents``.
    """
    aligned = stored(align_documents(documents, **settings), "aligned")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    pairs = stored(counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-pairs")
    least = share * (pairs.agg(F.sum("documents")).first()[0] or 0)
    frequent = pairs.where(F.col("documents") >= least).toPandas().sort_values(["a", "b"])
    keys = frequent["a"].to_numpy(np.int64) << 32 | frequent["b"].to_numpy(np.int64)
    table = documents.sparkSession.sparkContext.broadcast((keys, frequent["documents"].to_numpy(np.int64), frequent["best"].to_numpy(bool)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = table.value
        for batch in batches:
            links, owner = batch.column("pairs").flatten(), np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
            pair, n = links.field("a").to_numpy().astype(np.int64) << 32 | links.field("b").to_numpy(), links.field("n").to_numpy()
            at = np.minimum(np.searchsorted(keys, pair), max(0, len(keys) - 1))
            known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
            at, add = at[known], lambda values: pa.array(np.bincount(owner[known], values, batch.num_rows).astype(np.int64))
            rest = np.append(0, np.cumsum(np.bincount(owner[~known], minlength=batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), add(n[known] * best[at]), add(n[known] * documents[at]),
                 pa.ListArray.from_arrays(pa.array(rest, pa.int32()), links.filter(pa.array(~known)))], names=["row", "n_best", "count_sum", "rest"])

    found = aligned.select("row", "pairs").mapInArrow(look_up, f"row long, n_best long, count_sum long, rest {PAIRS}")
    found = stored(found, "frequent-links")
    rare = (found.select("row", F.inline("rest")).join(pairs.where(F.col("documents") < least), ["a", "b"])
            .select("row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("documents")).alias("count_sum")))
    sums = found.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs").join(sums, "row").drop("row"), pairs
