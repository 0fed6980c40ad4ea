"""Finding windows of text that occur more than once in a corpus.

A text is a row of symbols: its bytes or its words. All windows of ``window``
symbols are to be compared, but not moved one by one. Every window has a
minimiser, the run of ``mer`` symbols in it with the smallest hash. Equal windows
have equal minimisers, so they meet in the minimiser's bucket. Neighbouring windows
mostly share one, and travel there as one packed piece of text. First only digests of pieces are
counted: copies of a piece repeat as a whole and needn't travel, and neither does a piece without another in its bucket.

In a bucket windows are sorted, by hash unless told otherwise, and neighbours compared symbol by symbol.
A bucket with very many different pieces is not gathered: its windows are counted by aggregates instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.text import document_key, join_documents
from lakeworks.session import stored

#: Odd multipliers for hashing.
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * MIX[0] + b * MIX[1]
    x ^= x >> np.uint64(32)
    return x * MIX[2]


def symbol_hashes(numbers: np.ndarray, seed: int = 1) -> np.ndarray:
    """A hash of each small number."""
    return _mix(numbers.astype(np.uint64) + MIX[2], np.uint64(seed))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` symbols in a row, by doubling: two halves, which may overlap, make a whole."""
    size = 1
    while size * 2 <= length:
        symbols = _mix(symbols[:-size], symbols[size:])
        size *= 2
    rest = length - size
    return _mix(symbols[:-rest], symbols[rest:]) if rest else symbols


def pieces(symbols: np.ndarray, window: int, mer: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, windows) of each run of windows that share a minimiser's place."""
    if len(symbols) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mers = run_hashes(symbols, mer)
    place_bits = np.uint64(len(mers).bit_length())
    smallest = mers >> place_bits << place_bits | np.arange(len(mers), dtype=np.uint64)  # leftmost of equals
    size, width = 1, window - mer + 1
    while size * 2 <= width:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    if width > size:
        smallest = np.minimum(smallest[:size - width], smallest[width - size:])
    place = (smallest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return mers[place[first]].view(np.int64), first, np.diff(first, append=len(place))


class Bytes:
    """A text as its UTF-8 bytes."""

    joint = b""

    @staticmethod
    def split(text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)

    numbers = split

    @staticmethod
    def hashes(symbols: np.ndarray, seed: int = 1) -> np.ndarray:
        return symbol_hashes(symbols, seed)

    @staticmethod
    def pack(symbols: np.ndarray) -> bytes:
        return symbols.tobytes()


class Words:
    """A text as its words between ASCII white space."""

    joint = b" "

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        return text.split()

    @staticmethod
    def numbers(text: bytes) -> np.ndarray:
        """Equal words have equal numbers, within this text only."""
        return pa.array(text.split(), pa.binary()).dictionary_encode().indices.to_numpy()

    @staticmethod
    def hashes(words: list[bytes], seed: int = 1) -> np.ndarray:
        """A hash of each word's bytes: sums of bytes by powers of an odd number."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if not len(words):
            return np.zeros(0, np.uint64)
        first = np.cumsum(lengths) - lengths
        powers = np.cumprod(np.full(lengths.max(), MIX[0]))
        values = Bytes.hashes(np.frombuffer(b"".join(words), np.uint8), seed) * powers[np.arange(lengths.sum()) - np.repeat(first, lengths)]
        return np.add.reduceat(values, first)

    @staticmethod
    def pack(words: list[bytes]) -> bytes:
        return b" ".join(words)


def equal_windows(numbers: np.ndarray, first: np.ndarray, windows: np.ndarray, minimisers: np.ndarray, window: int,
                  mer: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows that puts equal ones together, and whether each equals the one before it in that order.

    Windows are sorted by hash. That equals are equal is verified: a window and its neighbour begin alike and the next
    window along equals its neighbour's next, or else they are compared whole. If a hash misled, another is tried.
    """
    starts = np.arange(windows.sum()) + np.repeat(first - (np.cumsum(windows) - windows), windows)
    for seed in count(1):
        hashes = run_hashes(symbol_hashes(numbers, seed), window)[starts]
        order = np.argsort(hashes, kind="stable")
        ranked, placed = hashes[order], starts[order]
        same = np.append(False, ranked[1:] == ranked[:-1])
        here, there = placed[same], placed[np.flatnonzero(same) - 1]
        partner = np.full(len(numbers) + 1, -2)
        partner[here] = there
        last = partner[here + 1] != there + 1
        alike = (numbers[here] == numbers[there]).all()
        views = np.lib.stride_tricks.sliding_window_view(numbers, window) if len(here) else None
        ends = np.flatnonzero(last)
        if alike and all((views[here[part]] == views[there[part]]).all() for part in np.array_split(ends, len(ends) // 4096 + 1) if len(part)):
            return order, same


def repeated_rows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash) of rows that agree in both with another row. No text is moved."""
    return documents.select(*document_key(documents)).groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def each_text_once(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """(doc_id, text_hash, text) of every document, ``repeated`` rows once. Only these are shuffled."""
    texts = join_documents(documents.select(*document_key(documents), "text"), repeated.withColumn("repeated", F.lit(True)))
    again = texts.where("repeated").groupBy("doc_id", "text_hash").agg(F.any_value("text").alias("text"))
    return texts.where("repeated IS NULL").drop("repeated").unionByName(again)


def repeated_spans(documents: DataFrame, kind: type, window: int, mer: int, after_first_document: bool,
                   large_bucket: int, together_bytes: int, compare_windows: Callable = equal_windows) -> DataFrame:
    """(doc_id, text_hash, spans): symbols covered by windows that repeat, as arrays of start and stop.

    With ``after_first_document`` a window counts as repeated only in documents with a greater id than the smallest that has it
    (a NULL id neither precedes nor follows); otherwise wherever it occurs, if it occurs twice. Spans may overlap. Rows that agree in id
    and text count as one, so their windows don't repeat each other. A bucket of over ``large_bucket`` different pieces isn't gathered; small buckets are
    compared together, about ``together_bytes`` at a time. ``compare_windows`` finds equal windows in a bucket, as ``equal_windows`` does.
    """
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {doc_type}, text_hash long"
    documents = documents.where(F.octet_length("text") >= window)
    texts = each_text_once(documents, stored(repeated_rows(documents), "repeated-rows"))
    if after_first_document:
        texts = texts.where(F.col("doc_id").isNotNull())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, digests = [], []
            for text in batch.column("text"):
                symbols = kind.split(text.as_py().encode())
                found.append(pieces(kind.hashes(symbols), window, mer))
                digests += [blake2b(kind.pack(symbols[a:a + n + window - 1]), digest_size=8).digest() for a, n in zip(found[-1][1].tolist(), found[-1][2].tolist())]
            if found:
                owner = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(owner), batch.column("text_hash").take(owner), pa.array(np.frombuffer(b"".join(digests), np.int64)),
                     *(pa.array(np.concatenate([x[i] for x in found])) for i in range(3))],
                    names=["doc_id", "text_hash", "piece", "minimiser", "start", "windows"])

    # Within a bucket the digest tells whether pieces are equal.
    runs = stored(texts.mapInArrow(cut, f"{key}, piece long, minimiser long, start long, windows long"), "pieces")
    different = stored(runs.groupBy("minimiser", "piece").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")), "different-pieces")
    buckets = different.groupBy("minimiser").agg(F.count(F.lit(1)).alias("pieces"), F.min("n").alias("fewest"), F.min("first").alias("low"), F.max("first").alias("high"))
    buckets = buckets.where("low < high" if after_first_document else "pieces > 1 AND fewest = 1")
    shared = different.join(buckets.select("minimiser", (F.col("pieces") > large_bucket).alias("large")), "minimiser", "left").where("n > 1 OR large IS NOT NULL")
    # A copy of a piece repeats as a whole. Only the first document with a piece has it compared with the others in its bucket.
    copy = F.col("doc_id") > F.col("first") if after_first_document else F.col("n") > 1
    compared = F.col("large").isNotNull() & F.col("doc_id").eqNullSafe(F.col("first"))
    whole = F.struct("start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop"))
    wanted = runs.join(shared, ["minimiser", "piece"]).where(copy | compared).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.when(copy, whole)).alias("spans"),
        F.collect_list(F.when(compared, F.struct("minimiser", "piece", "large", "windows", "start"))).alias("runs"))
    wanted = stored(wanted, "shared-runs")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different piece of a document once, with all places where it starts."""
        for batch in batches:
            for row in range(batch.num_rows):
                symbols, runs = kind.split(batch.column("text")[row].as_py().encode()), batch.column("runs")[row].values
                places = defaultdict(list)
                for *piece, start in zip(*(runs.field(c).to_pylist() for c in ("minimiser", "piece", "large", "windows", "start"))):
                    places[tuple(piece)].append(start)
                minimiser, piece, large, windows = zip(*places)
                packed = [kind.pack(symbols[starts[0]:starts[0] + n + window - 1]) for starts, n in zip(places.values(), windows)]
                owner = pa.array(np.full(len(places), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(owner), batch.column("text_hash").take(owner), pa.array(minimiser, pa.int64()), pa.array(piece, pa.int64()),
                     pa.array(large, pa.bool_()), pa.array(windows, pa.int64()), pa.array(places.values(), pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                    names=["doc_id", "text_hash", "minimiser", "piece", "large", "windows", "starts", "packed"])

    def spans(table: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        """Runs of repeated windows within each piece, counted from its start."""
        n = table.column("windows").to_numpy()
        piece = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        before = np.append(False, repeated[:-1] & (piece[1:] == piece[:-1])) if len(piece) else repeated
        after = np.append(repeated[1:] & (piece[1:] == piece[:-1]), False) if len(piece) else repeated
        first, last = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        owner = pa.array(piece[first])
        return pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(owner) for c in ("doc_id", "text_hash", "starts")] + [pa.array(at[first]), pa.array(at[last] + window)],
            names=["doc_id", "text_hash", "starts", "start", "stop"])

    def compare(table: pa.Table) -> pa.RecordBatch:
        """The spans of whole buckets."""
        n = table.column("windows").to_numpy()
        numbers = kind.numbers(kind.joint.join(table.column("packed").to_pylist()))
        first = np.cumsum(n + window - 1) - (n + window - 1)
        order, same = compare_windows(numbers, first, n, table.column("minimiser").to_numpy(), window, mer)
        repeated = np.zeros(len(order), bool)
        if after_first_document:
            ids = np.unique(table.column("doc_id").to_numpy(), return_inverse=True)[1]
            ids = np.repeat(ids, n)[order]
            group = np.cumsum(~same) - 1
            repeated[order] = ids > np.minimum.reduceat(ids, np.flatnonzero(~same))[group]
        else:
            repeated[order] = same | np.append(same[1:], False)
        return spans(table, repeated)

    def in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = batch.column("minimiser").to_numpy()
            ends = np.cumsum(pc.binary_length(batch.column("packed")).to_numpy())
            begin = 0
            changes = np.flatnonzero(np.append(not waiting or waiting[-1].column("minimiser")[-1].as_py() != buckets[0], buckets[1:] != buckets[:-1]))
            for change in changes:  # a bucket ends before each of these rows
                full = size + (ends[change - 1] if change else 0) - (ends[begin - 1] if begin else 0)
                if full >= together_bytes:
                    yield compare(pa.Table.from_batches([*waiting, batch.slice(begin, change - begin)]))
                    waiting, size, begin = [], 0, change
            waiting.append(batch.slice(begin))
            size += ends[-1] - (ends[begin - 1] if begin else 0)
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each window of a piece by itself, as two hashes of which neither follows from the other."""
        for batch in batches:
            hashes, checks = ([run_hashes(kind.hashes(kind.split(t.as_py()), seed), window).view(np.int64) for t in batch.column("packed")] for seed in (1, 2))
            if hashes:
                sizes = [len(h) for h in hashes]
                owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(owner) for c in ("minimiser", "piece", "doc_id")), pa.array(np.concatenate([np.arange(n) for n in sizes])),
                     pa.array(np.concatenate(hashes)), pa.array(np.concatenate(checks))], names=["minimiser", "piece", "doc_id", "at", "hash", "check"])

    some = wanted.where(F.size("runs") > 0).select("doc_id", "text_hash", "runs")
    packed = join_documents(texts, some, "inner").select("doc_id", "text_hash", "text", "runs")
    packed = stored(packed.mapInArrow(pack, f"{key}, minimiser long, piece long, large boolean, windows long, starts array<long>, packed binary"), "packed-pieces")
    small = packed.where("not large").select("doc_id", "text_hash", "minimiser", "windows", "starts", "packed")
    found = small.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(in_buckets, f"{key}, starts array<long>, start long, stop long")
    found = found.select("doc_id", "text_hash", F.transform("starts", lambda start: F.struct(
        (start + F.col("start")).alias("start"), (start + F.col("stop")).alias("stop"))).alias("spans"))

    large = packed.where("large")
    windows = stored(large.select("minimiser", "piece", "doc_id", "packed").mapInArrow(
        alone, f"minimiser long, piece long, doc_id {doc_type}, at long, hash long, check long"), "large-bucket-windows")
    first = windows.groupBy("hash", "check").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = stored(first.where("first < last" if after_first_document else "n > 1").select("hash", "check", "first"), "repeated-windows")
    repeats = windows.join(first, ["hash", "check"]).groupBy("minimiser", "piece").agg(F.collect_list(F.struct("at", "first")).alias("repeats"))
    again = large.select("doc_id", "text_hash", "starts", "minimiser", "piece").join(stored(repeats, "repeated-pieces"), ["minimiser", "piece"])
    hit = F.filter("repeats", lambda x: x["first"] < F.col("doc_id")) if after_first_document else F.col("repeats")
    again = again.select("doc_id", "text_hash", F.flatten(F.transform("starts", lambda start: F.transform(
        hit, lambda x: F.struct((start + x["at"]).alias("start"), (start + x["at"] + window).alias("stop"))))).alias("spans"))
    return found.unionByName(again).unionByName(wanted.where(F.size("spans") > 0).select("doc_id", "text_hash", "spans"))


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, text and ``spans`` (an array of start and stop, or NULL) of every document."""
    spans = stored(spans.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated-spans")
    texts = documents.select(*document_key(documents), F.coalesce("text", F.lit("")).alias("text"))
    return join_documents(texts, spans).select("doc_id", "text", "spans")


def covered(spans: pa.StructScalar | None, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any span."""
    edges = np.zeros(size + 1, np.int64)
    if spans is not None and spans.is_valid:
        np.add.at(edges, spans.values.field("start").to_numpy(), 1)
        np.add.at(edges, spans.values.field("stop").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0
