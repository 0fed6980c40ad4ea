"""A class-based bigram language model: how likely is each text?

Words belong to classes (Brown et al., "Class-Based n-gram Models of Natural Language", 1992).
A word's chance is that of its class after the class before it, times that of the word within its
class. The most frequent words find their classes by exchange: each moves to where the likelihood of
class pairs is greatest. Then every other word seen a few times joins the class that its neighbours
make most likely. Only words seen less often are classed by their endings.

Frequent words are bounded in number by the share of all tokens that they need, so a table of them
goes to every task. Counts and classes of all other words are joined.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

#: Follows every text. No word holds white space, so none is equal to it.
END = b"\n"
ENDINGS = 16


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _words(text: pa.Scalar) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text.as_py() or "").encode().lower().split()


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def count_words(texts: DataFrame, waiting_words: int = 500_000) -> DataFrame:
    """(word, n) over all texts, ends included. Each task adds up what it reads before anything is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                counts.update(_words(text))
                if len(counts) > waiting_words:
                    yield batch_of()
                    counts.clear()
            counts[END] += batch.num_rows
        yield batch_of()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words with their number and count, the most frequent first.

    Numbers after theirs stand for the end of a text, then for other words by their ending.
    """

    numbers: dict[bytes, int]
    counts: np.ndarray

    def encode(self, words: list[bytes]) -> tuple[list[int], list[bytes]]:
        """The numbers of a text's words and its end, and the words that aren't frequent."""
        found, end = list(map(self.numbers.get, words)), len(self.numbers)
        others = [i for i, n in enumerate(found) if n is None]
        for i in others:
            found[i] = end + 1 + _ending(words[i])
        return [*found, end], [words[i] for i in others]


def frequent_words(counts: DataFrame, tokens: int, share: float) -> Vocabulary:
    """Words that make up at least ``share`` of all tokens: 1 / share of them at most."""
    rows = counts.where((F.col("n") >= share * tokens) & (F.col("word") != F.lit(END))).toPandas()
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    return Vocabulary({bytes(w): i for i, w in enumerate(rows["word"])}, rows["n"].to_numpy(np.int64))


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(row, doc_id, numbers, others) of every document, as ``Vocabulary.encode`` gives them."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in (whole.slice(start, 500) for whole in batches for start in range(0, whole.num_rows, 500)):
            texts = [vocabulary.encode(_words(text)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), pa.array([t[0] for t in texts], pa.list_(pa.int32())),
                 pa.array([t[1] for t in texts], pa.list_(pa.binary()))], names=["row", "doc_id", "numbers", "others"])
            row += batch.num_rows

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"row long, doc_id {doc_type}, numbers array<int>, others array<binary>")


def _slices(batches: Iterator[pa.RecordBatch], words: int = 250_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so many words, so that arrays over a batch stay small. A longer text is a batch of its own."""
    for batch in batches:
        ends, start = np.cumsum(batch.column("numbers").value_lengths().to_numpy()), 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + words)))
            yield batch.slice(start, stop - start)
            start = stop


def count_pairs(texts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, by the class of each number. The last class is the end of a text."""
    size = int(classes.max()) + 1
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in _slices(batches):
            path = shared.value[batch.column("numbers").flatten().to_numpy()]
            table += np.bincount(np.append(size - 1, path[:-1]) * size + path, minlength=size * size) if len(path) else 0
        found = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(table[found])], names=["pair", "n"])

    rows = texts.select("numbers").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return table.reshape(size, size)


def exchange_classes(pairs: np.ndarray, movable: int, classes: int, passes: int = 10) -> np.ndarray:
    """The class of each group: the first ``movable`` move among ``classes`` classes, each other one keeps its own.

    A group moves to the class that gives the training texts the greatest likelihood. Ends when nothing moves, or after ``passes``
    over all groups; by then hardly any moves.
    """
    part = lambda x: x * np.log(np.maximum(x, 1))
    own = np.append(np.arange(movable) % classes, classes + np.arange(len(pairs) - movable))
    size = classes + len(pairs) - movable
    member = np.eye(size)[own]
    table = member.T @ pairs @ member
    every = np.arange(classes)
    for _ in range(passes):
        moved = 0
        for w in range(movable):
            others = member.copy()
            others[w] = 0
            after, before, itself = pairs[w] @ others, pairs[:, w] @ others, pairs[w, w]
            old = own[w]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            rows, columns = table[:classes], table[:, :classes].T
            gain = (part(rows + after) - part(rows)).sum(axis=1) + (part(columns + before) - part(columns)).sum(axis=1)
            corner = table[every, every]
            a, b = after[:classes], before[:classes]
            gain += part(corner + a + b + itself) - part(corner + a) - part(corner + b) + part(corner)
            for sums, more in ((rows.sum(axis=1) + b, after.sum() + itself), (columns.sum(axis=1) + a, before.sum() + itself)):
                gain -= part(sums + more) - part(sums)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            own[w] = new
            member[w] = np.eye(size)[new]
            moved += new != old
        if not moved:
            break
    return own


def neighbour_classes(texts: DataFrame, classes: np.ndarray, first: int, stop: int) -> tuple[DataFrame, np.ndarray]:
    """The table of ``count_pairs``, and (word, slot, n): how often each class comes before a word (slot = class) or after it (slot = classes + class).

    Words are the numbers from ``first`` to ``stop``. One pass over the texts counts both; class pairs travel as words below 0.
    """
    size = int(classes.max()) + 1
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row for each class, then one for each word: bounded by the number of numbered words.
        table = np.zeros((size + stop - first) * 2 * size, np.int32)
        for batch in _slices(batches):
            numbers = batch.column("numbers").flatten().to_numpy()
            path = np.append(size - 1, shared.value[numbers])
            at = np.flatnonzero((numbers >= first) & (numbers < stop))
            word = (numbers[at].astype(np.int64) - first + size) * (2 * size)
            found, n = np.unique(np.concatenate([path[:-1] * (2 * size) + path[1:], word + path[at], word + size + path[at + 2]]), return_counts=True)
            table[found] += n.astype(np.int32)
        found = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(table[found].astype(np.int64))], names=["cell", "n"])

    counts = texts.select("numbers").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    word = F.floor(F.col("cell") / (2 * size)) - size
    counts = counts.select(F.when(word < 0, word).otherwise(word + first).alias("word"), (F.col("cell") % (2 * size)).alias("slot"), "n")
    counts = stored(counts, "neighbour-classes")  # as many words as have a number, at most, times two for each class
    rows, table = counts.where("word < 0").toPandas(), np.zeros((size, size))
    table[rows["word"].to_numpy(np.int64) + size, rows["slot"].to_numpy(np.int64)] = rows["n"]
    return counts.where("word >= 0"), table


def rare_words(texts: DataFrame, classes: np.ndarray, end: int) -> DataFrame:
    """(row, word, place): each occurrence of a word without a number. ``unpack_place`` tells where it is, and the classes on either side."""
    size = int(classes.max()) + 1
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            numbers, lengths = batch.column("numbers").flatten().to_numpy(), batch.column("numbers").value_lengths().to_numpy()
            path, at = np.append(size - 1, shared.value[numbers]), np.flatnonzero(numbers > end)
            row = np.repeat(np.arange(len(lengths)), lengths)[at]
            trains = batch.column("trains").to_numpy(zero_copy_only=False)[row].astype(np.int64)
            place = (at - (np.cumsum(lengths) - lengths)[row]) << 32 | trains << 31 | path[at] << 16 | size + path[at + 2]
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(row)), batch.column("others").flatten(), pa.array(place)], names=["row", "word", "place"])

    rows = texts.select("row", (~held_out(F.col("doc_id"))).alias("trains"), "numbers", "others")
    return rows.mapInArrow(find, "row long, word binary, place long")


def unpack_place(place: Column) -> dict[str, Column]:
    """What ``rare_words`` packs into one number, since it shuffles very many: at, trains, and the slots before and after."""
    return {"at": F.shiftright(place, 32).cast("int"), "trains": F.shiftright(place, 31).bitwiseAND(1) == 1,
            "before": F.shiftright(place, 16).bitwiseAND(0x7FFF).cast("short"), "after": place.bitwiseAND(0xFFFF).cast("short")}


def likeliest_classes(neighbours: DataFrame, pairs: np.ndarray, classes: int) -> DataFrame:
    """(word, class): the one of the first ``classes`` classes in which a word's neighbours are most likely."""
    size, table = len(pairs), pairs + 0.1
    before, after = np.log(table / table.sum(axis=0)), np.log(table / table.sum(axis=1, keepdims=True)).T
    gains = np.concatenate([before, after])[:, :classes]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen")
            slots, owner = seen.flatten(), np.repeat(np.arange(batch.num_rows), seen.value_lengths().to_numpy())
            counts = np.bincount(owner * 2 * size + slots.field("slot").to_numpy(), slots.field("n").to_numpy(), batch.num_rows * 2 * size)
            best = (counts.reshape(-1, 2 * size) @ gains).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best)], names=["word", "class"])

    # One shuffle by word serves both groupings.
    summed = neighbours.repartition("word").groupBy("word", "slot").agg(F.sum("n").alias("n"))
    rows = summed.groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("seen"))
    return rows.mapInArrow(choose, f"word {neighbours.schema['word'].dataType.simpleString()}, class long")


def score_texts(documents: DataFrame, classes: int = 48, share: float = 4e-6, movable_share: float = 5e-4, min_count: int = 5,
                rounds: int = 3) -> DataFrame:
    """Every document with the log10 probability of its text.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Tokens are words and one end.
    ``base_score`` takes each word by its own frequency, plus one; ``score`` is the class model's. A class pair gets
    a tenth more than it was seen, a word in its class one more, and each class has room for one unseen word. A NULL or
    empty text is an end alone. Documents without an id are trained on.

    Words with ``movable_share`` of all tokens exchange classes. Others seen ``min_count`` times join them by their
    neighbours; those with ``share`` of all tokens choose anew in each of the ``rounds``.
    """
    spark = documents.sparkSession
    counts = stored(count_words(documents.where(~held_out(F.col("doc_id")))), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = frequent_words(counts, tokens, share)
    end = len(vocabulary.numbers)
    movable, clustered = (int((vocabulary.counts >= n).sum()) for n in (movable_share * tokens, min_count))
    clustered = max(movable, clustered)
    texts = stored(encode_texts(documents, vocabulary), "text-numbers")
    training = texts.where(~held_out(F.col("doc_id")))

    endings = np.array([_ending(w) for w in vocabulary.numbers], np.int64)
    groups = np.concatenate([np.arange(movable), movable + endings[movable:], [movable + ENDINGS], movable + np.arange(ENDINGS)])
    own = exchange_classes(count_pairs(training, groups), movable, classes)[groups]
    size = int(own.max()) + 1
    for _ in range(rounds if clustered > movable else 0):
        chosen = likeliest_classes(*neighbour_classes(training, own, movable, clustered), classes).toPandas()
        own = own.copy()
        own[chosen["word"].to_numpy(np.int64)] = chosen["class"]

    # Every occurrence of another word meets the word's count once; only words that are to be classed by their neighbours stay by name.
    others = counts.where((F.col("n") < share * tokens) & (F.col("word") != F.lit(END)))
    ending, classed = classes + F.crc32(F.substring("word", -2, 2)) % ENDINGS, F.col("n") >= min_count
    found = stored(rare_words(texts, own, end).join(others, "word").select(
        "row", "n", *(F.when(classed, c).alias(name) for name, c in ({"word": F.col("word")} | unpack_place(F.col("place"))).items())), "rare-words")
    seen = found.where(F.col("word").isNotNull() & F.col("trains")).select("word", F.explode(F.array("before", "after")).alias("slot"), F.lit(1).alias("n"))
    chosen = stored(likeliest_classes(seen, count_pairs(training, own), classes), "word-classes")
    named = found.where(F.col("word").isNotNull()).join(chosen, "word").select("row", F.struct("at", F.col("class").cast("short").alias("class")).alias("place"), "n")
    # Words classed by their endings have that class already, so of them only a text's sums travel.
    found = found.where(F.col("word").isNull()).select("row", F.lit(None).cast("struct<at:int,class:smallint>").alias("place"), "n").unionByName(named)
    found = found.groupBy("row").agg(F.collect_list("place").alias("places"), F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    model = spark.sparkContext.broadcast((own.astype(np.int16), np.append(np.log10(vocabulary.counts + 1.0), np.zeros(ENDINGS + 1))))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes of texts, in which other words have those of their endings, and what their numbered words add up to."""
        own, logs = model.value
        for batch in _slices(batches):
            numbers, lengths = batch.column("numbers").flatten().to_numpy(), batch.column("numbers").value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.append(starts, len(numbers)), pa.int32()), pa.array(own[numbers])),
                 pa.array(np.add.reduceat((numbers < end).astype(np.int64), starts)), pa.array(np.add.reduceat(logs[numbers], starts))],
                names=["row", "doc_id", "numbers", "known", "logs"])

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same with the classes of other words that have one of their own."""
        for batch in _slices(batches):
            path, lengths = batch.column("numbers").flatten().to_numpy().copy(), batch.column("numbers").value_lengths().to_numpy()
            places, starts = batch.column("places").flatten(), np.cumsum(lengths) - lengths
            owner = np.repeat(starts, batch.column("places").value_lengths().to_numpy())
            path[owner + places.field("at").to_numpy()] = places.field("class").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.append(starts, len(path)), pa.int32()), pa.array(path)),
                 batch.column("known"), batch.column("logs")], names=["doc_id", "numbers", "known", "logs"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_type}, numbers array<short>, known long, logs double"
    none = F.array().cast("array<struct<at:int,class:smallint>>")
    paths = texts.select("row", "doc_id", "numbers").mapInArrow(classify, f"row long, {columns}").join(found, "row", "left")
    paths = paths.select("doc_id", "numbers", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("known"),
                         (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))).alias("logs"), F.coalesce("places", none).alias("places"))
    paths = stored(paths.mapInArrow(complete, columns), "text-classes")

    table = count_pairs(paths.where(~held_out(F.col("doc_id"))), np.arange(size)) + 0.1
    follows = np.log10(table / table.sum(axis=1, keepdims=True))
    # Tokens of each class, and how many different words they are.
    kinds = np.bincount(own[:end], minlength=size)
    kinds_of_others = others.where(~classed).select(ending.alias("class")).unionByName(chosen.select("class")).groupBy("class").count()
    for one, n in kinds_of_others.collect():
        kinds[one] += n
    room = np.log10(table.sum(axis=0) - 0.1 * size + kinds + 1)
    room[-1] = 0
    chances = spark.sparkContext.broadcast(follows - room)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            path, lengths = batch.column("numbers").flatten().to_numpy(), batch.column("numbers").value_lengths().to_numpy()
            sums = np.add.reduceat(chances.value[np.append(size - 1, path[:-1]), path], np.cumsum(lengths) - lengths)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), batch.column("known"), batch.column("logs"),
                                              pa.array(sums)], names=["doc_id", "n_tokens", "known", "logs", "path"])

    result = paths.mapInArrow(score, f"doc_id {doc_type}, n_tokens long, known long, logs double, path double")
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return result.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("logs") + F.col("path")).alias("score"))
