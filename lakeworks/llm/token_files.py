"""Token ids of documents in packed binary blocks.

Ids lie in blocks of 1024. A block stores each id's distance from the block's smallest in as many bits as
most of them need (patched frame of reference); the few larger ones keep their upper bits in a list
of exceptions. A row of the stored table is a segment: whole documents, their
lengths, and the packed blocks with the byte where each starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1024
#: U+0120, which stands for a space in byte-level vocabularies.
SPACE_LETTER = "Ġ"
#: Share of a block's ids that its bit width holds; the rest are exceptions.
PACKED_SHARE = 0.98
#: Of each block: smallest id, number of exceptions and bits per id.
HEADER = np.dtype([("base", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
EXCEPTION = np.dtype([("at", "<u2"), ("upper", "<u4")])


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The packed blocks of some ids, and the byte at which each block starts."""
    blocks = np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK_IDS)).astype(np.uint32).reshape(-1, BLOCK_IDS)
    if not len(blocks):
        return b"", []
    base = blocks.min(axis=1)
    offsets = blocks - base[:, None]
    rank = int(BLOCK_IDS * PACKED_SHARE) - 1
    widths = np.ceil(np.log2(np.partition(offsets, rank, axis=1)[:, rank] + 1.0)).astype(int)
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(offsets[own].astype("<u4").view(np.uint8).ravel(), bitorder="little").reshape(-1, 32)
        body = np.packbits(bits[:, :width].ravel(), bitorder="little").reshape(len(own), -1)  # 1024 ids fill whole bytes
        upper = offsets[own] >> np.uint32(width) if width < 32 else np.zeros_like(offsets[own])
        for block, row, high in zip(own, body, upper):
            at = np.flatnonzero(high)
            exceptions = np.empty(len(at), EXCEPTION)
            exceptions["at"], exceptions["upper"] = at, high[at]
            header = np.array([(base[block], len(at), width)], HEADER)
            packed[block] = header.tobytes() + row.tobytes() + exceptions.tobytes()
    return b"".join(packed), np.cumsum([0, *map(len, packed[:-1])]).tolist()


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """The ids of the block that starts at a byte."""
    base, n_exceptions, width = np.frombuffer(data, HEADER, 1, start)[0].tolist()
    start += HEADER.itemsize
    size = BLOCK_IDS * width // 8
    bits = np.zeros((BLOCK_IDS, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, start), bitorder="little").reshape(BLOCK_IDS, width)
    ids = np.packbits(bits.ravel(), bitorder="little").view("<u4").astype(np.uint32)
    exceptions = np.frombuffer(data, EXCEPTION, n_exceptions, start + size)
    ids[exceptions["at"]] |= exceptions["upper"] << np.uint32(width)
    return ids + np.uint32(base)


class TextEncoder:
    """Encodes texts with a tokenizers file, each distinct word once.

    A byte-level tokenizer never joins a space to what stands before it. So a text's ids are
    those of its words, each with the space before it, unless that space lies within a longer run of white
    space or beside a special token; such texts are encoded whole.
    """

    def __init__(self, definition: str, cached_words: int = 800_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}
        self.unsafe: set[str] = set()
        vocabulary = self.tokenizer.get_vocab()
        self.starts_with_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.starts_with_space[[i for token, i in vocabulary.items() if token.startswith(SPACE_LETTER)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words 500 at a time, as one text; each begins at a token with a space."""
        texts = ["".join(" " + word for word in words[i:i + 500]) for i in range(0, len(words), 500)]
        ids = np.frombuffer(b"".join(self._encode(texts)), "<u4")
        edges = [*(4 * np.flatnonzero(self.starts_with_space[ids])).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        self.words.update(zip(words, (data[a:b] for a, b in zip(edges, edges[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [text.split(" ") for text in texts]
        new = set(chain.from_iterable(split)) - self.words.keys() - self.unsafe
        unsafe = {w for w in new if not w or w[0].isspace() or any(s in w for s in self.special)}
        self.unsafe |= unsafe
        new = list(new - unsafe)
        self._learn(new)
        firsts = self._encode([words[0] for words in split])
        encoded = [first + b"".join(map(self.words.__getitem__, words[1:])) if not self.unsafe or self.unsafe.isdisjoint(words)
                   else self._encode([text])[0] for text, words, first in zip(texts, split, firsts)]
        if len(self.words) > self.cached_words:  # frequent words come early and stay
            for word in new:
                del self.words[word]
            self.unsafe -= unsafe
        return encoded


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker process, with the words it knows."""
    return TextEncoder(definition)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0,
                      order: list[Column] | None = None, segment_ids: int = 1 << 18, batch_characters: int = 1 << 21) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to a new folder.

    Documents are in ascending doc_id order unless ``order`` says otherwise; NULL ids come first, and equal ids follow
    their texts' hashes. Spark writes the table, so a lost task's half-written files are never seen. A NULL
    text is empty: its only id is the end. ``tokenizer_file`` defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = f"part int, segment int, doc_ids array<{documents.schema['doc_id'].dataType.simpleString()}>, " \
             "n_tokens array<long>, n_ids long, block_starts array<int>, blocks binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = _encoder(definition.value), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def packed():
            ids = np.frombuffer(b"".join(encoded), "<u4")
            blocks, starts = pack_ids(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "doc_ids": doc_ids, "n_tokens": [len(x) // 4 for x in encoded],
                "n_ids": len(ids), "block_starts": starts, "blocks": blocks}], schema=batch_schema)

        for batch in batches:
            batch_schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)),
                                      ("n_tokens", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                                      ("block_starts", pa.list_(pa.int32())), ("blocks", pa.binary())])
            keys, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            waiting, characters = [], 0
            for row, text in enumerate(texts):
                waiting.append(text.as_py())
                characters += len(waiting[-1])
                if characters < batch_characters and row + 1 < len(texts):
                    continue
                for key, ids in zip(keys[row + 1 - len(waiting):row + 1], encoder.encode(waiting)):
                    doc_ids.append(key)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= segment_ids:
                        yield packed()
                        doc_ids, encoded, size, segment = [], [], 0, segment + 1
                waiting, characters = [], 0
        if doc_ids:
            yield packed()

    order = order or [F.col("doc_id"), F.xxhash64("text")]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            *(c.alias(f"order_{i}") for i, c in enumerate(order)))
    names = [f"order_{i}" for i in range(len(order))]
    rows = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    rows.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, from its unpacked ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned 32-bit numbers.
    """
    segments = spark.read.parquet(path)
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))  # a row for each written part, not for each document
    before = lambda *by: Window.partitionBy(*by).orderBy("part" if not by else "segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before()), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "segment", (
        F.col("part_start") + F.coalesce(F.sum("n_ids").over(before("part")), F.lit(0))).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, starts = batch.column("blocks")[row].as_py(), batch.column("block_starts")[row].as_py()
                ids = np.concatenate([unpack_block(data, s) for s in starts]).astype("<u4")
                lengths = batch.column("n_tokens")[row].values.to_numpy()
                firsts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(firsts, lengths)]
                same = lambda name: pa.array([batch.column(name)[row].as_py()] * len(lengths), batch.schema.field(name).type)
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("segment"), batch.column("doc_ids")[row].values, pa.array(firsts), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "segment", "doc_id", "first", "n_tokens", "ids_crc32"])

    doc_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    found = segments.select("part", "segment", "doc_ids", "n_tokens", "block_starts", "blocks").mapInArrow(
        unpack, f"part int, segment int, doc_id {doc_type}, first long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
