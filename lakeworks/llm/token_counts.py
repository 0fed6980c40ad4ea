"""Token counts of texts, as a sentencepiece model gives them."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: U+2581, which stands for a space inside pieces.
SPACE_MARK = "▁"


def split_safely(text: str, limit: int) -> Iterator[str]:
    """Parts of about ``limit`` characters whose token counts add up to the text's.

    No piece of the vocabulary goes on past a space. A cut falls on a single space between
    other characters and drops it, since the model puts a space before every part itself.
    """
    start, at = 0, text.find(" ", limit)
    while at != -1:
        if 0 < at < len(text) - 1 and not {text[at - 1], text[at + 1]} & {" ", SPACE_MARK}:
            yield text[start:at]
            start, at = at + 1, at + limit
        at = text.find(" ", at + 1)
    yield text[start:]


def count_tokens(documents: DataFrame, model_file: str | None = None, batch_bytes: int = 1 << 21,
                 part_characters: int = 200_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document, without special tokens.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names. It is read
    once here and sent to the executors. Texts are encoded in batches of about ``batch_bytes``, long
    ones in parts, so memory doesn't follow the length of a text. NULL counts as empty.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            counts, parts, owners, size = [0] * batch.num_rows, [], [], 0

            def flush():
                for owner, ids in zip(owners, pieces.encode(parts, num_threads=1)):
                    counts[owner] += len(ids)
                parts.clear()
                owners.clear()

            for row, text in enumerate(batch.column("text")):
                for part in split_safely(text.as_py(), part_characters):
                    parts.append(part)
                    owners.append(row)
                    size += len(part)
                    if size >= batch_bytes:
                        flush()
                        size = 0
            flush()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lengths, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
