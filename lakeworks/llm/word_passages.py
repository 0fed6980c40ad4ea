"""Substring dedup by words: passages that an earlier document has already."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeworks.llm.repeats import Words, covered, repeated_spans, with_spans


def remove_repeated_passages(documents: DataFrame, window_words: int = 50, mer_words: int = 8,
                             large_bucket: int = 1000, together_bytes: int = 1 << 21) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document; ``kept`` is its remaining words, joined by spaces.

    A word is removed if a window of ``window_words`` words over it also starts in a document with a smaller doc_id. So the
    first document keeps a passage and repeats within one document stay. NULL has no words. A document
    without an id is left whole, and so are rows that repeat an id. A minimiser with over ``large_bucket`` different pieces of text is
    counted by aggregates; fewer are compared in one task, with others up to ``together_bytes``.
    """
    spans = repeated_spans(documents, Words, window_words, mer_words, after_first_document=True,
                           large_bucket=large_bucket, together_bytes=together_bytes)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                words = text.as_py().encode().split()
                gone = covered(found, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(compress(words, ~gone) if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return with_spans(documents, spans).mapInArrow(strip, f"doc_id {doc_type}, n_words long, n_removed long, kept string")
