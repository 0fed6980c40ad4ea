"""Substring dedup by bytes: long strings that occur more than once anywhere in the corpus.

Suffixes are sorted from chosen places only, the minimisers, and only where another text has the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.repeats import Bytes, covered, repeated_rows, repeated_spans, with_spans
from lakeworks.llm.suffixes import equal_windows
from lakeworks.llm.text import document_key, join_documents


def remove_repeated_bytes(documents: DataFrame, window_bytes: int = 400, mer_bytes: int = 64,
                          large_bucket: int = 5000, together_bytes: int = 1 << 21) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` is its remaining UTF-8 bytes.

    A byte is removed if a string of ``window_bytes`` bytes over it also starts anywhere else, in the same document or in
    another; so no copy stays. ``n_spans`` counts the gaps. NULL is an empty text. Rows that
    repeat a whole document are copies of each other like any other. A minimiser with over ``large_bucket`` different pieces of text is
    counted by aggregates; fewer are compared in one task, with others up to ``together_bytes``.
    """
    spans = repeated_spans(documents, Bytes, window_bytes, mer_bytes, after_first_document=False,
                           large_bucket=large_bucket, together_bytes=together_bytes, compare_windows=equal_windows)
    # A row that is repeated as a whole has all of its strings elsewhere.
    long = documents.where(F.octet_length("text") >= window_bytes)
    whole = join_documents(long.select(*document_key(long), F.octet_length("text").cast("long").alias("stop")), repeated_rows(long), "left_semi").distinct()
    spans = spans.unionByName(whole.select("doc_id", "text_hash", F.array(F.struct(F.lit(0).cast("long").alias("start"), "stop")).alias("spans")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = covered(found, len(data))
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return with_spans(documents, spans).mapInArrow(
        strip, f"doc_id {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary")
