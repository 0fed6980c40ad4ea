"""Words of texts and keys of documents, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITESPACE = r"[\x20\x09-\x0D]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column, separators: str = WHITESPACE) -> Column:
    """The words of a text between runs of separator characters; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def document_key(documents: DataFrame) -> list[Column]:
    """``doc_id`` and ``text_hash``: tells documents apart even where an id repeats with another text.

    Rows that agree in both are copies, for which every operator here has the same result.
    """
    return [documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash")]


def join_documents(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two tables on ``doc_id`` and ``text_hash``; a NULL id matches a NULL id."""
    right = right.withColumnsRenamed({"doc_id": "right_doc_id", "text_hash": "right_text_hash"})
    joined = left.join(right, left["doc_id"].eqNullSafe(right["right_doc_id"])
                       & (left["text_hash"] == right["right_text_hash"]), how)
    return joined.drop("right_doc_id", "right_text_hash")
