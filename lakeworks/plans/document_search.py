"""Ranked search over text files and word-processor documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.word_index import build_word_index, search_words
from lakeworks.session import file_signature, path_exists, stable_scratch_path
from lakeworks.sources.docx import extract_docx_text
from lakeworks.sources.tables import read_table, table_path

SOURCES = ("text_files", "docx_files")


def searchable_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, path, text) of all text files and all readable word-processor documents; the latter have no file_id."""
    files = read_table(spark, tables_dir, "text_files").select("file_id", "path", F.col("content").alias("text"))
    documents = extract_docx_text(read_table(spark, tables_dir, "docx_files")).where(F.col("status") == "ok")
    return files.unionByName(documents.select(F.lit(None).cast("bigint").alias("file_id"), "path", "text"))


def document_search(spark: SparkSession, tables_dir: str, phrase: str = "French data", index_path: str | None = None) -> DataFrame:
    """Every document that holds a word of ``phrase``, with its relevance.

    The word index is stored once for each version of the source tables, at ``index_path`` if given; later searches only read it.
    """
    paths = [table_path(tables_dir, name) for name in SOURCES]
    index_path = index_path or stable_scratch_path(spark, "word-index", *paths, *(file_signature(spark, p) for p in paths))
    if not path_exists(spark, f"{index_path}/postings/_SUCCESS"):
        build_word_index(searchable_documents(spark, tables_dir), index_path)
    return search_words(spark, index_path, phrase).select("file_id", "path", "hits", "score")
