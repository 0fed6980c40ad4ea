"""Free-text files: lines, profiles, the line index, tokens and word counts.

``text_files`` holds one row per file with its whole content. Line and token
jobs split each content in the task that read it; only word counts shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import contains_term, literal_count, raw_lines, text_lines
from lakeworks.operators.lines import explode_lines, explode_split, line_offsets, lookup_lines
from lakeworks.operators.tokens import (approx_top_words as _approx_top_words, distinct_words_per_row, tokenize, word_count,
                                        word_lookup as _word_lookup)
from lakeworks.session import file_signature, path_exists, scratch_path, stable_scratch_path
from lakeworks.sources.tables import read_table, table_path

FILE_KEYS = ("file_id",)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def text_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every file: file_id, path, line_no and the line without its ending."""
    lines = explode_lines(_files(spark, tables_dir), "content", ["file_id", "path"])
    return lines.select("file_id", "path", "line_no", "line")


def text_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: bytes, lines, line endings by style, byte-order mark, final newline, longest line."""
    content = F.col("content")
    lines = text_lines(content)
    return _files(spark, tables_dir).select(
        "file_id", "path",
        F.octet_length(content).cast("bigint").alias("bytes"),
        F.size(raw_lines(content)).cast("bigint").alias("lines"),
        F.regexp_count(content, F.lit(r"\r\n")).cast("bigint").alias("crlf_lines"),
        F.regexp_count(content, F.lit(r"(?<!\r)\n")).cast("bigint").alias("lf_lines"),
        F.regexp_count(content, F.lit(r"\r(?!\n)")).cast("bigint").alias("cr_lines"),
        content.startswith("﻿").alias("has_bom"),
        (content.endswith("\n") | content.endswith("\r")).alias("final_newline"),
        F.coalesce(F.array_max(F.transform(lines, lambda x: F.octet_length(x))), F.lit(0))
        .cast("bigint").alias("max_line_bytes"))


def build_line_index(spark: SparkSession, files: DataFrame, index_path: str) -> DataFrame:
    """Write the byte-offset index of every line, keyed and ordered by (file_id, line_no).

    Files come out of the offset window clustered by file and sorted by line,
    so Parquet row-group statistics let lookups skip most of the index.
    """
    index = line_offsets(files, "content", ["file_id", "path"])
    index.write.mode("overwrite").parquet(index_path)
    return spark.read.parquet(index_path)


def text_line_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """The stored line index: file_id, path, line_no, byte_offset and line."""
    index_path = index_path or scratch_path(spark, "line-index")
    return build_line_index(spark, _files(spark, tables_dir), index_path).select(
        "file_id", "path", "line_no", "byte_offset", "line")


def line_lookup(spark: SparkSession, tables_dir: str,
                line_numbers: Sequence[int] = (1, 2, 3, 50, 1000),
                index_path: str | None = None) -> DataFrame:
    """Given line numbers of every file, stripped, read through the line index.

    The index is stored once for each version of the source table, at ``index_path`` if given, and then only read.
    """
    source = table_path(tables_dir, "text_files")
    index_path = index_path or stable_scratch_path(spark, "line-index", source, file_signature(spark, source))
    if path_exists(spark, f"{index_path}/_SUCCESS"):
        index = spark.read.parquet(index_path)
    else:
        index = build_line_index(spark, _files(spark, tables_dir), index_path)
    return lookup_lines(index, line_numbers, ["file_id"])


def text_split_pieces(spark: SparkSession, tables_dir: str, sep: str = " ") -> DataFrame:
    """Every line split at each literal separator, empty pieces kept."""
    lines = explode_lines(_files(spark, tables_dir), "content", ["file_id"])
    return explode_split(lines, "line", sep, ["file_id", "line_no"]).select(
        "file_id", "line_no", "piece_no", "piece")


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every file with its 1-based position in the file."""
    return tokenize(_files(spark, tables_dir), "content", ["file_id"])


def text_word_count(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Word frequencies over all files, written as a table and read back."""
    target = target or scratch_path(spark, "word-count")
    word_count(_files(spark, tables_dir), "content").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def word_lookup(spark: SparkSession, tables_dir: str, word: str = "the") -> DataFrame:
    """Occurrences of one exact word over all files; empty when it never occurs."""
    return _word_lookup(_files(spark, tables_dir), "content", word)


def term_occurrences_text(spark: SparkSession, tables_dir: str, term: str = "the") -> DataFrame:
    """Files, occurrences (inside words too) and files hit by a case-insensitive term."""
    content = F.col("content")
    return _files(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(literal_count(content, term).cast("bigint")), F.lit(0)).cast("bigint")
        .alias("occurrences"),
        F.count_if(contains_term(content, term)).alias("file_hits"),
    ).select(F.lit(term).alias("term"), "files", "occurrences", "file_hits")


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact token count and estimated distinct tokens."""
    return distinct_words_per_row(_files(spark, tables_dir), "content", "file_id")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """About the k most frequent words across all files, with estimated counts, in bounded memory."""
    return _approx_top_words(_files(spark, tables_dir), "content", k)
