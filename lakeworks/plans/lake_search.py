"""Exact term search over every line that the lake holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.piece_index import build_piece_index, search_lines
from lakeworks.plans.texts import text_file_lines
from lakeworks.session import file_signature, path_exists, stable_scratch_path
from lakeworks.sources.tables import read_table, table_path

SOURCES = ("citizen_lines", "text_files")


def lake_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, path, line_no, line) of all citizens files, broken lines included, and all text files; the former have no file_id."""
    citizens = read_table(spark, tables_dir, "citizen_lines").select(
        F.lit(None).cast("bigint").alias("file_id"), F.col("file_name").alias("path"), "line_no", F.col("value").alias("line"))
    return citizens.unionByName(text_file_lines(spark, tables_dir))


def lake_term_search(spark: SparkSession, tables_dir: str, term: str = "french", index_path: str | None = None) -> DataFrame:
    """Every line that holds ``term``, in any case and also inside words, with the number of its occurrences.

    Lines and index are stored once for each version of the source tables, at ``index_path`` if given; later searches only read them.
    """
    paths = [table_path(tables_dir, name) for name in SOURCES]
    index_path = index_path or stable_scratch_path(spark, "line-pieces", *paths, *(file_signature(spark, p) for p in paths))
    if not path_exists(spark, f"{index_path}/pieces/_SUCCESS"):
        build_piece_index(lake_lines(spark, tables_dir), index_path, ["path", "line_no"])
    return search_lines(spark, index_path, term).select("file_id", "path", "line_no", "hits", "line")
