"""Stored lines with an index of their three-letter pieces, and exact term search in them.

The lines lie in files of bounded length, and the index says which pieces occur in which file. A text can only hold a term if it
holds every piece of the term, so a search opens just the files that hold them all and compares the lines there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import contains_term, literal_count

PIECE_LENGTH = 3


def pieces_of(text: Column) -> Column:
    """Every run of three characters, in lower case; a shorter text is one piece."""
    lowered = F.lower(text)
    # The look-ahead lets pieces overlap, in one pass over the text however long it is.
    runs = F.regexp_extract_all(lowered, F.lit(f"(?s)(?=(.{{{PIECE_LENGTH}}}))"), 1)
    return F.when(F.char_length(lowered) < PIECE_LENGTH, F.array(lowered)).otherwise(runs)


def build_piece_index(lines: DataFrame, path: str, order: Sequence[str], lines_per_file: int = 1_000_000) -> None:
    """Store ``lines``, which have a column ``line``, sorted by ``order``, and index them."""
    spark = lines.sparkSession
    lines.orderBy(*order).write.mode("overwrite").option("maxRecordsPerFile", lines_per_file).parquet(f"{path}/lines")
    stored = spark.read.schema(lines.schema).parquet(f"{path}/lines")
    pieces = stored.select(F.explode(pieces_of(F.col("line"))).alias("piece"), F.col("_metadata.file_name").alias("file")).distinct()
    pieces.orderBy("piece").write.mode("overwrite").parquet(f"{path}/pieces")


def files_with(spark: SparkSession, path: str, term: str) -> list[str]:
    """The stored files that may hold ``term``: one name for up to a million lines."""
    index = spark.read.schema("piece string, file string").parquet(f"{path}/pieces")
    lowered, wanted = spark.range(1).select(F.lower(F.lit(term)), F.array_distinct(pieces_of(F.lit(term)))).first()
    if len(lowered) < PIECE_LENGTH:  # it may begin anywhere in a piece
        files = index.where(F.contains("piece", F.lit(lowered))).select("file").distinct()
    else:
        files = index.where(F.col("piece").isin(wanted)).groupBy("file").count().where(F.col("count") == len(wanted))
    return sorted(row.file for row in files.select("file").collect())


def search_lines(spark: SparkSession, path: str, term: str) -> DataFrame:
    """The stored lines that hold ``term`` in any case, with ``hits``, its occurrences without overlap."""
    if not term:
        raise ValueError("the term needs at least one character")
    schema = spark.read.parquet(f"{path}/lines").schema
    files = files_with(spark, path, term)
    lines = spark.read.schema(schema).parquet(*(f"{path}/lines/{name}" for name in files)) if files else spark.createDataFrame([], schema)
    return lines.where(contains_term("line", term)).withColumn("hits", literal_count("line", term).cast("bigint"))
