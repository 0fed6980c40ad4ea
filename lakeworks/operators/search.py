"""Case-insensitive literal term search over table columns.

Two counts share the name "term count" in the lake's history and both are
kept: *occurrences* (non-overlapping matches, like ``str.count``) and *cell
hits* (cells holding the term at least once). A name holding the term twice
and a country holding it once give 3 occurrences and 2 cell hits. Every
report is one aggregate over one scan, whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import contains_term, has_nonempty_match, literal_count, strip_ws


def _text(c: str):
    return F.col(c).cast("string")


def term_occurrences(df: DataFrame, cols: Sequence[str], term: str) -> DataFrame:
    """One row: term, total_rows and occurrences summed over the listed cells."""
    occ = sum((literal_count(_text(c), term) for c in cols), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.coalesce(F.sum(occ.cast("bigint")), F.lit(0)).cast("bigint").alias("occurrences")
                  ).select(F.lit(term).alias("term"), "total_rows", "occurrences")


def term_cell_hits(df: DataFrame, cols: Sequence[str], term: str) -> DataFrame:
    """One row per column plus '*': data rows with the term in that cell; '*' sums them."""
    hits = [F.count_if(contains_term(_text(c), term)).alias(c) for c in cols]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *hits)
    # The sum is named '*' only after unpivoting, where a '*' name would read as "all columns".
    wide = wide.withColumn("_all_columns", sum((F.col(f"`{c}`") for c in cols), F.lit(0)).cast("bigint"))
    long = wide.unpivot(["total_rows"], list(cols) + ["_all_columns"], "column", "hits")
    label = F.when(F.col("column") == "_all_columns", F.lit("*")).otherwise(F.col("column"))
    return long.select(label.alias("column"), "total_rows", "hits")


def term_hits_all_columns(df: DataFrame, term: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Cell hits per column (non-text columns as text) plus a 'total' row."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(contains_term(_text(c), term)).alias(c) for c in cols])
    wide = wide.withColumn("total", sum((F.col(f"`{c}`") for c in cols), F.lit(0)).cast("bigint"))
    return wide.unpivot([], cols + ["total"], "column", "hits")


def term_stats_by_group(df: DataFrame, by: Sequence[str], cols: Sequence[str], term: str) -> DataFrame:
    """Per group: rows, occurrences and cell hits over the listed cells."""
    occ = sum((literal_count(_text(c), term) for c in cols), F.lit(0))
    hits = sum((contains_term(_text(c), term).cast("int") for c in cols), F.lit(0))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(occ.cast("bigint")).cast("bigint").alias("occurrences"),
        F.sum(hits.cast("bigint")).cast("bigint").alias("cell_hits"))


def term_summary(df: DataFrame, cols: Sequence[str], term: str) -> DataFrame:
    """One row: total_rows, occurrences, cell_hits and rows_hit for the listed cells."""
    occ = sum((literal_count(_text(c), term) for c in cols), F.lit(0))
    hits = sum((contains_term(_text(c), term).cast("int") for c in cols), F.lit(0))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(occ.cast("bigint")), F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce(F.sum(hits.cast("bigint")), F.lit(0)).cast("bigint").alias("cell_hits"),
        F.count_if(hits > 0).alias("rows_hit"),
    ).select(F.lit(term).alias("term"), "total_rows", "occurrences", "cell_hits", "rows_hit")


def text_features(df: DataFrame, col: str, term: str, pattern: str) -> DataFrame:
    """Per row: lowered, stripped, length, has_term, occurrences and first_match of a column.

    A NULL value gives NULL in every feature.
    """
    value = F.col(col)
    lowered = F.lower(value)
    present = value.isNotNull()
    # The term as given, in both features: one with a capital is never in lower-cased text.
    removed = F.char_length(lowered) - F.char_length(F.replace(lowered, F.lit(term), F.lit("")))
    occurrences = F.floor(removed / max(1, len(term)))
    return df.select(
        "*",
        lowered.alias("lowered"),
        strip_ws(value).alias("stripped"),
        F.char_length(value).cast("int").alias("length"),
        F.when(present, F.contains(lowered, F.lit(term))).alias("has_term"),
        F.when(present, occurrences).cast("int").alias("occurrences"),
        F.when(present, F.regexp_extract(lowered, pattern, 0)).alias("first_match"))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose lower-cased column has a non-empty match of ``pattern``."""
    return df.where(has_nonempty_match(F.lower(_text(col)), pattern))
