"""Whitespace tokens and word frequencies.

Tokens are maximal runs of non-white-space characters (see
``lakeworks.functions.text``); they keep case, punctuation and Unicode
form. Word counts are plain grouped counts, so the most frequent words are
pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.text import tokens


def tokenize(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per token: the keys, token_no from 1 in reading order, and the token."""
    return (df.select(*keys, F.posexplode(tokens(col)).alias("pos", "token"))
            .select(*keys, (F.col("pos") + 1).cast("bigint").alias("token_no"), "token"))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of every distinct token."""
    words = df.select(F.explode(tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_lookup(df: DataFrame, col: str, word: str) -> DataFrame:
    """Occurrences of one exact token; no row when it never occurs.

    Matching tokens are counted inside each text row, so only one number per
    row is summed and no token is shuffled.
    """
    per_row = F.size(F.filter(tokens(col), lambda t: t == F.lit(word)))
    total = df.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("count"))
    return total.where(F.col("count") > 0).select(F.lit(word).alias("word"), "count")


def approx_top_words(df: DataFrame, col: str, k: int, tracked: int = 100_000) -> DataFrame:
    """About the k most frequent tokens with estimated counts, from sketches of at most ``tracked`` words each.

    Memory doesn't grow with the vocabulary. A count is off by about 3.5 / ``tracked`` of all tokens at most.
    """
    words = df.select(F.explode(tokens(col)).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "count")


def distinct_words_per_row(df: DataFrame, col: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Per row key: exact token count and a HyperLogLog++ estimate of distinct tokens.

    Each text row's tokens are sketched in the task that read it; only small
    sketches cross the shuffle.
    """
    words = df.select(key, F.explode_outer(tokens(col)).alias("word"))
    return words.groupBy(key).agg(
        F.count("word").alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))
