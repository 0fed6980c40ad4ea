"""A stored word index of documents, and ranked search in it.

The index has a row for each word of each document, stored by a hash of the word, and a row for each document with its length. A
search reads the parts that its words fall into, and within them only the row groups that can hold them. It never
reads a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{N}]+"
#: The constants of BM25: how soon more occurrences stop counting, and how much a document's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
POSTINGS = "word string, file_id bigint, path string, hits bigint, length bigint, part int"
LENGTHS = "file_id bigint, path string, length bigint"


def words_of(text: Column) -> Column:
    """Runs of letters, marks and numbers, each in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def build_word_index(documents: DataFrame, path: str, parts: int = 32) -> None:
    """Index ``documents`` (file_id, path, text) in a folder. A NULL text has no words.

    A very frequent word's rows are spread over several files, and sorted files let a search skip most of a part.
    """
    words = documents.select("file_id", "path", words_of(F.coalesce("text", F.lit(""))).alias("words"))
    words = words.withColumn("length", F.size("words").cast("bigint"))
    words.select("file_id", "path", "length").write.mode("overwrite").parquet(f"{path}/lengths")
    postings = (words.select("file_id", "path", "length", F.explode("words").alias("word")).groupBy("word", "file_id", "path", "length")
                .agg(F.count(F.lit(1)).alias("hits")).withColumn("part", _part(F.col("word"), parts)))
    (postings.select(*(c.split()[0] for c in POSTINGS.split(", "))).hint("rebalance", "part").sortWithinPartitions("part", "word")
     .write.mode("overwrite").partitionBy("part").parquet(f"{path}/postings"))


def search_words(spark: SparkSession, path: str, phrase: str, parts: int = 32) -> DataFrame:
    """(file_id, path, hits, score) of every indexed document with a word of the phrase, scored by BM25.

    A word counts once however often the phrase has it. ``parts`` is that of the index.
    """
    terms = spark.range(1).select(F.explode(F.array_distinct(words_of(F.lit(phrase)))).alias("word")).select("word", _part(F.col("word"), parts)).collect()
    found = spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(
        F.col("part").isin([part for _, part in terms]) & F.col("word").isin([word for word, _ in terms]))
    totals = spark.read.schema(LENGTHS).parquet(f"{path}/lengths").agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    having = found.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))  # a row for each word of the phrase
    rarity = F.log(1 + (totals["n"] - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    length = F.col("length") / F.lit(totals["mean"])
    weight = (SATURATION + 1) * F.col("hits") / (F.col("hits") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))
    return found.join(having, "word").groupBy("file_id", "path").agg(F.sum("hits").alias("hits"), F.sum(rarity * weight).alias("score"))
