"""The operators of this package applied to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.byte_passages import remove_repeated_bytes
from lakeworks.llm.decontamination import contaminated_words
from lakeworks.llm.language_model import score_texts
from lakeworks.llm.quality_classifier import classify_quality
from lakeworks.llm.quality_rules import judge_documents
from lakeworks.llm.simhash import near_duplicates
from lakeworks.llm.token_alignment import link_tokens
from lakeworks.llm.token_counts import count_tokens
from lakeworks.llm.token_files import read_token_files, write_token_files
from lakeworks.llm.toxicity import find_toxic
from lakeworks.llm.word_passages import remove_repeated_passages
from lakeworks.session import scratch_path
from lakeworks.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words covered by benchmark windows, and a digest of the items found."""
    found = contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the measures of the quality rules and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_documents(documents).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "class_distance", "word_distance")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the classifier's quality score, and whether its label was kept from training."""
    return classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and the smallest id of its group."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 4096 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to packed files and returns what reading them back gives."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes in strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability by word frequencies and by the class model."""
    return score_texts(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words in passages of 50 words that an earlier document has, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: tokens of two tokenizers, how they group and link, and how common its links are in the corpus."""
    documents, _ = link_tokens(read_table(spark, tables_dir, "documents"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, whether its label was kept from training, and where its toxic words are."""
    return find_toxic(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
