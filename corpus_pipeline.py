"""From raw documents to packed training tokens, in five stages.

    python corpus_pipeline.py TABLES_DIR

Each stage is a function of (spark, docs, tables_dir). It gets the documents that the stage before it
left, as a written table, and returns those it keeps; the last one returns an index of the token files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeworks.llm.decontamination import decontaminate
from lakeworks.llm.mixing import training_order
from lakeworks.llm.quality_rules import judge_documents
from lakeworks.llm.simhash import drop_near_duplicates
from lakeworks.llm.token_files import read_token_files, write_token_files
from lakeworks.session import build_session, scratch_path, stored
from lakeworks.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_in_training_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, stored in training order."""
    return training_order(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files in the order in which the documents are stored; returns each document's place in them.

    A table that isn't read from files has no stored order; its documents are packed by id.
    """
    path = scratch_path(spark, "token-files")
    try:
        docs.select("_metadata.row_index").schema
        order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    except AnalysisException:
        order = None
    write_token_files(docs, path, order=order)
    return read_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_in_training_order),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).show()
