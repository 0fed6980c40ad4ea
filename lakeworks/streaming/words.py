"""Running word frequencies over text files arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import tokens
from lakeworks.session import scratch_path
from lakeworks.sources.tables import table_path
from lakeworks.streaming.common import (fold_changes, latest_entries, read_change_log, run_until_caught_up,
                                        stream_source, write_batch)

TEXT_FILES_SCHEMA = "file_id bigint, path string, modified_at timestamp_ntz, content string"
COUNTS_SCHEMA = "word string, count bigint"


def word_count_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Count tokens of arriving files; each batch logs the words whose count changed."""
    files = stream_source(spark, source, TEXT_FILES_SCHEMA, max_files_per_trigger)
    counts = (files.select(F.explode(tokens("content")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    run_until_caught_up(counts, checkpoint, lambda b, i: write_batch(b, changes, i), output_mode="update")
    fold_changes(spark, changes, COUNTS_SCHEMA, ["word"])


def read_word_counts(spark: SparkSession, changes: str) -> DataFrame:
    """The current word frequency table from the change log."""
    return latest_entries(read_change_log(spark, changes, COUNTS_SCHEMA), ["word"], ["count"])


def word_count_stream_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Word frequencies kept up to date from the text file stream; equals the batch count."""
    root = root or scratch_path(spark, "word-stream")
    word_count_stream(spark, table_path(tables_dir, "text_files"), f"{root}/changes", f"{root}/_checkpoint")
    return read_word_counts(spark, f"{root}/changes")
