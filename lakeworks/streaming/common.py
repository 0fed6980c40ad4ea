"""Shared pieces of the lake's streams: sources, runs and batch-keyed change logs.

Streams read files with a checkpoint, so a restart resumes after the last
committed batch and no file is read twice. Results leave each micro-batch
through ``foreachBatch`` into a folder per batch id: a batch replayed after
a failure overwrites its own folder, so its rows never land twice. A
*change log* holds, per batch, the keys whose aggregate changed and their
new value; the current table is the newest entry per key. After a number of
batches the log is folded: the newest entries so far are written to a base
beside it, and readers take the base and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import is_file, list_children, path_exists


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file given by path.

    A file stream watches a folder; a single file is watched through a
    pattern that matches only its name.
    """
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (df.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_folder(log_path: str, batch_id: int) -> str:
    return f"{log_path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(log_path, batch_id))


def read_change_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """The entries of a change log with their batch_id: the latest base and all batches since; empty before the first batch."""
    schema = f"{schema}, batch_id bigint"
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    log, folded = spark.read.schema(schema).parquet(log_path), folded_until(spark, log_path)
    if folded < 0:
        return log
    return spark.read.schema(schema).parquet(_base_folder(log_path, folded)).unionByName(log.where(F.col("batch_id") > folded))


def _base_folder(log_path: str, batch_id: int) -> str:
    return f"{log_path.rstrip('/')}-base/until={batch_id}"


def folded_until(spark: SparkSession, log_path: str) -> int:
    """The last batch that the latest complete base holds; -1 without one."""
    bases = [int(name.split("=")[1]) for name in list_children(spark, f"{log_path.rstrip('/')}-base")]
    return max((b for b in bases if path_exists(spark, f"{_base_folder(log_path, b)}/_SUCCESS")), default=-1)


def fold_changes(spark: SparkSession, log_path: str, schema: str, keys: Sequence[str], after_batches: int = 50) -> None:
    """Write a new base once ``after_batches`` batches have come since the last one.

    Call it after a run has caught up: no batch is replayed then, so none that a base holds can still change. Folded batches
    are no longer read and can be removed by whoever keeps the storage.
    """
    last = max((int(name.split("=")[1]) for name in list_children(spark, log_path) if name.startswith("batch_id=")), default=-1)
    if last - folded_until(spark, log_path) < after_batches:
        return
    log = read_change_log(spark, log_path, schema)
    values = [c for c in log.columns if c not in keys]
    latest_entries(log, keys, values).write.mode("overwrite").parquet(_base_folder(log_path, last))


def latest_entries(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest entry per key: values from the greatest batch_id carrying it."""
    best = F.max(F.struct(F.col("batch_id").alias("_order"), *[F.col(v) for v in values])).alias("_b")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col("_b")[v].alias(v) for v in values])
