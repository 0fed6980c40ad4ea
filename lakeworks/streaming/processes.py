"""Per-host CPU and memory in five-minute windows from a stream of process samples.

Each micro-batch logs what the windows need of its samples, by batch id. The
table removes copies by sample id when it is read, so a sample counts once
and lands in its window however late it arrives, and the stream holds no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.processes import MIB, cpu_mean
from lakeworks.session import scratch_path
from lakeworks.sources.tables import table_path
from lakeworks.streaming.common import fold_changes, read_change_log, run_until_caught_up, stream_source, write_batch

SAMPLES_SCHEMA = ("sample_id bigint, sampled_at timestamp_ntz, received_at timestamp_ntz, host string, "
                  "pid int, name string, cmdline array<string>, cpu_num int, num_threads int, "
                  "cpu_per_core array<double>, rss_bytes bigint, total_bytes bigint")
LOG_SCHEMA = "sample_id bigint, host string, sampled_at timestamp_ntz, cpu double, rss_bytes bigint"


def host_window_stream(spark: SparkSession, source: str, log: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Log the samples of each batch, once per sample id within the batch."""
    samples = stream_source(spark, source, SAMPLES_SCHEMA, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sample_id", "host", "sampled_at", cpu_mean(F.col("cpu_per_core")).alias("cpu"), "rss_bytes")
        write_batch(rows.dropDuplicates(["sample_id"]), log, batch_id)

    run_until_caught_up(samples, checkpoint, append)
    fold_changes(spark, log, LOG_SCHEMA, ["sample_id"])


def read_host_windows(spark: SparkSession, log: str, window_minutes: int = 5) -> DataFrame:
    """One row per (host, window_start) over all logged samples."""
    samples = read_change_log(spark, log, LOG_SCHEMA).dropDuplicates(["sample_id"])
    merged = samples.groupBy("host", F.window("sampled_at", f"{window_minutes} minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("cpu").alias("cpu_sum"), F.count("cpu").alias("cpu_n"),
        F.max("rss_bytes").alias("rss_max"))
    return merged.select(
        "host", "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("window_end"),
        "samples", F.when(F.col("cpu_n") > 0, F.col("cpu_sum") / F.col("cpu_n")).alias("cpu_mean"),
        (F.col("rss_max") / F.lit(MIB)).alias("rss_max_mib"))


def host_cpu_windows_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-host five-minute CPU and memory windows over the streamed samples."""
    root = root or scratch_path(spark, "host-windows")
    host_window_stream(spark, table_path(tables_dir, "proc_samples"), f"{root}/samples", f"{root}/_checkpoint")
    return read_host_windows(spark, f"{root}/samples")
