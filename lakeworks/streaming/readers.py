"""Reading sessions of monitored file readers, from a stream of process samples.

The stream's state is one row for each host, process and time slot of the length of the allowed gap. Samples of one slot always belong
to one session, so the slots say all that sessions need, and a sample counts however late it comes: it changes its slot, and the
sessions are laid out again from the slots when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.plans.processes import classify_processes
from lakeworks.session import scratch_path
from lakeworks.sources.tables import table_path
from lakeworks.streaming.common import fold_changes, latest_entries, read_change_log, run_until_caught_up, stream_source, write_batch
from lakeworks.streaming.processes import SAMPLES_SCHEMA

KEYS = ("host", "slot", "pid")
VALUES = ("started_at", "ended_at", "samples", "peak_rss_bytes")
SLOTS_SCHEMA = "host string, slot bigint, pid int, started_at timestamp_ntz, ended_at timestamp_ntz, samples bigint, peak_rss_bytes bigint"
EPOCH = "1970-01-01 00:00:00"


def _microseconds(since, until) -> F.Column:
    return F.timestamp_diff("MICROSECOND", since, until)


def reader_slot_stream(spark: SparkSession, source: str, changes: str, checkpoint: str, gap_seconds: int = 3600,
                       max_files_per_trigger: int | None = None) -> None:
    """Count each sample of a file reader once in its slot; each batch logs the slots it changed.

    The gap belongs to the checkpoint: another one needs a new checkpoint and log.
    """
    samples = stream_source(spark, source, SAMPLES_SCHEMA, max_files_per_trigger)
    time = _microseconds(F.lit(EPOCH).cast("timestamp_ntz"), "sampled_at")
    gap = F.lit(gap_seconds * 1_000_000)
    readers = classify_processes(samples).where(F.col("kind") == "file_read").dropDuplicates(["sample_id"])
    slots = readers.groupBy("host", (time - F.pmod(time, gap)).alias("slot"), "pid").agg(
        F.min("sampled_at").alias("started_at"), F.max("sampled_at").alias("ended_at"),
        F.count(F.lit(1)).alias("samples"), F.max("rss_bytes").alias("peak_rss_bytes"))
    run_until_caught_up(slots, checkpoint, lambda batch, i: write_batch(batch, changes, i), output_mode="update")
    fold_changes(spark, changes, SLOTS_SCHEMA, KEYS)


def read_sessions(spark: SparkSession, changes: str, gap_seconds: int = 3600) -> DataFrame:
    """One row per session: a host's samples of which none is more than the gap after the one before.

    The windows run over one row for each slot of a host.
    """
    slots = latest_entries(read_change_log(spark, changes, SLOTS_SCHEMA), KEYS, VALUES)
    in_order = Window.partitionBy("host").orderBy("slot")
    spans = slots.groupBy("host", "slot").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    silence = _microseconds(F.lag("last").over(in_order), "first")
    begins = F.when(silence.isNull() | (silence > gap_seconds * 1_000_000), F.col("first"))
    sessions = spans.withColumn("begins", begins).select(
        "host", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("session"))
    return slots.join(sessions, ["host", "slot"]).groupBy("host", F.col("session").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("samples").alias("samples"), F.count_distinct("pid").alias("processes"),
        F.max("peak_rss_bytes").alias("peak_rss_bytes"))


def host_reading_sessions_stream(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600, root: str | None = None) -> DataFrame:
    """When each host's file readers were at work, with their peak memory, from the streamed samples."""
    root = root or scratch_path(spark, "reading-sessions")
    reader_slot_stream(spark, table_path(tables_dir, "proc_samples"), f"{root}/slots", f"{root}/_checkpoint", gap_seconds)
    return read_sessions(spark, f"{root}/slots", gap_seconds)
