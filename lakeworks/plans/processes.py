"""Host process samples: the monitor's resource log and capacity reports.

``proc_samples`` rows come from a host monitor; a sample sent twice arrives
as two identical rows with the same ``sample_id``. Reports that count
samples de-duplicate by ``sample_id`` first; the monitor log keeps rows as
they arrived, like the original appending monitor did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import format_second
from lakeworks.operators.aggregates import top_k_per_group
from lakeworks.session import scratch_path, stored
from lakeworks.sinks.files import append_csv, read_csv
from lakeworks.sources.tables import read_table

SAMPLE_COLUMNS = ("sample_id", "sampled_at", "received_at", "host", "pid", "name", "cmdline",
                  "cpu_num", "num_threads", "cpu_per_core", "rss_bytes", "total_bytes")
# Labels written by the resource monitor, kept verbatim: a Python process
# reading a large file, an SQL client running a command, and the block
# notes for files that are not on the distributed file system and for
# those that have no blocks there.
READING_FILE = "Đang đọc file lớn"
RUNNING_SQL = "Đang chạy lệnh SQL"
NO_BLOCKS = "Không áp dụng block"
BLOCKS_NOT_FOUND = "Không phải HDFS hoặc không thể lấy block"
NOT_APPLICABLE = "N/A"
# A command-line item naming the file read contains one of these.
FILE_MARKERS = (".txt", ".csv", ".log")
MIB = 1048576


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "proc_samples")


def unique_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_id (repeats of a sample are identical rows)."""
    return samples.dropDuplicates(["sample_id"])


def cpu_mean(c: Column) -> Column:
    """Mean of a per-core CPU array; NULL when the array is NULL or empty."""
    return F.when(F.size(c) > 0, F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x) / F.size(c))


def file_read(cmdline: Column) -> Column:
    """The first command-line item naming a .txt, .csv or .log file, else 'N/A'."""
    def names_file(item: Column) -> Column:
        found = item.contains(FILE_MARKERS[0]) | item.contains(FILE_MARKERS[1]) | item.contains(FILE_MARKERS[2])
        return F.coalesce(found, F.lit(False))

    return F.coalesce(F.get(F.filter(cmdline, names_file), 0), F.lit(NOT_APPLICABLE))


def classify_processes(samples: DataFrame) -> DataFrame:
    """Keep file-reading Python and SQL-client samples, labelled, with the file read.

    A NULL command line is empty. ``python`` (exact name) with ``read_file``
    in the space-joined command line reads a file; ``psql`` runs SQL; every
    other process is dropped.
    """
    joined = F.array_join(F.coalesce(F.col("cmdline"), F.array().cast("array<string>")), " ")
    is_reader = (F.col("name") == "python") & joined.contains("read_file")
    is_sql = F.col("name") == "psql"
    file = F.when(is_reader, file_read(F.col("cmdline"))).otherwise(F.lit(NOT_APPLICABLE))
    return (samples.where(is_reader | is_sql)
            .withColumn("kind", F.when(is_reader, "file_read").otherwise("sql"))
            .withColumn("file", file))


def monitor_log_rows(samples: DataFrame, blocks: DataFrame) -> DataFrame:
    """The monitor's resource log columns for the kept samples.

    ``blocks`` lists the blocks of files on the distributed file system; a file
    read from there is logged with the bytes in all its blocks.
    """
    sizes = stored(blocks.groupBy("path").agg(F.sum("length").cast("string").alias("block_bytes")), "file-blocks")
    kept = classify_processes(samples)
    kept = kept.join(sizes, kept["file"] == sizes["path"], "left")
    reader = F.col("kind") == "file_read"
    on_hdfs = F.col("file").contains("hdfs://")
    block = F.when(~reader, F.lit(NOT_APPLICABLE)).when(~on_hdfs, F.lit(NO_BLOCKS))
    block = block.otherwise(F.coalesce("block_bytes", F.lit(BLOCKS_NOT_FOUND)))
    return kept.select(
        format_second(F.col("sampled_at")).alias("Timestamp"),
        F.col("name").alias("Process_Name"),
        F.when(reader, READING_FILE).otherwise(RUNNING_SQL).alias("Process_Description"),
        F.col("pid").alias("PID"), F.col("cpu_num").alias("CPU_Core"),
        F.col("num_threads").alias("Thread_Count"),
        F.col("cpu_per_core").alias("CPU_Usage_Per_Core"),
        (F.col("rss_bytes") / F.lit(MIB)).alias("RAM_Usage_MB"),
        cpu_mean(F.col("cpu_per_core")).alias("Total_CPU_Usage_Pct"),
        (F.lit(100.0) * F.col("rss_bytes") / F.col("total_bytes")).alias("Total_RAM_Usage_Pct"),
        F.col("file").alias("File_Being_Read"),
        block.alias("Block_Info"))


MONITOR_LOG_SCHEMA = ("Timestamp string, Process_Name string, Process_Description string, PID int, "
                      "CPU_Core int, Thread_Count int, CPU_Usage_Per_Core string, RAM_Usage_MB double, "
                      "Total_CPU_Usage_Pct double, Total_RAM_Usage_Pct double, File_Being_Read string, "
                      "Block_Info string")


def read_monitor_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV log back, arrays decoded from their JSON text."""
    log = read_csv(spark, path, MONITOR_LOG_SCHEMA)
    return log.withColumn("CPU_Usage_Per_Core", F.from_json("CPU_Usage_Per_Core", "array<double>"))


def process_monitor_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the kept samples to the CSV resource log and return the log's rows."""
    log_path = log_path or scratch_path(spark, "monitor-log")
    append_csv(monitor_log_rows(_samples(spark, tables_dir), read_table(spark, tables_dir, "hdfs_blocks")), log_path)
    return read_monitor_log(spark, log_path)


def resource_metrics(samples: DataFrame) -> DataFrame:
    """Per sample: time to the second, memory in MiB and percent of host, mean CPU."""
    return samples.select(
        "sample_id", "host", "pid", "name",
        format_second(F.col("sampled_at")).alias("ts_text"),
        (F.col("rss_bytes") / F.lit(MIB)).alias("rss_mib"),
        (F.lit(100.0) * F.col("rss_bytes") / F.col("total_bytes")).alias("mem_pct"),
        cpu_mean(F.col("cpu_per_core")).alias("cpu_mean"))


def process_resource_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource metrics of every distinct sample."""
    return resource_metrics(unique_samples(_samples(spark, tables_dir)))


def process_sample_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample_id with all its columns and the number of copies received."""
    grouped = _samples(spark, tables_dir).groupBy("sample_id").agg(
        F.any_value(F.struct(*[c for c in SAMPLE_COLUMNS if c != "sample_id"])).alias("s"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select("sample_id", *[F.col("s")[c].alias(c) for c in SAMPLE_COLUMNS
                                         if c != "sample_id"], "copies")


def file_reads_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (host, file) read by monitored Python readers: samples, processes, HDFS or not."""
    reads = classify_processes(unique_samples(_samples(spark, tables_dir))).where(
        F.col("kind") == "file_read")
    return reads.groupBy("host", "file").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("pid").alias("processes"),
        F.max("sampled_at").alias("last_seen"),
        F.min("sampled_at").alias("first_seen"),
    ).select("host", "file", "samples", "processes", F.col("file").contains("hdfs://").alias("on_hdfs"),
             "first_seen", "last_seen")


def top_memory_processes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per host, the k process names with the highest peak resident memory.

    Ranking runs over (host, name) aggregates, so even a host sending a large
    share of the samples contributes one row per process name.
    """
    per_name = _samples(spark, tables_dir).groupBy("host", "name").agg(
        F.max("rss_bytes").alias("peak_rss_bytes"), F.count_distinct("sample_id").alias("samples"))
    ranked = top_k_per_group(per_name, "host", [F.col("peak_rss_bytes").desc(), F.col("name").asc()], k)
    return ranked.select("host", "rank", "name", "peak_rss_bytes", "samples")


def approx_rss_quantiles_by_host(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Samples and approximate 50th, 95th and 99th percentiles of memory per host.

    ``percentile_approx`` keeps a bounded sketch per host in each task and
    merges sketches, so a host with most of the samples costs no more memory.
    """
    q = F.percentile_approx("rss_bytes", [0.5, 0.95, 0.99], accuracy)
    agg = unique_samples(_samples(spark, tables_dir)).groupBy("host").agg(
        F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return agg.select("host", "samples", *[F.col("q")[i].cast("bigint").alias(n)
                                           for i, n in enumerate(("p50", "p95", "p99"))])


def lag_seconds(sent: Column, received: Column) -> Column:
    """Seconds (fractional) from ``sent`` to ``received``, time-zone free."""
    return F.timestamp_diff("MICROSECOND", sent, received) / F.lit(1_000_000.0)


def sample_arrival_lag(spark: SparkSession, tables_dir: str, late_after_s: float = 600.0) -> DataFrame:
    """Per host and day of sampling: samples, maximum lag, and samples later than 10 minutes."""
    s = unique_samples(_samples(spark, tables_dir))
    lag = lag_seconds(F.col("sampled_at"), F.col("received_at"))
    return s.groupBy("host", F.to_date("sampled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.max(lag).alias("lag_max_s"),
        F.count_if(lag > late_after_s).alias("late_samples"))


# DuckDB SQL stating what the process reports return, over a view named proc_samples.
_UNIQUE_SAMPLES_SQL = "SELECT DISTINCT ON (sample_id) * FROM proc_samples"

PROCESS_RESOURCE_METRICS_SQL = (
    f"WITH s AS ({_UNIQUE_SAMPLES_SQL}) "
    "SELECT sample_id, host, pid, name, strftime(sampled_at, '%Y-%m-%d %H:%M:%S') AS ts_text, "
    "rss_bytes / 1048576.0 AS rss_mib, 100.0 * rss_bytes / total_bytes AS mem_pct, "
    "CASE WHEN len(cpu_per_core) > 0 THEN list_sum(cpu_per_core) / len(cpu_per_core) END AS cpu_mean FROM s")

TOP_MEMORY_PROCESSES_SQL = (
    "WITH p AS (SELECT host, name, max(rss_bytes) AS peak_rss_bytes, COUNT(DISTINCT sample_id) AS samples "
    "FROM proc_samples GROUP BY 1, 2), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY host "
    "ORDER BY peak_rss_bytes DESC, name) AS INTEGER) AS rank FROM p) "
    "SELECT host, rank, name, peak_rss_bytes, samples FROM r WHERE rank <= 5")

SAMPLE_ARRIVAL_LAG_SQL = (
    f"WITH s AS ({_UNIQUE_SAMPLES_SQL}) "
    "SELECT host, CAST(sampled_at AS DATE) AS day, COUNT(*) AS samples, "
    "max(date_diff('microsecond', sampled_at, received_at) / 1000000.0) AS lag_max_s, "
    "COUNT(*) FILTER (WHERE date_diff('microsecond', sampled_at, received_at) / 1000000.0 > 600) AS late_samples "
    "FROM s GROUP BY 1, 2")
