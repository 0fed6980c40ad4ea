"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate tables (streams, conversions, line indexes)
need a folder every executor can reach. The library takes it from the
session's ``spark.checkpoint.dir``, the shared folder a cluster names for
checkpoints. Only a local-mode session without that setting gets a
private temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "lakeworks", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create a session with adaptive execution on and the UI off.

    Streaming state (a row per order, per word) lives in RocksDB on executor
    disk rather than in executor memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session with neither gets a fresh temporary folder, which is
    then set as its checkpoint folder; a cluster session without one is an
    error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        # Named after the context started: let DataFrame.checkpoint use it too.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="lakeworks-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/lakeworks/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new scratch table and return the table as read back.

    Cuts the lineage in the shared folder, so a lost executor costs only the
    reads in progress. The table read back carries its size, by which Spark
    decides whether to broadcast it, and no partitioning, so a join on it can
    still split skewed keys. An empty frame keeps its columns.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_in_storage(spark: SparkSession, path: str) -> str:
    """The absolute path without scheme and host."""
    fs, hpath = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().getPath())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stable_scratch_path(spark: SparkSession, purpose: str, *key_parts: object) -> str:
    """A path under the checkpoint root that is the same for the same key.

    Used for outputs that are written once and reused, such as a Parquet
    copy of a source table; the key names the source and its version.
    """
    import hashlib
    digest = hashlib.sha1("\x1f".join(map(str, key_parts)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/lakeworks/{purpose}-{digest}"


def file_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file or folder, to key derived copies."""
    fs, hpath = _hadoop_path(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))
