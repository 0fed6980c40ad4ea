"""Which node reads which block when the whole distributed file system is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.balance import assign_evenly
from lakeworks.sources.tables import read_table


def hdfs_read_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block with a node that holds a copy, all nodes loaded as evenly as the copies allow; no node where no copy is left."""
    blocks = read_table(spark, tables_dir, "hdfs_blocks")
    readers = assign_evenly(blocks, "block_id", "length", "datanodes").withColumnRenamed("place", "node")
    return blocks.join(readers, "block_id", "left").select("block_id", "path", "block_no", "node")
