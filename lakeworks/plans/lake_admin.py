"""Lake administration: catalog registration and file layout profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.citizen_lake import citizens_parquet
from lakeworks.session import scratch_path
from lakeworks.sinks.catalog import create_database, create_external_table, create_managed_table, list_tables
from lakeworks.sources.tables import read_table, table_path
from lakeworks.streaming.citizens import RECORDS_DDL, ingest_citizen_stream


def register_lake(spark: SparkSession, tables_dir: str, database: str, root: str, citizens_folder: str) -> None:
    """Create the database, the managed orders table and the external citizens table if missing."""
    create_database(spark, database, f"{root}/{database}.db")
    create_managed_table(spark, f"{database}.orders", read_table(spark, tables_dir, "order_extract"))
    create_external_table(spark, f"{database}.citizens", citizens_folder,
                          f"{RECORDS_DDL}, ingest_batch bigint", ("load_date", "ingest_batch"))


def lake_catalog_setup(spark: SparkSession, tables_dir: str, database: str = "lake",
                       root: str | None = None) -> DataFrame:
    """Register the lake twice (the second run changes nothing) and list its tables."""
    root = root or scratch_path(spark, "catalog")
    lake = f"{root}/citizens"
    ingest_citizen_stream(spark, table_path(tables_dir, "citizen_lines"), lake, f"{root}/quarantine",
                          f"{root}/_checkpoint")
    register_lake(spark, tables_dir, database, root, lake)
    register_lake(spark, tables_dir, database, root, lake)
    return list_tables(spark, database)


def file_split_profile(df: DataFrame) -> DataFrame:
    """Per stored file: size, number of read splits, rows, and share of all rows.

    Uses the scan's hidden file metadata, so the profile is one aggregate
    over one scan and reflects how Spark actually splits the files.
    """
    meta = df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size"),
                     F.col("_metadata.file_block_start").alias("block_start"))
    per_file = meta.groupBy("file_path", "file_size").agg(
        F.count_distinct("block_start").alias("splits"), F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()  # answered from the files' footers
    return per_file.select("file_path", "file_size", "splits", "rows", (F.col("rows") / total).alias("row_share"))


def lake_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File profile of the country-partitioned citizens copy, largest shares first visible by row_share."""
    path = citizens_parquet(spark, tables_dir)
    stored = spark.read.parquet(path)
    return file_split_profile(stored).withColumn(
        "partition", F.regexp_extract("file_path", r"country=([^/]*)", 1))
