"""Citizens streams: daily ingestion into the lake and running population counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.citizen_records import RECORD_COLUMNS, citizen_records
from lakeworks.plans.citizen_reports import rejected_lines
from lakeworks.session import scratch_path
from lakeworks.sources.tables import table_path
from lakeworks.streaming.common import (fold_changes, latest_entries, read_change_log, run_until_caught_up,
                                        stream_source, write_batch)

LINES_SCHEMA = "file_name string, line_no bigint, load_date date, value string"
RECORDS_DDL = ("file_name string, line_no bigint, load_date date, id bigint, name string, "
               "birth_date date, gender string, country string, city string, email string, "
               "occupation string, updated_at timestamp_ntz")
POPULATION_SCHEMA = "country string, population bigint, females bigint"


def ingest_citizen_stream(spark: SparkSession, source: str, lake: str, quarantine: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land citizens lines as typed rows in ``lake`` and rejected lines in ``quarantine``.

    Both tables are partitioned by load_date and, below it, by the ingest
    batch, and each batch dynamically overwrites only its own partitions.
    A batch replayed after a stop therefore replaces its own output, and a
    restart adds no row twice.
    """
    lines = stream_source(spark, source, LINES_SCHEMA, max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("ingest_batch")
        batch = batch.persist()  # read by both writes
        records = citizen_records(batch).select(*RECORD_COLUMNS, tag)
        (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date", "ingest_batch").parquet(lake))
        bad = rejected_lines(batch).select("*", tag)
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date", "ingest_batch").parquet(quarantine))
        batch.unpersist()

    run_until_caught_up(lines, checkpoint, land)


def read_citizen_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The typed citizens rows of the lake, in record column order."""
    return spark.read.schema(f"{RECORDS_DDL}, ingest_batch bigint").parquet(lake).select(*RECORD_COLUMNS)


def citizen_daily_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream every landed citizens line into the typed lake; return the lake's rows."""
    root = root or scratch_path(spark, "citizens-ingest")
    ingest_citizen_stream(spark, table_path(tables_dir, "citizen_lines"), f"{root}/lake",
                          f"{root}/quarantine", f"{root}/_checkpoint")
    return read_citizen_lake(spark, f"{root}/lake")


def population_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Running population and females per country, one change-log entry per updated country."""
    records = citizen_records(stream_source(spark, source, LINES_SCHEMA, max_files_per_trigger))
    counts = records.groupBy("country").agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(F.col("gender") == "Female").alias("females"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    run_until_caught_up(counts, checkpoint, publish, output_mode="update")
    fold_changes(spark, changes, POPULATION_SCHEMA, ["country"])


def read_population(spark: SparkSession, changes: str) -> DataFrame:
    """The current population table from the change log."""
    log = read_change_log(spark, changes, POPULATION_SCHEMA)
    return latest_entries(log, ["country"], ["population", "females"])


def citizen_population_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Population and females per country kept up to date from the citizens line stream."""
    root = root or scratch_path(spark, "population-stream")
    population_stream(spark, table_path(tables_dir, "citizen_lines"), f"{root}/changes",
                      f"{root}/_checkpoint")
    return read_population(spark, f"{root}/changes")
