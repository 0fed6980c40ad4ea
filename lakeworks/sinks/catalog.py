"""Catalog statements: databases, managed and external tables, listings.

Every statement is idempotent (IF NOT EXISTS), so a setup can run twice.
Databases get an explicit location, since a session's warehouse folder is
fixed when the session starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")


def create_managed_table(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Create a managed Parquet table as the rows of ``df``; an existing table is left as it is."""
    if spark.catalog.tableExists(name):
        return
    df.write.format("parquet").mode("ignore").saveAsTable(name)


def create_external_table(spark: SparkSession, name: str, path: str, schema_ddl: str,
                          partition_by: tuple[str, ...] = ()) -> None:
    """Create a table over existing Parquet files and register their partitions.

    Dropping the table later leaves the files in place.
    """
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema_ddl}) USING parquet{parts} "
              f"LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def list_databases(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    """Database names, optionally matching a SHOW DATABASES pattern."""
    like = f" LIKE '{pattern}'" if pattern else ""
    return spark.sql(f"SHOW DATABASES{like}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """(database, table_name, is_external) for the catalog tables of a database; views excluded."""
    rows = [(database, t.name, t.tableType == "EXTERNAL")
            for t in spark.catalog.listTables(database) if not t.isTemporary]
    schema = StructType([StructField("database", StringType(), False),
                         StructField("table_name", StringType(), False),
                         StructField("is_external", BooleanType(), False)])
    return spark.createDataFrame(rows, schema)
