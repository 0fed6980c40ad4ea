"""Reading an operational table over JDBC in parallel slices of its key range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, split_column: str, lower_bound: int,
              upper_bound: int, num_partitions: int, properties: dict[str, str] | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel queries over ``split_column``.

    Spark issues one query per slice of [lower_bound, upper_bound); rows
    outside the bounds fall in the first and last slices, so none are lost.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, split_column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Least and greatest key of a table, read by one pushed-down aggregate query."""
    query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0) + 1
