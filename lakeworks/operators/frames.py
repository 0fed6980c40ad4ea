"""SQL over DataFrames, and how a DataFrame's rows are spread over its partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame, sample: int = 5) -> DataFrame:
    """Per partition: its row count and its first ``sample`` rows as JSON.

    Each partition is reduced to one row before anything is shuffled.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # of the row in its partition
    tagged = df.select(F.spark_partition_id().alias("partition_id"), position.alias("position"),
                       F.struct(*df.columns).alias("row"))
    first = F.collect_list(F.when(F.col("position") < sample, F.struct("position", F.to_json("row").alias("json"))))
    return tagged.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"), F.sort_array(first)["json"].alias("first_rows"))


def sql_over_views(query: str, **frames: DataFrame) -> DataFrame:
    """Register each DataFrame as a session view under its keyword name and run ``query``."""
    if not frames:
        raise ValueError("sql_over_views needs at least one DataFrame")
    spark = next(iter(frames.values())).sparkSession
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
