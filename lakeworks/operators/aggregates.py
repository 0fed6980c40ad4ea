"""Grouped counts, collections and rankings.

All aggregates here are declarative, so Spark runs a partial aggregate in
each task before the shuffle; a hot key is pre-reduced to one row per task
and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import stored


def count_by_column(df: DataFrame, key: str | Column, alias: str = "n") -> DataFrame:
    """Rows per value of a key; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def count_by_key_where(df: DataFrame, key: str | Column, predicate: Column,
                       alias: str = "n") -> DataFrame:
    """Rows per key among rows meeting a predicate; keys with none are absent."""
    return count_by_column(df.where(predicate), key, alias)


def count_by_matching_column(df: DataFrame, pattern: str, alias: str = "n") -> DataFrame:
    """Count by the first column whose name contains ``pattern`` in any case.

    Missing values are left out. With no matching column the result is empty,
    with columns (column_name, value, alias).
    """
    match = next((c for c in df.columns if pattern.lower() in c.lower()), None)
    if match is None:
        return df.select(F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("value"),
                         F.lit(0).cast("bigint").alias(alias)).where(F.lit(False))
    return (df.where(F.col(match).isNotNull())
            .groupBy(F.col(match).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias(alias))
            .select(F.lit(match).alias("column_name"), "value", alias))


def collect_by_key(df: DataFrame, key: str, col: str, alias: str = "values") -> DataFrame:
    """All values per key as a sorted list, duplicates kept.

    Values are first counted per (key, value), so repeated values travel the
    shuffle once per task, then the list is rebuilt from the counts.
    """
    counted = df.groupBy(key, col).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"), F.col("_copies").alias("c"))))
        .alias("_vc"))
    values = F.flatten(F.transform("_vc", lambda x: F.array_repeat(x["v"], x["c"].cast("int"))))
    return grouped.select(key, values.alias(alias))


def rank_rows(df: DataFrame, order: Sequence[Column], alias: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order, however many there are.

    Tasks sort one range of rows each and store them with their places. A row's number is its place in its range plus the sizes of
    the earlier ranges, so only one size for each range passes through the driver.
    """
    place = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's place in the lower 33
    ranges = stored(df.orderBy(*order).select("*", place.alias("_place")), "ranks")
    task = F.shiftright("_place", 33).cast("int")
    sizes = dict(ranges.groupBy(task).count().collect())
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1))
    number = F.get(F.lit(before), task) + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.withColumn(alias, number.cast("bigint")).drop("_place")


def top_k(df: DataFrame, order: Sequence[Column], k: int, alias: str = "rank") -> DataFrame:
    """The first k rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered operator that keeps k rows
    per task, so no full sort or large single task happens; only the k
    survivors are numbered.
    """
    return df.orderBy(*order).limit(k).withColumn(alias, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    alias: str = "rank") -> DataFrame:
    """The first k rows of each group in a total order, numbered 1..k."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(alias, F.row_number().over(w).cast("int"))
            .where(F.col(alias) <= k))
