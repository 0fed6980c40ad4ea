"""Stored snapshots of a keyed table, and the rows in which two of them differ.

A snapshot keeps its rows in parts and, within these, in buckets, both by a hash of the key, with a digest of each bucket. Two
snapshots are compared from the top: parts with equal digests are left alone, then buckets, and only the rows of buckets that differ
are read and joined. So the work follows the number of changes rather than the size of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

PARTS, BUCKETS = 16, 1024
DIGESTS = "part int, bucket int, n bigint, digest_a bigint, digest_b bigint"


def _digest(columns: list[str], seed: int) -> Column:
    """A hash of a row in which a missing value counts too."""
    return F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns))


def _combined(children: DataFrame, *keys: str) -> DataFrame:
    return children.groupBy(*keys).agg(F.sum("n").alias("n"), F.bit_xor("digest_a").alias("digest_a"), F.bit_xor("digest_b").alias("digest_b"))


def write_snapshot(rows: DataFrame, path: str, key: str) -> None:
    """Store ``rows``, one for each value of ``key``, with their digests."""
    place = F.pmod(F.xxhash64(key), F.lit(PARTS * BUCKETS)).cast("int")
    placed = rows.withColumn("bucket", F.pmod(place, F.lit(BUCKETS))).withColumn("part", F.floor(place / BUCKETS).cast("int"))
    (placed.hint("rebalance", "part").sortWithinPartitions("part", "bucket")
     .write.mode("overwrite").partitionBy("part").parquet(f"{path}/rows"))
    stored = _read_rows(rows.sparkSession, path, rows.schema)
    digests = stored.select("part", "bucket", F.lit(1).alias("n"), _digest(rows.columns, 1).alias("digest_a"), _digest(rows.columns, 2).alias("digest_b"))
    _combined(digests, "part", "bucket").coalesce(1).write.mode("overwrite").parquet(f"{path}/digests")


def _read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    places = [StructField("bucket", IntegerType()), StructField("part", IntegerType())]
    return spark.read.schema(StructType([*schema, *places])).parquet(f"{path}/rows")


def _differing(before: DataFrame, after: DataFrame, *keys: str) -> list[tuple]:
    """The keys whose digests differ or which only one side has."""
    sides = [_combined(side, *keys).select(*keys, F.struct("n", "digest_a", "digest_b").alias(name)) for side, name in ((before, "b"), (after, "a"))]
    return [tuple(row) for row in sides[0].join(sides[1], list(keys), "full").where(~F.col("b").eqNullSafe(F.col("a"))).select(*keys).collect()]


def snapshot_changes(spark: SparkSession, before: str, after: str, key: str, schema: StructType) -> DataFrame:
    """Rows added, removed or changed between two snapshots, with ``change``; a removed row shows what it was.

    ``schema`` is that of both snapshots. At most ``PARTS * BUCKETS`` bucket numbers pass through the driver.
    """
    digests = [spark.read.schema(DIGESTS).parquet(f"{path}/digests") for path in (before, after)]
    parts = [part for part, in _differing(*digests, "part")]
    buckets = _differing(*(side.where(F.col("part").isin(parts)) for side in digests), "part", "bucket")
    inside = F.col("part").isin(parts) & F.col("bucket").isin(sorted({bucket for _, bucket in buckets}))
    old, new = (_read_rows(spark, path, schema).where(inside).select(key, F.struct(*schema.names).alias(name))
                for path, name in ((before, "old"), (after, "new")))
    same = reduce(Column.__and__, (F.col("old")[c].eqNullSafe(F.col("new")[c]) for c in schema.names))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    rows = old.join(new, key, "full").select(change.alias("change"), F.coalesce("new", "old").alias("row")).where(F.col("change").isNotNull())
    return rows.select("change", "row.*")
