"""File sinks: partitioned Parquet, convert-once, CSV exports and CSV logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from lakeworks.session import path_exists

# CSV options under which text round-trips: quotes doubled, blanks kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: an unquoted empty field is NULL and a quoted "" is empty text. The
# default nullValue ("") would turn both into NULL, so it is set to a
# character that CSV text does not carry.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # A quoted value may hold line breaks. A file is then read by one task, so writers bound its rows.
    "multiLine": "true",
}


class IncompleteTargetError(RuntimeError):
    """A target folder exists but carries no completion marker."""


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str],
                              mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write Snappy Parquet partitioned by ``by``.

    The rebalance hint lets adaptive execution split a partition value that
    holds a large share of the rows over several tasks and files, instead of
    hashing every row of it to one task. ``dynamic`` overwrites only the
    partitions present in ``df``.
    """
    writer = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, by: Sequence[str], partitions: Iterable[tuple]) -> None:
    """Replace the given partitions by what ``rows`` holds of them, even by nothing.

    Spark's dynamic overwrite alone leaves a partition without new rows as it was. ``by`` are date or integer columns, and
    each of ``partitions`` has their values. Rows of a single partition are written in one pass; otherwise ``rows`` is read several
    times, so it should be stored.
    """
    partitions = set(partitions)
    folder = lambda values: "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in zip(by, values))
    if len(partitions) == 1:
        rows.drop(*by).write.mode("overwrite").parquet(f"{path}/{folder(*partitions)}")
        return
    filled = {tuple(r) for r in rows.select(*by).distinct().collect()}  # a row for each partition
    write_parquet_partitioned(rows, path, by, dynamic=True)
    nothing = rows.drop(*by).limit(0)
    for values in partitions - filled:
        nothing.write.mode("overwrite").parquet(f"{path}/{folder(values)}")


def csv_to_parquet_once(spark: SparkSession, df: DataFrame, target: str,
                        partition_by: Sequence[str] = (), refresh: bool = False) -> bool:
    """Write ``df`` as Parquet at ``target`` unless a complete copy is already there.

    A target with a ``_SUCCESS`` marker is complete and is left alone (the
    call returns False). A target without one is a half-written copy: that
    is an error and nothing is written. ``refresh`` rewrites the target.
    Returns True when it wrote.
    """
    if path_exists(spark, target) and not refresh:
        if path_exists(spark, f"{target.rstrip('/')}/_SUCCESS"):
            return False
        raise IncompleteTargetError(f"{target} exists without a completion marker")
    if partition_by:
        write_parquet_partitioned(df, target, partition_by, mode="overwrite")
    else:
        df.write.mode("overwrite").parquet(target)
    return True


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000, mode: str = "overwrite") -> None:
    """Write CSV files with one header each, at most ``rows_per_file`` rows per file."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", int(rows_per_file)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV written by ``write_csv``; without a schema every column is text."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def arrays_as_text(df: DataFrame) -> DataFrame:
    """Replace array, map and struct columns by their JSON text, which CSV can hold."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to a CSV log folder, creating it on first use; nested values as JSON."""
    write_csv(arrays_as_text(df), path, mode="append")
