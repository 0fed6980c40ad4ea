"""Erasing citizens from the stored lake on request.

Typed citizens and orders are stored by day and by a hash of the citizen, so an erasure reads and rewrites only the folders that the
given citizens can be in. Rejected lines can hold an id anywhere in their text; all of them are searched, and only days with
a hit are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.citizen_records import RECORD_COLUMNS, citizen_records
from lakeworks.plans.citizen_reports import rejected_lines
from lakeworks.plans.orders import ORDER_COLUMNS
from lakeworks.session import scratch_path, stored
from lakeworks.sinks.files import replace_partitions, write_parquet_partitioned
from lakeworks.sources.tables import read_table

BY_PERSON, BY_DAY = ("load_date", "person_part"), ("load_date",)


def person_part(person: Column, parts: int) -> Column:
    """The folder number of a citizen."""
    return F.pmod(F.xxhash64(person), F.lit(parts)).cast("int")


def store_citizen_data(lines: DataFrame, extract: DataFrame, root: str, parts: int = 8) -> None:
    """Store data lines, rejected lines and orders under ``root`` as ``erase_citizens`` expects them.

    Orders without a customer are spread by their own id.
    """
    records = citizen_records(lines).select(*RECORD_COLUMNS, person_part(F.col("id"), parts).alias("person_part"))
    write_parquet_partitioned(records, f"{root}/citizens", BY_PERSON)
    write_parquet_partitioned(rejected_lines(lines).select("file_name", "line_no", "load_date", "value", "reason"), f"{root}/quarantine", BY_DAY)
    orders = extract.select(*ORDER_COLUMNS, person_part(F.coalesce("customer_id", "order_id"), parts).alias("person_part"))
    write_parquet_partitioned(orders, f"{root}/orders", BY_PERSON)


def rewrite_matching(spark: SparkSession, path: str, by: Sequence[str], matches: Column, change: Callable[[DataFrame], DataFrame]) -> tuple[int, int, int]:
    """Apply ``change`` to every partition with a matching row and leave the others' files alone.

    Returns the rows before, the rows that matched, and the rows after. What stays is first stored elsewhere, so a run that stops
    halfway loses nothing and can be repeated.
    """
    table = spark.read.parquet(path)
    before = table.count()
    hits = table.where(matches).groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()  # a row for each partition
    if hits:
        partitions = [tuple(r)[:-1] for r in hits]
        touched = spark.createDataFrame(partitions, table.select(*by).schema)
        for name, values in zip(by, zip(*partitions)):  # keeps the scan to these folders
            table = table.where(F.col(name).isin(list(set(values))))
        replace_partitions(stored(change(table.join(F.broadcast(touched), list(by), "left_semi")), "kept-rows"), path, by, partitions)
    return before, sum(r["n"] for r in hits), spark.read.schema(table.schema).parquet(path).count()


def erase_citizens(spark: SparkSession, root: str, ids: Sequence[int], parts: int = 8) -> DataFrame:
    """Erase citizens from the data under ``root``; per dataset, the rows before, those that matched and those after.

    Data lines of the given ids and rejected lines with an id's 12 digits anywhere are deleted. Orders stay, without their customer.
    ``parts`` is that of ``store_citizen_data``. Ids that occur nowhere match nothing, so erasing again changes nothing.
    """
    ids = sorted(set(ids))
    numbers = F.array(*map(F.lit, ids)).cast("array<bigint>")
    folders = [r[0] for r in spark.range(1).select(F.explode(numbers).alias("id")).select(person_part(F.col("id"), parts)).distinct().collect()]
    of_person = lambda column: F.col("person_part").isin(folders) & F.col(column).isin(ids)
    digits = "|".join(f"{i:012d}" for i in ids) or "(?!)"
    steps = [
        ("citizens", BY_PERSON, of_person("id"), lambda t: t.where(~of_person("id"))),
        ("quarantine", BY_DAY, F.col("value").rlike(digits), lambda t: t.where(~F.col("value").rlike(digits))),
        ("orders", BY_PERSON, of_person("customer_id"),
         lambda t: t.withColumn("customer_id", F.when(~F.coalesce(of_person("customer_id"), F.lit(False)), F.col("customer_id")))),
    ]
    report = [(name, *rewrite_matching(spark, f"{root}/{name}", by, matches, change)) for name, by, matches, change in steps]
    return spark.createDataFrame(report, "dataset string, rows_before bigint, rows_matched bigint, rows_after bigint")


def citizen_erasure(spark: SparkSession, tables_dir: str, ids: Sequence[int] = (100000000007, 100000000011), root: str | None = None) -> DataFrame:
    """Store all citizens, rejected lines and orders, erase the given citizens, and report what was removed."""
    root = root or scratch_path(spark, "personal-data")
    store_citizen_data(read_table(spark, tables_dir, "citizen_lines"), read_table(spark, tables_dir, "order_extract"), root)
    return erase_citizens(spark, root, ids)
