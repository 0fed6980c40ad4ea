"""The lake's daily jobs: the population report and the nightly refresh.

A daily job takes its load date, reads only that day's partition of the
input (the filter reaches the scan), and replaces only that day's
partition of each output table with dynamic partition overwrite, so a
rerun of a day leaves one copy of it and other days untouched.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.plans.citizen_lake import upsert_citizen_lines
from lakeworks.plans.citizen_records import citizen_records
from lakeworks.plans.orders import current_orders, load_order_extract
from lakeworks.session import path_exists, scratch_path, stored
from lakeworks.sinks.files import replace_partitions
from lakeworks.sources.tables import read_table, table_path
from lakeworks.streaming.citizens import ingest_citizen_stream

POPULATION_TABLE = "population_by_country"
TOP_FEMALE_TABLE = "top_female_countries"


def population_report(lines: DataFrame, top: int = 10) -> DataFrame:
    """Per (load_date, country): data lines, females and the female rank within the day.

    Ranks run over one day's country rows (a few hundred), never over lines.
    """
    recs = citizen_records(lines)
    counts = recs.groupBy("load_date", "country").agg(
        F.count(F.lit(1)).alias("population"),
        F.count_if(F.col("gender") == "Female").alias("females"))
    w = Window.partitionBy("load_date").orderBy(F.col("females").desc(), F.col("country").asc_nulls_last())
    rank = F.row_number().over(w)
    return counts.select("load_date", "country", "population", "females",
                         F.when((rank <= top) & (F.col("females") > 0), rank).cast("int").alias("female_rank"))


def publish_population(spark: SparkSession, lines: DataFrame, warehouse: str,
                       load_date: dt.date | None = None) -> None:
    """Publish the population and top-female tables, replacing every landed day, even by nothing.

    With ``load_date`` only that day is read and replaced.
    """
    if load_date is None:
        days = [tuple(r) for r in lines.select("load_date").distinct().collect()]  # one for each day
    else:
        lines, days = lines.where(F.col("load_date") == F.lit(load_date)), [(load_date,)]
    report = stored(population_report(lines), "population-report")
    replace_partitions(report, f"{warehouse}/{POPULATION_TABLE}", ["load_date"], days)
    top = report.where(F.col("female_rank").isNotNull()).select(
        "load_date", F.col("female_rank").alias("rank"), "country", "females")
    replace_partitions(top, f"{warehouse}/{TOP_FEMALE_TABLE}", ["load_date"], days)


def read_population(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(
        "country string, population bigint, females bigint, female_rank int, load_date date").parquet(
        f"{warehouse}/{POPULATION_TABLE}").select("load_date", "country", "population", "females", "female_rank")


def run_daily_population(spark: SparkSession, tables_dir: str, load_date: dt.date, warehouse: str) -> DataFrame:
    """Daily entry point: publish one load date's reports and return that day's rows."""
    publish_population(spark, read_table(spark, tables_dir, "citizen_lines"), warehouse, load_date)
    return read_population(spark, warehouse).where(F.col("load_date") == F.lit(load_date))


def daily_population_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Population, females and female rank per landing day and country, as published.

    Publishes every landed day in one job (each day's partition replaced).
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    publish_population(spark, read_table(spark, tables_dir, "citizen_lines"), warehouse)
    return read_population(spark, warehouse)


def _log_notifier(spark: SparkSession, log_path: str) -> Callable[[str, str], None]:
    def notify(status: str, message: str) -> None:
        spark.createDataFrame([(dt.datetime.now(), status, message)],
                              "at timestamp, status string, message string").write.mode("append").parquet(log_path)
    return notify


def nightly_lake_refresh(spark: SparkSession, tables_dir: str, root: str | None = None,
                         notify: Callable[[str, str], None] | None = None,
                         load_date: dt.date | None = None) -> DataFrame:
    """The whole daily run: land citizens and orders, merge current states, publish reports.

    With ``load_date`` orders are landed, citizens merged and reports published for that day alone; without, for
    every day. Citizens files are landed once each, whenever they arrived.
    Steps run in order; each records its duration and output row count. On
    success or failure ``notify(status, message)`` is called (by default it
    appends to a run-log table next to the outputs); a failure is re-raised
    after notifying. Returns the step summary.
    """
    root = root or scratch_path(spark, "nightly")
    notify = notify or _log_notifier(spark, f"{root}/run_log")
    steps: list[tuple[str, str, int, float]] = []

    def step(name: str, action: Callable[[], DataFrame]) -> None:
        started = time.monotonic()
        rows = action().count()
        steps.append((name, "ok", rows, round(time.monotonic() - started, 3)))

    lines = read_table(spark, tables_dir, "citizen_lines")
    extract = read_table(spark, tables_dir, "order_extract")
    if load_date is not None:
        lines, extract = (t.where(F.col("load_date") == F.lit(load_date)) for t in (lines, extract))
    try:
        def land_citizens() -> DataFrame:
            ingest_citizen_stream(spark, table_path(tables_dir, "citizen_lines"), f"{root}/lake/citizens",
                                  f"{root}/lake/citizens_quarantine", f"{root}/_checkpoints/citizens")
            return spark.read.parquet(f"{root}/lake/citizens")

        def land_orders() -> DataFrame:
            load_order_extract(extract, f"{root}/lake/orders")
            return spark.read.parquet(f"{root}/lake/orders")

        def merge_citizens() -> DataFrame:
            return upsert_citizen_lines(spark, f"{root}/state/citizens", lines)

        def sync_orders() -> DataFrame:
            current_orders(spark.read.parquet(f"{root}/lake/orders")).write.mode("overwrite").parquet(
                f"{root}/warehouse/orders")
            return spark.read.parquet(f"{root}/warehouse/orders")

        def publish_reports() -> DataFrame:
            publish_population(spark, lines, f"{root}/warehouse", load_date)
            return read_population(spark, f"{root}/warehouse")

        for name, action in (("land_citizens", land_citizens), ("land_orders", land_orders),
                             ("merge_citizens", merge_citizens), ("sync_orders", sync_orders),
                             ("publish_reports", publish_reports)):
            step(name, action)
    except Exception as err:
        notify("failure", f"{len(steps)} steps done; failed: {type(err).__name__}: {err}")
        raise
    notify("success", "; ".join(f"{n}={r}" for n, _, r, _ in steps))
    return spark.createDataFrame(steps, "step string, status string, rows bigint, seconds double")


def run_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The nightly run log written by the default notifier, if any."""
    path = f"{root}/run_log"
    return spark.read.parquet(path) if path_exists(spark, path) else None
