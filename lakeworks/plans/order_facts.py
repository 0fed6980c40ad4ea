"""The warehouse's order facts: orders with their buyers as they were at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.asof import join_as_of
from lakeworks.operators.versions import latest_by_key
from lakeworks.plans.citizen_lake import ARRIVAL
from lakeworks.plans.citizen_records import citizen_records
from lakeworks.plans.orders import normalize_status
from lakeworks.session import scratch_path
from lakeworks.sources.tables import read_table

BUYER_FIELDS = ("country", "city", "occupation")


def order_facts(extract: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order: its current buyer and status, and the buyer's state when the order was first seen.

    A state is what a citizen's line says from its update time on, however late the line landed; of lines with the same update time
    the last one to arrive counts.
    """
    orders = latest_by_key(extract, "order_id", ("updated_at",), ("customer_id", "order_status"), [F.min("updated_at").alias("ordered_at")])
    orders = orders.withColumn("order_status", normalize_status(F.col("order_status")))
    records = citizen_records(lines).where(F.col("updated_at").isNotNull())
    states = latest_by_key(records, ["id", "updated_at"], ARRIVAL, BUYER_FIELDS).withColumnsRenamed({"id": "customer_id", "updated_at": "valid_from"})
    return join_as_of(orders, states, "customer_id", "ordered_at", BUYER_FIELDS)


def order_facts_point_in_time(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every order with its buyer's country, city and occupation at the time of the order, written to a warehouse table."""
    target = target or scratch_path(spark, "warehouse-order-facts")
    facts = order_facts(read_table(spark, tables_dir, "order_extract"), read_table(spark, tables_dir, "citizen_lines"))
    facts.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("order_id", "customer_id", "order_status", "ordered_at", "valid_from", *BUYER_FIELDS)
