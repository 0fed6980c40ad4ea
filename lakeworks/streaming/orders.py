"""The orders extract as a change stream upserted into a current-state table.

The upsert is a streaming aggregate keyed by order id whose value is the
maximum of (updated_at, row): Spark's state store keeps one current row per
order, spread over tasks by key, and an older version can never replace a
newer one whatever order the rows arrive in. Each batch logs the orders it
changed; the table is the newest entry per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.orders import normalize_status
from lakeworks.session import scratch_path
from lakeworks.sources.tables import table_path
from lakeworks.streaming.common import (fold_changes, latest_entries, read_change_log, run_until_caught_up,
                                        stream_source, write_batch)

EXTRACT_SCHEMA = ("order_id bigint, order_date date, customer_id bigint, order_status string, "
                  "updated_at timestamp_ntz, load_date date")
CURRENT_SCHEMA = "order_id bigint, customer_id bigint, order_date date, order_status string, updated_at timestamp_ntz"
CURRENT_COLUMNS = ("customer_id", "order_date", "order_status", "updated_at")


def order_upsert_stream(spark: SparkSession, source: str, changes: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Upsert arriving extract rows by order id; the newest updated_at wins."""
    rows = stream_source(spark, source, EXTRACT_SCHEMA, max_files_per_trigger)
    current = rows.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "customer_id", "order_date", "order_status")).alias("v"))
    flat = current.select("order_id", *[F.col("v")[c].alias(c) for c in CURRENT_COLUMNS])
    run_until_caught_up(flat, checkpoint, lambda b, i: write_batch(b, changes, i), output_mode="update")
    fold_changes(spark, changes, CURRENT_SCHEMA, ["order_id"])


def read_current_orders(spark: SparkSession, changes: str) -> DataFrame:
    """The current-state orders table, status trimmed and upper-cased."""
    log = read_change_log(spark, changes, CURRENT_SCHEMA)
    latest = latest_entries(log, ["order_id"], list(CURRENT_COLUMNS))
    return latest.select("order_id", "customer_id", "order_date",
                         normalize_status(F.col("order_status")).alias("order_status"), "updated_at")


def order_stream_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current orders after streaming every extract row through the upsert."""
    root = root or scratch_path(spark, "order-upsert")
    order_upsert_stream(spark, table_path(tables_dir, "order_extract"), f"{root}/changes",
                        f"{root}/_checkpoint")
    return read_current_orders(spark, f"{root}/changes")
