"""What changed among the open orders between two days, for a warehouse that applies changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.snapshots import snapshot_changes, write_snapshot
from lakeworks.operators.versions import latest_by_key
from lakeworks.plans.orders import OPEN_STATUSES, normalize_status
from lakeworks.session import file_signature, path_exists, stable_scratch_path
from lakeworks.sources.tables import read_table, table_path

STATE = ("order_date", "customer_id", "order_status", "updated_at")


def open_orders(extract: DataFrame, day: dt.date | None) -> DataFrame:
    """The orders open on a load date, by the newest version landed up to then; without a date there are none."""
    landed = extract.where(F.col("load_date") <= F.lit(day).cast("date"))
    state = latest_by_key(landed, "order_id", ("updated_at",), STATE).withColumn("order_status", normalize_status("order_status"))
    return state.where(F.col("order_status").isin(*OPEN_STATUSES))


def open_order_changes(spark: SparkSession, tables_dir: str, before: dt.date | None = None, after: dt.date | None = None) -> DataFrame:
    """Open orders added, changed or removed between two load dates, by default the last two.

    Each day's open orders are stored once for each version of the extract, so comparing a new day with a known one stores only the new one.
    """
    extract = read_table(spark, tables_dir, "order_extract")
    if after is None:
        after = extract.agg(F.max("load_date")).first()[0]
    if before is None:
        before = extract.where(F.col("load_date") < F.lit(after).cast("date")).agg(F.max("load_date")).first()[0]
    source = table_path(tables_dir, "order_extract")
    snapshots = []
    for day in (before, after):
        snapshots.append(stable_scratch_path(spark, "open-orders", source, file_signature(spark, source), day))
        if not path_exists(spark, f"{snapshots[-1]}/digests/_SUCCESS"):
            write_snapshot(open_orders(extract, day), snapshots[-1], "order_id")
    changes = snapshot_changes(spark, *snapshots, "order_id", open_orders(extract, after).schema)
    return changes.select("order_id", "change", *STATE)


# DuckDB SQL stating what the change report returns for the last two load dates, over a view named order_extract.
OPEN_ORDER_CHANGES_SQL = (
    "WITH d AS (SELECT DISTINCT load_date FROM order_extract ORDER BY 1 DESC LIMIT 2), "
    "v AS (SELECT d.load_date AS day, e.order_id, e.order_date, e.customer_id, upper(trim(e.order_status)) AS order_status, e.updated_at "
    "FROM order_extract e JOIN d ON e.load_date <= d.load_date), "
    "s AS (SELECT DISTINCT ON (day, order_id) * FROM v ORDER BY day, order_id, updated_at DESC), "
    "o AS (SELECT * FROM s WHERE order_status IN ('PENDING', 'PROCESSING', 'SHIPPED')), "
    "a AS (SELECT * FROM o WHERE day = (SELECT max(load_date) FROM d)), "
    "b AS (SELECT * FROM o WHERE day < (SELECT max(load_date) FROM d)) "
    "SELECT coalesce(a.order_id, b.order_id) AS order_id, CASE WHEN b.order_id IS NULL THEN 'added' WHEN a.order_id IS NULL THEN 'removed' "
    "ELSE 'changed' END AS change, CASE WHEN a.order_id IS NULL THEN b.order_date ELSE a.order_date END AS order_date, "
    "CASE WHEN a.order_id IS NULL THEN b.customer_id ELSE a.customer_id END AS customer_id, "
    "coalesce(a.order_status, b.order_status) AS order_status, coalesce(a.updated_at, b.updated_at) AS updated_at "
    "FROM a FULL JOIN b ON a.order_id = b.order_id WHERE a.order_id IS NULL OR b.order_id IS NULL "
    "OR (a.order_date, a.customer_id, a.order_status, a.updated_at) IS DISTINCT FROM (b.order_date, b.customer_id, b.order_status, b.updated_at)")
