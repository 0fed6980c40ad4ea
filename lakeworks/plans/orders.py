"""Orders extract jobs: landing, validation, current state and reports.

``order_extract`` holds every changed version of an order as extracted each
day; a version can arrive late, after a newer one. The current version of an
order is its row with the greatest ``updated_at``; rows equal in order id and
update time are copies, so repeats count once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.text import strip_ws
from lakeworks.operators.aggregates import collect_by_key
from lakeworks.operators.frames import sql_over_views
from lakeworks.operators.versions import latest_by_key
from lakeworks.plans.citizen_lake import latest_citizens
from lakeworks.plans.citizen_records import citizen_records
from lakeworks.session import scratch_path
from lakeworks.sinks.files import write_parquet_partitioned
from lakeworks.sources.tables import read_table

ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "order_status", "updated_at", "load_date")
# The statuses the operational system allows, in upper case.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
OPEN_STATUSES = ("PENDING", "PROCESSING", "SHIPPED")


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_extract")


def normalize_status(c) -> F.Column:
    """Status with surrounding white space removed and upper-cased; NULL stays NULL."""
    return F.upper(strip_ws(c))


def current_orders(extract: DataFrame) -> DataFrame:
    """One row per order: its newest version, version count and first landing day."""
    cur = latest_by_key(extract, "order_id", ("updated_at",),
                        ("customer_id", "order_date", "order_status", "updated_at"),
                        [F.count_distinct("updated_at").alias("versions"),
                         F.min("load_date").alias("first_load_date")])
    return cur.withColumn("order_status", normalize_status(F.col("order_status")))


# ------------------------------------------------------------------- landing

def load_order_extract(extract: DataFrame, lake_path: str) -> None:
    """Land extract rows in the lake, replacing only the load dates they carry.

    Dynamic partition overwrite rewrites exactly the ``load_date`` folders
    present in ``extract``; loading a date again leaves one copy of it.
    """
    write_parquet_partitioned(extract.select(*ORDER_COLUMNS), lake_path, ["load_date"],
                              mode="overwrite", dynamic=True)


def order_extract_load(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """The orders lake after loading every extract day, then loading every day again."""
    lake_path = lake_path or scratch_path(spark, "orders-lake")
    extract = _extract(spark, tables_dir)
    load_order_extract(extract, lake_path)
    load_order_extract(extract, lake_path)
    return spark.read.schema(
        "order_id bigint, order_date date, customer_id bigint, order_status string, "
        "updated_at timestamp_ntz, load_date date").parquet(lake_path).select(*ORDER_COLUMNS)


def order_warehouse_sync(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current state of every order, published by full overwrite and read back.

    The table is computed from all extracts each time, so a retry after a
    failure rewrites the same content.
    """
    target = target or scratch_path(spark, "warehouse-orders")
    cur = current_orders(_extract(spark, tables_dir)).select(
        "order_id", "customer_id", "order_date", "order_status", "updated_at", "versions",
        "first_load_date")
    cur.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- validation

def validate_orders(extract: DataFrame) -> DataFrame:
    """Every (rule, row) broken, with the row's columns.

    ``duplicate_row`` reports each copy beyond the first of identical rows:
    rows are counted per full value, and n - 1 copies are emitted per group.
    """
    status = F.col("order_status")
    checks = [
        ("null_status", status.isNull()),
        ("bad_status", status.isNotNull() & ~status.isin(*ORDER_STATUSES)),
        ("null_order_date", F.col("order_date").isNull()),
        ("future_order_date", F.col("order_date") > F.col("load_date")),
        ("null_customer", F.col("customer_id").isNull()),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                     lambda r: r.isNotNull())
    per_row = extract.select(F.explode(rules).alias("rule"), *ORDER_COLUMNS)
    dups = (extract.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .where("_n > 1")
            .select(F.explode(F.array_repeat(F.lit("duplicate_row"), (F.col("_n") - 1).cast("int")))
                    .alias("rule"), *ORDER_COLUMNS))
    return per_row.unionByName(dups)


def order_extract_validation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bad extract rows with the rule they break, written to a quarantine table."""
    target = target or scratch_path(spark, "orders-quarantine")
    broken = validate_orders(_extract(spark, tables_dir))
    write_parquet_partitioned(broken, target, ["rule"])
    return spark.read.schema(broken.schema).parquet(target).select("rule", "order_id", "order_date", "customer_id",
                                             "order_status", "updated_at", "load_date")


def late_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that landed after a newer version of the same order was already loaded.

    Versions (one per order and update time, at their first landing day) are
    few per order, so a window over each order's versions ordered by day is
    cheap; its frame stops before the version's own day.
    """
    versions = _extract(spark, tables_dir).groupBy("order_id", "updated_at").agg(
        F.min("load_date").alias("load_date"))
    day = F.unix_date(F.col("load_date"))
    w = (Window.partitionBy("order_id").orderBy(day)
         .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.max("updated_at").over(w)
    return (versions.select("order_id", "updated_at", "load_date", newest.alias("newest_loaded"))
            .where(F.col("newest_loaded") > F.col("updated_at")))


# ------------------------------------------------------------------- reports

def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per verbatim status, answered in SQL over a session view."""
    view = f"order_extract_{uuid.uuid4().hex[:8]}"
    return sql_over_views(f"SELECT order_status, COUNT(*) AS n FROM {view} GROUP BY order_status",
                          **{view: _extract(spark, tables_dir)})


def orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's order ids as a sorted list, one entry per extract row."""
    rows = _extract(spark, tables_dir).where(F.col("customer_id").isNotNull())
    lists = collect_by_key(rows, "customer_id", "order_id", "order_ids")
    return lists.select("customer_id", F.size("order_ids").cast("bigint").alias("n"), "order_ids")


def first_orders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n extract rows by order id, update time and day, numbered."""
    order = [F.col("order_id"), F.col("updated_at"), F.col("load_date")]
    top = _extract(spark, tables_dir).orderBy(*order).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_no", *ORDER_COLUMNS)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, its versions' normalized statuses and times in update order."""
    versions = _extract(spark, tables_dir).dropDuplicates(["order_id", "updated_at"])
    hist = versions.groupBy("order_id").agg(F.sort_array(F.collect_list(
        F.struct("updated_at", normalize_status(F.col("order_status")).alias("status")))).alias("h"))
    return hist.select("order_id", F.transform("h", lambda x: x["status"]).alias("statuses"),
                       F.transform("h", lambda x: x["updated_at"]).alias("changed_at"))


def orders_by_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per order date and normalized status."""
    cur = current_orders(_extract(spark, tables_dir))
    return cur.groupBy("order_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current orders by status group and the span of order dates."""
    cur = current_orders(_extract(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    status = F.col("order_status")
    named = ("DELIVERED", "CANCELLED", "RETURNED")
    return cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status.isin(*OPEN_STATUSES)).alias("open_orders"),
        F.count_if(status == "DELIVERED").alias("delivered"),
        F.count_if(status == "CANCELLED").alias("cancelled"),
        F.count_if(status == "RETURNED").alias("returned"),
        F.count_if(status.isNull() | ~status.isin(*OPEN_STATUSES, *named)).alias("other"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def orders_by_citizen_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per buyer's country and status.

    Orders are first reduced to counts per (customer, status), so a customer
    with a large share of all orders arrives at the join as a few rows and
    cannot skew it. Customers without a citizen record fall in the NULL
    country.
    """
    cur = current_orders(_extract(spark, tables_dir))
    per_customer = cur.groupBy("customer_id", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    citizens = latest_citizens(citizen_records(read_table(spark, tables_dir, "citizen_lines"))).select(
        F.col("id").alias("customer_id"), "country")
    joined = per_customer.join(citizens, "customer_id", "left")
    return joined.groupBy("country", "order_status").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("customer_id").alias("customers"))


def order_fulfilment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders stay in a status before they move to another, per pair of statuses.

    A stay lasts from its first version to the next stay's first version, so an order's last status gives none.
    The mean is exact; the median and the 95th percentile are sketched. Windows run over one order's versions.
    """
    versions = _extract(spark, tables_dir).select(
        "order_id", "updated_at", normalize_status("order_status").alias("status")).where("status IS NOT NULL")
    in_order = Window.partitionBy("order_id").orderBy("updated_at")
    stays = (versions.dropDuplicates(["order_id", "updated_at"])
             .withColumn("from_status", F.lag("status").over(in_order))
             .where("from_status IS NULL OR from_status <> status"))
    moves = stays.withColumn("since", F.lag("updated_at").over(in_order)).where("since IS NOT NULL")
    took = F.timestamp_diff("MICROSECOND", "since", "updated_at")
    hours = F.lit(3_600_000_000)
    return moves.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("moves"), (F.avg(took) / hours).alias("mean_hours"),
        (F.percentile_approx(took, 0.5) / hours).alias("median_hours"),
        (F.percentile_approx(took, 0.95) / hours).alias("p95_hours"))


# DuckDB SQL stating what the order reports return, over a view named order_extract.
ORDER_STATUS_COUNTS_SQL = "SELECT order_status, COUNT(*) AS n FROM order_extract GROUP BY order_status"

ORDERS_PER_CUSTOMER_SQL = (
    "SELECT customer_id, COUNT(*) AS n, list_sort(list(order_id)) AS order_ids "
    "FROM order_extract WHERE customer_id IS NOT NULL GROUP BY customer_id")

FIRST_ORDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY order_id, updated_at, load_date) AS INTEGER) AS row_no, "
    "order_id, order_date, customer_id, order_status, updated_at, load_date FROM order_extract "
    "ORDER BY order_id, updated_at, load_date LIMIT 20")

_CURRENT_ORDERS_SQL = (
    "WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn "
    "FROM order_extract), agg AS (SELECT order_id, COUNT(DISTINCT updated_at) AS versions, "
    "min(load_date) AS first_load_date FROM order_extract GROUP BY order_id) "
    "SELECT r.order_id, r.customer_id, r.order_date, upper(trim(r.order_status)) AS order_status, r.updated_at, "
    "a.versions, a.first_load_date FROM ranked r JOIN agg a USING (order_id) WHERE r.rn = 1")

ORDER_WAREHOUSE_SYNC_SQL = _CURRENT_ORDERS_SQL

ORDERS_BY_DAY_STATUS_SQL = (
    f"WITH cur AS ({_CURRENT_ORDERS_SQL}) "
    "SELECT order_date, order_status, COUNT(*) AS orders FROM cur GROUP BY 1, 2")

CUSTOMER_ORDER_SUMMARY_SQL = (
    f"WITH cur AS ({_CURRENT_ORDERS_SQL}) "
    "SELECT customer_id, COUNT(*) AS orders, "
    "COUNT(*) FILTER (WHERE order_status IN ('PENDING','PROCESSING','SHIPPED')) AS open_orders, "
    "COUNT(*) FILTER (WHERE order_status = 'DELIVERED') AS delivered, "
    "COUNT(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled, "
    "COUNT(*) FILTER (WHERE order_status = 'RETURNED') AS returned, "
    "COUNT(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN "
    "('PENDING','PROCESSING','SHIPPED','DELIVERED','CANCELLED','RETURNED')) AS other, "
    "min(order_date) AS first_order_date, max(order_date) AS last_order_date "
    "FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id")

LATE_ORDER_VERSIONS_SQL = (
    "WITH v AS (SELECT order_id, updated_at, min(load_date) AS load_date FROM order_extract GROUP BY 1, 2) "
    "SELECT a.order_id, a.updated_at, a.load_date, max(b.updated_at) AS newest_loaded "
    "FROM v a JOIN v b ON a.order_id = b.order_id AND b.load_date < a.load_date "
    "GROUP BY 1, 2, 3 HAVING max(b.updated_at) > a.updated_at")

ORDER_FULFILMENT_MOVES_SQL = (
    "WITH v AS (SELECT DISTINCT order_id, updated_at, upper(trim(order_status)) AS status FROM order_extract "
    "WHERE order_status IS NOT NULL), "
    "s AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS from_status FROM v), "
    "m AS (SELECT *, lag(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS since FROM s "
    "WHERE from_status IS DISTINCT FROM status) "
    "SELECT from_status, status AS to_status, COUNT(*) AS moves, "
    "avg(date_diff('microsecond', since, updated_at)) / 3600000000 AS mean_hours FROM m WHERE since IS NOT NULL GROUP BY 1, 2")
