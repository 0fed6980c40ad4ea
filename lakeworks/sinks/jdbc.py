"""Publishing result tables to a relational warehouse over JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               num_partitions: int | None = None) -> None:
    """Write rows with batched inserts, from at most ``num_partitions`` connections."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)


def replace_day_rows(spark: SparkSession, df: DataFrame, url: str, table: str, day_column: str,
                     day: dt.date, properties: dict[str, str] | None = None) -> None:
    """Replace one day's rows of a warehouse table: delete that day, then insert ``df``.

    The delete runs as one statement from the driver; the insert runs from
    the executors. The two steps are not one transaction: after a failure
    between them the day is missing until the job is retried, and a retry
    restores it.
    """
    props = dict(properties or {})
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for key, value in props.items():
        jprops.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {day_column} = ?")
        stmt.setDate(1, jvm.java.sql.Date.valueOf(day.isoformat()))
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()
    write_jdbc(df.where(df[day_column] == day), url, table, mode="append", properties=props)
