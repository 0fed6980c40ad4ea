"""As-of join: each row with the newest row of another table that is not later.

Both tables are merged into one time line per key, and the newest state is carried along it. No pairs are made, so the work grows with
the rows and not with rows times states. A key's time line is cut into days, and each day starts with the newest state of
the days before, so that the rows of a very frequent key are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import stored


def join_as_of(rows: DataFrame, states: DataFrame, key: str, time: str, values: Sequence[str], states_time: str = "valid_from") -> DataFrame:
    """``rows`` with ``states_time`` and ``values`` of the newest state of its ``key`` that is not after ``time``.

    ``states`` has the key under the same name, and one row at most for a key and time. Rows without a key or a time, or before the
    first state, get NULLs. No row is lost or repeated.
    """
    state = F.struct(F.col(states_time).alias("at"), *values)
    located = F.col(key).isNotNull() & F.col(time).isNotNull()
    line = (states.where(F.col(states_time).isNotNull()).select(F.col(key).alias("key"), F.col(states_time).alias("at"), state.alias("state"))
            .unionByName(rows.where(located).select(F.col(key).alias("key"), F.col(time).alias("at"), F.struct(*rows.columns).alias("row")), True))
    line = stored(line.withColumn("day", F.col("at").cast("date")), "as-of")

    days = line.groupBy("key", "day").agg(F.max("state").alias("state"), F.count("row").alias("rows"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("key", "day", F.last("state", ignorenulls=True).over(before).alias("state"), "rows").where("rows > 0 AND state IS NOT NULL")
    line = line.unionByName(carried.select("key", "day", F.col("state.at").alias("at"), "state"), True)

    so_far = Window.partitionBy("key", "day").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull()).select("row", "state")
    found = found.unionByName(rows.where(~located).select(F.struct(*rows.columns).alias("row")), True)
    return found.select("row.*", F.col("state.at").alias(states_time), *(F.col("state")[v].alias(v) for v in values))
