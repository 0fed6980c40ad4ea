"""A table that grows by the day: a base, and beside it what each day adds.

Loading a day writes that day's folder alone, whatever the size of the table. Readers merge the base with the days since. From time
to time the days are folded into a new base; days loaded after that start a new set of folders. Older bases and folders are
no longer read and can be removed by whoever keeps the storage. One writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from lakeworks.session import list_children, path_exists, stored
from lakeworks.sinks.files import replace_partitions


def _base(spark: SparkSession, root: str) -> int:
    """The number of the latest complete base; 0 before the first."""
    return max((int(name[2:]) for name in list_children(spark, f"{root}/base") if path_exists(spark, f"{root}/base/{name}/_SUCCESS")), default=0)


def _write_base(rows: DataFrame, root: str) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/base/v={_base(rows.sparkSession, root) + 1:08d}")


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the base and of the days since, not yet merged; None if nothing is stored."""
    number = _base(spark, root)
    changes = f"{root}/changes/after={number:08d}"
    if not number:
        return None
    base = spark.read.parquet(f"{root}/base/v={number:08d}")
    return base.unionByName(spark.read.schema(base.schema).parquet(changes).drop("day")) if path_exists(spark, changes) else base


def add_days(rows: DataFrame, root: str, days: Iterable[dt.date], merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store the rows of some days, named in the column ``day``; a day that is stored again since the last fold is replaced.

    The first rows of all become the base at once, as ``merge`` leaves them.
    """
    number, partitions = _base(rows.sparkSession, root), [(day,) for day in days]
    if number:
        replace_partitions(rows if len(partitions) == 1 else stored(rows, "new-days"), f"{root}/changes/after={number:08d}", ["day"], partitions)
    else:
        _write_base(merge(rows.drop("day")), root)


def fold_days(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write a new base that holds everything stored so far."""
    state = read_state(spark, root)
    if state is not None:
        _write_base(merge(state), root)
