"""Changes between two days' open orders."""

from pyspark.sql import functions as F

from lakeworks.operators.snapshots import snapshot_changes, write_snapshot
from lakeworks.plans.order_changes import STATE, open_order_changes, open_orders


def test_applying_the_changes_gives_the_later_day(spark, odd_dir):
    extract = spark.read.parquet(f"{odd_dir}/order_extract.parquet")
    days = sorted(r[0] for r in extract.select("load_date").distinct().collect())
    before, after = days[len(days) // 3], days[-1]
    state = lambda day: {r.order_id: tuple(r[c] for c in STATE) for r in open_orders(extract, day).collect()}
    changes = {r.order_id: (r.change, tuple(r[c] for c in STATE)) for r in open_order_changes(spark, odd_dir, before, after).collect()}
    old, new = state(before), state(after)
    expected = {k: ("added", v) if k not in old else ("changed", v) for k, v in new.items() if old.get(k) != v}
    expected |= {k: ("removed", v) for k, v in old.items() if k not in new}
    assert changes == expected and {kind for kind, _ in changes.values()} == {"added", "changed", "removed"}
    swapped = {r.order_id: r.change for r in open_order_changes(spark, odd_dir, after, before).collect()}
    assert swapped == {k: {"added": "removed", "removed": "added"}.get(kind, kind) for k, (kind, _) in changes.items()}
    assert open_order_changes(spark, odd_dir, after, after).count() == 0


def test_without_an_earlier_day_all_open_orders_are_new(spark, odd_dir, scratch):
    extract = spark.read.parquet(f"{odd_dir}/order_extract.parquet")
    day = extract.agg(F.min("load_date")).first()[0]
    extract.where(F.col("load_date") == day).write.parquet(f"{scratch}/order_extract.parquet")
    changes = open_order_changes(spark, scratch).collect()
    assert len(changes) == open_orders(extract, day).count() > 0 and {r.change for r in changes} == {"added"}


def test_only_differing_buckets_are_read(spark, scratch):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("a"), F.lit(None).cast("bigint").alias("b"))
    swapped = F.col("id") == 7  # the value moves to the other column
    later = rows.where("id <> 5").select("id", F.when(~swapped, F.col("a")).alias("a"), F.when(swapped, F.col("a")).alias("b"))
    write_snapshot(rows, f"{scratch}/1", "id")
    write_snapshot(later, f"{scratch}/2", "id")
    changes = snapshot_changes(spark, f"{scratch}/1", f"{scratch}/2", "id", rows.schema)
    assert sorted(map(tuple, changes.collect())) == [("changed", 7, None, 7), ("removed", 5, 5, None)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan.split("PartitionFilters")[1] and "bucket" in plan.split("PushedFilters")[1]
