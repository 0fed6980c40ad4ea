import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import daily_jobs, lake_admin
from lakeworks.plans.daily_jobs import read_population, run_daily_population
from tests import plain_python as pp


def test_catalog_setup_twice(spark, small_dir, scratch):
    got = sorted(tuple(r) for r in lake_admin.lake_catalog_setup(spark, small_dir, database="lake_t",
                                                                 root=scratch).collect())
    assert got == [("lake_t", "citizens", True), ("lake_t", "orders", False)]
    lines = spark.read.parquet(f"{small_dir}/citizen_lines.parquet")
    assert spark.table("lake_t.orders").count() == spark.read.parquet(f"{small_dir}/order_extract.parquet").count()
    from lakeworks.plans.citizen_records import citizen_records
    assert spark.table("lake_t.citizens").count() == citizen_records(lines).count()
    spark.sql("DROP TABLE lake_t.citizens")
    assert spark.read.parquet(f"{scratch}/citizens").count() > 0


def test_daily_report_rerun_keeps_one_copy(spark, small_dir, scratch):
    wh = f"{scratch}/wh"
    whole = daily_jobs.daily_population_report(spark, small_dir, warehouse=wh)
    expected = pp.multiset(tuple(r) for r in whole.collect())
    day = whole.select(F.min("load_date")).first()[0]
    run_daily_population(spark, small_dir, day, wh)
    run_daily_population(spark, small_dir, day, wh)
    assert pp.multiset(tuple(r) for r in read_population(spark, wh).collect()) == expected
    top = spark.read.parquet(f"{wh}/{daily_jobs.TOP_FEMALE_TABLE}").where(F.col("load_date") == day)
    ranks = sorted(r["rank"] for r in top.collect())
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_publishing_replaces_days_without_rows(spark, scratch):
    day = dt.date(2026, 6, 1)
    line = lambda gender: f"100000000001,Ada L,1990-01-01,{gender},France,Paris,,,2026-06-01 00:00:00"  # a made-up citizen
    publish = lambda value: daily_jobs.publish_population(
        spark, spark.createDataFrame([("f", 1, day, value)], "file_name string, line_no long, load_date date, value string"), scratch)
    top = lambda: spark.read.schema("rank int, country string, load_date date").parquet(f"{scratch}/{daily_jobs.TOP_FEMALE_TABLE}").count()
    publish(line("Female"))
    assert (read_population(spark, scratch).count(), top()) == (1, 1)
    publish(line("Male"))
    assert (read_population(spark, scratch).count(), top()) == (1, 0)
    publish("not a data line")
    assert (read_population(spark, scratch).count(), top()) == (0, 0)


def test_daily_report_ranks(spark, odd_dir, scratch):
    import collections
    import pandas as pd
    lines = pd.read_parquet(f"{odd_dir}/citizen_lines.parquet")
    data = pp.data_rows(zip(lines.file_name, lines.line_no, lines.load_date, lines.value))
    pop, fem = collections.Counter(), collections.Counter()
    for d in data:
        pop[(d["load_date"], d["country"])] += 1
        fem[(d["load_date"], d["country"])] += d["gender"] == "Female"
    exp = []
    for day in {k[0] for k in pop}:
        keys = sorted((k for k in pop if k[0] == day), key=lambda k: (-fem[k], k[1] is None, k[1] or ""))
        for i, k in enumerate(keys):
            rank = i + 1 if i < 10 and fem[k] > 0 else None
            exp.append((day, k[1], pop[k], fem[k], rank))
    got = daily_jobs.daily_population_report(spark, odd_dir, warehouse=f"{scratch}/wh")
    assert pp.multiset(tuple(r) for r in got.collect()) == pp.multiset(exp)


def test_nightly_refresh_runs_and_notifies(spark, small_dir, scratch):
    seen = []
    summary = daily_jobs.nightly_lake_refresh(spark, small_dir, root=scratch, notify=lambda s, m: seen.append(s))
    steps = [r.step for r in summary.collect()]
    assert steps == ["land_citizens", "land_orders", "merge_citizens", "sync_orders", "publish_reports"]
    assert seen == ["success"]


def test_nightly_refresh_of_one_day_publishes_that_day(spark, small_dir, scratch):
    day = dt.date(2026, 6, 3)
    daily_jobs.nightly_lake_refresh(spark, small_dir, root=scratch, load_date=day)
    assert {r.load_date for r in daily_jobs.read_population(spark, f"{scratch}/warehouse").collect()} == {day}
    assert {r.load_date for r in spark.read.parquet(f"{scratch}/lake/orders").select("load_date").collect()} == {day}
    assert [r.status for r in daily_jobs.run_log(spark, scratch).collect()] == ["success"]


def test_nightly_refresh_tells_which_step_failed(spark, small_dir, scratch, monkeypatch):
    def fail(*args):
        raise ValueError("no space")
    monkeypatch.setattr(daily_jobs, "load_order_extract", fail)
    seen = []
    with pytest.raises(ValueError):
        daily_jobs.nightly_lake_refresh(spark, small_dir, root=scratch, notify=lambda *notice: seen.append(notice))
    assert seen == [("failure", "1 steps done; failed: ValueError: no space")]


def test_file_profile_counts_rows(spark, small_dir):
    prof = lake_admin.lake_file_profile(spark, small_dir)
    total = prof.agg(F.sum("rows")).first()[0]
    from lakeworks.plans.citizen_records import citizen_records
    assert total == citizen_records(spark.read.parquet(f"{small_dir}/citizen_lines.parquet")).count()
    assert abs(prof.agg(F.sum("row_share")).first()[0] - 1.0) < 1e-9
