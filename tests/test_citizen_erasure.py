"""Erasure: what is removed, what stays, and which files are touched."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeworks.plans.citizen_erasure import citizen_erasure, erase_citizens
from lakeworks.plans.citizen_records import CITIZEN_HEADER, is_data_line

IDS = (100000000007, 100000000011, 999999999999)


def _files(root):
    return {p for p in Path(root).rglob("*.parquet")}


@pytest.fixture(scope="module")
def erased(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("erasure"))
    citizen_erasure(spark, odd_dir, (), root)  # stores the data and erases nobody
    before, tables = _files(root), {n: spark.read.parquet(f"{root}/{n}").toPandas() for n in ("citizens", "quarantine", "orders")}
    report = {r.dataset: tuple(r)[1:] for r in erase_citizens(spark, root, IDS).collect()}
    return root, before, tables, report


def test_report_equals_counts_of_the_input(spark, odd_dir, erased):
    lines, orders = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("citizen_lines", "order_extract"))
    number = F.regexp_extract("value", '^"?([0-9]{12})', 1).cast("long")
    data, rest = lines.where(is_data_line("value")), lines.where(~is_data_line("value") & (F.col("value") != CITIZEN_HEADER))
    counts = lambda table, hit: (table.count(), table.where(hit).count())
    n, gone = counts(data, number.isin(*IDS))
    m, gone_rejected = counts(rest, F.col("value").rlike("|".join(map(str, IDS))))
    k, anonymous = counts(orders, F.col("customer_id").isin(*IDS))
    assert gone and anonymous
    assert erased[3] == {"citizens": (n, gone, n - gone), "quarantine": (m, gone_rejected, m - gone_rejected), "orders": (k, anonymous, k)}


def test_others_keep_every_value(spark, erased):
    root, _, before, _ = erased
    rows = lambda frame: sorted(map(repr, frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)))
    after = {n: spark.read.parquet(f"{root}/{n}").toPandas() for n in before}
    assert rows(after["citizens"]) == rows(before["citizens"][~before["citizens"]["id"].isin(IDS)])
    assert rows(after["quarantine"]) == rows(before["quarantine"][~before["quarantine"]["value"].str.contains("|".join(map(str, IDS)))])
    orders = before["orders"]
    orders.loc[orders["customer_id"].isin(IDS), "customer_id"] = None
    assert rows(after["orders"]) == rows(orders)


def test_other_files_stay_and_erasing_again_matches_nothing(spark, erased):
    root, before, _, _ = erased
    after = _files(root)
    untouched = before & after
    assert untouched and len(before - after) < len(before)
    assert [r.rows_matched for r in erase_citizens(spark, root, IDS).collect()] == [0, 0, 0]
    assert _files(root) == after
