import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeworks.plans import orders
from tests import plain_python as pp

STATUSES = {"PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"}


@pytest.fixture(scope="module")
def extract(odd_dir):
    df = pd.read_parquet(f"{odd_dir}/order_extract.parquet")
    df = df.astype(object).where(df.notna(), None)
    return [tuple(r) for r in df[list(orders.ORDER_COLUMNS)].itertuples(index=False)]


def rows(df):
    return pp.multiset(tuple(r) for r in df.collect())


def _norm(s):
    return None if s is None else s.strip().upper()


def _current(extract):
    cur = {}
    for r in extract:
        oid, od, cid, st, up, ld = r
        if oid not in cur or up > cur[oid][4]:
            cur[oid] = r
    return cur


def test_load_twice_keeps_one_copy(spark, odd_dir, extract, scratch):
    got = orders.order_extract_load(spark, odd_dir, lake_path=f"{scratch}/lake")
    assert rows(got) == pp.multiset(extract)


def test_load_replaces_only_its_day(spark, odd_dir, scratch):
    lake = f"{scratch}/lake"
    ext = spark.read.parquet(f"{odd_dir}/order_extract.parquet")
    days = sorted(r[0] for r in ext.select("load_date").distinct().collect())
    orders.load_order_extract(ext, lake)
    orders.load_order_extract(ext.where(F.col("load_date") == days[0]), lake)
    orders.load_order_extract(ext.where(F.col("load_date") == days[0]), lake)
    back = spark.read.parquet(lake)
    assert back.count() == ext.count()
    assert rows(back.select(*orders.ORDER_COLUMNS)) == rows(ext.select(*orders.ORDER_COLUMNS))


def test_warehouse_sync(spark, odd_dir, extract, scratch):
    cur = _current(extract)
    versions = collections.defaultdict(set)
    first = {}
    for oid, od, cid, st, up, ld in extract:
        versions[oid].add(up)
        first[oid] = min(first.get(oid, ld), ld)
    exp = [(oid, r[2], r[1], _norm(r[3]), r[4], len(versions[oid]), first[oid]) for oid, r in cur.items()]
    target = f"{scratch}/wh"
    assert rows(orders.order_warehouse_sync(spark, odd_dir, target=target)) == pp.multiset(exp)
    assert rows(orders.order_warehouse_sync(spark, odd_dir, target=target)) == pp.multiset(exp)


def test_reports_on_current_state(spark, odd_dir, extract):
    cur = _current(extract).values()
    by_day = collections.Counter((r[1], _norm(r[3])) for r in cur)
    assert {(r.order_date, r.order_status): r.orders
            for r in orders.orders_by_day_status(spark, odd_dir).collect()} == dict(by_day)
    summary = {}
    for oid, od, cid, st, up, ld in cur:
        if cid is None:
            continue
        s = summary.setdefault(cid, [0, 0, 0, 0, 0, 0, [], []])
        st = _norm(st)
        s[0] += 1
        if st in ("PENDING", "PROCESSING", "SHIPPED"):
            s[1] += 1
        elif st == "DELIVERED":
            s[2] += 1
        elif st == "CANCELLED":
            s[3] += 1
        elif st == "RETURNED":
            s[4] += 1
        else:
            s[5] += 1
        if od is not None:
            s[6].append(od)
    exp = [(c, *s[:6], min(s[6]) if s[6] else None, max(s[6]) if s[6] else None) for c, s in summary.items()]
    assert rows(orders.customer_order_summary(spark, odd_dir)) == pp.multiset(exp)


def test_validation_rules(spark, odd_dir, extract, scratch):
    exp = []
    for r in extract:
        oid, od, cid, st, up, ld = r
        if st is None:
            exp.append(("null_status", *r))
        elif st not in STATUSES:
            exp.append(("bad_status", *r))
        if od is None:
            exp.append(("null_order_date", *r))
        elif od > ld:
            exp.append(("future_order_date", *r))
        if cid is None:
            exp.append(("null_customer", *r))
    for r, n in collections.Counter(extract).items():
        exp.extend([("duplicate_row", *r)] * (n - 1))
    got = orders.order_extract_validation(spark, odd_dir, target=f"{scratch}/q")
    assert rows(got) == pp.multiset(exp)


def test_late_versions_on_made_up_rows(spark, scratch):
    # made-up extract: version t2 lands on day 2, the older t1 only on day 3
    t1, t2 = dt.datetime(2026, 6, 1, 10), dt.datetime(2026, 6, 1, 12)
    d1, d2, d3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)
    data = [(1, d1, 5, "PENDING", t2, d2), (1, d1, 5, "NEW", t1, d3), (1, d1, 5, "NEW", t1, d3),
            (2, d1, 6, "PENDING", t1, d1), (2, d1, 6, "SHIPPED", t2, d2)]
    spark.createDataFrame(data, "order_id bigint, order_date date, customer_id bigint, order_status string, "
                                "updated_at timestamp_ntz, load_date date").write.parquet(
        f"{scratch}/order_extract.parquet")
    got = [tuple(r) for r in orders.late_order_versions(spark, scratch).collect()]
    assert got == [(1, t1, d3, t2)]


def test_listing_reports(spark, odd_dir, extract):
    counts = collections.Counter(r[3] for r in extract)
    assert {r.order_status: r.n for r in orders.order_status_counts(spark, odd_dir).collect()} == dict(counts)
    lists = collections.defaultdict(list)
    for r in extract:
        if r[2] is not None:
            lists[r[2]].append(r[0])
    got = {r.customer_id: (r.n, list(r.order_ids)) for r in orders.orders_per_customer(spark, odd_dir).collect()}
    assert got == {c: (len(v), sorted(v)) for c, v in lists.items()}
    first = sorted(extract, key=lambda r: (r[0], r[4], r[5]))[:20]
    got = [tuple(r) for r in orders.first_orders(spark, odd_dir).orderBy("row_no").collect()]
    assert [g[0] for g in got] == list(range(1, len(first) + 1))
    assert [g[1:] for g in got] == first
    hist = collections.defaultdict(dict)
    for oid, od, cid, st, up, ld in extract:
        hist[oid][up] = _norm(st)
    got = {r.order_id: (list(r.statuses), list(r.changed_at)) for r in orders.order_status_history(spark, odd_dir).collect()}
    assert got == {o: ([h[k] for k in sorted(h)], sorted(h)) for o, h in hist.items()}


def test_orders_by_citizen_country(spark, odd_dir, extract):
    lines = pd.read_parquet(f"{odd_dir}/citizen_lines.parquet")
    data = pp.data_rows(zip(lines.file_name, lines.line_no, lines.load_date, lines.value))
    best = {}
    for d in data:
        key = (d["updated_at"] is not None, d["updated_at"] or dt.datetime.min, d["load_date"], d["file_name"], d["line_no"])
        if d["id"] not in best or key > best[d["id"]][0]:
            best[d["id"]] = (key, d["country"])
    groups = collections.defaultdict(lambda: [0, set()])
    for oid, od, cid, st, up, ld in _current(extract).values():
        country = best[cid][1] if cid in best else None
        g = groups[(country, _norm(st))]
        g[0] += 1
        if cid is not None:
            g[1].add(cid)
    exp = [(c, s, n, len(ids)) for (c, s), (n, ids) in groups.items()]
    assert rows(orders.orders_by_citizen_country(spark, odd_dir)) == pp.multiset(exp)
