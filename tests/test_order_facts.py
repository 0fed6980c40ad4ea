"""Order facts against a plain search, and the as-of join's plan."""

import bisect
import collections
import datetime as dt

import pandas as pd

from lakeworks.operators.asof import join_as_of
from lakeworks.plans.order_facts import order_facts_point_in_time
from tests import plain_python as pp


def _table(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return frame.astype(object).where(frame.notna(), None)


def test_facts_equal_plain_search(spark, odd_dir):
    lines = _table(odd_dir, "citizen_lines")
    states = collections.defaultdict(dict)
    for r in sorted(pp.data_rows(lines[["file_name", "line_no", "load_date", "value"]].itertuples(index=False)),
                    key=lambda r: (r["load_date"], r["file_name"], r["line_no"])):
        if r["updated_at"]:
            states[r["id"]][r["updated_at"]] = (r["country"], r["city"], r["occupation"])
    newest, first = {}, {}
    for r in _table(odd_dir, "order_extract").itertuples(index=False):
        if r.order_id not in newest or r.updated_at > newest[r.order_id].updated_at:
            newest[r.order_id] = r
        first[r.order_id] = min(r.updated_at, first.get(r.order_id, r.updated_at))
    expected = set()
    for order_id, r in newest.items():
        own = states.get(r.customer_id, {})
        times = sorted(own)
        at = bisect.bisect_right(times, first[order_id])
        state = (times[at - 1], *own[times[at - 1]]) if at else (None,) * 4
        expected.add((order_id, r.customer_id, r.order_status and r.order_status.strip().upper(), first[order_id], *state))
    found = [tuple(r) for r in order_facts_point_in_time(spark, odd_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_rows_are_kept_and_never_paired(spark):
    day = lambda d, h=0: dt.datetime(2026, 5, d, h)
    states = spark.createDataFrame([(1, day(1), "a"), (1, day(3), "b"), (1, day(3, 5), None), (2, day(9), "x")], "k int, valid_from timestamp_ntz, v string")
    rows = [(1, day(2)), (1, day(2)), (1, day(3, 4)), (1, day(3, 5)), (1, day(8)), (2, day(8)), (None, day(8)), (1, None), (3, day(1))]
    joined = join_as_of(spark.createDataFrame(rows, "k int, t timestamp_ntz"), states, "k", "t", ["v"])
    expected = [(1, day(2), day(1), "a")] * 2 + [(1, day(3, 4), day(3), "b"), (1, day(3, 5), day(3, 5), None), (1, day(8), day(3, 5), None),
                                                 (2, day(8), None, None), (None, day(8), None, None), (1, None, None, None), (3, day(1), None, None)]
    assert collections.Counter(map(tuple, joined.collect())) == collections.Counter(expected)
    assert "Join" not in joined._jdf.queryExecution().executedPlan().toString()
