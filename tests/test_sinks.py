import os

import pytest

from lakeworks.plans import citizen_lake
from lakeworks.sinks.files import IncompleteTargetError, csv_to_parquet_once, read_csv, write_csv
from tests import plain_python as pp


def rows(df):
    return pp.multiset(tuple(r) for r in df.collect())


def test_convert_once(spark, scratch):
    df = spark.createDataFrame([(1, " Vietnam"), (2, "vietnam"), (3, None), (4, "007"), (5, "a/b:c%")],
                               "id bigint, country string")
    target = f"{scratch}/t"
    assert csv_to_parquet_once(spark, df, target, ["country"]) is True
    mtime = os.path.getmtime(f"{target}/_SUCCESS")
    assert csv_to_parquet_once(spark, df, target, ["country"]) is False
    assert os.path.getmtime(f"{target}/_SUCCESS") == mtime
    back = spark.read.schema("id bigint, country string").parquet(target)
    assert rows(back) == rows(df)
    assert csv_to_parquet_once(spark, df, target, ["country"], refresh=True) is True


def test_convert_once_refuses_incomplete_target(spark, scratch):
    target = f"{scratch}/half"
    os.makedirs(target)
    open(f"{target}/part-0.parquet", "wb").close()
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(IncompleteTargetError):
        csv_to_parquet_once(spark, df, target)
    assert os.listdir(target) == ["part-0.parquet"]


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up values with blanks, quotes, commas and empty text
    data = [("1", "  padded  ", 'say "hi", ok', None), ("2", "", "a,b", "x"), ("3", "Łódź", '""', " ")]
    df = spark.createDataFrame(data, "a string, b string, c string, d string")
    write_csv(df, f"{scratch}/csv", rows_per_file=2)
    back = read_csv(spark, f"{scratch}/csv", "a string, b string, c string, d string")
    assert rows(back) == rows(df)
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    for f in files:
        with open(f"{scratch}/csv/{f}", encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "a,b,c,d" and len(body) - 1 <= 2


def test_citizen_exports(spark, odd_dir, scratch):
    import pandas as pd
    lines = pd.read_parquet(f"{odd_dir}/citizen_lines.parquet")
    fields = [f for _, f in (pp.classify(v) for v in lines.value) if _ == "data"]
    exp = [tuple(x if x != "" else None for x in (f[0], f[1], f[3], f[4], f[5])) for f in fields]
    got = citizen_lake.citizen_csv_export(spark, odd_dir, rows_per_file=1000, target=f"{scratch}/csv")
    assert rows(got) == pp.multiset(exp)
    target = f"{scratch}/pq"
    conv = citizen_lake.read_citizens_parquet(spark, citizen_lake.citizens_parquet(spark, odd_dir, target))
    exp4 = pp.multiset((int(f[0]), f[1] or None, f[3] or None, f[4] or None) for f in fields)
    assert rows(conv.select("id", "name", "gender", "country")) == exp4
    again = citizen_lake.citizens_parquet(spark, odd_dir, target)
    assert again == target
    two = citizen_lake.read_citizens_parquet(spark, target).select("name", "country")
    assert rows(two) == pp.multiset((n, c) for _, n, _, c in exp4.elements())
