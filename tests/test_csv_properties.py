"""Property tests: the JVM line parsing agrees with Python's csv module on random lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeworks.functions.csvline import csv_fields
from lakeworks.plans.citizen_records import citizen_text_fields, classify_lines
from tests import plain_python as pp

ALPHABET = st.sampled_from(['a', ',', '"', ' ', 'é', '1', '\t'])
lines = st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40)


def quoted_field():
    plain = st.text(st.sampled_from(['a', ' ', 'é', '1']), max_size=6)
    inner = st.text(st.sampled_from(['a', ',', '"', ' ', 'é']), max_size=6)
    return st.one_of(plain, inner.map(lambda s: '"' + s.replace('"', '""') + '"'))


records = st.lists(
    st.tuples(st.text(st.sampled_from("0123456789"), min_size=12, max_size=12), st.booleans(),
              st.lists(quoted_field(), min_size=8, max_size=8)),
    min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_fields_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", csv_fields("value").alias("f")).collect()}
    for i, v in enumerate(values):
        kind, fields = pp.classify(v)
        assert got[i] == (None if kind == "unparsable" else fields), repr(v)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_data_lines_split_like_python(spark, recs):
    values = [(f'"{rid}"' if quote else rid) + "," + ",".join(rest) for rid, quote, rest in recs]
    df = spark.createDataFrame([("f", i + 1, None, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, load_date date, value string")
    got = {r.line_no: tuple(r)[4:] for r in citizen_text_fields(df).collect()}
    cls = {r.line_no: r.is_data for r in classify_lines(df).collect()}
    for i, v in enumerate(values):
        kind, fields = pp.classify(v)
        assert cls[i + 1] == (kind == "data"), repr(v)
        if kind == "data":
            assert got[i + 1] == tuple(x if x != "" else None for x in fields), repr(v)
        else:
            assert i + 1 not in got
