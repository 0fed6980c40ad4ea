"""Small cases for the operators."""

from pyspark.sql import functions as F

from lakeworks.operators.aggregates import rank_rows
from lakeworks.operators import aggregates as agg
from lakeworks.operators import frames
from lakeworks.operators.tokens import tokenize, word_count, word_lookup


def values(df, col):
    return [r[col] for r in df.collect()]


def test_primer_cases(spark):
    lines = spark.createDataFrame(["hello world", "hello Spark"], "string")
    pieces = lines.select(F.explode(F.split("value", " ")).alias("w"))
    assert values(pieces, "w") == ["hello", "world", "hello", "Spark"]
    pairs = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    assert {r.k: list(r.values) for r in agg.collect_by_key(pairs, "k", "v").collect()} == {"a": [1, 3], "b": [2]}


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "x int")
    assert agg.count_by_column(empty, "x").count() == 0


def test_split_and_tokens(spark):
    df = spark.createDataFrame([(1, "a  b")], "id int, t string")
    pieces = df.select(F.explode(F.split("t", " ", -1)).alias("p"))
    assert values(pieces, "p") == ["a", "", "b"]
    assert [r.token for r in tokenize(df, "t", ["id"]).collect()] == ["a", "b"]
    assert {r.word: r["count"] for r in word_count(df, "t").collect()} == {"a": 1, "b": 1}
    assert word_lookup(df, "t", "A").count() == 0


def test_partition_profile(spark):
    numbers = spark.range(0, 20, 1, 2)
    got = {r.partition_id: (r.rows, r.first_rows) for r in frames.partition_profile(numbers, sample=2).collect()}
    assert got == {0: (10, ['{"id":0}', '{"id":1}']), 1: (10, ['{"id":10}', '{"id":11}'])}
    assert frames.partition_profile(numbers.where("id < 0")).count() == 0


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("x", 3), ("y", 3), ("z", 1), (None, 3)], "c string, n int")
    ranked = agg.top_k(df, [F.col("n").desc(), F.col("c").asc_nulls_last()], 3).collect()
    assert [(r["rank"], r.c) for r in ranked] == [(1, "x"), (2, "y"), (3, None)]


def test_ranks_need_no_single_task(spark):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("other"))
    ranked = rank_rows(rows, [F.col("v").desc()])
    assert sorted((r["rank"], r["v"]) for r in ranked.collect()) == [(i + 1, 4999 - i) for i in range(5000)]
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert rank_rows(rows.where("v < 0"), [F.col("v")]).collect() == []
