"""The quality rules against plain Python counts, and on text unlike its language."""

from collections import Counter

from pyspark.sql import functions as F

from lakeworks.llm.quality_rules import judge_documents
from tests.llm.rows import SCHEMA, make_documents, odd_texts, whitespace_words


def counted(text):
    words = whitespace_words(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if whitespace_words(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_equal_plain_python(spark):
    texts = odd_texts() + ["#a $b\n#a $b\n \nc|d <e>\n#a $b"]
    got = judge_documents(make_documents(spark, texts)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert {r[0]: tuple(r[1:7]) for r in got} == {i: counted(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got)


def test_text_unlike_its_language_is_rejected(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = judge_documents(documents).where("not base_failed").select(F.col("document.doc_id").alias("doc_id"), "kept")
    share = {r.quality: r.kept for r in judged.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.2


def test_text_with_the_label_of_another_language_is_rejected(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    good = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1").select("doc_id")
    following = F.create_map(*map(F.lit, ("de", "en", "en", "es", "es", "fr", "fr", "de")))
    # Short texts alone, so that they hardly change what the other language looks like.
    moved = (F.pmod("doc_id", F.lit(10)) == 0) & (F.col("n_chars") < 3000)
    documents = documents.withColumn("moved", moved).withColumn("lang", F.when(moved, following[F.col("lang")]).otherwise(F.col("lang")))
    judged = judge_documents(documents).where("n_words >= 100 and not base_failed").select("document.doc_id", "document.moved", "kept")
    kept = {r.moved: r.kept for r in judged.join(good, "doc_id").groupBy("moved").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[True] < 0.2 and kept[False] > 0.99


def test_long_common_words_are_compared(spark):
    # Made-up texts in a language whose common words all take more than eight bytes.
    common = ["который", "потому", "сегодня", "человек", "поэтому"]
    own = [" ".join(common[(i + k) % 5] if k % 2 else f"w{i}x{k}" for k in range(120)) for i in range(40)]
    strange = " ".join(f"v{k}" for k in range(120))
    documents = make_documents(spark, own + [strange]).withColumn("lang", F.lit("ru"))
    judged = {r.doc_id: r for r in judge_documents(documents, max_class_distance=1.0).select("document.doc_id", "kept", "word_distance").collect()}
    assert all(judged[i].kept for i in range(40)) and not judged[40].kept
    assert judged[40].word_distance > 0.5 > judged[0].word_distance


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
