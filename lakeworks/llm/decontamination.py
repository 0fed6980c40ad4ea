"""Benchmark decontamination: which words of the documents repeat benchmark items?

A set join of benchmark windows with documents. A window is contained in a
document only if all its shingles are, the rarest included. So occurrences of
benchmark shingles are found first; each window then looks only where its rarest
shingle occurs, must fit between the document's first and last word there, and is
verified word for word by the shingles that cover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.text import document_key, join_documents, lower_ascii, split_words
from lakeworks.session import stored

#: What lies between words: ASCII characters other than digits and letters. Capitals are lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _words(text):
    return split_words(lower_ascii(text), SEPARATORS)


def _shingles(words, length):
    """Every run of ``length`` words, joined by spaces, at its position."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(length)))))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window, length): each run of ``window_words`` words of an item; a shorter item is one window."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return items.select("item_id", F.explode(F.transform(
        starts, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("window"),
        length.alias("length")).distinct()


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window_words: int = 10,
                       shingle_words: int = 5) -> DataFrame:
    """Every document with its words, those that benchmark windows cover, and the items they come from.

    Columns: doc_id, text_hash, n_words, n_hit, item_ids (sorted as strings). A
    NULL or empty text has no words; an item without words has no windows. An
    item without an id marks words but isn't listed. Copies of a document give
    the same row each, and a repeated item counts once.
    """
    windows = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    texts = windows.select("window", "length").distinct()
    pieces = texts.select("window", "length", F.split("window", " ").alias("words"))
    size = F.least("length", F.lit(shingle_words))
    pieces = stored(pieces.select("window", "length", size.alias("shingle_length"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1),
        lambda i: F.array_join(F.slice("words", i, size), " "))).alias("offset", "shingle")), "benchmark-shingles")
    lengths = sorted(r[0] for r in pieces.select("shingle_length").distinct().collect())  # at most shingle_words values

    # Benchmark shingles wherever they occur. The few there are go to the documents if their table is small enough.
    wanted = stored(pieces.select("shingle").distinct(), "shingles")
    rows = documents.select(*document_key(documents), _words(F.col("text")).alias("words"))
    found = [rows.select("doc_id", "text_hash", F.size("words").alias("n_words"),
                         F.posexplode(_shingles(F.col("words"), n)).alias("position", "shingle"))
             .join(wanted, "shingle") for n in lengths]
    occurrences = found[0] if found else rows.select("doc_id", "text_hash", F.lit(0).alias("n_words"), F.lit(0).alias(
        "position"), F.lit("").alias("shingle")).where(F.lit(False))
    for more in found[1:]:
        occurrences = occurrences.unionByName(more)
    occurrences = stored(occurrences.distinct(), "shingle-occurrences")

    # The rarest shingle of each window; a window with a shingle that occurs nowhere can't occur.
    counts = occurrences.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (pieces.join(stored(counts, "shingle-counts"), "shingle", "left").groupBy("window", "length", "shingle_length")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("prefix")))
    rarest = stored(rarest.where("prefix.n > 0").select(
        "window", "length", "shingle_length", "prefix.shingle", "prefix.offset"), "rarest-shingles")
    start = F.col("position") - F.col("offset")
    candidates = (occurrences.join(rarest, "shingle").withColumn("start", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words"))))

    # A window's first and last shingles, and every whole step between, cover all its words.
    step = F.col("shingle_length")
    cover = F.array_distinct(F.concat(F.sequence(F.lit(0), F.col("length") - step, step),
                                      F.array(F.col("length") - step)))
    needed = candidates.select("doc_id", "text_hash", "window", "length", "start", F.size(cover).alias("parts"),
                               F.explode(cover).alias("offset"), "shingle_length")
    needed = needed.select("*", (F.col("start") + F.col("offset")).alias("at"), F.array_join(F.slice(
        F.split("window", " "), F.col("offset") + 1, F.col("shingle_length")), " ").alias("piece"))
    there = occurrences.select("doc_id", "text_hash", F.col("position").alias("at"), F.col("shingle").alias("piece"))
    there = there.withColumnsRenamed({"doc_id": "there_id", "text_hash": "there_hash", "at": "there_at", "piece": "there_piece"})
    verified = needed.join(there, F.col("doc_id").eqNullSafe(F.col("there_id")) & (F.col("text_hash") == F.col("there_hash"))
                           & (F.col("at") == F.col("there_at")) & (F.col("piece") == F.col("there_piece")))
    verified = (verified.groupBy("doc_id", "text_hash", "window", "start", "length", "parts").count()
                .where("count = parts"))
    hits = stored(verified.select("doc_id", "text_hash", "window", "start", "length"), "benchmark-hits")

    # Words under any window: each window adds what reaches past all that start before it.
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "length")
    reached = F.coalesce(F.max(F.col("start") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = hits.groupBy("doc_id", "text_hash", "start").agg(F.max("length").alias("length"))
    covered = spans.select("doc_id", "text_hash", F.greatest(
        F.col("start") + F.col("length") - F.greatest("start", reached), F.lit(0)).alias("new"))
    n_hit = covered.groupBy("doc_id", "text_hash").agg(F.sum("new").alias("n_hit"))
    items = (hits.select("doc_id", "text_hash", "window").distinct().join(windows.select("window", "item_id"), "window")
             .groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    marked = stored(join_documents(n_hit, items), "contaminated-documents")
    sizes = documents.select(*document_key(documents), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return join_documents(sizes, marked).select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    marked = contaminated_words(documents, benchmark, **settings).where("n_hit > 0")
    marked = stored(marked.select("doc_id", "text_hash").distinct(), "contaminated-keys")
    rows = documents.select(F.struct("*").alias("document"), *document_key(documents))
    return join_documents(rows, marked, "left_anti").select("document.*")
