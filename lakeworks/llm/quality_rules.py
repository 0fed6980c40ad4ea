"""Quality rules: does a document look like text of its language?

A document's histograms of character classes and of common words are compared
with those of all documents in its language by Jensen-Shannon distance. Base
rules on length and repetition come first. Everything runs in built-in
expressions; a document's row is judged where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.text import WHITESPACE, split_words
from lakeworks.session import stored

SYMBOLS = r"[#*$%&|<>]"
#: Character classes, each counted among the characters that the classes before it left over.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": f"{WHITESPACE}+",
    "letter": r"\p{L}+",
    "punctuation": r"[.,;:!?'\"()\-]+",
    "digit": r"\p{N}+",
}
REPEAT_WINDOW = 5


def _class_counts(documents: DataFrame) -> DataFrame:
    """Adds ``classes``: characters of each class, then of none of them; and ``n_symbols``."""
    rest, counts = documents.withColumn("rest", F.coalesce("text", F.lit(""))), []
    for name, pattern in CHARACTER_CLASSES.items():
        rest = rest.withColumn("left", F.regexp_replace("rest", pattern, ""))
        rest = rest.withColumn(f"n_{name}", F.length("rest") - F.length("left")).withColumn("rest", F.col("left"))
        counts.append(F.col(f"n_{name}"))
    # No earlier class takes a symbol, so only the short rest is searched for them.
    rest = (rest.withColumn("classes", F.array(*counts, F.length("rest")))
            .withColumn("n_symbols", F.length("rest") - F.length(F.regexp_replace("rest", SYMBOLS, ""))))
    return rest.drop("rest", "left", *(f"n_{name}" for name in CHARACTER_CLASSES))


def language_references(documents: DataFrame, common_share: float) -> DataFrame:
    """One row per language: its share of each character class and of each common word.

    A common word, of any length, makes up at least ``common_share`` of its
    language's words. All other words form one class, the rest of the shares.
    """
    size = len(CHARACTER_CLASSES) + 1
    classes = (_class_counts(documents.select("lang", "text")).groupBy("lang")
               .agg(*(F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(size))))
    total = sum((F.col(f"c{i}") for i in range(1, size)), F.col("c0"))
    classes = classes.select("lang", F.array(*(F.col(f"c{i}") / F.greatest(total, F.lit(1)) for i in range(size)))
                             .alias("class_shares"))
    words = stored(documents.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
                   .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("reference_words"))
    common = (words.join(F.broadcast(totals.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")))
              .where(F.col("n") >= common_share * F.col("reference_words"))
              .groupBy("lang", "reference_words")
              .agg(F.map_from_entries(F.sort_array(F.collect_list(
                  F.struct("word", (F.col("n") / F.col("reference_words")).alias("share"))))).alias("word_shares")))
    common = common.withColumnRenamed("lang", "of")
    return classes.join(common, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")


def _repeat_words(documents: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside a five-word window that the text has twice or more."""
    # Hashes of two, four, then five words: each step reuses the one before.
    found = documents.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
    found = found.withColumn("two", F.transform("one", lambda h, i: F.xxhash64(h, F.get("one", i + 1))))
    found = found.withColumn("windows", F.slice(
        F.transform("two", lambda h, i: F.xxhash64(h, F.get("two", i + 2), F.get("one", i + 4))),
        F.lit(1), F.greatest(F.size("two") - (REPEAT_WINDOW - 1), F.lit(0))))
    # Only a text with a repeated window has its windows sorted, to find where the repeats start.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    found = found.withColumn("ordered", F.when(repeated, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = found.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: F.coalesce(x.h == F.get("ordered", i + 1).h, F.lit(False))
                 | ((i > 0) & (x.h == F.get("ordered", F.greatest(i - 1, F.lit(0))).h))), lambda x: x.i)))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(REPEAT_WINDOW),
                                                   F.coalesce(F.get("starts", i + 1) - s, F.lit(REPEAT_WINDOW)))),
        F.lit(0), lambda a, b: a + b)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("one", "two", "windows", "ordered", "starts")


def _divergence(p: Column, q: Column) -> Column:
    """One class's part of the Jensen-Shannon divergence in bits, of shares p and q."""
    mean = (p + q) / 2
    part = lambda x: F.when(x > 0, x * F.log2(x / mean)).otherwise(F.lit(0.0))
    return (part(p) + part(q)) / 2


def judge_documents(documents: DataFrame, common_share: float = 0.003, min_words: int = 10, max_repeat_percent: int = 20,
                    judged_characters: int = 200, max_class_distance: float = 0.25, judged_words: int = 60,
                    max_word_distance: float = 0.22, word_chance: float = 4.5, min_reference_words: int = 1000) -> DataFrame:
    """Every document with its measures and whether to keep it.

    Columns: ``document`` (the whole input row as a struct), n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, word_distance and kept. ``base_failed`` marks fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent of words in
    repeated five-word windows. The distances (0 to 1) are judged only for texts
    of ``judged_characters`` and ``judged_words`` and for languages with
    ``min_reference_words`` words; shorter texts are kept. The fewer words a text
    has, the further chance alone moves them from their language's shares: a text
    of n words may have a squared ``word_distance`` of ``word_chance`` / n more
    than the square of ``max_word_distance``. Text in another language lies above that.

    A NULL text has no words and fails. Documents without a language form one
    of their own. Repeated rows are judged alike, and stay repeated.
    """
    references = stored(language_references(documents, common_share), "language-references")
    references = references.withColumnRenamed("lang", "of").withColumn("common", F.map_keys("word_shares"))
    rows = documents.select(F.struct("*").alias("document"), "text", "lang")
    rows = rows.join(references, F.col("lang").eqNullSafe(F.col("of")), "left")
    rows = _repeat_words(_class_counts(rows).withColumn("words", split_words(F.col("text"))))
    rows = rows.withColumn("lines", F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                                             lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    n_words = F.size("words")
    rows = rows.withColumn("hits", F.filter("words", lambda w: F.array_contains("common", w)))
    rows = rows.withColumn("seen", F.array_distinct("hits"))
    of_words = lambda n: n / F.greatest(n_words, F.lit(1))
    rows = rows.withColumn("both", F.transform("seen", lambda w: F.struct(
        of_words(F.size("hits") - F.size(F.array_remove("hits", w))).alias("p"), F.element_at("word_shares", w).alias("q"))))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    # A common word that the text lacks adds half its share. Other words form one class.
    rows = (rows.withColumn("q_common", total(F.map_values("word_shares")))
            .withColumn("q_seen", total(F.transform("both", lambda x: x.q)))
            .withColumn("word_divergence", total(F.transform("both", lambda x: _divergence(x.p, x.q)))
                        + (F.col("q_common") - F.col("q_seen")) / 2
                        + _divergence(1 - of_words(F.size("hits")), 1 - F.col("q_common"))))
    rows = rows.withColumn("characters", F.coalesce(F.length("text"), F.lit(0)))
    rows = rows.withColumn("own_shares", F.transform("classes", lambda n: n / F.greatest("characters", F.lit(1))))
    rows = rows.withColumn("class_divergence", total(F.zip_with("own_shares", "class_shares", _divergence)))
    distance = lambda name: F.sqrt(F.greatest(F.coalesce(name, F.lit(0.0)), F.lit(0.0)))
    judged = rows.select(
        "document", n_words.cast("long").alias("n_words"),
        (F.col("characters") - F.col("classes")[list(CHARACTER_CLASSES).index("space")]).cast("long")
        .alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "characters", "reference_words",
        distance("class_divergence").alias("class_distance"), distance("word_divergence").alias("word_distance"))
    judged = judged.withColumn("base_failed", (F.col("n_words") < min_words)
                               | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    known = F.coalesce(F.col("reference_words") >= min_reference_words, F.lit(False))
    word_limit = F.sqrt(max_word_distance ** 2 + word_chance / F.greatest("n_words", F.lit(1)))
    diverges = (known & (F.col("characters") >= judged_characters) & (F.col("class_distance") > max_class_distance)
                | known & (F.col("n_words") >= judged_words) & (F.col("word_distance") > word_limit))
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(diverges, F.lit(False)))
    # One row out for one row in: a later filter stays above it, instead of repeating every expression in the scan's filter.
    measures = [c for c in judged.columns if c not in ("document", "characters", "reference_words")]
    return judged.select("document", F.explode(F.array(F.struct(*measures))).alias("m")).select("document", "m.*")
