"""Document rows for the tests of this folder. All texts are made up."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, size int"


def whitespace_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with columns that clash with names the operators use."""
    rows = [(i, t, "en" if i % 2 else None, source(i), len(t or ""), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1):
    """Empty, NULL, repeated, very long and odd texts among random ones over a small vocabulary."""
    pick = random.Random(seed)
    vocabulary = ["Ärger", "the", "Of", "a", "tion", "wörd", "x1", "end.", "#tag", "日本", "é", "no-one", "I"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(n))
    base = text(120)
    return [None, "", " ", "\n\n", "one", "one two", "same same same same same same same same", base, base, base + " tail",
            "head " + base, text(9), text(10), text(11), text(3000), base[:200] + text(30) + base[200:], "a b \x1c c d",
            *(text(pick.randint(1, 80)) for _ in range(20))]
