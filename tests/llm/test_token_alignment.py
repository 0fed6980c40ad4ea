"""Token alignment against a plain search over every text's whole encodings."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer, decoders

from lakeworks.llm import token_alignment
from lakeworks.llm.token_alignment import align_documents, link_tokens
from tests.llm.rows import SCHEMA, make_documents, odd_texts

# Made-up texts with special tokens' strings, runs of spaces and characters without a token of their own.
ODD = ["a  b", " a b ", "x \n y\n z \n\n w", "a<|endoftext|> b </s> <s> c", "tail   z　 x\xa0 y \x1c z", "▁ a ▁b c▁ d", "\x00 a", "🙂🙂 ①ﬁ é",
       "-" * 900, "=-" * 300 + " x", "中文字 " * 9 + "漢字" * 40]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letter_bytes = token_alignment.byte_letters()
    first_bytes = lambda i: bytes(letter_bytes[c] for c in first.id_to_token(i))
    second_bytes = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if b"".join(map(first_bytes, a)) != b"".join(map(second_bytes, b)) or b"".join(map(first_bytes, a)) != (" " + (text or "")).encode():
            a, b = [], []
        groups, x, y, left, right = [], [], [], 0, 0
        a, b = list(a), list(b)
        while a or b:
            if left <= right and a:
                x.append(a.pop(0))
                left += len(first_bytes(x[-1]))
            else:
                y.append(b.pop(0))
                right += len(second_bytes(y[-1]))
            if left == right:
                groups.append((x, y))
                x, y = [], []
        rows.append((groups, Counter((i, j) for x, y in groups for i in x for j in y)))
    documents = Counter(pair for _, links in rows for pair in links)
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return {(k, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()),
             sum(n for pair, n in links.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in links.items()),
             hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups).encode()).hexdigest() if groups else "")
            for k, (groups, links) in enumerate(rows)}


def test_byte_letters():
    assert decoders.ByteLevel().decode(["".join(token_alignment.byte_letters())]).encode("utf-8", "replace")[:3] == b"!\"#"
    assert sorted(token_alignment.byte_letters().values()) == list(range(256))


def test_alignment_equals_plain_search(spark):
    texts = odd_texts() + ODD
    rows = make_documents(spark, texts)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = expected(texts)
    for share in (1e-6, 0.005, 1.0):  # all pairs in the table, some, none
        assert {tuple(r) for r in link_tokens(rows, share=share)[0].select(columns).collect()} == want


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "x"), (None, None)], "doc_id long, text string")
    assert [r.n_groups for r in link_tokens(rows)[0].orderBy("doc_id", "n_groups").collect()] == [0, 1, 2, 2]
    assert align_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert link_tokens(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_large_groups_are_counted(monkeypatch):
    import numpy as np
    a, b = np.array([1, 2, 1, 5, 1]), np.array([7, 7, 8, 9])
    stops = np.array([3, 5]), np.array([3, 4])
    plain = token_alignment.link_groups(a, b, *stops)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 3)
    group, rows = token_alignment.link_groups(a, b, *stops)
    total = lambda group, rows: sum((Counter({(g, x, y): n}) for g, (x, y, n) in zip(group.tolist(), rows.tolist())), Counter())
    assert total(group, rows) == total(*plain) and len(rows) < len(plain[1])
