import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.lines import line_offsets
from lakeworks.operators.tokens import approx_top_words
from lakeworks.plans import texts
from tests import plain_python as pp


@pytest.fixture(scope="module")
def files(odd_dir):
    df = pd.read_parquet(f"{odd_dir}/text_files.parquet")
    return list(zip(df.file_id, df.path, df.content))


def made_up(spark, scratch, contents):
    """Write made-up text files as a text_files table in ``scratch``."""
    import datetime as dt
    rows = [(i + 1, f"/made/up/{i}.txt", dt.datetime(2026, 6, 1), c) for i, c in enumerate(contents)]
    spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp_ntz, content string") \
        .write.parquet(f"{scratch}/text_files.parquet")
    return scratch


def test_offsets_golden_cases(spark, scratch):
    lf = "\n".join("x" * n for n in (28, 41, 50, 28))
    crlf = "\r\n".join("x" * n for n in (28, 41, 50, 28))
    mixed = "ab\r\néc\r\n\r\nz"
    d = made_up(spark, scratch, [lf, crlf, mixed, "", "﻿bom\rlone cr\r"])
    got = {(r.file_id, r.line_no): (r.byte_offset, r.line)
           for r in texts.text_line_index(spark, d, index_path=f"{scratch}/idx").collect()}
    assert [got[(1, n)][0] for n in range(1, 5)] == [0, 29, 71, 122]
    assert [got[(2, n)][0] for n in range(1, 5)] == [0, 30, 73, 125]
    assert [got[(3, n)] for n in range(1, 5)] == [(0, "ab"), (4, "éc"), (9, ""), (11, "z")]
    assert not any(k[0] == 4 for k in got)
    assert [got[(5, n)] for n in (1, 2)] == [(0, "﻿bom"), (7, "lone cr")]


def test_line_index_matches_python(spark, odd_dir, files, scratch):
    exp = []
    for fid, path, content in files:
        off = 0
        for i, raw in enumerate(pp.raw_lines(content)):
            exp.append((fid, path, i + 1, off, pp.lines(content)[i]))
            off += len(raw.encode())
    got = texts.text_line_index(spark, odd_dir, index_path=f"{scratch}/idx")
    assert pp.multiset(tuple(r) for r in got.collect()) == pp.multiset(exp)
    lines = texts.text_file_lines(spark, odd_dir)
    assert pp.multiset(tuple(r) for r in lines.collect()) == pp.multiset((a, b, c, e) for a, b, c, _, e in exp)


def test_line_lookup(spark, odd_dir, files, scratch):
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    exp = []
    for fid, _, content in files:
        ls = pp.lines(content)
        exp += [(fid, n, ls[n - 1].strip(ws)) for n in (1, 2, 3, 50, 1000) if n <= len(ls)]
    got = texts.line_lookup(spark, odd_dir, index_path=f"{scratch}/idx")
    assert pp.multiset(tuple(r) for r in got.collect()) == pp.multiset(exp)
    none = texts.line_lookup(spark, odd_dir, line_numbers=[0, -1, 10 ** 9], index_path=f"{scratch}/idx2")
    assert none.count() == 0


def test_line_lookup_only_reads_a_stored_index(spark, odd_dir, tmp_path):
    first = texts.line_lookup(spark, odd_dir, index_path=f"{tmp_path}/idx").count()
    stored = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "idx").iterdir()}
    assert texts.line_lookup(spark, odd_dir, index_path=f"{tmp_path}/idx").count() == first > 0
    assert {f.name: f.stat().st_mtime_ns for f in (tmp_path / "idx").iterdir()} == stored


def test_profile(spark, odd_dir, files):
    got = {r.file_id: r for r in texts.text_file_profile(spark, odd_dir).collect()}
    for fid, path, content in files:
        raw = pp.raw_lines(content)
        r = got[fid]
        assert r.bytes == len(content.encode())
        assert r.lines == len(raw)
        assert r.crlf_lines == sum(x.endswith("\r\n") for x in raw)
        assert r.lf_lines == sum(x.endswith("\n") and not x.endswith("\r\n") for x in raw)
        assert r.cr_lines == sum(x.endswith("\r") for x in raw)
        assert r.has_bom == content.startswith("﻿")
        assert r.final_newline == content.endswith(("\n", "\r"))
        assert r.max_line_bytes == max((len(x.encode()) for x in pp.lines(content)), default=0)


def test_tokens_and_words(spark, odd_dir, files, scratch):
    wc = collections.Counter()
    exp_tokens = []
    for fid, _, content in files:
        toks = pp.tokens(content)
        wc.update(toks)
        exp_tokens += [(fid, i + 1, t) for i, t in enumerate(toks)]
    got = {r.word: r["count"] for r in texts.text_word_count(spark, odd_dir, target=f"{scratch}/wc").collect()}
    assert got == dict(wc)
    assert pp.multiset(tuple(r) for r in texts.text_tokens(spark, odd_dir).collect()) == pp.multiset(exp_tokens)
    assert [tuple(r) for r in texts.word_lookup(spark, odd_dir, "the").collect()] == [("the", wc["the"])]
    assert texts.word_lookup(spark, odd_dir, "no-such-word-anywhere").count() == 0
    top = texts.approx_top_words(spark, odd_dir, k=20).collect()
    kth = sorted(wc.values(), reverse=True)[19]
    assert all(wc[r.word] >= 0.9 * kth and r["count"] == wc[r.word] for r in top)
    assert {w for w, n in wc.items() if n >= 1.1 * kth} <= {r.word for r in top}
    for r in texts.approx_distinct_words_per_file(spark, odd_dir).collect():
        toks = pp.tokens(dict((f, c) for f, _, c in files)[r.file_id])
        assert r.tokens == len(toks)
        assert abs(r.distinct_words - len(set(toks))) <= 0.05 * len(set(toks))


def test_whitespace_rules_on_made_up_text(spark, scratch):
    content = "a  b\tc d　e\u001ff\u0085g﻿h​i\n\nj k "
    d = made_up(spark, scratch, [content, ""])
    toks = [r.token for r in texts.text_tokens(spark, d).orderBy("file_id", "token_no").collect()]
    assert toks == content.split()
    pieces = [r.piece for r in texts.text_split_pieces(spark, d).orderBy("line_no", "piece_no").collect()]
    assert pieces == [p for line in pp.lines(content) for p in line.split(" ")]


def test_term_occurrences_text(spark, odd_dir, files):
    r = texts.term_occurrences_text(spark, odd_dir).first()
    assert (r.files, r.occurrences, r.file_hits) == (
        len(files), sum(c.lower().count("the") for *_, c in files), sum("the" in c.lower() for *_, c in files))


def test_offsets_operator_keeps_other_keys(spark):
    df = spark.createDataFrame([(1, "x\ny")], "k int, t string")
    assert [tuple(r) for r in line_offsets(df, "t", ["k"]).orderBy("line_no").collect()] == [(1, 1, 0, "x"), (1, 2, 2, "y")]


def test_top_words_of_a_vocabulary_larger_than_the_sketch(spark):
    rare = spark.range(40000).select(F.concat(F.lit("rare"), "id").alias("text"))
    often = spark.range(3000).select(F.lit("often often seldom").alias("text"))
    top = approx_top_words(rare.unionByName(often), "text", k=2, tracked=1000).collect()
    assert [r.word for r in top] == ["often", "seldom"]
    assert all(abs(r["count"] - n) <= 0.01 * 49000 for r, n in zip(top, (6000, 3000)))
