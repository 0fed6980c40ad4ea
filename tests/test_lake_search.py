"""Term search through the stored index against a plain search of every line."""

import pytest

from lakeworks.operators.piece_index import build_piece_index, files_with, search_lines
from lakeworks.plans.lake_search import lake_lines, lake_term_search


@pytest.fixture(scope="module")
def index(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pieces"))
    build_piece_index(lake_lines(spark, odd_dir), path, ["path", "line_no"], lines_per_file=100)
    return path, [tuple(r) for r in lake_lines(spark, odd_dir).collect()]


@pytest.mark.parametrize("term", ["french", "FRENCH", "e", ", ", "a.b", "%", "Male,Viet", "né", "no such words"])
def test_rows_equal_a_search_of_every_line(spark, index, term):
    path, lines = index
    expected = sorted((str(f), p, n, line.lower().count(term.lower()), line) for f, p, n, line in lines if term.lower() in line.lower())
    found = search_lines(spark, path, term).select("file_id", "path", "line_no", "hits", "line").collect()
    assert sorted((str(r.file_id), *r[1:]) for r in found) == expected


def test_a_rare_term_opens_few_files(spark, index):
    path, lines = index
    all_files = files_with(spark, path, "e")
    rare = max((line for _, _, _, line in lines if "@" in line), key=len)[:60]
    assert len(all_files) > 5 and 1 <= len(files_with(spark, path, rare)) < len(all_files) / 2
    assert len(search_lines(spark, path, rare).inputFiles()) == len(files_with(spark, path, rare))


def test_odd_lines(spark, scratch):
    lines = ["", "ab", "aaaa", "x😀yz", "😀", "ΟΔΟΣ", "a\u0085b"]
    build_piece_index(spark.createDataFrame(list(enumerate(lines)), "n int, line string"), scratch, ["n"], lines_per_file=2)
    find = lambda term: {(r.line, r.hits) for r in search_lines(spark, scratch, term).collect()}
    assert find("AA") == {("aaaa", 2)} and find("ab") == {("ab", 1)} and find("😀") == {("x😀yz", 1), ("😀", 1)}
    assert find("X😀Y") == {("x😀yz", 1)} and find("a\u0085b") == {("a\u0085b", 1)} and find("aaaaa") == set()
    with pytest.raises(ValueError):
        search_lines(spark, scratch, "")


def test_a_second_search_reads_only_the_index(spark, odd_dir, scratch):
    first = lake_term_search(spark, odd_dir, "french", f"{scratch}/index").count()
    again = lake_term_search(spark, odd_dir, "French", f"{scratch}/index")
    assert first == again.count() > 0 and all("/index/lines/" in f for f in again.inputFiles())
