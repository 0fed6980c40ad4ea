import os

import pandas as pd

from lakeworks.operators.lines import file_line_offsets
from tests import plain_python as pp


def test_file_index_matches_content_rules_across_splits(spark, odd_dir, scratch):
    files = pd.read_parquet(f"{odd_dir}/text_files.parquet")
    folder = f"{scratch}/texts"
    os.makedirs(folder)
    expected = []
    contents = list(zip(files.file_id, files.content))
    # made-up extra files for the edge cases: a mark, CRLF, no final newline, empty, lone CRs
    contents += [(1, "﻿first\r\nsecond\r\nthird"), (2, "a\n\nb\n"), (3, ""),
                 (4, "one\rtwo\nthree\r\r\n\rfour\r"), (5, "\ufeff\rx\r\r")]
    for fid, content in contents:
        name = f"{folder}/f{fid}.txt"
        with open(name, "wb") as fh:
            fh.write(content.encode("utf-8"))
        off = 0
        for i, raw in enumerate(pp.raw_lines(content)):
            expected.append((f"f{fid}.txt", i + 1, off, pp.lines(content)[i]))
            off += len(raw.encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        index = file_line_offsets(spark, folder)
        got = [(os.path.basename(r.file_path), r.line_no, r.byte_offset, r.line) for r in index.collect()]
        assert index.rdd.getNumPartitions() >= 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert pp.multiset(got) == pp.multiset(expected)
