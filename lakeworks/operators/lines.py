"""Lines of whole-text rows and their byte-offset index.

A text's lines end at LF, CRLF or a lone CR; the ending belongs to the line
it ends; a final line without an ending counts; empty text has no lines. A
line's byte offset is the sum of the UTF-8 byte lengths (endings included)
of all earlier lines, so a leading byte-order mark counts 3 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.arrays import exclusive_prefix_sums
from lakeworks.functions.text import drop_line_ending, raw_lines, split_literal, strip_ws


def explode_lines(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """One row per line: the keys, line_no from 1, the raw line (with ending) and the line."""
    return (df.select(*keys, F.posexplode(raw_lines(text_col)).alias("pos", "raw"))
            .select(*keys, (F.col("pos") + 1).cast("bigint").alias("line_no"), "raw",
                    drop_line_ending(F.col("raw")).alias("line")))


def line_offsets(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Lines with ``byte_offset``, the running byte total of the earlier lines.

    Each text's line byte lengths are measured in the JVM and their running
    totals taken by a vectorized helper, in the task that read the text; the
    text itself is never shuffled, however large a file is.
    """
    raws = raw_lines(text_col)
    sized = df.select(*keys, raws.alias("_raw"))
    offsets = exclusive_prefix_sums(F.transform("_raw", lambda x: F.octet_length(x).cast("bigint")))
    zipped = sized.select(*keys, F.posexplode(F.arrays_zip(F.col("_raw").alias("raw"),
                                                            offsets.alias("offset"))).alias("pos", "z"))
    return zipped.select(*keys, (F.col("pos") + 1).cast("bigint").alias("line_no"),
                         F.col("z.offset").alias("byte_offset"), drop_line_ending(F.col("z.raw")).alias("line"))


def lookup_lines(index: DataFrame, line_numbers: Sequence[int], keys: Sequence[str]) -> DataFrame:
    """Given line numbers from a stored line index, stripped of surrounding white space.

    The line-number predicate is pushed into the index scan, so only the
    row groups holding those lines are read.
    """
    wanted = sorted({int(n) for n in line_numbers if int(n) >= 1})
    return (index.where(F.col("line_no").isin(wanted))
            .select(*keys, "line_no", strip_ws(F.col("line")).alias("line")))


def explode_split(df: DataFrame, col: str, sep: str, keys: Sequence[str]) -> DataFrame:
    """One row per piece of ``col`` split at each literal ``sep``; empty pieces kept."""
    return (df.select(*keys, F.posexplode(split_literal(col, sep)).alias("pos", "piece"))
            .select(*keys, (F.col("pos") + 1).cast("int").alias("piece_no"), "piece"))


def _place_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds how many lines and bytes come before each line in its split; a split's lines arrive one after another."""
    current, lines, size = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        split = pc.binary_join_element_wise(batch.column("file_path"), batch.column("split_start").cast("string"), "\n")
        opens = np.append(split[0].as_py() != current, pc.not_equal(split[1:], split[:-1]).to_numpy(zero_copy_only=False))
        row, own = np.arange(len(split)), batch.column("bytes").to_numpy()
        head = np.maximum.accumulate(np.where(opens, row, 0))
        before = np.cumsum(own) - own
        continued = np.cumsum(opens) == 0
        lines_before = row - head + np.where(continued, lines, 0)
        bytes_before = before - before[head] + np.where(continued, size, 0)
        current, lines, size = split[-1].as_py(), int(lines_before[-1]) + 1, int(bytes_before[-1] + own[-1])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("file_path", "split_start", "line")), pa.array(lines_before), pa.array(bytes_before)],
            names=["file_path", "split_start", "line", "lines_in_split", "bytes_in_split"])


def file_line_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files anywhere under ``path``, with its number and byte offset, read in parallel splits.

    A large file is read as many splits. Lines are numbered within their split by the task that reads
    them, so text isn't shuffled for it; each split's totals (one small row per split) place it in the
    file. Lines end at LF, CRLF or a lone CR, as in ``line_offsets``. The reader drops a leading UTF-8
    byte-order mark; a file whose size exceeds the counted bytes by 2 or 3 had one, so its later lines
    move 3 bytes and line 1 gets the mark back. Returns (file_path, line_no, byte_offset, line).
    """
    pieces = F.split(F.regexp_replace("value", "\r\\z", ""), "\r")
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        "value", pieces.alias("pieces"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_block_start").alias("split_start"))
    both_endings = (F.col("pos") == F.size("pieces") - 1) & F.col("value").endswith("\r")  # CR and LF
    lines = read.select("*", F.posexplode("pieces").alias("pos", "line")).select(
        "file_path", "split_start", "line", (F.octet_length("line") + 1 + both_endings.cast("int")).cast("bigint").alias("bytes"))
    local = lines.mapInArrow(_place_in_split, "file_path string, split_start bigint, line string, "
                                              "lines_in_split bigint, bytes_in_split bigint")
    splits = read.groupBy("file_path", "file_size", "split_start").agg(
        F.sum(F.size("pieces")).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    placed = splits.select(
        "file_path", "split_start",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        ((F.col("file_size") - F.sum("bytes").over(whole)) >= 2).alias("had_bom"))
    line_no = F.col("lines_before") + F.col("lines_in_split") + 1
    shift = F.when(F.col("had_bom") & (line_no > 1), F.lit(3)).otherwise(F.lit(0))
    return local.join(placed, ["file_path", "split_start"]).select(
        "file_path", line_no.alias("line_no"),
        (F.col("bytes_before") + F.col("bytes_in_split") + shift).alias("byte_offset"),
        F.when(F.col("had_bom") & (line_no == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))
