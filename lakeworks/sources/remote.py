"""Downloading CSV files from URLs to shared storage, then reading them as one table.

Executor tasks download the URLs, and Spark writes what they read to a landing folder, so the folder may be on any
storage that Spark can write, and a retried task leaves no second copy. Spark's CSV reader then
reads the folder in parallel; nothing passes through the driver.
"""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sinks.files import CSV_READ_OPTIONS

# Executors need not have this package installed: the download function
# travels with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _whole_lines(source: BinaryIO, size: int = 1 << 20) -> Iterator[bytes]:
    """The content in blocks of whole lines, each without its last line feed."""
    rest = b""
    while piece := source.read(size):
        lines, ending, rest = (rest + piece).rpartition(b"\n")
        if ending:
            yield lines
    if rest:
        yield rest


def _download(timeout_s: float) -> Callable:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                with urllib.request.urlopen(url, timeout=timeout_s) as response:
                    for number, lines in enumerate(_whole_lines(response)):
                        yield pd.DataFrame({"url": [url], "block": [number], "lines": [lines]})
    return fetch


def fetch_urls(urls: DataFrame, landing: str, timeout_s: float = 300.0, tasks: int = 32) -> None:
    """Download every different ``url`` in ``tasks`` tasks to a file of its own under ``landing``, a new folder."""
    blocks = urls.select("url").distinct().repartition(tasks).mapInPandas(
        _download(timeout_s), "url string, block bigint, lines binary")
    files = blocks.select(F.sha1("url").alias("file"), "block", F.col("lines").cast("string").alias("value"))
    files.sortWithinPartitions("file", "block").select("file", "value").write.partitionBy("file").text(landing)


def scan_csv_urls(spark: SparkSession, urls: DataFrame, landing: str, schema: str) -> DataFrame:
    """Download the URLs to ``landing`` and read the files as one CSV table with a header."""
    fetch_urls(urls, landing)
    return spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true").schema(schema).csv(landing)
