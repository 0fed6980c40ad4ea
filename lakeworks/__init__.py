"""lakeworks: a PySpark analytics library for a daily batch lake.

It lands raw daily extracts (citizens CSV lines, an orders extract, host
process samples, free text and word-processor files), validates and types
them, keeps current and historical states, and answers the lake's reports:
grouped counts, top-k rankings, term searches, word frequencies and line
indexes. Every job is a DataFrame plan that Spark's optimizer distributes;
Python runs on executors only where Spark has no built-in (word-processor
decoding, URL downloads, running sums over arrays).

Layout:
    functions  Column expressions (CSV fields, white space, term counts).
    sources    Readers: lake tables, files, JDBC, URLs, word-processor files.
    sinks      Writers: partitioned Parquet, CSV, JDBC, catalog tables.
    operators  Reusable DataFrame operators (aggregates, search, lines, ...).
    plans      The lake's jobs and reports, each a function of (spark, tables_dir).
    streaming  Checkpointed Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
