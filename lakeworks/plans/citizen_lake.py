"""The citizens lake: Parquet copies, exports, current state and history.

Current state and history are kept as tables that each day adds its own
folder to; readers merge the days, and now and then they are folded into one
base. Loading a day that is already in changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField, StructType)

from lakeworks.operators.daily_state import add_days, fold_days, read_state
from lakeworks.operators.lines import file_line_offsets
from lakeworks.operators.search import term_summary
from lakeworks.operators.versions import latest_by_key
from lakeworks.plans.citizen_records import (RECORD_COLUMNS, citizen_records, citizen_text_fields,
                                             is_data_line)
from lakeworks.plans.citizen_reports import rejected_lines
from lakeworks.session import file_signature, path_in_storage, scratch_path, stable_scratch_path
from lakeworks.sinks.files import csv_to_parquet_once, read_csv, write_csv, write_parquet_partitioned
from lakeworks.sources.tables import read_table, table_path

# The fields that make up a citizen's version, after the id.
VERSION_FIELDS = ("name", "birth_date", "gender", "country", "city", "email", "occupation",
                  "updated_at")
# Columns of typed records that always hold a value: the line's origin and the id.
NEVER_NULL = ("file_name", "line_no", "load_date", "id")
# Arrival order of lines: later day, then greater file name, then greater line number.
ARRIVAL = ("load_date", "file_name", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "citizen_lines")


# ------------------------------------------------------------ Parquet copies

def citizens_parquet(spark: SparkSession, tables_dir: str, target: str | None = None,
                     refresh: bool = False) -> str:
    """Convert the citizens data lines to Parquet partitioned by country, once.

    The default target is keyed by the source table's size and time and by
    the written schema, so a complete copy of the same source in the same
    layout is reused. Returns the target path.
    """
    source = table_path(tables_dir, "citizen_lines")
    records = citizen_records(_lines(spark, tables_dir)).drop("value")
    target = target or stable_scratch_path(spark, "citizens-by-country", source,
                                           file_signature(spark, source), records.schema.simpleString())
    csv_to_parquet_once(spark, records, target, partition_by=["country"], refresh=refresh)
    return target


def read_citizens_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the country-partitioned copy; the schema keeps country as verbatim text."""
    ddl = ("file_name string, line_no bigint, load_date date, id bigint, name string, "
           "birth_date date, gender string, city string, email string, occupation string, "
           "updated_at timestamp_ntz, country string")
    return spark.read.schema(ddl).parquet(path)


def citizen_csv_to_parquet_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines as read back from the country-partitioned Parquet copy."""
    path = citizens_parquet(spark, tables_dir)
    return read_citizens_parquet(spark, path).select("id", "name", "gender", "country")


def citizen_name_country_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only name and country, read from the stored Parquet copy (two-column scan)."""
    return read_citizens_parquet(spark, citizens_parquet(spark, tables_dir)).select("name", "country")


def citizen_term_report(spark: SparkSession, tables_dir: str, term: str = "french") -> DataFrame:
    """Occurrences, cell hits and rows hit of a term in name and country, over the Parquet copy."""
    cols = read_citizens_parquet(spark, citizens_parquet(spark, tables_dir)).select("name", "country")
    return term_summary(cols, ["name", "country"], term)


# ------------------------------------------------------------------- exports

def citizen_csv_export(spark: SparkSession, tables_dir: str, rows_per_file: int = 100000,
                       target: str | None = None) -> DataFrame:
    """Write id, name, gender, country and city as CSV and read the files back as text."""
    target = target or scratch_path(spark, "citizens-csv")
    fields = citizen_text_fields(_lines(spark, tables_dir)).select(
        "id", "name", "gender", "country", "city")
    write_csv(fields, target, rows_per_file=rows_per_file)
    return read_csv(spark, target, "id string, name string, gender string, country string, city string")


def citizen_quarantine_report(spark: SparkSession, tables_dir: str,
                              target: str | None = None) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table by load_date."""
    target = target or scratch_path(spark, "citizens-quarantine")
    rejected = rejected_lines(_lines(spark, tables_dir))
    write_parquet_partitioned(rejected, target, ["load_date"])
    return spark.read.schema(rejected.schema).parquet(target).select("file_name", "line_no", "value", "reason", "fields")


def citizen_schema_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed citizens dataset's columns as (position, name, type, nullable) rows."""
    schema = citizen_records(_lines(spark, tables_dir)).select(*RECORD_COLUMNS).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name not in NEVER_NULL)
            for i, f in enumerate(schema.fields)]
    out = StructType([StructField("position", IntegerType(), False), StructField("name", StringType(), False),
                      StructField("type", StringType(), False), StructField("nullable", BooleanType(), False)])
    return spark.createDataFrame(rows, out)


def citizen_batches_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data lines in day order with batch_no = rank of their load_date, repeats kept.

    The day ranking runs over the distinct load dates only and is joined back
    (adaptive execution broadcasts it, as it has one row per day).
    """
    lines = _lines(spark, tables_dir)
    text = citizen_text_fields(lines)
    days = lines.where(is_data_line("value")).select("load_date").distinct()  # without parsing
    days = days.withColumn("batch_no", F.row_number().over(Window.orderBy("load_date")).cast("int"))
    return text.join(days, "load_date").select(
        "batch_no", "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        F.col("id").cast("bigint").alias("id"), "name", "country")


# -------------------------------------------------------------- landed files

LINES_SCHEMA = "file_name string, line_no bigint, load_date date, value string"


def land_citizen_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Land the raw CSV files under ``root`` as numbered lines in ``table``, the input of every citizens job.

    Lines are kept as they are, malformed ones and header copies included, and quotes never join two. Files are named by
    their path below ``root``; its ``load_date=`` folder dates them. The table is partitioned by load date, and landing a
    day again replaces it.
    """
    below_root = F.substring(F.regexp_replace(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "^[^:/]+:(//[^/]*)?", ""),
                             len(path_in_storage(spark, root).rstrip("/")) + 1, 1 << 20)
    lines = file_line_offsets(spark, root).select(below_root.alias("file_name"), "line_no", F.col("line").alias("value"))
    day = F.regexp_extract("file_name", "/load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    write_parquet_partitioned(lines.withColumn("load_date", day.try_cast("date")), table, ["load_date"], dynamic=True)
    return spark.read.schema(LINES_SCHEMA).parquet(table).select("file_name", "line_no", "load_date", "value")


# ------------------------------------------------------------- current state

def version_rows(records: DataFrame) -> DataFrame:
    """The mergeable state of the current citizens table: one row per distinct version and ``day``.

    A version is an id with the values of its 8 other fields. Each row keeps
    the latest arrival of that version (load_date, file_name, line_no) and
    the first and last day it was seen.
    """
    return records.groupBy(F.col("load_date").alias("day"), "id", *VERSION_FIELDS).agg(
        F.max(F.struct(*ARRIVAL)).alias("arrival"),
        F.min("load_date").alias("first_seen"), F.max("load_date").alias("last_seen"))


def merge_version_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct version over all days. Merging is associative, and merging a row twice changes nothing."""
    return rows.groupBy("id", *VERSION_FIELDS).agg(
        F.max("arrival").alias("arrival"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def snapshot_view(versions: DataFrame) -> DataFrame:
    """The current citizens table: per id, the version with the greatest updated_at
    (NULL lowest), ties to the latest arrival; with its version count and days."""
    best = F.max(F.struct(F.col("updated_at").alias("o0"), F.col("arrival").alias("o1"),
                          *[F.col(c).alias(c) for c in VERSION_FIELDS])).alias("_best")
    agg = versions.groupBy("id").agg(best, F.count(F.lit(1)).alias("versions"),
                                     F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return agg.select("id", *[F.col("_best")[c].alias(c) for c in VERSION_FIELDS], "versions",
                      "first_seen", "last_seen")


def _days(lines: DataFrame) -> list[dt.date]:
    """The landing days of some lines, one for each day."""
    return [r[0] for r in lines.select("load_date").distinct().collect()]


def upsert_citizen_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Merge citizens lines (typically one day's) into the state under ``root`` and return the whole state.

    Only the folders of the lines' own days are written. ``fold_citizen_versions`` keeps their number small.
    """
    add_days(version_rows(citizen_records(lines)), root, _days(lines), merge_version_rows)
    return merge_version_rows(read_state(spark, root))


def fold_citizen_versions(spark: SparkSession, root: str) -> None:
    """Fold the days loaded so far into one base; the state stays as it is."""
    fold_days(spark, root, merge_version_rows)


def latest_citizens(records: DataFrame) -> DataFrame:
    """Current records computed in one pass (used by reports that need no stored state)."""
    return latest_by_key(
        records, "id", ("updated_at",) + ARRIVAL, VERSION_FIELDS,
        [F.min("load_date").alias("first_seen"), F.max("load_date").alias("last_seen"),
         F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions")])


def citizen_latest_snapshot(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """One current row per citizen; late lines with older update times never win.

    Runs the same upsert the daily job runs, with every landed line as the
    increment, into a fresh state folder.
    """
    root = state_root or scratch_path(spark, "citizens-current")
    return snapshot_view(upsert_citizen_lines(spark, root, _lines(spark, tables_dir)))


# ------------------------------------------------------------------- history

HISTORY_FIELDS = ("name", "gender", "country", "city", "occupation")


def history_versions(records: DataFrame) -> DataFrame:
    """One row per (day, id, updated_at): the line that arrived last carries the version."""
    timed = records.where(F.col("updated_at").isNotNull()).withColumn("day", F.col("load_date"))
    return latest_by_key(timed, ["day", "id", "updated_at"], ARRIVAL, HISTORY_FIELDS + ARRIVAL)


def merge_history_versions(rows: DataFrame) -> DataFrame:
    """One row per (id, updated_at) over all days."""
    return latest_by_key(rows, ["id", "updated_at"], ARRIVAL, HISTORY_FIELDS + ARRIVAL)


def close_versions(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the next one's updated_at."""
    w = Window.partitionBy("id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), *HISTORY_FIELDS, *ARRIVAL)


def upsert_history_lines(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Merge citizens lines (typically one day's) into the history under ``root`` and return the whole history.

    Only the folders of the lines' own days are written. A replaced version is closed when it is read, from the next one's time.
    """
    add_days(history_versions(citizen_records(lines)), root, _days(lines), merge_history_versions)
    return close_versions(merge_history_versions(read_state(spark, root)))


def fold_history(spark: SparkSession, root: str) -> None:
    """Fold the days loaded so far into one base; the history stays as it is."""
    fold_days(spark, root, merge_history_versions)


def citizen_scd2_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Version history of every citizen with validity intervals, merged into a history table.

    Runs the daily merge with every landed line as the increment, into a
    fresh history folder.
    """
    root = target or scratch_path(spark, "citizens-history")
    history = upsert_history_lines(spark, root, _lines(spark, tables_dir))
    return history.select("id", "valid_from", "valid_to", "is_current", *HISTORY_FIELDS)


# --------------------------------------------------- reports on current state

def daily_population_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country, load_date): citizens first seen that day and the running total.

    Every country is reported on every landing day. The landing days are a
    calendar (one per day), so their list is small: a single value, which each
    country's row expands.
    """
    lines = _lines(spark, tables_dir)
    current = latest_citizens(citizen_records(lines)).select("id", "country", "first_seen")
    new = current.groupBy("country", F.col("first_seen").alias("load_date")).agg(
        F.count(F.lit(1)).alias("new_citizens"))
    days = lines.where(is_data_line("value")).agg(F.sort_array(F.collect_set("load_date")))
    grid = current.select("country").distinct().select("country", F.explode(days.scalar()).alias("load_date"))
    # country may be NULL (an empty field), so it is matched null-safely.
    on = grid["country"].eqNullSafe(new["country"]) & (grid["load_date"] == new["load_date"])
    filled = (grid.join(new, on, "left").select(grid["country"], grid["load_date"], new["new_citizens"])
              .fillna(0, ["new_citizens"]))
    w = Window.partitionBy("country").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("country", "load_date", F.col("new_citizens").cast("bigint").alias("new_citizens"),
                         F.sum("new_citizens").over(w).cast("bigint").alias("known_citizens"))


def age_years(birth: F.Column, on: dt.date) -> F.Column:
    """Whole years completed between ``birth`` and ``on`` (a birthday on ``on`` counts)."""
    ref = F.lit(on)
    before = (F.month(ref) < F.month(birth)) | ((F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth)))
    return F.year(ref) - F.year(birth) - F.when(before, 1).otherwise(0)


def age_distribution_by_country(spark: SparkSession, tables_dir: str,
                                on: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Current citizens per country and ten-year age band (NULL band when unknown)."""
    current = latest_citizens(citizen_records(_lines(spark, tables_dir)))
    age = age_years(F.col("birth_date"), on)
    band = F.when(F.col("birth_date").isNotNull() & (age >= 0), (F.floor(age / 10) * 10).cast("int"))
    return current.groupBy("country", band.alias("band")).agg(F.count(F.lit(1)).alias("citizens"))
