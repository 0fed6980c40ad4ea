"""Population reports over the citizens lines.

Two families of reports exist, because the lake's first analyses were
written two ways. *Typed* reports count data lines parsed as CSV records
(see ``citizen_records``). *Raw* reports drop header copies and split every
line naively on commas, quotes ignored, as the original line-based job did;
they see quoted commas as field breaks and keep junk lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.csvline import raw_field
from lakeworks.functions.text import has_nonempty_match, strip_ws
from lakeworks.operators.aggregates import (count_by_column, count_by_key_where,
                                            count_by_matching_column, rank_rows, top_k)
from lakeworks.operators.frames import sql_over_views
from lakeworks.plans.citizen_records import (CITIZEN_HEADER, citizen_records, classify_lines,
                                             raw_lines)
from lakeworks.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "citizen_lines")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citizen_records(_lines(spark, tables_dir))


# ---------------------------------------------------------------- raw reports

def females_by_raw_country(lines: DataFrame, header: str = CITIZEN_HEADER) -> DataFrame:
    """Raw lines with field 3 exactly 'Female', counted per raw field 4."""
    raw = raw_lines(lines, header)
    return count_by_key_where(raw, raw_field("value", 4).alias("country"),
                              raw_field("value", 3) == F.lit("Female"), "females")


def females_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female citizens per raw country field; countries without females are absent."""
    return females_by_raw_country(_lines(spark, tables_dir))


def top10_female_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k countries with most female citizens, ranked; ties by country, NULL last."""
    counts = females_by_raw_country(_lines(spark, tables_dir))
    ranked = top_k(counts, [F.col("females").desc(), F.col("country").asc_nulls_last()], k)
    return ranked.select("rank", "country", "females")


def population_by_country_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per raw field 4, including the NULL (short line) and '' groups."""
    raw = raw_lines(_lines(spark, tables_dir))
    return count_by_column(raw, raw_field("value", 4).alias("field_value"), "population")


def french_citizen_count(spark: SparkSession, tables_dir: str, value: str = "French") -> DataFrame:
    """Raw lines whose field 4 equals ``value`` exactly (an equality filter)."""
    raw = raw_lines(_lines(spark, tables_dir))
    return raw.agg(F.count_if(F.coalesce(raw_field("value", 4) == F.lit(value), F.lit(False)))
                   .alias("matches")).select(F.lit(value).alias("value"), "matches")


def citizen_header_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except copies of the header text, wherever they appear."""
    return raw_lines(_lines(spark, tables_dir)).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "value")


def citizen_field_extract(spark: SparkSession, tables_dir: str, index: int = 4) -> DataFrame:
    """One zero-based raw field of every non-header line; NULL when too short."""
    return raw_lines(_lines(spark, tables_dir)).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        raw_field("value", index).alias("field"))


# -------------------------------------------------------------- typed reports

def population_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines per country, verbatim; an empty country is the NULL group."""
    return count_by_column(_records(spark, tables_dir), "country", "population")


def population_by_country_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population report in SQL over a session view of the typed records.

    Same rows as ``population_by_country``; kept because the lake's reports
    are also consumed as SQL over registered views.
    """
    view = f"citizens_{uuid.uuid4().hex[:8]}"
    return sql_over_views(f"SELECT country, COUNT(*) AS population FROM {view} GROUP BY country",
                          **{view: _records(spark, tables_dir)})


def country_population_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All countries by population, largest first, ranked 1..n without ties.

    Ranking runs on the aggregated rows (one per country), never on lines.
    """
    pop = count_by_column(_records(spark, tables_dir), "country", "population")
    ranked = rank_rows(pop, [F.col("population").desc(), F.col("country").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "country", "population")


def population_by_country_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per cleaned country (white space stripped, lower-cased).

    ``display`` is the most frequent original spelling (ties: smallest in
    code-point order) and ``variants`` the number of distinct spellings;
    an empty (NULL) field is neither.
    Counting per (key, spelling) first keeps the second step small.
    """
    recs = _records(spark, tables_dir)
    key = F.nullif(F.lower(strip_ws(F.col("country"))), F.lit(""))
    spellings = recs.groupBy(key.alias("country_key"), F.col("country")).agg(
        F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("country_key").agg(
        F.sum("n").cast("bigint").alias("population"),
        F.min(F.when(F.col("country").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("country").alias("c"))))["c"].alias("display"),
        F.count("country").alias("variants"),
    ).select("country_key", "display", "population", "variants")


def population_by_city_column(spark: SparkSession, tables_dir: str, pattern: str = "city") -> DataFrame:
    """Counts per value of the first column whose name contains ``pattern``; NULLs left out."""
    recs = _records(spark, tables_dir).drop("file_name", "line_no", "load_date", "value")
    return count_by_matching_column(recs, pattern, "population")


def daily_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, header copies, data lines and rejected lines."""
    cls = classify_lines(_lines(spark, tables_dir))
    counts = cls.groupBy("file_name", "load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_header").alias("header_lines"),
        F.count_if("is_data").alias("data_lines"))
    return counts.select("file_name", "load_date", "lines", "header_lines", "data_lines",
                         (F.col("lines") - F.col("header_lines") - F.col("data_lines")).alias("bad_lines"))


def rejected_lines(lines: DataFrame, header: str = CITIZEN_HEADER) -> DataFrame:
    """Lines that are neither header copies nor data lines, with the reason."""
    cls = classify_lines(lines, header).where(~F.col("is_header") & ~F.col("is_data"))
    reason = (F.when(F.col("value") == "", "empty")
              .when(F.col("fields").isNull(), "unparsable")
              .when(F.col("n_fields") != 9, "field_count")
              .otherwise("bad_id"))
    fields = F.when(reason.isin("empty", "unparsable"), F.lit(None)).otherwise(F.col("n_fields"))
    return cls.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "load_date",
                      "value", reason.alias("reason"), fields.cast("int").alias("fields"))


def citizen_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more data lines: lines, exact copies, versions, days, first and last day.

    An exact copy repeats an earlier line's text, so copies = lines - distinct texts.
    """
    recs = _records(spark, tables_dir)
    per_id = recs.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("value").alias("versions"),
        F.size(F.collect_set("load_date")).cast("bigint").alias("days"),
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"))
    return per_id.where(F.col("lines") >= 2).select(
        "id", "lines", (F.col("lines") - F.col("versions")).alias("exact_copies"),
        "versions", "days", "first_seen", "last_seen")


def approx_distinct_citizens_by_country(spark: SparkSession, tables_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Exact data lines and a HyperLogLog++ estimate of distinct ids per country."""
    recs = _records(spark, tables_dir)
    return recs.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("id", rsd).cast("bigint").alias("citizens"))


def sampled_country_shares(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int | None = None) -> DataFrame:
    """Each country's share of a Bernoulli sample of the data lines.

    The sample is taken inside each scan task, before any line is parsed; only the per-country counts of
    the sampled rows are shuffled.
    """
    lines = read_table(spark, tables_dir, "citizen_lines").sample(withReplacement=False, fraction=fraction, seed=seed)
    sample = citizen_records(lines)
    counts = count_by_column(sample, "country", "sampled")
    total = F.sum("sampled").over(Window.partitionBy())
    return counts.select("country", "sampled", (F.col("sampled") / total).alias("share"))


def citizen_regex_filter(spark: SparkSession, tables_dir: str, column: str = "name",
                         pattern: str = "fren.h") -> DataFrame:
    """Data lines whose lower-cased column has a non-empty regex match; original value out."""
    recs = _records(spark, tables_dir)
    hit = has_nonempty_match(F.lower(F.col(column).cast("string")), pattern)
    return recs.where(hit).select("file_name", "line_no", F.col(column).cast("string").alias("value"))


# DuckDB SQL stating what the raw reports return, over a view named citizen_lines.
_RAW_LINES_SQL = (
    "SELECT *, string_split(value, ',') AS parts FROM citizen_lines "
    f"WHERE value <> '{CITIZEN_HEADER}'")

FEMALES_BY_COUNTRY_SQL = (
    f"WITH raw AS ({_RAW_LINES_SQL}) "
    "SELECT parts[5] AS country, COUNT(*) AS females FROM raw "
    "WHERE len(parts) >= 4 AND parts[4] = 'Female' GROUP BY 1")

TOP10_FEMALE_COUNTRIES_SQL = (
    f"WITH f AS ({FEMALES_BY_COUNTRY_SQL}) "
    "SELECT CAST(row_number() OVER (ORDER BY females DESC, country ASC NULLS LAST) AS INTEGER) AS rank, "
    "country, females FROM f ORDER BY females DESC, country ASC NULLS LAST LIMIT 10")

POPULATION_BY_COUNTRY_RAW_SQL = (
    f"WITH raw AS ({_RAW_LINES_SQL}) "
    "SELECT parts[5] AS field_value, COUNT(*) AS population FROM raw GROUP BY 1")

FRENCH_CITIZEN_COUNT_SQL = (
    f"WITH raw AS ({_RAW_LINES_SQL}) "
    "SELECT 'French' AS value, CAST(count(*) FILTER (WHERE parts[5] = 'French') AS BIGINT) AS matches FROM raw")

CITIZEN_HEADER_STRIP_SQL = (
    f"SELECT file_name, CAST(line_no AS BIGINT) AS line_no, value FROM citizen_lines "
    f"WHERE value <> '{CITIZEN_HEADER}'")

CITIZEN_FIELD_EXTRACT_SQL = (
    f"WITH raw AS ({_RAW_LINES_SQL}) "
    "SELECT file_name, CAST(line_no AS BIGINT) AS line_no, parts[5] AS field FROM raw")

# DuckDB SQL for the typed reports. A data line fully matches nine CSV fields,
# the first twelve digits; each field is unquoted and empty fields are NULL.
_FIELD_RE = '"(?:[^"]|"")*"|[^,"]*'
_DATA_LINE_RE = "[0-9]{12}" + f",(?:{_FIELD_RE})" * 8
_NAMES = ["id", "name", "birth_date", "gender", "country", "city", "email", "occupation", "updated_at"]
_GROUPS = "^([0-9]{12})" + f",({_FIELD_RE})" * 8 + "$"


def _unquoted(name: str) -> str:
    f = f"f.{name}"
    return (f"nullif(CASE WHEN starts_with({f}, '\"') THEN replace({f}[2:-2], '\"\"', '\"') "
            f"ELSE {f} END, '') AS {name}")


DATA_LINES_SQL = (
    "SELECT file_name, CAST(line_no AS BIGINT) AS line_no, load_date, value, "
    + ", ".join(_unquoted(n) for n in _NAMES) +
    " FROM (SELECT *, regexp_extract(value, '" + _GROUPS + "', ['" + "', '".join(_NAMES) + "']) AS f "
    "FROM citizen_lines WHERE regexp_full_match(value, '" + _DATA_LINE_RE + "') "
    f"AND value <> '{CITIZEN_HEADER}')")

POPULATION_BY_COUNTRY_SQL = (
    f"WITH d AS ({DATA_LINES_SQL}) SELECT country, COUNT(*) AS population FROM d GROUP BY country")

COUNTRY_POPULATION_RANKING_SQL = (
    f"WITH p AS ({POPULATION_BY_COUNTRY_SQL}) "
    "SELECT CAST(row_number() OVER (ORDER BY population DESC, country ASC NULLS LAST) AS INTEGER) AS rank, "
    "country, population FROM p")

DAILY_LINE_COUNTS_SQL = (
    f"WITH d AS ({DATA_LINES_SQL}), "
    "dc AS (SELECT file_name, COUNT(*) AS n FROM d GROUP BY 1), "
    f"l AS (SELECT file_name, load_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE value = '{CITIZEN_HEADER}') "
    "AS header_lines FROM citizen_lines GROUP BY 1, 2) "
    "SELECT l.file_name, l.load_date, l.lines, l.header_lines, COALESCE(dc.n, 0) AS data_lines, "
    "l.lines - l.header_lines - COALESCE(dc.n, 0) AS bad_lines FROM l LEFT JOIN dc USING (file_name)")

CITIZEN_DUPLICATE_REPORT_SQL = (
    f"WITH d AS ({DATA_LINES_SQL}) "
    "SELECT CAST(id AS BIGINT) AS id, COUNT(*) AS lines, COUNT(*) - COUNT(DISTINCT value) AS exact_copies, "
    "COUNT(DISTINCT value) AS versions, COUNT(DISTINCT load_date) AS days, min(load_date) AS first_seen, "
    "max(load_date) AS last_seen FROM d GROUP BY 1 HAVING COUNT(*) >= 2")

POPULATION_BY_CITY_COLUMN_SQL = (
    f"WITH d AS ({DATA_LINES_SQL}) "
    "SELECT 'city' AS column_name, city AS value, COUNT(*) AS population FROM d WHERE city IS NOT NULL GROUP BY city")
