"""Term search reports over the citizens data.

Each report is a single aggregate over one scan of the data lines: every
column's count is an expression in the same aggregate, never one job per
column. Matching is case-insensitive with the term as a literal substring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.search import (term_cell_hits as _term_cell_hits,
                                        term_hits_all_columns as _term_hits_all_columns,
                                        term_occurrences as _term_occurrences,
                                        term_stats_by_group, text_features)
from lakeworks.plans.citizen_records import CITIZEN_COLUMNS, citizen_records, citizen_text_fields
from lakeworks.plans.citizen_reports import DATA_LINES_SQL
from lakeworks.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citizen_records(read_table(spark, tables_dir, "citizen_lines"))


def term_occurrences(spark: SparkSession, tables_dir: str, term: str = "french",
                     columns: Sequence[str] = ("name", "country")) -> DataFrame:
    """Total non-overlapping occurrences of a term over the listed cells, with the row total."""
    return _term_occurrences(_records(spark, tables_dir), columns, term)


def term_cell_hits(spark: SparkSession, tables_dir: str, term: str = "french",
                   columns: Sequence[str] = ("name", "country")) -> DataFrame:
    """Cells containing a term per listed column, plus their sum as column '*'."""
    return _term_cell_hits(_records(spark, tables_dir), columns, term)


def term_hits_all_columns(spark: SparkSession, tables_dir: str, term: str = "french") -> DataFrame:
    """Cell hits of a term in each of the nine columns searched as field text, with a total."""
    fields = citizen_text_fields(read_table(spark, tables_dir, "citizen_lines"))
    return _term_hits_all_columns(fields, term, list(CITIZEN_COLUMNS))


def term_stats_by_load_date(spark: SparkSession, tables_dir: str, term: str = "french") -> DataFrame:
    """Per landed day: data lines, occurrences and cell hits in name and country."""
    return term_stats_by_group(_records(spark, tables_dir), ["load_date"], ["name", "country"], term)


def name_text_features(spark: SparkSession, tables_dir: str, term: str = "french",
                       pattern: str = "fren.h") -> DataFrame:
    """Per data line: text features of the name."""
    feats = text_features(_records(spark, tables_dir), "name", term, pattern)
    return feats.select("file_name", "line_no", "lowered", "stripped", "length", "has_term",
                        "occurrences", "first_match")


def _count_sql(col: str, term: str) -> str:
    low = f"lower(coalesce({col}, ''))"
    return f"((length({low}) - length(replace({low}, '{term}', ''))) // length('{term}'))"


def _hit_sql(col: str, term: str) -> str:
    return f"CAST(contains(lower(coalesce({col}, '')), '{term}') AS INTEGER)"


# DuckDB SQL stating what the default term reports return, over citizen_lines.
TERM_OCCURRENCES_SQL = (
    f"WITH d AS ({DATA_LINES_SQL}) SELECT 'french' AS term, COUNT(*) AS total_rows, "
    f"CAST(COALESCE(SUM({_count_sql('name', 'french')} + {_count_sql('country', 'french')}), 0) AS BIGINT) "
    "AS occurrences FROM d")

TERM_STATS_BY_LOAD_DATE_SQL = (
    f"WITH d AS ({DATA_LINES_SQL}) SELECT load_date, COUNT(*) AS rows, "
    f"CAST(SUM({_count_sql('name', 'french')} + {_count_sql('country', 'french')}) AS BIGINT) AS occurrences, "
    f"CAST(SUM({_hit_sql('name', 'french')} + {_hit_sql('country', 'french')}) AS BIGINT) AS cell_hits "
    "FROM d GROUP BY load_date")
