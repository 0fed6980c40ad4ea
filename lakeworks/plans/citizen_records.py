"""Citizens lines: classification and typed records.

The daily citizens CSV lands one row per physical line (``citizen_lines``:
file_name, line_no, load_date, value). A *data line* is a line that is not
the header text, parses as one CSV record of exactly nine fields, and whose
first field is a 12-digit citizen number. Everything else is either a header
copy or a rejected line. Parsing is built-in JVM expressions evaluated in the
tasks that read the lines: no Python, and no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.csvline import csv_fields, record_pattern, valid_record
from lakeworks.functions.dates import parse_date, parse_timestamp_ntz

# The header line of every citizens file, and the nine column names in order.
CITIZEN_HEADER = "id,name,birth_date,gender,country,city,email,occupation,updated_at"
CITIZEN_COLUMNS = tuple(CITIZEN_HEADER.split(","))
# One pattern decides "data line": nine CSV fields, the first twelve digits.
DATA_LINE_PATTERN = record_pattern(len(CITIZEN_COLUMNS), "[0-9]{12}")


def is_data_line(value, header: str = CITIZEN_HEADER):
    """Whether a line is a data line; a single regular-expression test, no field split."""
    value = F.col(value) if isinstance(value, str) else value
    return (value != F.lit(header)) & value.rlike(DATA_LINE_PATTERN)


def classify_lines(lines: DataFrame, header: str = CITIZEN_HEADER) -> DataFrame:
    """Add ``fields`` (NULL when unparsable), ``n_fields``, ``is_header`` and ``is_data``."""
    parsed = lines.withColumn("fields", csv_fields("value"))
    n_fields = F.when(F.col("fields").isNotNull(), F.size("fields"))
    is_header = F.col("value") == F.lit(header)
    is_data = is_data_line("value", header)
    return parsed.select("*", n_fields.alias("n_fields"), is_header.alias("is_header"),
                         is_data.alias("is_data"))


def citizen_text_fields(lines: DataFrame, header: str = CITIZEN_HEADER) -> DataFrame:
    """Data lines with their nine fields as text (empty fields NULL).

    The filter is one pattern test on the raw line, and fields are split only
    for the lines that pass, once per line, by Spark's CSV parser. The fields
    come out of a one-row generator, so a filter on a field (for example
    ``city IS NOT NULL``) stays above the split instead of being pushed below
    it with the split copied into it, which would split every line twice.
    """
    return lines.where(is_data_line("value", header)).select(
        "file_name", "line_no", "load_date", "value", F.inline(F.array(valid_record("value", CITIZEN_COLUMNS))))


def citizen_records(lines: DataFrame, header: str = CITIZEN_HEADER) -> DataFrame:
    """Typed data lines: id bigint, dates parsed strictly, text kept byte for byte.

    Date parsing is a projection over the split fields, so reports that do
    not use a date never parse it.
    """
    text = citizen_text_fields(lines, header)
    return text.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "load_date", "value",
                       F.col("id").cast("bigint").alias("id"), "name",
                       parse_date(F.col("birth_date")).alias("birth_date"),
                       "gender", "country", "city", "email", "occupation",
                       parse_timestamp_ntz(F.col("updated_at")).alias("updated_at"))


RECORD_COLUMNS = ("file_name", "line_no", "load_date", "id", "name", "birth_date", "gender",
                  "country", "city", "email", "occupation", "updated_at")


def raw_lines(lines: DataFrame, header: str = CITIZEN_HEADER) -> DataFrame:
    """Every line except exact copies of the header, wherever they appear."""
    return lines.where(F.col("value") != F.lit(header))
