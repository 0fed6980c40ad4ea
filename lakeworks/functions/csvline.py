"""Parsing of single CSV lines inside the JVM.

A line is one CSV record when it is a comma-separated list of fields, each
either plain text without commas or quotes, or wrapped in double quotes with
inner quotes doubled (RFC 4180). The record pattern uses possessive
quantifiers, so long or hostile lines cannot make the matcher backtrack.
Naive splitting on every comma, ignoring quotes, is kept separately because
some reports are defined on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
RECORD_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
FIELD_PATTERN = f"(?<=^|,)({_FIELD})"


def record_pattern(n_fields: int, first_field: str | None = None) -> str:
    """A pattern matching exactly the lines that parse as ``n_fields`` CSV fields.

    ``first_field`` optionally restricts the first field's text (after
    unquoting; the quoted form is accepted too, without inner quotes).
    """
    first = _FIELD if first_field is None else f'(?:{first_field}|"{first_field}")'
    return f"^{first}(?:,{_FIELD}){{{n_fields - 1}}}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.char_length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_record(c) -> Column:
    """The unquoted fields of a line already known to be one CSV record."""
    line = _col(c)
    found = F.when(line == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1))
    return F.transform(found, _unquote)


def valid_record(c, names) -> Column:
    """The unquoted fields of a line known to hold exactly these CSV fields, as a struct.

    Uses Spark's CSV parser, which is cheaper than pattern extraction; it is
    only applied after a record pattern has accepted the line, so quoting is
    well-formed and the field count is right. The parser is called once and
    its struct is used whole. Empty fields come back NULL.
    """
    line = _col(c)
    parsed = F.from_csv(line, ", ".join(f"`{name}` string" for name in names), {
        "sep": ",", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    # The CSV parser would end a record at a CR or LF; such rare lines are split by pattern.
    pieces = split_record(line)
    by_pattern = F.struct(*[F.nullif(F.get(pieces, i), F.lit("")).alias(name) for i, name in enumerate(names)])
    return F.when(line.contains("\r") | line.contains("\n"), by_pattern).otherwise(parsed)


def csv_fields(c) -> Column:
    """The fields of a line parsed as one CSV record, unquoted; NULL if it is not one."""
    line = _col(c)
    return F.when(line.rlike(RECORD_PATTERN), split_record(line))


def raw_fields(c, sep: str = ",") -> Column:
    """Fields from splitting on every separator, quotes ignored."""
    return F.split(_col(c), "\\" + sep if not sep.isalnum() else sep, -1)


def raw_field(c, index: int, sep: str = ",") -> Column:
    """Zero-based raw field; NULL when the line has too few fields."""
    return F.get(raw_fields(c, sep), index)


def empty_to_null(c) -> Column:
    """An empty field becomes NULL; other text is kept as it is."""
    return F.nullif(_col(c), F.lit(""))
