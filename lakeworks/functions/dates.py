"""Strict date and time parsing: malformed or impossible values become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL unless it is a real calendar day."""
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp_ntz(c: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; NULL if invalid."""
    valid = c.rlike(_TIMESTAMP_SHAPE) & F.try_to_timestamp(c, F.lit(_TIMESTAMP_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(_TIMESTAMP_FORMAT)))


def format_second(c: Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``, fraction dropped.

    Cutting its text form keeps the wall-clock time whatever the session's
    time zone (formatting would convert through the zone).
    """
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
