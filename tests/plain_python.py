"""The lake's rules restated in plain Python, to check the Spark jobs against."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import re

HEADER = "id,name,birth_date,gender,country,city,email,occupation,updated_at"
COLUMNS = HEADER.split(",")
_RECORD = re.compile(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*\Z')
_LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z")


def classify(value: str):
    """(kind, fields): kind is header, data, empty, unparsable, field_count or bad_id."""
    if value == HEADER:
        return "header", None
    if not _RECORD.match(value):
        return "unparsable", None
    fields = next(csv.reader([value])) if value else [""]
    if value == "":
        return "empty", fields
    if len(fields) != 9:
        return "field_count", fields
    if not re.fullmatch(r"[0-9]{12}", fields[0]):
        return "bad_id", fields
    return "data", fields


def data_rows(lines):
    """Typed data lines from (file_name, line_no, load_date, value) rows."""
    out = []
    for file_name, line_no, load_date, value in lines:
        kind, f = classify(value)
        if kind != "data":
            continue
        g = [x if x != "" else None for x in f]
        out.append(dict(file_name=file_name, line_no=line_no, load_date=load_date, value=value,
                        id=int(g[0]), name=g[1], birth_date=parse_date(g[2]), gender=g[3], country=g[4],
                        city=g[5], email=g[6], occupation=g[7], updated_at=parse_ts(g[8])))
    return out


def parse_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse_ts(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def raw_field(value: str, index: int):
    parts = value.split(",")
    return parts[index] if index < len(parts) else None


def raw_lines(content: str):
    return _LINE.findall(content)


def lines(content: str):
    return [re.sub(r"(?:\r\n|\r|\n)\Z", "", x) for x in raw_lines(content)]


def tokens(text: str):
    return text.split()


def multiset(rows):
    return collections.Counter(tuple(r) for r in rows)
