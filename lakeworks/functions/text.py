"""Text column expressions: white space, tokens, lines and literal terms.

White space follows Python's ``str.split()`` and ``str.strip()``, which is
what the lake's text rules were written against: tab, LF, VT, FF, CR, the
information separators U+001C to U+001F, NEL U+0085 and every character of
Unicode category Zs, Zl or Zp. U+FEFF is not white space. Java's plain
``\\s`` misses most of these, hence the explicit class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters, as one Java regular-expression class.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Zs}\p{Zl}\p{Zp}]"

# A line is its text plus LF, CRLF or a lone CR; a final line may lack one.
_LINE_WITH_ENDING = r"[^\r\n]*+(?:\r\n|\r|\n)|[^\r\n]++\z"
_LINE_ENDING_AT_END = r"(?:\r\n|\r|\n)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def tokens(c) -> Column:
    """Maximal runs of non-white-space characters, in reading order."""
    pieces = F.split(_col(c), f"{WHITESPACE_CLASS}+", -1)
    return F.filter(pieces, lambda x: x != F.lit(""))


def split_literal(c, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty pieces."""
    return F.split(_col(c), _quote_regex(sep), -1)


def raw_lines(c) -> Column:
    """Lines with their endings kept; empty text has no lines."""
    return F.regexp_extract_all(_col(c), F.lit(_LINE_WITH_ENDING), 0)


def drop_line_ending(c) -> Column:
    """A raw line without its LF, CRLF or CR ending."""
    return F.regexp_replace(_col(c), _LINE_ENDING_AT_END, "")


def text_lines(c) -> Column:
    """Lines split at LF, CRLF or a lone CR, endings removed."""
    return F.transform(raw_lines(c), drop_line_ending)


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def literal_count(c, term: str) -> Column:
    """Non-overlapping occurrences of ``term`` in the lower-cased text.

    Matching is case-insensitive through Unicode lower case of both sides and
    treats the term as a literal. Removing every occurrence and comparing
    lengths counts them left to right without overlap, like ``str.count``.
    NULL text counts 0.
    """
    text = F.lower(_col(c))
    needle = F.lower(F.lit(term))
    if term == "":
        return F.lit(0)
    removed = F.char_length(text) - F.char_length(F.replace(text, needle, F.lit("")))
    return F.coalesce(F.floor(removed / F.char_length(needle)).cast("int"), F.lit(0))


def contains_term(c, term: str) -> Column:
    """Whether the lower-cased text holds the lower-cased term; NULL is False."""
    return F.coalesce(F.contains(F.lower(_col(c)), F.lower(F.lit(term))), F.lit(False))


def has_nonempty_match(c, pattern: str) -> Column:
    """Whether the text has a non-empty match of a regular expression anywhere."""
    matches = F.regexp_extract_all(_col(c), F.lit(pattern), 0)
    return F.coalesce(F.exists(matches, lambda m: m != F.lit("")), F.lit(False))
