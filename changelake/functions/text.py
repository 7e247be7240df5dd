"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\r\n"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; null when either part is null.

    ``concat`` (not ``concat_ws``) keeps the null, and nothing is trimmed.
    """
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(last) if isinstance(last, str) else last
    return F.concat(a, F.lit(" "), b)


def strip_whitespace(c: Column | str) -> Column:
    """Remove JSON white space (space, tab, CR, LF) from both ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(JSON_WHITESPACE))


def strip_leading_whitespace(c: Column | str) -> Column:
    """Remove JSON white space from the start."""
    return F.ltrim(F.col(c) if isinstance(c, str) else c, F.lit(JSON_WHITESPACE))
