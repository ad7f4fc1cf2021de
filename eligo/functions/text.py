"""Line handling for the CSV feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (left by CRLF files)."""
    return F.regexp_replace(line, "\r\\z", "")


def is_blank(line: Column) -> Column:
    """NULL, or only spaces plus an optional trailing carriage return."""
    return line.isNull() | line.rlike("^ *\r?\\z")


def field(line: Column, n: int) -> Column:
    """The n-th comma-separated piece (1-based), '' past the end; no quoting."""
    return F.split_part(line, F.lit(","), F.lit(n))


def is_blank_key(key: Column) -> Column:
    """A business key that is NULL or empty after trimming spaces."""
    return key.isNull() | (F.trim(key) == "")
