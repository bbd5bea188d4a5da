"""Typed parsing of raw text: plain decimal numbers and ISO publication dates.

Spark's own casts accept text such as ``12d``, ``NaN`` or ``inf``; a regular
expression guard keeps only plain decimal numbers, and ``try_`` functions turn
everything else into null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bayt.functions.text import strip_unicode

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# yyyy-MM-dd, alone or followed by a space or T and a time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"


def parse_number(c: Column | str) -> Column:
    """A plain decimal number as a double; any other text (units, separators, inf, nan) is null."""
    c = F.col(c) if isinstance(c, str) else c
    t = strip_unicode(c)
    x = t.try_cast("double")
    finite = x.isNotNull() & (F.abs(x) != F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, x)


def parse_iso_date(c: Column | str) -> Column:
    """The calendar date of ``yyyy-MM-dd`` text (a time of day is dropped); anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    t = strip_unicode(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def to_int_truncated(c: Column | str) -> Column:
    """Truncate a double toward zero into an integer; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double").try_cast("int")


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c) if isinstance(c, str) else c) / 86400).cast("int"))
