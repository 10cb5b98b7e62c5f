"""Parsing of date and time text without time-zone effects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d$"
_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp; anything else is NULL.

    The shape is checked with one pattern, as a cast alone also takes other forms. The cast
    gives NULL for impossible dates (month 13, 30 February) and times, and the session time
    zone plays no part.
    """
    return F.when(text.rlike(_DATETIME), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (``n/a``) is NULL."""
    part = [F.substring(text, a, n).cast("int") for a, n in [(1, 4), (6, 2), (9, 2)]]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(text.rlike(_DATE), ts.cast("date"))


def month_key(date: Column) -> Column:
    """Month as ``yyyyMM`` text."""
    return F.date_format(date, "yyyyMM")
