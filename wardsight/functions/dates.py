"""Month strings, start dates and indexes, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when, year


def year_month(date_col: str) -> Column:
    """Return the first seven characters (usually ``yyyy-MM``) of a date or string, unparsed."""
    return substring(col(date_col).cast("string"), 1, 7)


def month_start(month_col: str) -> Column:
    """Parse a strict ``yyyy-MM`` string to the first day of that month, or null if invalid."""
    month = col(month_col)
    return when(month.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"), month.try_cast("date"))


def month_index(date_col: str) -> Column:
    """Return a sequential calendar month index, so window frames account for missing months."""
    return year(date_col) * 12 + F.month(date_col)
