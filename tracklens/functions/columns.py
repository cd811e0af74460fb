"""General column expressions shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for blank checks and word splitting: ASCII space, tab, line feed, carriage
# return, no-break space (U+00A0) and ideographic space (U+3000).
WHITESPACE_CLASS = "[ \\t\\n\\r\\u00A0\\u3000]"
# A "blank" key has no character outside Java's white-space class and the Unicode separators.
_NON_BLANK = "[^\\s\\p{Z}]"

MILLIS_PER_DAY = 86_400_000


def has_text(col: Column | str) -> Column:
    """True when the value is non-null and holds a non-white-space character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.rlike(_NON_BLANK)


def utc_day(epoch_millis: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the session time zone."""
    c = F.col(epoch_millis) if isinstance(epoch_millis, str) else epoch_millis
    return F.date_from_unix_date(F.floor(c / F.lit(MILLIS_PER_DAY)).cast("int"))


def day_start_millis(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on ``day`` (``yyyy-MM-dd``)."""
    import datetime as _dt

    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * MILLIS_PER_DAY


def only_digits(col: Column | str) -> Column:
    """True when the value is a non-empty run of ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[0-9]+\z")


def zero_pad(col: Column | str, width: int) -> Column:
    """Decimal text of an integer left-padded with zeros; longer values are kept whole."""
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))
