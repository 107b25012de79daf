"""Parsing of text fields into typed values, never raising on bad input.

ANSI mode makes a failed ``cast`` raise, so every parse here is guarded by a
pattern and a ``try_`` form and yields NULL for input it does not accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer with an optional sign; leading zeros allowed ('05' is 5).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of one to six digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer(c: str | Column, type_name: str) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_long(c: str | Column) -> Column:
    """A trimmed base-10 integer as bigint, else NULL (also on overflow)."""
    return _integer(c, "bigint")


def parse_int(c: str | Column) -> Column:
    """A trimmed base-10 integer as int, else NULL (also on overflow)."""
    return _integer(c, "int")


def parse_iso_date(c: str | Column) -> Column:
    """A date written exactly as yyyy-MM-dd and valid in the calendar, else NULL."""
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def salvage_timestamp(c: str | Column) -> Column:
    """Parse a visit time, keeping whatever part of it is valid.

    'yyyy-MM-dd HH:mm:ss' with up to six fractional digits keeps its full
    precision; otherwise, if the first ten characters are a valid date, the
    result is midnight of that date ('2026-03-06 25:61:00' and '2026-03-06'
    both give 2026-03-06 00:00:00); otherwise NULL.
    """
    t = _col(c)
    full = F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
    day = parse_iso_date(F.substring(t, 1, 10))
    return F.coalesce(full, day.cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A zoneless timestamp constant from a date, datetime or ISO text, independent of any time zone.

    ``F.lit`` of a Python datetime goes through zoned timestamps; going
    through ISO text keeps the wall-clock value exactly.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A date constant from a date, datetime or ISO text."""
    if hasattr(value, "isoformat"):
        value = value.isoformat()[:10]
    return F.lit(str(value)[:10]).cast("date")
