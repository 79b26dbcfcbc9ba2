"""Parsing mixed timestamp text into UTC instants, independent of the session zone.

A value parses when, after stripping surrounding whitespace, it is a calendar
date ``YYYY-MM-DD`` or ``YYYY/MM/DD``, optionally followed by ``T`` or one space
and ``HH:MM:SS`` with a 1-6 digit fraction, optionally followed by ``Z`` or a
``+HH:MM``/``-HH:MM`` offset. A value without offset is read as UTC; a bare date
is UTC midnight. Everything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.functions.text import strip_whitespace

TIMESTAMP_PATTERN = (r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})"
                     r"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,6})?"
                     r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$")

_MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(c: Column | str) -> Column:
    """Text to a UTC instant (TimestampType), NULL when it does not parse.

    One regular expression checks the shape. The shape fixes where every field
    sits, so the instant is computed with substrings and integer arithmetic:
    the date is validated by a date cast, and clock, fraction and offset are
    added as microseconds. No time-zone lookup is made per value, and the
    session zone never applies.
    """
    text = strip_whitespace(c)
    n = F.length(text)
    day = F.translate(F.substring(text, 1, 10), "/", "-").try_cast("date")
    has_clock = n > 10
    ends_z = text.endswith("Z")
    has_offset = has_clock & F.substring(text, -6, 1).isin("+", "-")
    zone_len = F.when(ends_z, 1).when(has_offset, 6).otherwise(0)

    def part(pos, length):
        return F.substring(text, pos, length).cast("int")

    clock = F.when(has_clock, part(12, 2) * 3600 + part(15, 2) * 60 + part(18, 2)).otherwise(0)
    fraction_digits = F.substring(text, 21, F.greatest(n - 20 - zone_len, F.lit(0)))
    fraction = F.when(has_clock & (F.substring(text, 20, 1) == "."),
                      F.rpad(fraction_digits, 6, "0").cast("int")).otherwise(0)
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = F.when(has_offset, sign * (part(-5, 2) * 3600 + part(-2, 2) * 60)).otherwise(0)
    micros = ((F.unix_date(day).cast("bigint") * 86_400 + clock - offset) * 1_000_000 + fraction)
    return F.when(text.rlike(TIMESTAMP_PATTERN) & day.isNotNull(), F.timestamp_micros(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def parse_utc_date(c: Column | str) -> Column:
    """Text parsed as a timestamp, reduced to its UTC calendar date."""
    return utc_date(parse_utc_timestamp(c))
