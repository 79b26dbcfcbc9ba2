"""Text normalisation: whitespace, case and email validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII tab to carriage return, next-line and
# every space, line and paragraph separator (no-break spaces included). Written
# so that Java and RE2 regular expressions read it the same way.
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

# An address is valid when it matches this pattern after normalisation.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_col(c).cast("string"), _STRIP_PATTERN, "")


def normalize_email(c: Column | str) -> Column:
    """Strip surrounding whitespace and lowercase (full Unicode case mapping)."""
    return F.lower(strip_whitespace(c))


def is_valid_email(normalized: Column | str) -> Column:
    """True when the (already normalised) address matches the pattern; NULL is False."""
    return F.coalesce(_col(normalized).rlike(EMAIL_PATTERN), F.lit(False))


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; every other value is kept."""
    c = _col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)
