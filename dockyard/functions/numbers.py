"""Lenient number parsing: text to exact decimals and whole integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.functions.text import strip_whitespace

# A number is an optional sign, digits and an optional point with digits.
# Exponents, thousands separators and decimal commas are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_WHOLE_PATTERN = r"^([+-]?[0-9]+)(\.0+)?$"


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Number text to DECIMAL(precision, scale).

    Rounds half away from zero to ``scale`` places; NULL when the text is not a
    number or the value does not fit.
    """
    text = strip_whitespace(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_whole_int(c: Column | str) -> Column:
    """Number text to INT when it is a whole number in range (``2.0`` is 2), else NULL."""
    text = strip_whitespace(c)
    return F.when(text.rlike(_WHOLE_PATTERN),
                  F.regexp_extract(text, _WHOLE_PATTERN, 1).try_cast("int"))
