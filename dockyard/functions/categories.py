"""Category mapping, allowed-value sets, booleans and fixed-width text."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.functions.text import strip_whitespace

# Order statuses a landing table accepts, and the synonyms mapped onto them.
ALLOWED_STATUSES = ("placed", "shipped", "cancelled", "refunded")
STATUS_SYNONYMS = {"complete": "placed", "processing": "shipped"}

# Boolean spellings accepted case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """One non-recursive lookup; values without an entry pass through unchanged."""
    c = _col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), c)


def normalize_status(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Strip surrounding whitespace, lowercase, then map synonyms once."""
    return map_values(F.lower(strip_whitespace(c)),
                      STATUS_SYNONYMS if mapping is None else mapping)


def parse_boolean(c: Column | str) -> Column:
    """Accepted true/false spellings (any case) to BOOLEAN; anything else NULL."""
    low = F.lower(_col(c))
    return (F.when(low.isin(*TRUE_WORDS), F.lit(True))
            .when(low.isin(*FALSE_WORDS), F.lit(False)))


def fit_char(c: Column | str, width: int) -> Column:
    """Fixed-width text: shorter values padded with spaces, longer ones NULL."""
    c = _col(c)
    return F.when(F.length(c) <= width, F.rpad(c, width, " "))
