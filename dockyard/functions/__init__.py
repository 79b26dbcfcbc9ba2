"""Column expressions used by the cleaning rules. All are built-in Spark
expressions, so they stay in the JVM and inside whole-stage code generation."""

from dockyard.functions.text import (EMAIL_PATTERN, WHITESPACE_CLASS, empty_to_null,
                                     is_valid_email, normalize_email, strip_whitespace)
from dockyard.functions.timeparse import (TIMESTAMP_PATTERN, parse_utc_date, parse_utc_timestamp,
                                          utc_date, utc_month)
from dockyard.functions.numbers import NUMBER_PATTERN, parse_decimal, parse_whole_int
from dockyard.functions.categories import (ALLOWED_STATUSES, STATUS_SYNONYMS, map_values,
                                           normalize_status, parse_boolean, fit_char)

__all__ = [
    "EMAIL_PATTERN", "WHITESPACE_CLASS", "empty_to_null", "is_valid_email", "normalize_email",
    "strip_whitespace", "TIMESTAMP_PATTERN", "parse_utc_date", "parse_utc_timestamp", "utc_date",
    "utc_month", "NUMBER_PATTERN", "parse_decimal", "parse_whole_int", "ALLOWED_STATUSES",
    "STATUS_SYNONYMS", "map_values", "normalize_status", "parse_boolean", "fit_char",
]
