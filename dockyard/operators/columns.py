"""Column-name handling."""

from __future__ import annotations

from pyspark.sql import DataFrame


def standard_name(name: str) -> str:
    """Strip surrounding whitespace, lowercase, and turn each inner space into ``_``."""
    return name.strip().lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name; fail when two names collide.

    Values, types, row count and column order are unchanged.
    """
    names = [standard_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)
