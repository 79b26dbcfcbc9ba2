"""Key and reference checks: parent lookups and orphans.

Parent key sets are reduced to distinct values first (a map-side combined
aggregation), so a child row is never multiplied by repeated parents. Joins are
left to adaptive execution, which broadcasts a key set only after measuring it
and splits skewed child partitions otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(frames: list[DataFrame], cols: list[str], as_names: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL key tuples found in any of ``frames``."""
    as_names = as_names or cols
    parts = [f.select(*[F.col(c).alias(n) for c, n in zip(cols, as_names)]) for f in frames]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    cond = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in as_names])
    return union.filter(cond).distinct()


def mentioned_rows(stored: DataFrame, cols: list[str], delivered: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose key ``cols`` some row of ``delivered`` mentions.

    Only the delivered keys are grouped. Stored rows are passed by once: they stay
    where they are when the delivered keys fit a broadcast, or when the stored
    table is bucketed by the key. Keys are compared in the stored type.
    """
    wanted = delivered.select(*[F.col(c).try_cast(stored.schema[c].dataType).alias(c) for c in cols]).dropna().distinct()
    return stored.join(wanted, cols, "left_semi")


def mentioned_keys(stored: DataFrame, cols: list[str], delivered: DataFrame) -> DataFrame:
    """Distinct keys of ``stored`` that rows of ``delivered`` mention (see :func:`mentioned_rows`)."""
    return mentioned_rows(stored.select(*cols), cols, delivered).distinct()


def mark_has_parent(child: DataFrame, child_col: str, parent_keys: DataFrame,
                    parent_col: str, flag: str = "has_parent") -> DataFrame:
    """Add boolean ``flag``: the child's key equals a parent key (NULL never does).

    ``parent_keys`` must be distinct on ``parent_col``; rows are never multiplied.
    """
    keys = parent_keys.select(F.col(parent_col).alias("_pk"), F.lit(True).alias("_hit"))
    joined = child.join(keys, child[child_col] == keys["_pk"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_pk", "_hit")


def orphans(child: DataFrame, child_col: str, parent_keys: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys are orphans too."""
    keys = parent_keys.select(F.col(parent_col).alias("_pk"))
    matched = child.join(keys, child[child_col] == keys["_pk"], "left_anti")
    return matched
