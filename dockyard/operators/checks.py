"""Constraint checks that return violations instead of aborting a load.

``not_null`` and ``check`` constraints count failing rows; a CHECK whose result
is NULL passes. Key and uniqueness checks look at the batch and, when given,
at the stored table; foreign keys look for child keys with no parent.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct keys are held in memory while they are counted, so a task gets no more than about this many.
KEYS_PER_TASK = 500_000


def count_nulls(df: DataFrame, columns: list[str], label) -> DataFrame:
    """One row per column: ``label(column)`` columns plus ``violations``, the NULL count.

    A single pass over ``df``; the counts are unpivoted afterwards.
    """
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    rows = [F.struct(*[F.lit(v).alias(k) for k, v in label(c).items()],
                     F.col(c).cast("bigint").alias("violations")) for c in columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def count_check_failures(df: DataFrame, checks: dict[str, Column], name_col: str = "check_name") -> DataFrame:
    """One row per named check: rows where the expression is false (NULL passes)."""
    counts = df.agg(*[F.count(F.when(~F.coalesce(expr, F.lit(True)), 1)).alias(name)
                      for name, expr in checks.items()])
    rows = [F.struct(F.lit(name).alias(name_col), F.col(f"`{name}`").cast("bigint").alias("violations"))
            for name in checks]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def key_text(cols: list[str]) -> Column:
    """A key rendered as text, parts joined by commas."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def repeated_or_stored_keys(batch: DataFrame, key_cols: list[str], stored: DataFrame | None) -> DataFrame:
    """Keys (no NULL part) on two or more batch rows or on a batch row and in ``stored``.

    Columns: the key columns, ``batch_rows`` and ``stored``.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    # Keys pack so well that the bytes of a shuffle say little about the memory they take, so tasks are cut by rows.
    rows = max(df.count() for df in (batch, stored) if df is not None)
    tasks = max(batch.sparkSession.sparkContext.defaultParallelism, ceil(rows / KEYS_PER_TASK))
    counts = batch.select(*key_cols).filter(not_null).repartition(tasks, *key_cols).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("batch_rows"))
    if stored is None:
        flagged = counts.withColumn("stored", F.lit(False))
    else:
        stored_keys = stored.select(*key_cols).filter(not_null).repartition(tasks, *key_cols).distinct().withColumn("_s", F.lit(True))
        flagged = (counts.join(stored_keys, key_cols, "left")
                   .withColumn("stored", F.coalesce(F.col("_s"), F.lit(False))).drop("_s"))
    return flagged.filter((F.col("batch_rows") > 1) | F.col("stored"))


def rows_with_shared_value(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose key (NULL parts ignored) occurs on more than one row, as a count."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    return (df.filter(not_null).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))


def missing_references(child: DataFrame, child_col: str, parent_keys: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key absent from the parent keys."""
    keys = parent_keys.select(F.col(parent_col).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    present = child.filter(F.col(child_col).isNotNull())
    return present.join(keys, present[child_col] == keys["_pk"], "left_anti")
