"""Profiling: per-column statistics, repeated rows and row counts.

Statistics are computed from one aggregation per (column, value), which
combines map-side, then a second small aggregation per column. A value that
holds a large share of the rows is therefore pre-aggregated before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact empty strings and distinct non-NULL values."""
    text_cols = {c for c, t in df.dtypes if t == "string"}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"),
                               F.lit(c in text_cols).alias("is_text"))
                      for c in df.columns])
    stacked = df.select(F.explode(pairs).alias("p")).select("p.*")
    per_value = stacked.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    # A row without weight for each column, so an empty table has a profile too.
    columns = df.sparkSession.createDataFrame([(c, c in text_cols, None, 0) for c in df.columns], per_value.schema)
    return per_value.unionByName(columns).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n")).otherwise(0)).alias("empty_count"),
        F.count("value").alias("distinct_count"),
    ).select(F.lit(table_name).alias("table_name"), "column_name",
             *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_count", "empty_count", "distinct_count")])


def repeated_rows_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct rows, rows that occur more than once, and extra copies.

    Rows compare on every column; two NULLs in the same column are equal.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).alias("extra_copies"),
    ).select(F.lit(table_name).alias("table_name"),
             *[F.col(c).cast("bigint").alias(c) for c in ("distinct_rows", "repeated_groups", "extra_copies")])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count, repeats and NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
