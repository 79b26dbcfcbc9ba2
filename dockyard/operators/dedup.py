"""Deduplication that keeps the first row of each group under a total order.

The winner of each group is found with an aggregation (``min`` of a struct
of the ordering columns and the row id), which combines map-side, so a group
holding a large share of all rows never lands whole in one task. Winners are
then matched back to their rows by the unique row id, a join without hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.operators.tagging import ROW_ID, with_row_id


def nulls_last_key(c: Column | str) -> list[Column]:
    """Struct fields that sort ``c`` ascending with NULLs last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def group_winners(df: DataFrame, group: Column | str, order: list[Column | str]) -> DataFrame:
    """The first row of each non-NULL ``group`` value by ``order`` (ascending, NULLs
    last, row id last): the value as ``_group``, the row id, and what it was ordered by as ``_v0``, ``_v1``, ..."""
    group = F.col(group) if isinstance(group, str) else group
    fields = []
    for i, c in enumerate(order):
        null_flag, value = nulls_last_key(c)
        fields += [null_flag.alias(f"n{i}"), value.alias(f"v{i}")]
    fields.append(F.col(ROW_ID).alias("rid"))
    return (df.filter(group.isNotNull())
            .groupBy(group.alias("_group"))
            .agg(F.min(F.struct(*fields)).alias("_w"))
            .select("_group", F.col("_w.rid").alias(ROW_ID), *[F.col(f"_w.v{i}").alias(f"_v{i}") for i in range(len(order))]))


def keep_first_per_group(df: DataFrame, group: Column | str, order: list[Column | str],
                         count_col: str | None = None) -> DataFrame:
    """One row per non-NULL group value, the first by ``order``; optionally with
    the group's row count in ``count_col``."""
    group = F.col(group) if isinstance(group, str) else group
    fields = []
    for i, c in enumerate(order):
        null_flag, value = nulls_last_key(c)
        fields += [null_flag.alias(f"_n{i}"), value.alias(f"_v{i}")]
    payload = [c for c in df.columns]
    fields.append(F.struct(*[F.col(c) for c in payload]).alias("_row"))
    aggs = [F.min(F.struct(*fields)).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.filter(group.isNotNull()).groupBy(group.alias("_group")).agg(*aggs)
    cols = [F.col("_group")] + [F.col(f"_w._row.{c}").alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)
