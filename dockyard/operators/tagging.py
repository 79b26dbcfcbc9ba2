"""Reject tagging: one frame per table, each row tagged with its first failing rule.

Every delivered row is kept in ``_raw`` exactly as it arrived. Rules run in a
fixed order and only set ``_reason`` where it is still NULL, so the first
failure wins and a row is never rejected twice. Clean and rejected rows are two
filters over the same frame, so together they always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REASON = "_reason"
RAW = "_raw"
ROW_ID = "_rid"
# Rows that must be judged together lie together by this column; it is no part of the delivered row.
PLACE = "_place"


def with_row_id(df: DataFrame) -> DataFrame:
    """Stamp each delivered row with an id, once, right over the scan.

    The id is only used to match a row with itself after an aggregation, so it
    needs to be unique, not dense. Stamped directly over a file scan it is the
    same on every recomputation; a delivery that comes out of a shuffle should
    be materialised first (see :func:`dockyard.plans.cleaning.tag_all`).
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def start(df: DataFrame) -> DataFrame:
    """Begin tagging a delivery: row id, raw copy of every column, no reason yet."""
    raw_cols = [c for c in df.columns if c not in (ROW_ID, PLACE)]
    return with_row_id(df).select(F.col(ROW_ID), F.struct(*[F.col(c) for c in raw_cols]).alias(RAW),
                     *[F.col(c) for c in df.columns if c != ROW_ID], F.lit(None).cast("string").alias(REASON))


def tag(df: DataFrame, reason: str, failed: Column) -> DataFrame:
    """Set ``reason`` on rows still clean where ``failed`` is true (NULL counts as passing)."""
    hit = F.col(REASON).isNull() & F.coalesce(failed, F.lit(False))
    return df.withColumn(REASON, F.when(hit, F.lit(reason)).otherwise(F.col(REASON)))


def first_failure(rules: dict[str, Column]) -> Column:
    """The reason of the first rule whose condition is true, NULL when there is none."""
    return F.coalesce(*[F.when(failed, F.lit(reason)) for reason, failed in rules.items()])


def is_clean() -> Column:
    return F.col(REASON).isNull()


def clean_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(is_clean())


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(~is_clean())


def rejects_with_raw(tagged: DataFrame) -> DataFrame:
    """Rejected rows as delivered, plus the reason column ``reason``."""
    return rejected_rows(tagged).select(f"{RAW}.*", F.col(REASON).alias("reason"))


def reject_records(tagged: DataFrame, table_name: str) -> DataFrame:
    """Replayable rejects: table name, reason and the delivered row as JSON."""
    return rejected_rows(tagged).select(
        F.lit(table_name).alias("table_name"),
        F.col(REASON).alias("reason"),
        F.to_json(F.col(RAW), {"ignoreNullFields": "false"}).alias("raw_json"))
