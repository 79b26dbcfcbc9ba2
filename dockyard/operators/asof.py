"""Join each row with the last earlier row of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_earlier(rows: DataFrame, history: DataFrame, key: str, time: str, values: list[str], ties: list[str],
                      slice_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``previous``: the ``history`` row of the same ``key`` with the latest earlier ``time``.

    ``previous`` is a struct of ``time``, ``ties`` and ``values``, NULL when there is no
    earlier row. Of several at the same time, the one with the largest ``ties`` counts.
    Rows at the same time are never earlier. Rows without a key or time have no earlier row.

    Time is cut into slices. Rows are ordered within a slice only, and the last row of
    each slice is handed on to later ones. So a key with a large share of all rows is
    spread over many tasks, and what is handed on grows with the time span alone.
    """
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    place = [F.col(key).alias("_key"), micros.alias("_at"), F.floor(micros / (slice_seconds * 1_000_000)).alias("_slice")]
    entry = F.struct(time, *ties, *values)
    known = history.select(*place, entry.alias("_entry")).dropna(subset=["_key", "_at"])
    asking = rows.select(*place, F.struct(*rows.columns).alias("_row"))
    both = known.withColumn("_row", F.lit(None).cast(asking.schema["_row"].dataType)).unionByName(
        asking.withColumn("_entry", F.lit(None).cast(known.schema["_entry"].dataType)))

    slices = both.groupBy("_key", "_slice").agg(F.max("_entry").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = slices.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    within = Window.partitionBy("_key", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_within", F.max("_entry").over(within)).filter("_row IS NOT NULL")
    # Rows without a key or time match nothing here and keep a NULL.
    usable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    return found.join(handed_on, ["_key", "_slice"], "left").select("_row.*", F.when(usable, F.coalesce("_within", "_before")).alias("previous"))
