"""Distinct buyers in any period, from one small summary per day.

A summary is a sketch of the day's customers. Sketches can be merged without
counting anybody twice, so a period of any length is answered from its days, and
orders that arrive late or twice only touch the summary of their own day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import utc_date
from dockyard.plans.reports import SELLING_STATUSES
from dockyard.session import fresh_dir, write_and_read
from dockyard.sources.tables import read_table

#: Binary logarithm of the cells of a sketch: 16 KB at most, and a standard error of 0.8 %.
PRECISION = 14
SUMMARY = "buyers binary, date date"


def summarize_buyers(orders: DataFrame) -> DataFrame:
    """One sketch of distinct customers per UTC date with placed or shipped orders."""
    sold = orders.filter(F.col("status").isin(*SELLING_STATUSES) & F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    return sold.groupBy(utc_date("order_ts").alias("date")).agg(F.hll_sketch_agg(F.col("customer_id").cast("bigint"), F.lit(PRECISION)).alias("buyers"))


def add_to_summaries(orders: DataFrame, path: str) -> None:
    """Merge orders into the daily summaries at ``path``, one partition per date.

    Only the dates of these orders are read and written. Orders that a summary
    already holds change nothing.
    """
    spark = orders.sparkSession
    new = write_and_read(summarize_buyers(orders), "buyers")
    # One value per day; with them the scan leaves all other partitions alone.
    dates = [r["date"] for r in new.select("date").collect()]
    merged = (new.select("buyers", "date").unionByName(summaries(spark, path).filter(F.col("date").isin(dates)))
              .groupBy("date").agg(F.hll_union_agg("buyers").alias("buyers")))
    (write_and_read(merged, "buyers").repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none before the first orders are added."""
    # An empty write makes the folder.
    spark.createDataFrame([], SUMMARY).write.mode("append").partitionBy("date").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def _and_later(sketches: DataFrame, days: int) -> DataFrame:
    """Each date's sketch merged with that of the date ``days`` earlier."""
    both = F.array("date", F.date_add("date", days)) if days else F.array("date")
    return sketches.select(F.explode(both).alias("date"), "buyers").groupBy("date").agg(F.hll_union_agg("buyers").alias("buyers"))


def buyers_in_periods(daily: DataFrame, lengths: list[int]) -> DataFrame:
    """Estimated distinct buyers of the periods of ``lengths`` days that end with each date of ``daily``.

    Sketches of 1, 2, 4, ... days are built from each other. Two of them, which may
    overlap, cover a period of any length.
    """
    found = []
    for length in lengths:
        covered, sketches = 1, daily
        while covered * 2 <= length:
            sketches, covered = _and_later(sketches, covered), covered * 2
        found.append(_and_later(sketches, length - covered).join(daily.select("date"), "date", "left_semi").select(
            F.col("date").alias("last_date"), F.lit(length).alias("days"), F.hll_sketch_estimate("buyers").cast("double").alias("buyers")))
    return reduce(DataFrame.unionByName, found)


def distinct_buyers_in_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers of the 1, 7, 30 and 90 days up to every date with sales, from stored summaries alone."""
    path = fresh_dir(spark, "daily_buyers")
    add_to_summaries(read_table(spark, tables_dir, "landed_orders"), path)
    return buyers_in_periods(summaries(spark, path), [1, 7, 30, 90])
