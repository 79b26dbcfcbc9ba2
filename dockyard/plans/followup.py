"""Reports that follow up on deliveries: late corrections, missing orders, returning customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import parse_decimal, parse_utc_timestamp, parse_whole_int, utc_date
from dockyard.plans.reports import SELLING_STATUSES
from dockyard.sources.feed import parse_lines
from dockyard.sources.tables import read_table


def late_line_corrections(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered order lines that repeat a stored line with another quantity or price.

    Lines that could never be loaded are left out. Equal corrections of one line
    are one row, with the number of delivered lines in ``delivered_rows``.
    """
    lines = (delivered.select(F.col("order_id").try_cast("bigint").alias("order_id"), F.col("line_no").try_cast("int").alias("line_no"),
                              F.col("sku").alias("delivered_sku"), parse_whole_int("quantity").alias("delivered_quantity"),
                              F.abs(parse_decimal("unit_price")).cast("decimal(12,2)").alias("delivered_unit_price"))
             .filter("delivered_quantity > 0").dropna())
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("delivered_rows"))
    kept = stored.select("order_id", "line_no", *(F.col(c).alias(f"stored_{c}") for c in ("sku", "quantity", "unit_price")))
    return (counted.join(kept, ["order_id", "line_no"])
            .filter("delivered_quantity <> stored_quantity OR delivered_unit_price <> stored_unit_price")
            .select("order_id", "line_no", "stored_sku", "delivered_sku", "stored_quantity", "delivered_quantity",
                    "stored_unit_price", "delivered_unit_price", "delivered_rows"))


def whole_id(text: Column | str) -> Column:
    """Text as a whole number: ``12.0`` is 12, anything with a fraction or other text NULL."""
    number = F.col(text) if isinstance(text, str) else text
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def feed_delivery_reconciliation(feed: DataFrame, deliveries: list[DataFrame], stored: DataFrame) -> DataFrame:
    """Per day, how many orders are in the feed, in the deliveries or stored orders, or in both.

    Each order counts once, on the UTC date of its earliest known time.
    """
    messages = parse_lines(feed.select("line"), fields=["order_id", "order_ts"]).filter("_valid").select(
        whole_id("order_id").alias("order_id"), parse_utc_timestamp("order_ts").alias("at"), F.lit(True).alias("in_feed"))
    seen = messages.unionByName(stored.select("order_id", F.col("order_ts").alias("at"), F.lit(False).alias("in_feed")))
    for rows in deliveries:
        seen = seen.unionByName(rows.select(F.col("order_id").cast("bigint").alias("order_id"), parse_utc_timestamp("order_ts").alias("at"),
                                            F.lit(False).alias("in_feed")))
    orders = seen.filter("order_id IS NOT NULL").groupBy("order_id").agg(
        utc_date(F.min("at")).alias("order_date"), F.max("in_feed").alias("fed"), F.min("in_feed").alias("only_fed"))
    return orders.groupBy("order_date").agg(
        F.count_if(F.col("fed") & ~F.col("only_fed")).alias("in_both"), F.count_if("only_fed").alias("feed_only"),
        F.count_if(~F.col("fed")).alias("delivered_only"))


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """By month of first order: how many of these customers ordered in each later month."""
    months = (orders.filter(F.col("status").isin(*SELLING_STATUSES))
              .select("customer_id", F.trunc(utc_date("order_ts"), "month").alias("month")).distinct())
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(firsts, "customer_id")
              .withColumn("month_number", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select("cohort_month", "month_number", "cohort_size", "active_customers")


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH sales AS (
  SELECT customer_id, CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month
  FROM landed_orders WHERE status IN ('placed', 'shipped')),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM sales)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number,
       (SELECT count(DISTINCT customer_id) FROM cohorts c WHERE c.cohort_month = cohorts.cohort_month) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers
FROM cohorts GROUP BY cohort_month, month"""


def late_line_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_line_corrections(read_table(spark, tables_dir, "raw_order_items"), read_table(spark, tables_dir, "landed_order_items"))


def feed_delivery_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deliveries = [read_table(spark, tables_dir, t) for t in ("raw_orders", "raw_orders_next")]
    return feed_delivery_reconciliation(read_table(spark, tables_dir, "order_feed"), deliveries, read_table(spark, tables_dir, "landed_orders"))


def customer_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention_cohorts(read_table(spark, tables_dir, "landed_orders"))
