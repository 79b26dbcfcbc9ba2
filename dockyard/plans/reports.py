"""Sales reports over the landing tables.

Revenue is always item based: quantity times unit price, summed exactly in
decimals. Orders count towards a report when their status qualifies and they
have at least one line. Lines are aggregated per order before any join with
orders or customers, so the joins see one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions import utc_date, utc_month

SELLING_STATUSES = ("placed", "shipped")


def line_revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def order_lines_summary(items: DataFrame) -> DataFrame:
    """Per order: line count, units and item revenue."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).alias("order_revenue"))


def selling_orders_with_revenue(orders: DataFrame, items: DataFrame,
                                statuses: tuple[str, ...] = SELLING_STATUSES) -> DataFrame:
    """Orders of the given statuses that have lines, with their item revenue."""
    selected = orders.filter(F.col("status").isin(*statuses))
    return selected.join(order_lines_summary(items), "order_id", "inner")


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's customer, time and status (inner join)."""
    return items.join(orders.select("order_id", "customer_id", "order_ts", "status"), "order_id", "inner") \
        .select("order_id", "line_no", "sku", "quantity", "unit_price", "customer_id", "order_ts", "status")


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order with at least one line, any status: line count, units, revenue."""
    return (orders.select("order_id", "customer_id", "status")
            .join(order_lines_summary(items), "order_id", "inner")
            .select("order_id", "customer_id", "status", "line_count", "units",
                    F.col("order_revenue").cast("decimal(24,2)").alias("order_revenue")))


def sku_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and revenue per SKU over orders that are not cancelled (refunds count)."""
    kept = orders.filter(F.col("status") != "cancelled").select("order_id")
    return (items.join(kept, "order_id", "inner").groupBy("sku")
            .agg(F.sum("quantity").cast("bigint").alias("total_units_sold"),
                 F.sum(line_revenue()).cast("decimal(38,2)").alias("total_revenue")))


def _sku_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    kept = orders.filter(F.col("status").isin(*SELLING_STATUSES)).select("order_id")
    return (items.join(kept, "order_id", "inner").groupBy("sku")
            .agg(F.sum("quantity").alias("units_sold"), F.sum(line_revenue()).alias("revenue")))


def top_skus(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with the highest revenue on placed or shipped orders, then units, then SKU."""
    return (_sku_sales(items, orders)
            .orderBy(F.col("revenue").desc(), F.col("units_sold").desc(), F.col("sku").asc_nulls_last())
            .limit(k)
            .select("sku", F.col("units_sold").cast("int").alias("units_sold"),
                    F.col("revenue").cast("decimal(14,2)").alias("revenue")))


def customer_lifetime_spend(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item-based spend and order count per customer over placed or shipped orders with lines."""
    per_order = selling_orders_with_revenue(orders, items)
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("order_revenue").alias("lifetime_spend"),
        F.count_distinct("order_id").alias("orders_count"))
    return (per_customer.join(customers.select("customer_id", "email", "full_name"), "customer_id", "inner")
            .select(F.col("customer_id").cast("int").alias("customer_id"), "email", "full_name",
                    F.col("lifetime_spend").cast("decimal(14,2)").alias("lifetime_spend"),
                    F.col("orders_count").cast("int").alias("orders_count")))


def top_customers_lifetime_spend(customers: DataFrame, orders: DataFrame, items: DataFrame,
                                 k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime spend, ties by customer id."""
    return (customer_lifetime_spend(customers, orders, items)
            .orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc())
            .limit(k))


def _metrics(per_order: DataFrame, key: Column, key_name: str, money: str) -> DataFrame:
    """Count, total and half-up average per key, the average computed in integer
    cents so it does not depend on intermediate decimal scales."""
    grouped = per_order.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("order_revenue").alias("_total"))
    average_cents = F.expr("(cast(_total * 100 as bigint) * 2 + orders_count) div (orders_count * 2)")
    return grouped.select(
        key_name, "orders_count",
        F.col("_total").cast(money).alias("total_revenue"),
        (average_cents.cast("decimal(38,0)") / F.lit(100)).cast(money).alias("average_order_value"))


def daily_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC day: count, item revenue and average value of placed or shipped orders with lines."""
    per_order = selling_orders_with_revenue(orders, items)
    return _metrics(per_order, utc_date("order_ts"), "date", "decimal(14,2)")


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC month: count, item revenue and average value of placed or shipped orders with lines."""
    per_order = selling_orders_with_revenue(orders, items)
    return _metrics(per_order, utc_month("order_ts"), "month", "decimal(24,2)")


def category_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units, orders and revenue per category over placed or shipped orders."""
    kept = orders.filter(F.col("status").isin(*SELLING_STATUSES)).select("order_id")
    per_order_category = (items.join(kept, "order_id", "inner")
                          .groupBy("category", "order_id")
                          .agg(F.sum("quantity").alias("_units"), F.sum(line_revenue()).alias("_rev")))
    return per_order_category.groupBy("category").agg(
        F.sum("_units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("_rev").cast("decimal(24,2)").alias("revenue"))


def revenue_by_country(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buying customers, orders and revenue per customer country."""
    per_order = selling_orders_with_revenue(orders, items)
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("order_revenue").alias("_rev"))
    joined = per_customer.join(customers.select("customer_id", "country_code"), "customer_id", "inner")
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("customers_count"),
        F.sum("_orders").cast("bigint").alias("orders_count"),
        F.sum("_rev").cast("decimal(24,2)").alias("revenue"))


def revenue_by_currency(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue per order currency (no conversion)."""
    per_order = selling_orders_with_revenue(orders, items)
    return per_order.groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("order_revenue").cast("decimal(24,2)").alias("revenue"))


def customer_order_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: first and last order time, counts by status group and item spend."""
    lines = order_lines_summary(items).select("order_id", "order_revenue")
    per_order = orders.select("order_id", "customer_id", "order_ts", "status").join(lines, "order_id", "left")
    selling = F.col("status").isin(*SELLING_STATUSES)
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count(F.when(F.col("status").isin("cancelled", "refunded"), 1)).alias("cancelled_or_refunded"),
        F.sum(F.when(selling, F.col("order_revenue"))).alias("_spend"))
    return (customers.select(F.col("customer_id").cast("int").alias("customer_id"))
            .join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
                    "first_order_ts", "last_order_ts",
                    F.coalesce("cancelled_or_refunded", F.lit(0)).cast("bigint").alias("cancelled_or_refunded"),
                    F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(24,2)").alias("spend")))


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header total differs from their lines, or lack one of the two."""
    totals = items.groupBy("order_id").agg(F.sum(line_revenue()).cast("decimal(24,2)").alias("items_total"))
    joined = orders.select("order_id", "total_amount").join(totals, "order_id", "left")
    differs = (F.col("total_amount").isNull() | F.col("items_total").isNull()
               | (F.col("total_amount") != F.col("items_total")))
    return joined.filter(differs).select(
        "order_id", "total_amount", "items_total",
        (F.col("total_amount") - F.col("items_total")).cast("decimal(25,2)").alias("difference"))


def approx_distinct_customers_per_month(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC month: exact order count and a HyperLogLog++ estimate of distinct customers."""
    return orders.groupBy(utc_month("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("distinct_customers"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per status: exact count and approximate median, 90th and 99th percentile of totals."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.filter(F.col("total_amount").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders_count"), q.alias("_q"))
            .select("status", "orders_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# Jobs over a folder of tables -------------------------------------------------------------

def _landed(spark, tables_dir, name):
    from dockyard.sources.tables import read_table
    return read_table(spark, tables_dir, f"landed_{name}")


def sku_revenue_job(spark, tables_dir: str) -> DataFrame:
    return sku_revenue(_landed(spark, tables_dir, "order_items"), _landed(spark, tables_dir, "orders"))


def top_10_skus_job(spark, tables_dir: str) -> DataFrame:
    return top_skus(_landed(spark, tables_dir, "order_items"), _landed(spark, tables_dir, "orders"), 10)


def top_10_customers_lifetime_spend_job(spark, tables_dir: str) -> DataFrame:
    return top_customers_lifetime_spend(_landed(spark, tables_dir, "customers"),
                                        _landed(spark, tables_dir, "orders"),
                                        _landed(spark, tables_dir, "order_items"), 10)


def customer_lifetime_spend_job(spark, tables_dir: str) -> DataFrame:
    return customer_lifetime_spend(_landed(spark, tables_dir, "customers"),
                                   _landed(spark, tables_dir, "orders"),
                                   _landed(spark, tables_dir, "order_items"))


def daily_metrics_job(spark, tables_dir: str) -> DataFrame:
    return daily_metrics(_landed(spark, tables_dir, "orders"), _landed(spark, tables_dir, "order_items"))


def monthly_revenue_job(spark, tables_dir: str) -> DataFrame:
    return monthly_revenue(_landed(spark, tables_dir, "orders"), _landed(spark, tables_dir, "order_items"))


def category_revenue_job(spark, tables_dir: str) -> DataFrame:
    return category_revenue(_landed(spark, tables_dir, "orders"), _landed(spark, tables_dir, "order_items"))


def revenue_by_country_job(spark, tables_dir: str) -> DataFrame:
    return revenue_by_country(_landed(spark, tables_dir, "customers"), _landed(spark, tables_dir, "orders"),
                              _landed(spark, tables_dir, "order_items"))


def revenue_by_currency_job(spark, tables_dir: str) -> DataFrame:
    return revenue_by_currency(_landed(spark, tables_dir, "orders"), _landed(spark, tables_dir, "order_items"))


def customer_order_summary_job(spark, tables_dir: str) -> DataFrame:
    return customer_order_summary(_landed(spark, tables_dir, "customers"), _landed(spark, tables_dir, "orders"),
                                  _landed(spark, tables_dir, "order_items"))


def order_total_mismatch_job(spark, tables_dir: str) -> DataFrame:
    return order_total_mismatch(_landed(spark, tables_dir, "orders"), _landed(spark, tables_dir, "order_items"))


def join_items_orders_job(spark, tables_dir: str) -> DataFrame:
    return join_items_orders(_landed(spark, tables_dir, "order_items"), _landed(spark, tables_dir, "orders"))


def order_revenue_job(spark, tables_dir: str) -> DataFrame:
    return order_revenue(_landed(spark, tables_dir, "orders"), _landed(spark, tables_dir, "order_items"))


def approx_distinct_customers_per_month_job(spark, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_per_month(_landed(spark, tables_dir, "orders"))


def approx_order_value_quantiles_job(spark, tables_dir: str) -> DataFrame:
    return approx_order_value_quantiles(_landed(spark, tables_dir, "orders"))


def feed_arrival_lag_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival day: message count and approximate median and 95th
    percentile of seconds between order time and arrival."""
    from dockyard.functions import parse_utc_timestamp
    from dockyard.sources.feed import parse_lines
    parsed = parse_lines(feed.select("received_at", "line"), fields=["order_ts"])
    messages = parsed.filter(F.col("_valid")).select(
        "received_at", parse_utc_timestamp("order_ts").alias("_ts")).filter(F.col("_ts").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (messages.groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("received_date", "messages", F.col("_q")[0].alias("lag_p50_seconds"),
                    F.col("_q")[1].alias("lag_p95_seconds")))


def feed_arrival_lag_quantiles_job(spark, tables_dir: str) -> DataFrame:
    from dockyard.sources.tables import read_table
    return feed_arrival_lag_quantiles(read_table(spark, tables_dir, "order_feed"))
