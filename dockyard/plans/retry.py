"""Load a delivery of orders alone, and retry order lines that waited for their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.operators import tagging
from dockyard.operators.keys import mentioned_keys
from dockyard.operators.tagging import RAW, REASON
from dockyard.plans import cleaning
from dockyard.plans.landing import REJECTS_TABLE, LandingStore, delivery_name, materializer
from dockyard.plans.specs import ORDER_ITEMS, ORDERS
from dockyard.session import write_and_read

WAITING = "missing_order"


def load_orders(store: LandingStore, raw_orders: DataFrame) -> DataFrame:
    """Clean orders against the stored customers and orders, append them and store the rejects.

    Returns the appended rows. A delivery whose rejects are stored has been loaded
    before: nothing happens then. They are written last, so a load that broke off is
    repeated, and finds what it had appended already as stored keys.
    """
    keep = materializer(store.spark, "loads")
    typed = keep(cleaning.typed_orders(raw_orders), "orders_typed")
    name = delivery_name([typed])
    buyers = mentioned_keys(store.table("customers"), ["customer_id"], typed.select(F.col("_customer_id").alias("customer_id")))
    tagged = keep(cleaning.judge_orders(typed, buyers, store.table("orders")), "orders")
    new = cleaning.landing_rows(tagged, ORDERS)
    if not store.table(REJECTS_TABLE).filter(F.col("delivery") == name).isEmpty():
        return new.limit(0)
    store.append("orders", new)
    store.replace_rejects(name, tagging.reject_records(tagged, "orders"))
    return new


def retry_waiting_lines(store: LandingStore) -> DataFrame:
    """Check the order lines again that were rejected because their order was missing.

    Lines that pass all rules now are appended and leave the rejects; the others stay
    there with the reason that holds now. Returns the appended lines.
    """
    spark = store.spark
    waiting = store.table(REJECTS_TABLE).filter((F.col("table_name") == "order_items") & (F.col("reason") == WAITING))
    fields = F.from_json("raw_json", ", ".join(f"`{c}` string" for c in ORDER_ITEMS.column_names))
    lines = cleaning.typed_order_items(waiting.select(fields.alias("line"), "raw_json", "delivery").select("line.*", "raw_json", "delivery"))
    typed = write_and_read(lines.withColumn(RAW, F.struct(f"{RAW}.raw_json", f"{RAW}.delivery")), "retried_lines")
    orders = mentioned_keys(store.table("orders"), ["order_id"], typed)
    tagged = write_and_read(cleaning.judge_order_items(typed, orders, store.table("order_items")), "retried_lines")
    new = cleaning.landing_rows(tagged, ORDER_ITEMS)
    store.append("order_items", new)

    still = tagging.rejected_rows(tagged).select(F.lit("order_items").alias("table_name"), F.col(REASON).alias("reason"), f"{RAW}.raw_json", f"{RAW}.delivery")
    # One name per delivery that had waiting lines.
    changed = [row["delivery"] for row in tagged.filter(~F.coalesce(F.col(REASON) == WAITING, F.lit(False))).select(f"{RAW}.delivery").distinct().collect()]
    others = store.table(REJECTS_TABLE).filter((F.col("table_name") != "order_items") | (F.col("reason") != WAITING))
    kept = write_and_read(others.select(still.columns).unionByName(still).filter(F.col("delivery").isin(changed)), "rejects")
    for delivery in changed:
        store.replace_rejects(delivery, kept.filter(F.col("delivery") == delivery))
    return new


def load_orders_and_retry_lines(store: LandingStore, raw_orders: DataFrame) -> DataFrame:
    """Append a delivery of orders, then the lines that waited for them.

    One row per appended order with the lines recovered for it and their revenue.
    A second run appends nothing and returns no rows.
    """
    orders = load_orders(store, raw_orders)
    found = retry_waiting_lines(store).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    return orders.join(found, "order_id", "left").select(
        "order_id", "customer_id", "order_ts", "status", F.coalesce("lines", F.lit(0)).alias("recovered_lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("recovered_revenue"))
