"""Prices of new order lines against the last sale before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.asof import join_last_earlier
from dockyard.plans import cleaning
from dockyard.plans.specs import ORDER_ITEMS, ORDERS
from dockyard.session import write_and_read
from dockyard.sources.tables import read_table


def price_against_last_sale(new_items: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each new line with the time and price of the last earlier sale of its SKU.

    ``items`` and ``orders`` hold all sales, the new ones included. The status of
    an order doesn't matter. A SKU's first sale has NULLs.
    """
    times = orders.select("order_id", "order_ts")
    line = ["order_id", "line_no", "sku", "order_ts", "unit_price"]
    found = join_last_earlier(new_items.join(times, "order_id").select(line), items.join(times, "order_id").select(line),
                              "sku", "order_ts", ["unit_price"], ["order_id", "line_no"])
    return found.select(*line, F.col("previous.order_ts").alias("previous_order_ts"), F.col("previous.unit_price").alias("previous_price"),
                        (F.col("unit_price") - F.col("previous.unit_price")).alias("price_change"))


def price_against_last_sale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines of a delivery against the stored sales and each other."""
    tagged = cleaning.tag_delivery_set(spark, tables_dir, keep_tagged=["orders"], keep_rejects=False)
    items = write_and_read(cleaning.landing_rows(tagged.order_items, ORDER_ITEMS), "new_lines")
    stored = [read_table(spark, tables_dir, f"landed_{t}") for t in ("order_items", "orders")]
    return price_against_last_sale(items, stored[0].select(items.columns).unionByName(items),
                                   stored[1].select(ORDERS.column_names).unionByName(cleaning.landing_rows(tagged.orders, ORDERS)))
