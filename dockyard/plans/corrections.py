"""Bring stored orders and lines up to date with what was delivered again for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import ALLOWED_STATUSES, normalize_status, parse_decimal, parse_whole_int
from dockyard.session import fresh_dir
from dockyard.sources.tables import read_table

LINE = ["order_id", "line_no"]
LINE_VALUES = ["sku", "quantity", "unit_price"]


def _said(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per key: what its rows say in ``new``, and whether they ``agree``."""
    said = F.struct(*values)
    return rows.groupBy(*key).agg(F.min(said).alias("new"), (F.min(said) == F.max(said)).alias("agree"))


def correct_stored_orders(orders: DataFrame, order_items: DataFrame, stored_orders: DataFrame, stored_items: DataFrame,
                          path: str) -> DataFrame:
    """Correct stored rows where all usable deliveries of a row agree, and report each changed order.

    An order takes the delivered status, a line the delivered SKU, quantity and
    price. Writes the corrected tables to ``orders`` and ``order_items`` under
    ``path``, with the rows and other columns they had, and delivered rows that
    contradict each other about a stored row to ``review``. Correcting the result
    again changes nothing.
    """
    spark = stored_orders.sparkSession
    heads = orders.select(F.col("order_id").try_cast("bigint").alias("order_id"), normalize_status("status").alias("status"),
                          F.to_json(F.struct(*orders.columns)).alias("raw_json")).filter(F.col("status").isin(*ALLOWED_STATUSES))
    lines = order_items.select(
        F.col("order_id").try_cast("bigint").alias("order_id"), F.col("line_no").try_cast("int").alias("line_no"), "sku",
        parse_whole_int("quantity").alias("quantity"), F.abs(parse_decimal("unit_price")).cast("decimal(12,2)").alias("unit_price"),
        F.to_json(F.struct(*order_items.columns)).alias("raw_json")).filter("quantity > 0").dropna(subset=LINE + LINE_VALUES)
    head_news, line_news = _said(heads, ["order_id"], ["status"]), _said(lines, LINE, LINE_VALUES)

    def corrected(stored: DataFrame, news: DataFrame, key: list[str], values: list[str], name: str) -> DataFrame:
        """The stored rows with their new values, and the old ones in ``old``."""
        both = stored.withColumn("old", F.struct(*values)).join(news.filter("agree"), key, "left")
        both = both.select("old", *[F.coalesce(f"new.{c}", c).alias(c) if c in values else F.col(c) for c in stored.columns])
        both.write.mode("errorifexists").parquet(f"{path}/changes_{name}")
        both = spark.read.schema(both.schema).parquet(f"{path}/changes_{name}")
        both.select(*stored.columns).write.mode("errorifexists").parquet(f"{path}/{name}")
        return both

    new_orders = corrected(stored_orders, head_news, ["order_id"], ["status"], "orders")
    new_items = corrected(stored_items, line_news, LINE, LINE_VALUES, "order_items")
    disputed = [rows.join(news.filter("NOT agree").join(stored, key, "left_semi"), key, "left_semi")
                .select(F.lit(name).alias("table_name"), "raw_json")
                for name, rows, news, stored, key in (("orders", heads, head_news, stored_orders, ["order_id"]),
                                                      ("order_items", lines, line_news, stored_items, LINE))]
    disputed[0].unionByName(disputed[1]).write.mode("errorifexists").parquet(f"{path}/review")

    totals = new_items.groupBy("order_id").agg(
        F.count_if(~F.col("old").eqNullSafe(F.struct(*LINE_VALUES))).alias("corrected_lines"),
        F.sum(F.col("old.quantity") * F.col("old.unit_price")).alias("old_revenue"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("new_revenue"))
    money = [F.coalesce(c, F.lit(0)).cast("decimal(24,2)").alias(c) for c in ("old_revenue", "new_revenue")]
    return (new_orders.select("order_id", F.col("old.status").alias("old_status"), F.col("status").alias("new_status"))
            .join(totals, "order_id", "left")
            .select("order_id", "old_status", "new_status", F.coalesce("corrected_lines", F.lit(0)).alias("corrected_lines"), *money)
            .filter("corrected_lines > 0 OR NOT old_status <=> new_status"))


def correct_stored_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correct_stored_orders(*[read_table(spark, tables_dir, t) for t in (
        "raw_orders", "raw_order_items", "landed_orders", "landed_order_items")], fresh_dir(spark, "corrections"))
