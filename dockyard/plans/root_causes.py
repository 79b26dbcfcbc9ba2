"""Trace rejected rows up to the fault that caused them.

A rejected customer takes its orders along, and these their lines. This report
charges each lost row, and its revenue, to the fault at the start of that chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import parse_decimal, parse_whole_int
from dockyard.operators.tagging import RAW, REASON
from dockyard.plans.cleaning import PARENTS, tag_delivery_set
from dockyard.session import write_and_read


def _delivered_id(name: str):
    return F.col(f"{RAW}.{name}").try_cast("bigint")


def _traced(rejected: DataFrame, table: str, parents: DataFrame | None = None, parent_id: str = "", inherits: str = "") -> DataFrame:
    """Add ``cause`` (table and reason): the parent's for rows rejected as ``inherits``, else their own."""
    own = F.struct(F.lit(table).alias("root_table"), F.col(REASON).alias("root_reason"))
    if parents is None:
        return rejected.withColumn("cause", own)
    # Several faults may share a parent id; the first in text order counts.
    causes = parents.groupBy("id").agg(F.min("cause").alias("_parent_cause")).withColumnRenamed("id", "_parent")
    orphan = F.when(F.col(REASON) == inherits, _delivered_id(parent_id))
    return rejected.join(causes, orphan == F.col("_parent"), "left").withColumn("cause", F.coalesce("_parent_cause", own))


def reject_root_causes(customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rejected rows and lost revenue per root cause.

    Takes the rejected rows of each table as delivered, with their reason (see
    :meth:`dockyard.plans.cleaning.TaggedSet.rejected`). Every row counts once.
    """
    buyers = _traced(customers, "customers").select("cause", _delivered_id("customer_id").alias("id"))
    # Stored, as it is both counted and looked up by the lines.
    sales = write_and_read(_traced(orders, "orders", buyers, "customer_id", "missing_customer")
                           .select("cause", _delivered_id("order_id").alias("id")), "order_root_causes")
    quantity = parse_whole_int(F.col(f"{RAW}.quantity"))
    lines = _traced(order_items, "order_items", sales, "order_id", "missing_order").select(
        "cause", F.when(quantity > 0, quantity * F.abs(parse_decimal(F.col(f"{RAW}.unit_price")))).alias("amount"))
    rows = (buyers.select("cause", F.lit("customers").alias("table"), F.lit(None).cast(lines.schema["amount"].dataType).alias("amount"))
            .unionByName(sales.select("cause", F.lit("orders").alias("table")), allowMissingColumns=True)
            .unionByName(lines.withColumn("table", F.lit("order_items"))))
    return rows.groupBy("cause").agg(
        *[F.count_if(F.col("table") == t).alias(t) for t in ("customers", "orders", "order_items")],
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("lost_revenue")
    ).select("cause.*", "customers", "orders", "order_items", "lost_revenue")


def reject_root_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tag_delivery_set(spark, tables_dir, keep_tagged=PARENTS)
    return reject_root_causes(*[tagged.rejected(t) for t in ("customers", "orders", "order_items")])
