"""SKUs that customers often buy in one order."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.plans.reports import SELLING_STATUSES
from dockyard.session import write_and_read
from dockyard.sources.tables import read_table

#: Trees of baskets are held in memory, so a task gets no more than about this many.
BASKETS_PER_TASK = 50_000


def skus_bought_together(orders: DataFrame, items: DataFrame, least_baskets: int = 2, least_share: float = 0.0001) -> DataFrame:
    """Every set of two or more SKUs that enough orders hold, with its ``baskets`` and ``lift``.

    Placed and shipped orders with lines are baskets. ``lift`` is the set's share of
    all baskets divided by the share that chance would give it.

    A set is only looked for where all its parts are frequent. Very large orders count in
    full: their rare SKUs drop out before sets are built. The list of frequent SKUs is
    held in one place; it has at most 1 / ``least_share`` times the SKUs of a mean order.
    Baskets and the trees made from them are spread over more tasks the more baskets there are.
    """
    sold = orders.filter(F.col("status").isin(*SELLING_STATUSES)).select("order_id")
    baskets = write_and_read(items.join(sold, "order_id", "left_semi").groupBy("order_id").agg(F.collect_set("sku").alias("items")), "baskets")
    total = baskets.count()
    # Half a basket below the limit, so that rounding can't lift it by one.
    limit = max(least_baskets, ceil(total * Decimal(str(least_share)))) - 0.5
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, ceil(total / BASKETS_PER_TASK))
    sets = write_and_read(FPGrowth(itemsCol="items", minSupport=min(1.0, limit / max(total, 1)), numPartitions=tasks)
                          .fit(baskets.repartition(tasks)).freqItemsets.select(F.array_sort("items").alias("skus"), F.col("freq").alias("baskets")), "sku_sets")
    single = sets.filter(F.size("skus") == 1).select(F.col("skus")[0].alias("sku"), (F.col("baskets") / total).alias("share"))
    chance = (sets.filter(F.size("skus") > 1).select("skus", "baskets", F.explode("skus").alias("sku")).join(single, "sku")
              .groupBy("skus", "baskets").agg(F.product("share").alias("chance")))
    return chance.select("skus", "baskets", (F.col("baskets") / total / F.col("chance")).alias("lift"))


def skus_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skus_bought_together(read_table(spark, tables_dir, "landed_orders"), read_table(spark, tables_dir, "landed_order_items"))
