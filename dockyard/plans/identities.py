"""Customers who are one person, and emails that differ by a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import is_valid_email, normalize_email, parse_utc_date
from dockyard.operators.groups import connected_groups
from dockyard.session import fresh_dir, write_and_read
from dockyard.sources.tables import read_table


def _customer_rows(*tables: DataFrame) -> DataFrame:
    """All rows of customer tables as delivered, with a normalised ``email``."""
    parts = [t.select(F.col("customer_id").try_cast("bigint").alias("customer_id"), normalize_email("email").alias("email"),
                      parse_utc_date(F.col("signup_date").cast("string")).alias("signup_date")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def same_customers(customers: DataFrame) -> DataFrame:
    """Per ``customer_id``: the customer to keep and the size of the group.

    ``customers`` holds normalised rows. Ids are one person when they share a valid
    email, directly or through other ids. The earliest signup is kept, ids without
    a date last, ties to the smallest id. Rows without an id are ignored.
    """
    ids = customers.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    links = customers.filter(is_valid_email("email"))
    known = ids.join(connected_groups(links, "customer_id", "email"), "customer_id", "left").withColumn(
        "first_member", F.coalesce("first_member", "customer_id"))
    kept = known.groupBy("first_member").agg(
        F.min(F.struct(F.col("signup_date").isNull(), "signup_date", "customer_id")).alias("kept"), F.count(F.lit(1)).alias("group_size"))
    return known.join(kept, "first_member").select("customer_id", F.col("kept.customer_id").alias("kept_customer_id"), "group_size")


def under_kept_customer(orders: DataFrame, same: DataFrame) -> DataFrame:
    """``orders`` with the kept customer's id as ``customer_id``, nothing else changed.

    Orders without a customer, or of one that isn't known, stay as they are. The
    column becomes a bigint, since a kept id can come from any table.
    """
    moved = same.filter("customer_id <> kept_customer_id").select(F.col("customer_id").alias("_from"), F.col("kept_customer_id").alias("_to"))
    joined = orders.join(moved, F.col("customer_id").try_cast("bigint") == F.col("_from"), "left")
    return joined.select(*[F.coalesce("_to", F.col(c).try_cast("bigint")).alias(c) if c == "customer_id" else F.col(c) for c in orders.columns])


def merge_duplicate_customers(customers: list[DataFrame], orders: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every table of ``orders`` under the kept customers to ``path`` and report each id.

    Returns ``customer_id``, ``kept_customer_id``, ``group_size`` and
    ``orders_moved``, the distinct orders that left the id.
    """
    same = write_and_read(same_customers(_customer_rows(*customers)), "same_customers")
    for name, table in orders.items():
        under_kept_customer(table, same).write.mode("errorifexists").parquet(f"{path}/{name}")
    owned = None
    for table in orders.values():
        part = table.select(*[F.col(c).try_cast("bigint").alias(c) for c in ("customer_id", "order_id")])
        owned = part if owned is None else owned.unionByName(part)
    leaving = same.filter("customer_id <> kept_customer_id").select("customer_id")
    moved = (owned.dropna().join(leaving, "customer_id", "left_semi").distinct()
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved")))
    return same.join(moved, "customer_id", "left").select(
        "customer_id", "kept_customer_id", "group_size", F.coalesce("orders_moved", F.lit(0)).alias("orders_moved"))


def misspelt_emails(customers: list[DataFrame]) -> DataFrame:
    """Pairs of emails that differ by one inserted, deleted or replaced character.

    Every email is filed under itself and under each text that is left when one of
    its characters is deleted. Two emails one error apart always meet under such a
    text: the shorter one itself, or what both leave without the wrong character. Those
    that meet are then compared exactly. Per pair: both emails in code point
    order, whether each is valid, and how many customers use each.
    """
    emails = write_and_read(_customer_rows(*customers).filter("email <> ''").groupBy("email").agg(
        F.count_distinct("customer_id").alias("customers")), "emails")
    left = F.transform(F.sequence(F.lit(1), F.length("email")),
                       lambda i: F.concat(F.substring("email", F.lit(1), i - 1), F.substring(F.col("email"), i + 1, F.length("email"))))
    # The hash stands for the text, so what is shuffled doesn't grow with the square of the length.
    keys = F.array_distinct(F.transform(F.concat(F.array("email"), left), lambda x: F.xxhash64(x)))
    filed = emails.select("email", "customers", F.explode(keys).alias("key"))
    one, other = [filed.toDF(f"email_{side}", f"customers_{side}", "key") for side in ("1", "2")]
    # Size estimates don't count the rows that explode adds, so without the hint this could become a broadcast far too large for it.
    pairs = (one.hint("merge").join(other, "key")
             .filter((F.col("email_1") < F.col("email_2")) & (F.levenshtein("email_1", "email_2", 1) == 1)).drop("key").distinct())
    return pairs.select("email_1", "email_2", is_valid_email("email_1").alias("valid_1"), is_valid_email("email_2").alias("valid_2"),
                        "customers_1", "customers_2")


def _customer_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in ("raw_customers", "landed_customers")]


def merge_duplicate_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = {t: read_table(spark, tables_dir, t) for t in ("raw_orders", "landed_orders")}
    return merge_duplicate_customers(_customer_tables(spark, tables_dir), orders, fresh_dir(spark, "merged_customers"))


def customers_with_misspelt_emails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspelt_emails(_customer_tables(spark, tables_dir))
