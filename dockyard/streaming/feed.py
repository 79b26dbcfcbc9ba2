"""Streaming jobs over the order feed.

Each micro-batch is reduced to one row per order and written as a partition of
its own; reading merges these rows. So a batch never reads earlier ones, no
state grows in executor memory, and a batch that runs again after a crash
replaces only what it wrote itself. Every choice between messages goes by their
position (arrival time, then file name, then line number), never by the order in
which files are read.

``FeedIngest``
    Quarantines malformed lines, rejects messages that fail the order rules,
    and gives each order that is not stored yet the values of its first message.
``CurrentOrderState``
    The latest counting message of each order, and how many there were.
``DailyOrderCounts``
    Orders per order date, on time or late against a two-day allowance.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import ALLOWED_STATUSES, normalize_status, parse_decimal, parse_utc_timestamp, utc_date
from dockyard.operators import tagging
from dockyard.operators.keys import mark_has_parent
from dockyard.plans import cleaning
from dockyard.plans.landing import LandingStore, materializer
from dockyard.plans.specs import ORDERS
from dockyard.session import write_and_read
from dockyard.sources.feed import ORDER_FIELDS, parse_lines
from dockyard.streaming.batches import read_batches, write_batch

MESSAGE_POSITION = ["received_at", "file_name", "line_number"]


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The feed as a file stream. ``path`` is a folder of Parquet files or one file.

    A backlog is worked off in batches of ``max_files_per_trigger`` files.
    """
    schema = spark.read.parquet(path).schema
    folder, name = os.path.split(path.rstrip("/"))
    # A stream takes a plain path for a folder; a pattern may also match one file.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(os.path.join(folder, f"{{{name}}}")))


def typed_messages(feed: DataFrame) -> DataFrame:
    """Feed lines with validity flags and typed order fields (NULL for invalid lines)."""
    parsed = parse_lines(feed.select("file_name", "line_number", "received_at", "line"), fields=ORDER_FIELDS)
    return parsed.select(
        "file_name", "line_number", "received_at", "line", "_blank", "_valid",
        F.col("order_id").try_cast("bigint").alias("order_id"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        parse_utc_timestamp("order_ts").alias("order_ts"),
        normalize_status("status").alias("status"),
        parse_decimal("total_amount").alias("total_amount"),
        F.col("currency"))


def counts_condition() -> F.Column:
    """A message counts when it is valid, its mapped status is allowed, and it
    has an order id and a parsable order time."""
    return F.coalesce(F.col("_valid") & F.col("status").isin(*ALLOWED_STATUSES)
                      & F.col("order_id").isNotNull() & F.col("order_ts").isNotNull(), F.lit(False))


def _one_per_order(messages: DataFrame, pick, columns: list[str]) -> DataFrame:
    """Per order id: the first (``pick`` is ``F.min``) or last (``F.max``) message and their number."""
    return messages.groupBy("order_id").agg(pick(F.struct(*MESSAGE_POSITION, *columns)).alias("message"),
                                            F.count(F.lit(1)).alias("messages"))


class OrderStream:
    """A stream over the feed whose tables and checkpoint lie under ``root``.

    Lines that are not one strict JSON object go to the ``quarantine`` table with
    their file and line number; ``keep`` handles the others.
    """

    ROWS = "order_id bigint, message struct<received_at: timestamp, file_name: string, line_number: bigint{}>, messages bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def keep(self, messages: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        messages = typed_messages(batch).persist()
        write_batch(messages.filter(~F.col("_blank") & ~F.col("_valid")).select("file_name", "line_number", "line"),
                    self.path("quarantine"), batch_id)
        self.keep(messages.filter("_valid"), batch_id)
        messages.unpersist()

    def quarantined(self) -> DataFrame:
        return read_batches(self.spark, self.path("quarantine"), "file_name string, line_number bigint, line string")

    def start(self, feed: DataFrame, wait: bool = True, trigger_once: bool = True):
        writer = feed.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.path("checkpoint"))
        query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
        if wait:
            query.awaitTermination()
        return query


class FeedIngest(OrderStream):
    """Take in every new order of the feed once, surviving restarts.

    Tables: ``quarantine`` (malformed lines), ``rejected`` (messages with a
    reason) and ``first_messages`` (each batch's first clean message per order).
    """

    VALUES = ["customer_id", "order_ts", "status", "total_amount", "currency"]

    def __init__(self, spark: SparkSession, root: str, customer_keys: DataFrame, stored_orders: DataFrame):
        super().__init__(spark, root)
        self.customer_keys = customer_keys
        self.stored_orders = stored_orders

    def keep(self, messages: DataFrame, batch_id: int) -> None:
        t = messages.withColumn(tagging.REASON, F.lit(None).cast("string"))
        t = tagging.tag(t, "invalid_status", ~F.coalesce(F.col("status").isin(*ALLOWED_STATUSES), F.lit(False)))
        keys = self.customer_keys.select(F.col("customer_id").cast("bigint").alias("_ck"))
        t = mark_has_parent(t, "customer_id", keys, "_ck", flag="_has_customer")
        t = tagging.tag(t, "missing_customer", ~F.col("_has_customer"))
        t = tagging.tag(t, "not_null:order_id", F.col("order_id").isNull())
        t = tagging.tag(t, "not_null:order_ts", F.col("order_ts").isNull())
        write_batch(tagging.rejected_rows(t).select("file_name", "line_number", "line", F.col(tagging.REASON).alias("reason")),
                    self.path("rejected"), batch_id)
        write_batch(_one_per_order(tagging.clean_rows(t), F.min, self.VALUES), self.path("first_messages"), batch_id)

    def appended(self) -> DataFrame:
        """The new orders, typed as the landing orders table."""
        kept = read_batches(self.spark, self.path("first_messages"), self.ROWS.format(
            ", customer_id: bigint, order_ts: timestamp, status: string, total_amount: decimal(12,2), currency: string"))
        first = kept.groupBy("order_id").agg(F.min("message").alias("message")).select("order_id", "message.*")
        return (first.join(self.stored_orders.select("order_id"), "order_id", "left_anti")
                .select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in ORDERS.columns]))

    def append_to(self, store: LandingStore) -> DataFrame:
        """Append the new orders to the landing orders table, and return them.

        Orders that it holds are left out, so a repeated call adds nothing. A
        message that arrives later no longer changes an appended order.
        """
        new = self.appended().join(store.table("orders").select("order_id"), "order_id", "left_anti")
        new = write_and_read(new, "feed_orders")
        store.append("orders", new)
        return new


class CurrentOrderState(OrderStream):
    """Current state of each order: its latest counting message and their number."""

    def keep(self, messages: DataFrame, batch_id: int) -> None:
        write_batch(_one_per_order(messages.filter(counts_condition()), F.max, FeedIngest.VALUES),
                    self.path("last_messages"), batch_id)

    def current(self) -> DataFrame:
        kept = read_batches(self.spark, self.path("last_messages"), self.ROWS.format(
            ", customer_id: bigint, order_ts: timestamp, status: string, total_amount: decimal(12,2), currency: string"))
        return (kept.groupBy("order_id").agg(F.max("message").alias("message"), F.sum("messages").alias("messages"))
                .select("order_id", *[f"message.{c}" for c in FeedIngest.VALUES],
                        F.col("message.received_at").alias("last_received_at"), "messages"))


class DailyOrderCounts(OrderStream):
    """Orders per order date from the feed, late arrivals counted apart.

    An order's first counting message fixes its order date and arrival. It is on
    time when it arrived before the start of the third day after its order date
    (the end of that date plus a two-day allowance); later messages never change it.
    """

    ALLOWANCE_DAYS = 2

    def keep(self, messages: DataFrame, batch_id: int) -> None:
        write_batch(_one_per_order(messages.filter(counts_condition()), F.min, ["order_ts", "total_amount"]),
                    self.path("first_messages"), batch_id)

    def counts(self) -> DataFrame:
        kept = read_batches(self.spark, self.path("first_messages"),
                            self.ROWS.format(", order_ts: timestamp, total_amount: decimal(12,2)"))
        first = kept.groupBy("order_id").agg(F.min("message").alias("message")).select("message.*")
        order_date = utc_date("order_ts")
        deadline = F.timestamp_seconds(F.unix_date(F.date_add(order_date, self.ALLOWANCE_DAYS + 1)).cast("bigint") * 86400)
        return first.select(order_date.alias("order_date"), (F.col("received_at") < deadline).alias("on_time"), "total_amount") \
            .groupBy("order_date").agg(
                F.count_if("on_time").alias("orders_count"), F.count_if(~F.col("on_time")).alias("late_orders"),
                F.coalesce(F.sum(F.when(F.col("on_time"), F.col("total_amount"))), F.lit(0)).cast("decimal(24,2)").alias("amount"))


def ingest_feed(store: LandingStore, feed: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Stream the feed into the landing orders table and return the orders it gained.

    Parents are the stored customers and the clean ones of the delivery
    ``customers``. The stream's tables and checkpoint lie under ``root``; a call
    with the same ``root`` goes on where the last one stopped.
    """
    keep = materializer(store.spark, "feed_ingest_inputs")
    stored = store.table("customers")
    keys = keep(cleaning.parent_keys(cleaning.tag_customers(customers, stored, materialize=keep), stored, "customer_id"), "customer_keys")
    ingest = FeedIngest(store.spark, root, keys, store.table("orders"))
    ingest.start(feed)
    return ingest.append_to(store)


# Jobs over a folder of tables -------------------------------------------------------------

def stored_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed of a folder of tables, as a stream."""
    from dockyard.sources.tables import table_path
    return feed_stream(spark, table_path(tables_dir, "order_feed"))


def feed_current_order_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockyard.session import fresh_dir
    state = CurrentOrderState(spark, fresh_dir(spark, "order_state"))
    state.start(stored_feed(spark, tables_dir))
    return state.current()


def stream_daily_order_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockyard.session import fresh_dir
    counts = DailyOrderCounts(spark, fresh_dir(spark, "daily_order_counts"))
    counts.start(stored_feed(spark, tables_dir))
    return counts.counts()
