"""Alerts for orders that stay in one status for too long."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)

from dockyard.session import fresh_dir, session_conf
from dockyard.sources.tables import table_path
from dockyard.streaming.batches import read_batches, write_batch
from dockyard.streaming.feed import MESSAGE_POSITION, counts_condition, feed_stream, typed_messages

#: Timers need a state store on disk.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT = "order_id bigint, since bigint, customer_id bigint"
#: Orders are watched in groups of up to 2 ** GROUP_BITS neighbouring ids: a call to the state store costs more than an order.
GROUP_BITS = 8
#: What is kept per group, of orders that have the watched status: since when, the customer named then, and whether an alert was raised.
WATCHED = "orders array<struct<order_id: bigint, since: bigint, customer_id: bigint, alerted: boolean>>"


class StatusWatch(StatefulProcessor):
    """Follow the status of each order of a group; ``wait`` is in microseconds.

    A timer wakes the group when the feed's time has passed the end of the next wait,
    even if no message about its orders comes any more.
    """

    def __init__(self, status: str, wait: int):
        self.status = status
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.watched = handle.getValueState("watched", WATCHED)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        before = self._load()
        watched = dict(before)
        for message in sorted(rows, key=lambda r: (*(r[c] for c in MESSAGE_POSITION), r["status"])):
            order = message["order_id"]
            yield from self._alert(watched, [order], message["received_at"])
            if message["status"] != self.status:
                watched.pop(order, None)
            elif order not in watched:
                watched[order] = (message["received_at"], message["customer_id"], False)
        if watched != before:
            self._save(watched, timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        # The order this timer was set for may have moved on; the state tells which waits are over.
        watched = self._load()
        yield from self._alert(watched, list(watched), (timerValues.getCurrentWatermarkInMs() + 1) * 1000)
        self._save(watched, timerValues)

    def _alert(self, watched: dict, orders: list, now: int) -> Iterator[Row]:
        for order in orders:
            since, customer, alerted = watched.get(order, (now, None, True))
            if not alerted and now > since + self.wait:
                watched[order] = (since, customer, True)
                yield Row(order_id=order, since=since, customer_id=customer)

    def _load(self) -> dict:
        found = self.watched.get()
        return {order: (since, customer, alerted) for order, since, customer, alerted in found[0]} if found else {}

    def _save(self, watched: dict, timerValues: TimerValues) -> None:
        self.watched.update(([(order, *period) for order, period in watched.items()],))
        waiting = [since for since, _, alerted in watched.values() if not alerted]
        if waiting:
            # The stream's clock runs one millisecond behind the newest message.
            self.handle.registerTimer(max((min(waiting) + self.wait) // 1000 - 1, timerValues.getCurrentWatermarkInMs()))

    def close(self) -> None:
        pass


class StuckOrders:
    """A stream over the order feed that reports orders which keep a status too long.

    Time is that of the feed: the newest ``received_at`` of any line, malformed ones
    included. State, alerts and progress lie under ``root``, so a restart neither
    loses nor repeats an alert. Files must be read in the order in which they
    arrived; where one batch ends and the next begins makes no difference.
    """

    def __init__(self, spark: SparkSession, root: str, status: str = "placed", hours: int = 72):
        self.spark = spark
        self.root = root
        self.status = status
        self.wait = hours * 3_600_000_000

    def start(self, feed: DataFrame) -> None:
        """Work off all files that are there."""
        heard = typed_messages(feed.withWatermark("received_at", "1 millisecond"))
        # Malformed lines are dropped after the clock has seen them.
        counting = heard.filter(counts_condition())
        # ``heard_at`` is the stream's clock, which timers need.
        messages = counting.select(F.shiftright("order_id", GROUP_BITS).alias("orders"), "order_id", F.col("received_at").alias("heard_at"), F.unix_micros("received_at").alias("received_at"),
                                   "file_name", "line_number", "status", "customer_id")
        alerts = messages.groupBy("orders").transformWithState(StatusWatch(self.status, self.wait), ALERT, "Append", "EventTime")
        with session_conf(self.spark, "spark.sql.streaming.stateStore.providerClass", STATE_STORE):
            (alerts.writeStream.outputMode("append").option("checkpointLocation", os.path.join(self.root, "checkpoint"))
             .foreachBatch(lambda rows, batch_id: write_batch(rows, os.path.join(self.root, "alerts"), batch_id))
             .trigger(availableNow=True).start().awaitTermination())

    def alerts(self) -> DataFrame:
        """One row per order and period: since when it has had the status, and when the wait was over."""
        rows = read_batches(self.spark, os.path.join(self.root, "alerts"), ALERT)
        return rows.select("order_id", F.timestamp_micros("since").alias(f"{self.status}_since"),
                           F.timestamp_micros(F.col("since") + self.wait).alias("alert_at"), "customer_id")


def alert_stuck_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that stay placed for more than three days."""
    watch = StuckOrders(spark, fresh_dir(spark, "stuck_orders"))
    watch.start(feed_stream(spark, table_path(tables_dir, "order_feed")))
    return watch.alerts()
