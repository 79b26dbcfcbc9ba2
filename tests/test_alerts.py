"""Stuck orders against the status history, for different batch borders and after restarts."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from dockyard.plans.feed_reports import order_status_history
from dockyard.session import fresh_dir
from dockyard.streaming.alerts import StatusWatch, StuckOrders
from dockyard.streaming.feed import feed_stream

START = dt.datetime(2024, 5, 1)
FEED = "file_name string, line_number bigint, received_at timestamp, line string"


def _feed(rng, hours):
    """Made-up messages over so many hours, the last line malformed."""
    rows = []
    for k, hour in enumerate(sorted(rng.choices(range(hours), k=260))):
        order = {"order_id": rng.randint(1, 60), "customer_id": rng.choice([None, 5, 7]), "order_ts": "2024-05-01",
                 "status": rng.choice(["placed", "placed", "complete", "shipped", "lost"]), "total_amount": "1", "currency": "ZAR"}
        rows.append(("f", k, START + dt.timedelta(hours=hour), json.dumps(order)))
    return [*rows, ("f", 999, START + dt.timedelta(hours=hours), "{broken")]


def _expected(feed):
    last = feed.agg(F.max("received_at")).first()[0]
    wait = dt.timedelta(hours=72)
    return sorted((r.order_id, r.valid_from, r.valid_from + wait) for r in order_status_history(feed).collect()
                  if r.status == "placed" and (r.valid_to or last) > r.valid_from + wait)


def test_alerts_for_any_batch_borders(spark):
    rows = _feed(random.Random(3), 400)
    feed = spark.createDataFrame(rows, FEED)
    want = _expected(feed)
    assert len(want) > 20
    for borders in ([], [40, 41, 200], [259]):
        folder, root = fresh_dir(spark, "feed"), fresh_dir(spark, "alerts")
        cuts = [0, *borders, len(rows)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            spark.createDataFrame(rows[low:high], FEED).coalesce(1).write.mode("append").parquet(folder)
            if low != 40:
                # A new object each time: everything it knows comes from the folder.
                StuckOrders(spark, root).start(feed_stream(spark, folder, max_files_per_trigger=1))
        found = StuckOrders(spark, root).alerts()
        assert sorted((r.order_id, r.placed_since, r.alert_at) for r in found.collect()) == want, borders
    assert {r.customer_id for r in found.collect()} == {None, 5, 7}


class _State:
    """Stands in for the state store and counts the calls."""

    def __init__(self):
        self.value, self.calls, self.timers = None, 0, []

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def registerTimer(self, at):
        self.calls += 1
        self.timers.append(at)

    def getCurrentWatermarkInMs(self):
        return 0


def test_a_group_of_orders_shares_its_calls_to_the_state_store():
    state, watch = _State(), StatusWatch("placed", 1_000_000)
    watch.init(state)
    rows = [{"order_id": k, "received_at": 5_000_000 + k, "file_name": "f", "line_number": k, "status": "placed", "customer_id": 1} for k in range(200)]
    assert not list(watch.handleInputRows((0,), iter(rows), state))
    assert state.calls == 3 and state.timers == [5999]
    late = {**rows[0], "order_id": 7, "received_at": 7_000_000}
    assert [r.order_id for r in watch.handleInputRows((0,), iter([late]), state)] == [7]
