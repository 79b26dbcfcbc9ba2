"""Feed parsing and the streaming jobs, checked against brute-force versions."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockyard.functions import ALLOWED_STATUSES
from tests.conftest import tables_folder
from dockyard.plans import cleaning
from dockyard.plans.landing import LandingStore
from dockyard.sources.feed import ORDER_FIELDS, malformed_lines, parse_lines
from dockyard.sources.tables import read_table
from dockyard.streaming import feed as streams


def _strict(line: str):
    def no_constants(name):
        raise ValueError(name)
    try:
        value = json.loads(line.strip(), parse_float=str, parse_int=str, parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return tables_folder(data_root, request.param)


def test_malformed_lines_match_python_json(spark, tables_dir):
    feed = read_table(spark, tables_dir, "order_feed")
    rows = feed.select("file_name", "line_number", "line").collect()
    want = sorted((r.file_name, r.line_number) for r in rows if r.line.strip() and _strict(r.line) is None)
    got = sorted((r.file_name, r.line_number) for r in malformed_lines(feed).collect())
    assert got == want and want


def test_fields_keep_literal_text(spark, tables_dir):
    feed = read_table(spark, tables_dir, "order_feed")
    parsed = parse_lines(feed, fields=ORDER_FIELDS).filter(F.col("_valid")).collect()
    assert parsed
    for r in parsed:
        obj = _strict(r.line)
        assert obj is not None, r.line
        for f in ORDER_FIELDS:
            assert r[f] == _text(obj.get(f)), (f, r.line)


def _typed(spark, tables_dir):
    return streams.typed_messages(read_table(spark, tables_dir, "order_feed")).collect()


def _counts(m):
    return (m._valid and m.status in ALLOWED_STATUSES and m.order_id is not None and m.order_ts is not None)


def _position(m):
    return (m.received_at, m.file_name, m.line_number)


def test_current_order_state_matches_brute_force(spark, tables_dir):
    latest, counts = {}, {}
    for m in _typed(spark, tables_dir):
        if _counts(m):
            counts[m.order_id] = counts.get(m.order_id, 0) + 1
            if m.order_id not in latest or _position(m) > _position(latest[m.order_id]):
                latest[m.order_id] = m
    want = {k: (v.customer_id, v.order_ts, v.status, v.total_amount, v.currency, v.received_at, counts[k])
            for k, v in latest.items()}
    state = streams.CurrentOrderState(spark, tempfile.mkdtemp(prefix="state-"))
    state.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    got = {r.order_id: (r.customer_id, r.order_ts, r.status, r.total_amount, r.currency, r.last_received_at,
                        r.messages) for r in state.current().collect()}
    assert got == want


def _split_feed(spark, tables_dir, parts: int) -> str:
    """The feed cut into files by arrival order, one folder per stream test."""
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    feed = read_table(spark, tables_dir, "order_feed")
    order = Window.orderBy("received_at", "file_name", "line_number")
    cuts = feed.select(F.ntile(parts).over(order).alias("part"), *feed.columns)
    for p in range(1, parts + 1):
        cuts.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"in_{p}"))
    return folder


def test_state_survives_restart_between_batches(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    parts = _split_feed(spark, tables_dir, 3)
    single = streams.CurrentOrderState(spark, tempfile.mkdtemp(prefix="state-"))
    single.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    want = sorted(map(tuple, single.current().collect()))

    landing_dir = tempfile.mkdtemp(prefix="arrivals-")
    root = tempfile.mkdtemp(prefix="state-")
    schema = read_table(spark, tables_dir, "order_feed").schema
    for p in range(1, 4):
        spark.read.parquet(os.path.join(parts, f"in_{p}")).write.parquet(os.path.join(landing_dir, f"part={p}"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing_dir)
        streams.CurrentOrderState(spark, root).start(stream)
    got = sorted(map(tuple, streams.CurrentOrderState(spark, root).current().collect()))
    assert got == want


def test_daily_order_counts_match_brute_force(spark, tables_dir):
    first = {}
    for m in _typed(spark, tables_dir):
        if _counts(m) and (m.order_id not in first or _position(m) < _position(first[m.order_id])):
            first[m.order_id] = m
    import datetime as dt
    import decimal
    want = {}
    for m in first.values():
        day = m.order_ts.astimezone(dt.timezone.utc).date() if m.order_ts.tzinfo else m.order_ts.date()
        deadline = dt.datetime.combine(day + dt.timedelta(days=3), dt.time())
        arrived = m.received_at.replace(tzinfo=None) if m.received_at.tzinfo else m.received_at
        on_time = arrived < deadline
        c = want.setdefault(day, [0, 0, decimal.Decimal("0.00")])
        if on_time:
            c[0] += 1
            c[2] += m.total_amount or 0
        else:
            c[1] += 1
    job = streams.DailyOrderCounts(spark, tempfile.mkdtemp(prefix="daily-"))
    job.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    got = {r.order_date: [r.orders_count, r.late_orders, r.amount] for r in job.counts().collect()}
    assert got == want


def test_feed_ingest_appends_each_new_order_once(spark, tables_dir):
    landed_c = read_table(spark, tables_dir, "landed_customers")
    tagged = cleaning.tag_customers(read_table(spark, tables_dir, "raw_customers"), landed_c)
    parents = {r.customer_id for r in cleaning.parent_keys(tagged, landed_c, "customer_id").collect()}
    stored = {r.order_id for r in read_table(spark, tables_dir, "landed_orders").select("order_id").collect()}
    first = {}
    for m in _typed(spark, tables_dir):
        ok = (m._valid and m.status in ALLOWED_STATUSES and m.customer_id in parents
              and m.order_id is not None and m.order_ts is not None)
        if ok and (m.order_id not in first or _position(m) < _position(first[m.order_id])):
            first[m.order_id] = m
    want = {k: (v.status, v.total_amount) for k, v in first.items() if k not in stored}
    keys = spark.createDataFrame([(k,) for k in parents], "customer_id bigint")
    ingest = streams.FeedIngest(spark, tempfile.mkdtemp(prefix="ingest-"), keys,
                                read_table(spark, tables_dir, "landed_orders"))
    ingest.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    got = {r.order_id: (r.status, r.total_amount) for r in ingest.appended().collect()}
    assert got == want
    quarantined = spark.read.parquet(os.path.join(ingest.root, "quarantine")).count()
    assert quarantined == malformed_lines(read_table(spark, tables_dir, "order_feed")).count()
    # A second start with the same checkpoint finds nothing new.
    ingest.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    assert ingest.appended().count() == len(want)


def test_order_state_quarantines_malformed_lines_once(spark, data_root):
    tables_dir = tables_folder(data_root, "sf0.001")
    state = streams.CurrentOrderState(spark, tempfile.mkdtemp(prefix="state-quarantine-"))
    for _ in range(2):
        state.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    want = malformed_lines(spark.read.parquet(os.path.join(tables_dir, "order_feed.parquet"))).collect()
    assert sorted(map(tuple, state.quarantined().collect())) == sorted(map(tuple, want)) and want


def test_feed_ingest_does_not_depend_on_file_order(spark, data_root):
    """Files that arrive newest first, with a restart after each, give the same orders."""
    tables_dir = tables_folder(data_root, "sf0.001")
    feed = read_table(spark, tables_dir, "order_feed")
    keys = read_table(spark, tables_dir, "landed_customers").select("customer_id").distinct()
    stored = read_table(spark, tables_dir, "landed_orders").filter("order_id % 2 = 0")
    once = streams.FeedIngest(spark, tempfile.mkdtemp(prefix="ingest-"), keys, stored)
    once.start(streams.feed_stream(spark, os.path.join(tables_dir, "order_feed.parquet")))
    want = sorted(map(tuple, once.appended().collect()), key=repr)

    parts, arrivals, root = _split_feed(spark, tables_dir, 3), tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="ingest-")
    for p in (3, 1, 2):
        spark.read.parquet(os.path.join(parts, f"in_{p}")).write.parquet(os.path.join(arrivals, f"part={p}"))
        stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        streams.FeedIngest(spark, root, keys, stored).start(stream)
    late = streams.FeedIngest(spark, root, keys, stored)
    assert sorted(map(tuple, late.appended().collect()), key=repr) == want and want
    assert late.quarantined().count() == once.quarantined().count() > 0

    store = LandingStore(spark, landing=f"feed_{uuid.uuid4().hex[:8]}")
    store.create()
    for gained in (want, []):
        assert sorted(map(tuple, late.append_to(store).collect()), key=repr) == gained
        assert sorted(map(tuple, store.table("orders").collect()), key=repr) == want


def test_feed_adds_its_orders_to_the_landing_table_once(spark, data_root):
    tables_dir = tables_folder(data_root, "sf0.001")
    store = LandingStore(spark, landing=f"feed_{uuid.uuid4().hex[:8]}")
    store.create()
    customers, root = read_table(spark, tables_dir, "raw_customers"), tempfile.mkdtemp(prefix="ingest-")
    gained = [sorted(map(tuple, streams.ingest_feed(store, streams.stored_feed(spark, tables_dir), customers, root).collect()), key=repr)
              for _ in range(2)]
    assert gained[0] == sorted(map(tuple, store.table("orders").collect()), key=repr) and gained[0]
    assert gained[1] == []
