"""Line reports, status periods and root causes on hand-made rows."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from decimal import Decimal as D

import pytest

from dockyard.plans import feed_reports, root_causes
from dockyard.session import fresh_dir
from dockyard.sources.files import MalformedLine

FEED = "file_name string, line_number bigint, received_at timestamp, line string"


def _at(hour):
    return datetime(2024, 5, 1, hour, tzinfo=timezone.utc)


def _message(order_id, status):
    # Order messages made up for the test.
    return f'{{"order_id": {order_id}, "order_ts": "2024-05-01T00:00:00Z", "status": "{status}"}}'


def test_status_periods(spark):
    feed = spark.createDataFrame([
        ("b", 1, _at(3), _message(1, "placed")), ("a", 2, _at(1), _message(1, "placed")), ("a", 3, _at(1), _message(1, "PLACED ")),
        ("a", 4, _at(2), _message(1, "shipped")), ("a", 5, _at(2), _message(1, "lost")), ("a", 6, _at(4), _message(2, "refunded")),
        ("a", 7, _at(5), "{"), ("a", 8, _at(5), "")], FEED)
    got = [(r.order_id, r.period_no, r.status, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.messages)
           for r in feed_reports.order_status_history(feed).orderBy("order_id", "period_no").collect()]
    assert got == [(1, 1, "placed", 1, 2, 2), (1, 2, "shipped", 2, 3, 1), (1, 3, "placed", 3, None, 1), (2, 1, "refunded", 4, None, 1)]


def test_line_report_keeps_every_line(spark):
    feed = spark.createDataFrame([
        ("a", 9, _at(1), "{} x"), ("a", 4, _at(1), " [1]"), ("a", 2, _at(1), '{"a": 1, "a": 2}'), ("a", 3, _at(1), "  "),
        ("b", 1, _at(1), ""), ("c", 1, _at(1), "{}"), ("c", 1, _at(1), "{}"), ("d", 1, _at(1), None)], FEED)
    path = fresh_dir(spark, f"lines-{uuid.uuid4().hex}")
    got = sorted(map(tuple, feed_reports.ingest_lines(feed, path).collect()))
    assert got == [("a", 1, 2, 4, " [1]"), ("b", 0, 0, None, None), ("c", 2, 0, None, None), ("d", 0, 0, None, None)]
    assert sorted(map(tuple, spark.read.parquet(path).filter("NOT valid").select("file_name", "line_number", "line").collect())) == [
        ("a", 4, " [1]"), ("a", 9, "{} x")]
    strict = fresh_dir(spark, "strict-lines")
    with pytest.raises(MalformedLine, match=r"a, line 4 .*: +\[1\]"):
        feed_reports.ingest_lines(feed, strict, strict=True)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(strict)


def test_root_causes(spark):
    customers = spark.createDataFrame([((1,), "invalid_email"), ((1,), "duplicate_email"), ((None,), "not_null:customer_id")],
                                      "_raw struct<customer_id: bigint>, _reason string")
    orders = spark.createDataFrame([((10, 1), "missing_customer"), ((11, 9), "missing_customer"), ((12, 1), "invalid_status"),
                                    ((13, None), "missing_customer")], "_raw struct<order_id: bigint, customer_id: bigint>, _reason string")
    lines = spark.createDataFrame([
        ((10, "2", "-5.00"), "missing_order"), ((10, "0", "5.00"), "missing_order"), ((12, "1", "3.00"), "missing_order"),
        ((12, "0", "3.00"), "nonpositive_quantity"), ((99, "1", None), "missing_order")],
        "_raw struct<order_id: bigint, quantity: string, unit_price: string>, _reason string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in root_causes.reject_root_causes(customers, orders, lines).collect()}
    assert got == {
        ("customers", "invalid_email"): (1, 0, 0, D("0.00")), ("customers", "duplicate_email"): (1, 1, 2, D("10.00")),
        ("customers", "not_null:customer_id"): (1, 0, 0, D("0.00")), ("orders", "missing_customer"): (0, 2, 0, D("0.00")),
        ("orders", "invalid_status"): (0, 1, 1, D("3.00")), ("order_items", "nonpositive_quantity"): (0, 0, 1, D("0.00")),
        ("order_items", "missing_order"): (0, 0, 1, D("0.00"))}
