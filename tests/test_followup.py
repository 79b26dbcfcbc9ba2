"""Follow-up reports on hand-made rows, and cohorts against their SQL."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal as D

from dockyard.plans import followup
from tests.compare import assert_same_rows
from tests.conftest import tables_folder

LINES = "order_id bigint, line_no int, sku string, quantity string, unit_price string, category string"
STORED = "order_id bigint, line_no int, sku string, quantity int, unit_price decimal(12,2), category string"
ORDERS = "order_id bigint, order_ts string"


def test_late_line_corrections(spark):
    stored = spark.createDataFrame([(1, 1, "A", 2, D("5.00"), None), (1, 2, "B", 1, D("3.00"), None)], STORED)
    delivered = spark.createDataFrame([
        (1, 1, "A", "2.0", "-5.00", None), (1, 1, "a ", "3", "5.00", "x"), (1, 1, "a ", "3", "5.00", "y"), (1, 2, "B", "1", "4.00", None),
        (1, 2, "B", "0", "4.00", None), (1, 2, None, "1", "4.00", None), (1, None, "B", "1", "4.00", None), (2, 1, "B", "9", "4.00", None)], LINES)
    got = sorted(map(tuple, followup.late_line_corrections(delivered, stored).collect()))
    assert got == [(1, 1, "A", "a ", 2, 3, D("5.00"), D("5.00"), 2), (1, 2, "B", "B", 1, 1, D("3.00"), D("4.00"), 1)]


def test_feed_delivery_reconciliation(spark):
    # Order messages made up for the test.
    feed = spark.createDataFrame([(x,) for x in (
        '{"order_id": "12.0", "order_ts": "2024-05-02T01:00:00+02:00"}', '{"order_id": 12, "order_ts": null}', '{"order_id": 13}',
        '{"order_id": "x"}', '{"order_id": 14,}', '{"order_id": 15, "order_ts": "2024-05-03T00:00:00Z"}')], "line string")
    raw = spark.createDataFrame([(12, "2024-05-02T00:00:00Z"), (16, "n/a"), (None, "2024-05-02T00:00:00Z")], ORDERS)
    stored = spark.createDataFrame([(17, datetime(2024, 5, 1, 12, tzinfo=timezone.utc))], "order_id bigint, order_ts timestamp")
    got = {r.order_date: tuple(r)[1:] for r in followup.feed_delivery_reconciliation(feed, [raw, raw], stored).collect()}
    assert got == {date(2024, 5, 1): (1, 0, 1), date(2024, 5, 3): (0, 1, 0), None: (0, 1, 1)}


def test_customer_retention_cohorts(spark, data_root):
    folder = tables_folder(data_root, "sf0.001")
    assert_same_rows(followup.customer_retention_cohorts_job(spark, folder), folder, followup.CUSTOMER_RETENTION_COHORTS_SQL)
