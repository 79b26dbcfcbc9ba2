"""Orders that arrive later, and the lines that waited for them."""

from __future__ import annotations

import uuid
from decimal import Decimal as D

from dockyard.plans import landing
from dockyard.plans.retry import load_orders_and_retry_lines

ORDER = "order_id bigint, customer_id bigint, order_ts string, status string, total_amount string, currency string"
LINE = "order_id bigint, line_no int, sku string, quantity string, unit_price string, category string"


def _orders(spark, *rows):
    return spark.createDataFrame([(i, c, ts, status, "1.00", "ZAR") for i, c, ts, status in rows], ORDER)


def test_waiting_lines_follow_their_order(spark):
    name = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{name}", reporting=f"structured_{name}")
    customers = spark.createDataFrame([(1, "a@shop.example", "A", "2023-01-01", "ZA", "true")],
                                      "customer_id bigint, email string, full_name string, signup_date string, country_code string, is_active string")
    lines = spark.createDataFrame([
        (10, 1, "A", "1", "2.00", None), (20, 1, "B", "2", "-3.00", "x"), (20, 2, "B", "1", "n/a", None), (20, 3, "C", "1", "1.00", None),
        (20, 3, "C", "5", "1.00", None), (30, 1, "D", "0", "1.00", None), (40, 1, "E", "1", "1.00", None), (None, 1, "F", "1", "1.00", None)], LINE)
    landing.load_deliveries(store, customers, _orders(spark, (10, 1, "2024-01-01", "placed")), lines, publish=False)
    later = _orders(spark, (10, 1, "2024-01-02", "shipped"), (20, 1, "2024-01-03", "Complete"), (21, 1, "2024-01-03", "placed"),
                    (40, 9, "2024-01-03", "placed"), (50, 1, "soon", "placed"))

    got = {r.order_id: (r.customer_id, r.status, r.recovered_lines, r.recovered_revenue) for r in load_orders_and_retry_lines(store, later).collect()}
    assert got == {20: (1, "placed", 1, D("6.00")), 21: (1, "placed", 0, D("0.00"))}

    def state():
        return [sorted(map(tuple, store.table(t).collect()), key=repr) for t in ("orders", "order_items", "rejects")]

    orders, items, rejects = state()
    assert [r[0] for r in orders] == [10, 20, 21] and [r[:2] for r in items] == [(10, 1), (20, 1)]
    assert sorted((t, reason) for t, reason, *_ in rejects) == [
        ("order_items", "duplicate_key:order_id,line_no"), ("order_items", "duplicate_key:order_id,line_no"), ("order_items", "missing_order"),
        ("order_items", "missing_order"), ("order_items", "nonpositive_quantity"), ("order_items", "not_null:unit_price"),
        ("orders", "duplicate_key:order_id"), ("orders", "missing_customer"), ("orders", "not_null:order_ts")]
    assert load_orders_and_retry_lines(store, later).count() == 0
    assert state() == [orders, items, rejects]


def test_rejects_of_a_delivery_can_become_none(spark):
    name = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{name}", reporting=f"structured_{name}")
    store.create()
    some = spark.createDataFrame([("orders", "x", "{}")], "table_name string, reason string, raw_json string")
    for delivery, rows in (("one", some), ("two", some), ("one", some.limit(0))):
        store.replace_rejects(delivery, rows)
    assert [r.delivery for r in store.table("rejects").collect()] == ["two"]
    store.create()
    assert store.table("rejects").count() == 1
