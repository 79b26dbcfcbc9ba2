"""Corrections of stored orders on hand-made rows."""

from __future__ import annotations

from decimal import Decimal as D

from dockyard.plans.corrections import correct_stored_orders
from dockyard.session import fresh_dir


def test_only_undisputed_values_replace_stored_ones(spark):
    stored = spark.createDataFrame([(1, "placed", "x"), (2, "placed", "y"), (3, "shipped", None), (4, None, "z")],
                                   "order_id bigint, status string, currency string")
    items = spark.createDataFrame([(1, 1, "A", 2, D("5.00")), (1, 2, "B", 1, D("1.00")), (2, 1, "C", 1, D("4.00"))],
                                  "order_id bigint, line_no int, sku string, quantity int, unit_price decimal(12,2)")
    orders = spark.createDataFrame([(1, "Shipped "), (1, "shipped"), (1, "lost"), (2, "shipped"), (2, "refunded"), (3, "shipped"),
                                    (9, "placed"), (9, "shipped"), (None, "placed")], "order_id bigint, status string")
    lines = spark.createDataFrame([
        (1, 1, "A", "3.0", "-5.00"), (1, 1, "A", "3", "5"), (1, 1, "A", "0", "9"), (1, 2, "B", "2", "1"), (1, 2, "B", "3", "1"),
        (2, 1, None, "7", "1"), (2, 1, "D", "1", "4.00"), (2, 5, "D", "1", "4.00")],
        "order_id bigint, line_no int, sku string, quantity string, unit_price string")
    path = fresh_dir(spark, "corrections")
    got = sorted(map(tuple, correct_stored_orders(orders, lines, stored, items, path).collect()))
    assert got == [(1, "placed", "shipped", 1, D("11.00"), D("16.00")), (2, "placed", "placed", 1, D("4.00"), D("4.00"))]
    after = [spark.read.parquet(f"{path}/{t}") for t in ("orders", "order_items")]
    assert sorted(map(tuple, after[0].collect())) == [(1, "shipped", "x"), (2, "placed", "y"), (3, "shipped", None), (4, None, "z")]
    assert sorted(map(tuple, after[1].collect())) == [(1, 1, "A", 3, D("5.00")), (1, 2, "B", 1, D("1.00")), (2, 1, "D", 1, D("4.00"))]
    assert spark.read.parquet(f"{path}/review").groupBy("table_name").count().orderBy("table_name").collect() == [
        ("order_items", 2), ("orders", 2)]
    assert correct_stored_orders(orders, lines, *after, fresh_dir(spark, "corrections")).count() == 0
