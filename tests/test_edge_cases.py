"""Edge cases of the rules, on small frames built here (all rows made up for the test)."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from dockyard.operators import tagging
from dockyard.plans import cleaning, quality, reports
from dockyard.plans.specs import CUSTOMERS, ORDER_ITEMS, ORDERS
from tests.conftest import tables_folder

D = decimal.Decimal
CUSTOMER_SCHEMA = ("customer_id bigint, email string, full_name string, signup_date string, "
                   "country_code string, is_active string")
ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_ts string, status string, total_amount string, "
                "currency string")
ITEM_SCHEMA = "order_id bigint, line_no int, sku string, quantity string, unit_price string, category string"


def _reasons(tagged, key="customer_id"):
    rows = [(r[0], r[1]) for r in tagged.select(F.col(f"{tagging.RAW}.{key}"), tagging.REASON).collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))


def test_earliest_signup_wins_and_ties_go_to_lowest_id(spark):
    rows = [(7, "a@x.org", "A", "2024-01-02", "ZA", "true"), (5, "A@X.org ", "B", "2024-01-02", "ZA", "true"),
            (9, "a@x.org", "C", None, "ZA", "true"), (3, "a@x.org", "D", "2024-01-03", "ZA", "true")]
    tagged = cleaning.tag_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    assert _reasons(tagged) == [(3, "duplicate_email"), (5, None), (7, "duplicate_email"), (9, "duplicate_email")]


def test_null_emails_are_invalid_not_duplicates(spark):
    rows = [(1, None, "A", "2024-01-01", None, None), (2, None, "B", "2024-01-01", None, None),
            (3, "", "C", "2024-01-01", None, None), (4, "", "D", "2024-01-01", None, None)]
    tagged = cleaning.tag_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    assert _reasons(tagged) == [(1, "invalid_email"), (2, "invalid_email"), (3, "invalid_email"),
                                (4, "duplicate_email")]


def test_customer_type_rules_in_order(spark):
    rows = [(1, "a@x.org", "A", "2024-01-01", "ZAF", "true"), (2, "b@x.org", "B", "2024-01-01", "Z", "true"),
            (3, "c@x.org", "C", "2024-01-01", "NA", "maybe"), (None, "d@x.org", "D", "2024-01-01", "", ""),
            (5, "e@x.org", "E", "2024-02-30", "ZA", "on"), (6, "f@x.org", "F", "2024-01-01", "", "off"),
            (6, "g@x.org", "G", "2024-01-01", "BW", "1")]
    tagged = cleaning.tag_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    assert _reasons(tagged) == [(None, "not_null:customer_id"), (1, "bad_type:country_code"),
                                (2, "bad_type:country_code"), (3, "bad_type:is_active"),
                                (5, "not_null:signup_date"), (6, "duplicate_key:customer_id"),
                                (6, "duplicate_key:customer_id")]


def test_stored_keys_and_emails_conflict(spark):
    stored = spark.createDataFrame([(1, "a@x.org")], "customer_id bigint, email string")
    rows = [(1, "z@x.org", "A", "2024-01-01", None, None), (2, "A@x.org", "B", "2024-01-01", None, None)]
    tagged = cleaning.tag_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), stored)
    assert _reasons(tagged) == [(1, "duplicate_key:customer_id"), (2, "duplicate_key:email")]
    skipped = cleaning.tag_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA), stored, stored_key_action="skip")
    assert _reasons(skipped) == [(1, cleaning.SKIPPED), (2, "duplicate_key:email")]


def test_parent_split_rejects_null_keys_and_never_fans_out(spark):
    parents = spark.createDataFrame([(1,), (1,), (2,)], "customer_id bigint")
    keys = cleaning.parent_keys(tagging.start(parents).withColumn("customer_id", F.col("customer_id")), None,
                                "customer_id")
    orders = spark.createDataFrame([(10, 1, "2024-01-01", "placed", "1.00", "ZAR"),
                                    (11, None, "2024-01-01", "placed", "1.00", "ZAR"),
                                    (12, 3, "2024-01-01", "placed", "1.00", "ZAR")], ORDER_SCHEMA)
    tagged = cleaning.tag_orders(orders, keys)
    assert tagged.count() == 3
    assert _reasons(tagged, "order_id") == [(10, None), (11, "missing_customer"), (12, "missing_customer")]
    empty = spark.createDataFrame([], "customer_id bigint")
    assert {r for _, r in _reasons(cleaning.tag_orders(orders, empty), "order_id")} == {"missing_customer"}


def test_order_and_item_rules(spark):
    keys = spark.createDataFrame([(1,)], "customer_id bigint")
    orders = spark.createDataFrame([
        (10, 1, "2024-01-01", " Complete ", "1,234.56", "ZAR"), (11, 1, "2024-01-01", "on_hold", "1", "ZAR"),
        (12, 1, "12:00:00", "placed", "1", "ZAR"), (None, 1, "2024-01-01", "placed", "1", "ZAR"),
        (13, 1, "2024-01-01", "placed", "1", "ZAR"), (13, 1, "2024-01-01", "placed", "1", "ZAR")], ORDER_SCHEMA)
    tagged = cleaning.tag_orders(orders, keys)
    assert _reasons(tagged, "order_id") == [(None, "not_null:order_id"), (10, None), (11, "invalid_status"),
                                            (12, "not_null:order_ts"), (13, "duplicate_key:order_id"),
                                            (13, "duplicate_key:order_id")]
    clean = cleaning.landing_rows(tagged, ORDERS).first()
    assert clean.status == "placed" and clean.total_amount is None
    order_keys = spark.createDataFrame([(10,)], "order_id bigint")
    items = spark.createDataFrame([
        (10, 1, "S", "2.0", "-5", None), (10, 2, "S", "2.5", "1", None), (10, 3, "S", "two", "1", None),
        (10, 4, None, "1", "1", None), (10, 5, "S", "1", None, None), (99, 1, "S", "1", "1", None),
        (10, 6, "S", "1", "1.005", None)], ITEM_SCHEMA)
    it = cleaning.tag_order_items(items, order_keys)
    got = sorted((r[0], r[1]) for r in it.select(F.col(f"{tagging.RAW}.line_no"), tagging.REASON)
                 .filter(F.col(f"{tagging.RAW}.order_id") == 10).collect())
    assert got == [(1, None), (2, "nonpositive_quantity"), (3, "nonpositive_quantity"), (4, "not_null:sku"),
                   (5, "not_null:unit_price"), (6, None)]
    prices = {r.line_no: (r.quantity, r.unit_price) for r in cleaning.landing_rows(it, ORDER_ITEMS).collect()}
    assert prices == {1: (2, D("5.00")), 6: (1, D("1.01"))}


def test_check_expression_null_passes(spark):
    customers = spark.createDataFrame([(1, None), (2, "A@x")], "customer_id bigint, email string")
    orders = spark.createDataFrame([(1, None), (2, "Placed")], "order_id bigint, status string")
    items = spark.createDataFrame([(1, "two", None), (2, "0", "-1")], "order_id bigint, quantity string, unit_price string")
    got = {r.check_name: r.violations for r in quality.check_expression_violations(customers, orders, items).collect()}
    assert got == {"email_lowercase": 1, "status_allowed": 1, "quantity_positive": 1, "unit_price_nonnegative": 1}


def test_top_k_ties_broken_by_key(spark):
    customers = spark.createDataFrame([(i, f"c{i}@x.org", None) for i in range(12)],
                                      "customer_id bigint, email string, full_name string")
    orders = spark.createDataFrame([(100 + i, i, "placed") for i in range(12)] + [(200, 0, "placed")],
                                   "order_id bigint, customer_id int, status string")
    items = spark.createDataFrame([(100 + i, 1, "S", 1, D("10.00")) for i in range(12)],
                                  "order_id bigint, line_no int, sku string, quantity int, unit_price decimal(12,2)")
    top = [r.customer_id for r in reports.top_customers_lifetime_spend(customers, orders, items).collect()]
    assert top == list(range(10))
    per = {r.customer_id: r.orders_count for r in reports.customer_lifetime_spend(customers, orders, items).collect()}
    assert per[0] == 1


def test_results_do_not_depend_on_row_order_or_partitioning(spark, data_root):
    folder = tables_folder(data_root, "odd")
    import os
    raw = spark.read.parquet(os.path.join(folder, "raw_customers.parquet"))
    stored = spark.read.parquet(os.path.join(folder, "landed_customers.parquet"))
    once = sorted(map(tuple, cleaning.landing_rows(cleaning.tag_customers(raw, stored), CUSTOMERS).collect()), key=repr)
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    again = sorted(map(tuple, cleaning.landing_rows(
        cleaning.tag_customers(shuffled.cache(), stored),
        CUSTOMERS).collect()), key=repr)
    assert once == again


@pytest.mark.parametrize("zone", ["Pacific/Auckland", "America/Los_Angeles"])
def test_reports_ignore_session_zone(spark, data_root, zone):
    import os
    folder = os.path.join(data_root, "sf0.001")
    orders = spark.read.parquet(os.path.join(folder, "landed_orders.parquet"))
    items = spark.read.parquet(os.path.join(folder, "landed_order_items.parquet"))
    want = sorted(map(tuple, reports.daily_metrics(orders, items).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(map(tuple, reports.daily_metrics(orders, items).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_empty_delivery_is_a_no_op(spark):
    tagged = cleaning.tag_all(spark.createDataFrame([], CUSTOMER_SCHEMA), spark.createDataFrame([], ORDER_SCHEMA),
                              spark.createDataFrame([], ITEM_SCHEMA))
    assert all(frame.count() == 0 for _, frame in tagged.items())


def test_reordered_columns_bind_by_name(spark):
    rows = [("2024-01-01", "a@x.org", 1, "A", "ZA", "true")]
    df = spark.createDataFrame(rows, "signup_date string, email string, customer_id bigint, full_name string, "
                                     "country_code string, is_active string")
    out = cleaning.landing_rows(cleaning.tag_customers(df), CUSTOMERS).first()
    assert (out.customer_id, out.email, out.country_code) == (1, "a@x.org", "ZA")
