"""Landing store: creation, loads, re-runnable loads, views and stored metrics."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dockyard.plans import cleaning, landing, quality, reports
from dockyard.plans.specs import LANDING_TABLES
from dockyard.sources.tables import read_table


def _store(spark, tables_dir=None):
    suffix = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{suffix}", reporting=f"structured_{suffix}")
    store.create()
    if tables_dir:
        for spec in LANDING_TABLES:
            read_table(spark, tables_dir, f"landed_{spec.name}").select(
                *[F.col(c.name).cast(c.data_type) for c in spec.columns]).write.insertInto(store.name(spec.name))
    return store


def _raw(spark, tables_dir):
    return [read_table(spark, tables_dir, t) for t in ("raw_customers", "raw_orders", "raw_order_items")]


def _contents(store):
    return {spec.name: sorted(map(tuple, store.table(spec.name).collect()), key=repr) for spec in LANDING_TABLES}


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_create_is_idempotent(spark, tables_dir):
    store = _store(spark, tables_dir)
    before = store.table("orders").count()
    store.create()
    assert store.table("orders").count() == before > 0
    assert store.declared_columns().count() == 18


def test_load_appends_clean_rows_and_rejects_the_rest(spark, tables_dir):
    store = _store(spark, tables_dir)
    stored_before = {s.name: store.table(s.name).count() for s in LANDING_TABLES}
    result = landing.load_deliveries(store, *_raw(spark, tables_dir))
    summary = {r.table_name: r for r in result.summary.collect()}
    for spec in LANDING_TABLES:
        s = summary[spec.name]
        assert s.input_rows == s.loaded_rows + s.rejected_rows
        assert store.table(spec.name).count() == stored_before[spec.name] + s.loaded_rows
    rejects = store.table(landing.REJECTS_TABLE)
    assert rejects.count() == sum(s.rejected_rows for s in summary.values())
    audit = {r.constraint_name: r.violations for r in
             quality.audit_landing({s.name: store.table(s.name) for s in LANDING_TABLES}).collect()}
    assert all(v == 0 for v in audit.values()), audit
    sample = rejects.filter(F.col("table_name") == "orders").first()
    assert set(json.loads(sample.raw_json)) == {"order_id", "customer_id", "order_ts", "status",
                                                "total_amount", "currency"}


def test_views_follow_the_tables(spark, tables_dir):
    store = _store(spark, tables_dir)
    counts = {r.view_name: r.row_count for r in landing.publish_report_views(store).collect()}
    assert counts["sku_revenue"] == reports.sku_revenue(store.table("order_items"), store.table("orders")).count()
    landing.load_deliveries(store, *_raw(spark, tables_dir), publish=False)
    view = spark.table(store.report_name("sku_revenue"))
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, reports.sku_revenue(
        store.table("order_items"), store.table("orders")).collect()))


def test_skip_mode_is_rerunnable_and_restartable(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    full = _store(spark, tables_dir)
    first = {r.table_name: r for r in landing.load_deliveries(full, *raw, stored_key_action="skip").summary.collect()}
    for r in first.values():
        assert r.loaded_rows + r.skipped_rows + r.rejected_rows == {
            "customers": raw[0], "orders": raw[1], "order_items": raw[2]}[r.table_name].count()
    once = _contents(full)
    second = landing.load_deliveries(full, *raw, stored_key_action="skip", publish=False).summary.collect()
    assert all(r.loaded_rows == 0 for r in second)
    assert _contents(full) == once

    # A run stopped after writing customers, then repeated, ends the same.
    partial = _store(spark, tables_dir)
    tagged = cleaning.tag_all(raw[0], raw[1], raw[2], partial.table("customers"), partial.table("orders"),
                              partial.table("order_items"),
                              materialize=landing.materializer(spark, "partial"), stored_key_action="skip")
    partial.append("customers", cleaning.landing_rows(tagged.customers, cleaning.CUSTOMERS))
    landing.load_deliveries(partial, *raw, stored_key_action="skip", publish=False)
    assert _contents(partial) == once


def test_daily_metrics_refresh_rewrites_only_touched_dates(spark, tables_dir):
    store = _store(spark, tables_dir)
    landing.write_daily_metrics(store)
    before = {r.date: tuple(r) for r in spark.table(store.report_name(landing.METRICS_TABLE)).collect()}
    result = landing.load_deliveries(store, *_raw(spark, tables_dir), publish=False)
    changed = {r.date: r for r in landing.refresh_daily_metrics(
        store, result.loaded["orders"], result.loaded["order_items"]).collect()}
    after = spark.table(store.report_name(landing.METRICS_TABLE)).select(
        "date", "orders_count", "total_revenue", "average_order_value")
    want = reports.daily_metrics(store.table("orders"), store.table("order_items"))
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, want.collect()))
    for r in want.collect():
        if r.date in changed:
            assert tuple(changed[r.date]) == tuple(r)
        else:
            assert r.date in before


CUSTOMERS = "customer_id bigint, email string, full_name string, signup_date string, country_code string, is_active string"
ORDERS = "order_id bigint, customer_id bigint, order_ts string, status string, total_amount string, currency string"
ITEMS = "order_id bigint, line_no int, sku string, quantity string, unit_price string, category string"


def _delivery(spark, customers, orders=(), items=()):
    return [spark.createDataFrame(list(rows), schema) for rows, schema in ((customers, CUSTOMERS), (orders, ORDERS), (items, ITEMS))]


def _customer(customer_id, email):
    return customer_id, email, None, "2024-01-01", None, None


def test_only_faultless_rows_are_skipped(spark):
    store = _store(spark)
    landing.load_deliveries(store, *_delivery(spark, [_customer(1, "a@one.example"), _customer(2, "b@one.example"), _customer(3, "c@one.example")]), publish=False)
    # 1 is sent again, 2 with the address of 3, 3 twice under its number, and 4 is new.
    again = _delivery(spark, [_customer(1, "a@one.example"), _customer(2, "c@one.example"), _customer(3, "d@one.example"), _customer(3, "e@one.example"),
                              _customer(4, "f@one.example")], [(9, 1, "2024-01-02", "placed", None, None)])
    seen = []
    for _ in range(2):
        summary = {r.table_name: tuple(r)[1:] for r in landing.load_deliveries(store, *again, stored_key_action="skip", publish=False).summary.collect()}
        rejects = sorted(map(tuple, store.table(landing.REJECTS_TABLE).collect()))
        seen.append((summary["customers"], _contents(store), rejects))
    assert seen[0][0] == (1, 1, 3) and seen[1][0] == (0, 2, 3)
    assert seen[0][1:] == seen[1][1:]
    assert sorted(r[1] for r in seen[0][2]) == ["duplicate_key:customer_id"] * 2 + ["duplicate_key:email"] + ["not_null:order_ts"] * (len(seen[0][2]) - 3)


@pytest.mark.parametrize("fault", ["unique:customer_id", "unique:email", "reference:customer_id", "check:email_lowercase"])
def test_failed_check_writes_nothing(spark, monkeypatch, fault):
    """A row that slipped through cleaning stops the load before anything is written."""
    store = _store(spark)
    landing.load_deliveries(store, *_delivery(spark, [_customer(1, "a@one.example")]), publish=False)
    before = _contents(store)
    clean = cleaning.landing_rows

    def leaky(tagged, spec):
        rows = clean(tagged, spec)
        if spec.name == "customers" and not fault.startswith("reference"):
            change = {"unique:customer_id": {"customer_id": F.lit(1)}, "unique:email": {"email": F.lit("a@one.example")},
                      "check:email_lowercase": {"email": F.upper("email")}}[fault]
            rows = rows.withColumns(change)
        elif spec.name == "orders" and fault.startswith("reference"):
            rows = rows.withColumn("customer_id", F.lit(77))
        return rows.select(*[F.col(c.name).cast(c.data_type) for c in spec.columns])

    monkeypatch.setattr(cleaning, "landing_rows", leaky)
    more = _delivery(spark, [_customer(2, "b@one.example"), _customer(5, "e")], [(9, 1, "2024-01-02T00:00:00Z", "placed", None, None)])
    with pytest.raises(landing.ConstraintViolation, match=fault):
        landing.load_deliveries(store, *more, publish=False)
    assert _contents(store) == before and store.table(landing.REJECTS_TABLE).count() == 0
