"""A small delivery worked out by hand: files to landing tables to reports.

All rows are made up for this test. Each rejected row shows another fault.
"""

from __future__ import annotations

import decimal
import os
import tempfile
import uuid

import pytest

from dockyard.operators import tagging
from dockyard.plans import cleaning, landing, reports
from dockyard.sources import files
from dockyard.sources.feed import ORDER_FIELDS

CUSTOMERS_CSV = """customer_id,email,full_name,signup_date,country_code,is_active
71,mira@harbor.example,Mira Holt,2023-05-02,PT,yes
72, OTTO@Harbor.Example,Otto Lind,2023-05-03,NO,1
73,otto@harbor.example,Otto L.,2023-06-01,NO,true
74,kai-without-sign,Kai,2023-05-05,,on
75,lena@harbor.example,"Lena, Jr.",2023-02-30,SE,true
76,pia@harbor.example,Pia,2023/07/09,,off
"""


def _order(order_id, customer_id, order_ts, status, total="0.00"):
    return (f'{{"order_id": {order_id}, "customer_id": {customer_id}, "order_ts": "{order_ts}", '
            f'"status": "{status}", "total_amount": {total}, "currency": "EUR"}}\n')


ORDERS_JSONL = "".join([
    _order(501, 71, "2023-08-01T23:30:00-02:00", "Placed ", "30.00"),
    _order(502, 72, "2023-08-02 10:00:00", "processing", "25.00"),
    _order(503, 73, "2023-08-02T11:00:00Z", "placed"),
    _order(504, 76, "2023-08-03T00:15:00+05:30", "cancelled"),
    _order(505, 72, "2023-08-04T08:00:00Z", "refunded", "16.00"),
    _order(506, 76, "2023-08-04T09:00:00Z", "lost"),
    _order(507, 71, "soon", "shipped"),
    _order(508, 76, "2023-08-05T12:00:00.250Z", "SHIPPED", "24.00"),
])

ITEMS_CSV = """order_id,line_no,sku,quantity,unit_price,category
501,1,TENT-2,1,20.00,Camp
501,2,PEG-10,4,2.50,Camp
502,1,PEG-10,10,-2.50,Camp
503,1,MUG-1,1,8.00,Kitchen
504,1,TENT-2,1,20.00,Camp
505,1,MUG-1,2,8.00,Kitchen
506,1,MUG-1,1,8.00,Kitchen
508,1,MUG-1,3,8.00,Kitchen
508,2,ROPE-5,0,5.00,Camp
508,3,ROPE-5,1,5.00,Camp
508,3,ROPE-5,2,5.00,Camp
"""

D = decimal.Decimal


@pytest.fixture(scope="module")
def sample(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    paths = {"customers": os.path.join(folder, "customers.csv"), "orders": os.path.join(folder, "orders.jsonl"),
             "order_items": os.path.join(folder, "order_items.csv")}
    for name, text in (("customers", CUSTOMERS_CSV), ("orders", ORDERS_JSONL), ("order_items", ITEMS_CSV)):
        with open(paths[name], "w") as f:
            f.write(text)
    return files.ingest_manifest(spark, paths, {"orders": ORDER_FIELDS})


@pytest.fixture(scope="module")
def tagged(sample):
    return cleaning.tag_all(sample["customers"], sample["orders"], sample["order_items"])


def _reasons(frame, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[tagging.REASON]
            for r in frame.select(*[f"{tagging.RAW}.{k}" for k in key], tagging.REASON).collect()}


def test_customer_outcomes(tagged):
    reasons = {int(k): v for k, v in _reasons(tagged.customers, ["customer_id"]).items()}
    assert reasons == {71: None, 72: None, 73: "duplicate_email", 74: "invalid_email", 75: "not_null:signup_date", 76: None}
    rows = {r.customer_id: r for r in cleaning.landing_rows(tagged.customers, cleaning.CUSTOMERS).collect()}
    assert rows[72].email == "otto@harbor.example" and rows[76].signup_date.isoformat() == "2023-07-09"
    assert rows[76].is_active is False and rows[71].is_active is True


def test_order_outcomes_cascade(tagged):
    reasons = {int(k): v for k, v in _reasons(tagged.orders, ["order_id"]).items() if v}
    assert reasons == {503: "missing_customer", 506: "invalid_status", 507: "not_null:order_ts"}
    rows = {r.order_id: r for r in cleaning.landing_rows(tagged.orders, cleaning.ORDERS).collect()}
    assert rows[502].status == "shipped" and rows[501].status == "placed"
    assert rows[501].order_ts.isoformat().startswith("2023-08-02T01:30")


def test_item_outcomes(tagged):
    reasons = {(int(o), int(n)): r for (o, n), r in _reasons(tagged.order_items, ["order_id", "line_no"]).items() if r}
    assert reasons == {(503, 1): "missing_order", (506, 1): "missing_order", (508, 2): "nonpositive_quantity",
                       (508, 3): "duplicate_key:order_id,line_no"}


def test_load_and_reports(spark, tagged, sample):
    suffix = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{suffix}", reporting=f"structured_{suffix}")
    result = landing.load_deliveries(store, sample["customers"], sample["orders"], sample["order_items"])
    summary = {r.table_name: (r.input_rows, r.loaded_rows, r.rejected_rows) for r in result.summary.collect()}
    assert summary == {"customers": (6, 3, 3), "orders": (8, 5, 3), "order_items": (11, 6, 5)}

    def report(name):
        return [tuple(r) for r in spark.table(store.report_name(name)).collect()]

    assert report("top_10_customers_lifetime_spend") == [
        (71, "mira@harbor.example", "Mira Holt", D("30.00"), 1), (72, "otto@harbor.example", "Otto Lind", D("25.00"), 1),
        (76, "pia@harbor.example", "Pia", D("24.00"), 1)]
    assert report("top_10_skus") == [("PEG-10", 14, D("35.00")), ("MUG-1", 3, D("24.00")), ("TENT-2", 1, D("20.00"))]
    assert sorted(report("sku_revenue")) == [("MUG-1", 5, D("40.00")), ("PEG-10", 14, D("35.00")), ("TENT-2", 1, D("20.00"))]
    assert report("duplicate_customers_by_email") == report("orders_missing_customers") == []

    daily = {r.date.isoformat(): (r.orders_count, r.total_revenue, r.average_order_value)
             for r in reports.daily_metrics(store.table("orders"), store.table("order_items")).collect()}
    assert daily == {"2023-08-02": (2, D("55.00"), D("27.50")), "2023-08-05": (1, D("24.00"), D("24.00"))}

    again = landing.load_deliveries(store, sample["customers"], sample["orders"], sample["order_items"],
                                    publish=False)
    assert all(r.loaded_rows == 0 for r in again.summary.collect())
    assert store.table("customers").count() == 3


def test_run_pipeline_from_manifest(spark, tmp_path):
    paths = {"customers": os.path.join(tmp_path, "customers.csv"), "orders": os.path.join(tmp_path, "orders.jsonl"),
             "order_items": os.path.join(tmp_path, "order_items.csv")}
    for name, text in (("customers", CUSTOMERS_CSV), ("orders", ORDERS_JSONL), ("order_items", ITEMS_CSV)):
        with open(paths[name], "w") as f:
            f.write(text)
    suffix = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{suffix}", reporting=f"structured_{suffix}")
    result = landing.run_pipeline(spark, paths, store)
    assert {r.table_name: r.rows_read for r in result.rows_read.collect()} == \
        {"customers": 6, "orders": 8, "order_items": 11}
    assert {r.table_name: r.loaded_rows for r in result.load.summary.collect()} == \
        {"customers": 3, "orders": 5, "order_items": 6}
