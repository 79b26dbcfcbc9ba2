"""Physical plans of the main jobs: no Python evaluation, no cartesian products,
no window without a partition key, and scans that read only the columns used."""

from __future__ import annotations

import os
import re
import uuid

import pytest

from dockyard.operators import checks
from dockyard.operators.keys import mentioned_keys
from dockyard.plans import cleaning, landing, quality, reports
from dockyard.session import session_conf
from dockyard.sources.tables import read_table

JOBS = {
    "clean_order_items": cleaning.clean_order_items_job,
    "sku_revenue": reports.sku_revenue_job,
    "top_10_customers_lifetime_spend": reports.top_10_customers_lifetime_spend_job,
    "daily_metrics": reports.daily_metrics_job,
    "duplicate_customers_by_email": quality.duplicate_customers_by_email_job,
    "orders_missing_customers": quality.orders_missing_customers_job,
    "check_primary_key": quality.check_primary_key_job,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    assert not re.search(r"Window \[.*\], \[\], ", plan), name


def test_report_scans_are_pruned(spark, data_root):
    plan = _plan(reports.sku_revenue_job(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("category" not in s and "currency" not in s for s in schemas), schemas
    assert "PushedFilters" in plan


@pytest.mark.parametrize("job", [cleaning.clean_orders_job, cleaning.clean_order_items_job])
def test_clean_rows_are_never_joined_back_to_their_delivery(spark, data_root, job):
    """Rules are decided on the rows themselves: joins are on business keys only,
    and delivered values stay in the scan."""
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not any("_rid#" in line for line in joins), joins
    assert not any("_raw#" in line for line in plan.splitlines() if "Relation" not in line), plan


def test_rejected_rows_are_never_joined_back_to_their_delivery(spark, data_root):
    """Delivered orders and lines meet what is wrong with their keys in one join."""
    tagged = cleaning.tag_delivery_set(spark, os.path.join(data_root, "sf0.001"))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for name in ("orders", "order_items"):
            plan = tagged.rejected(name)._jdf.queryExecution().optimizedPlan().toString()
            joins = [line for line in plan.splitlines() if "Join " in line]
            assert joins and not any("_rid#" in line for line in joins), joins


def test_stored_keys_stay_in_place(spark, data_root):
    """Checking a delivery against landing tables never moves or groups the stored rows."""
    name = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{name}", reporting=f"structured_{name}")
    store.create()
    tables_dir = os.path.join(data_root, "sf0.001")
    for table in ("customers", "orders", "order_items"):
        store.append(table, read_table(spark, tables_dir, f"landed_{table}"))
    orders = cleaning.typed_orders(read_table(spark, tables_dir, "raw_orders"))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        for delivered, column, table in ((orders, "order_id", "orders"), (orders.withColumnRenamed("_customer_id", "customer_id"), "customer_id", "customers")):
            plan = _plan(mentioned_keys(store.table(table), [column], delivered))
            stored_side = plan[:plan.index(f"landing_{name}")].splitlines()
            depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in stored_side]
            above = [line for i, line in enumerate(stored_side) if depth[i] < min(depth[i + 1:] or [999])]
            assert any("SortMergeJoin" in line for line in above) and not any("Exchange" in line for line in above), plan
            assert "Bucketed: true" in plan


def test_key_checks_use_more_tasks_the_more_keys_there_are(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 10)
    batch = spark.createDataFrame([(i % 150, None if i == 7 else 1) for i in range(200)], "order_id bigint, line_no int")
    stored = spark.createDataFrame([(140, 1), (140, 1), (999, 1)], batch.schema)
    found = checks.repeated_or_stored_keys(batch, ["order_id", "line_no"], stored)
    assert _plan(found).count(", 20), REPARTITION_BY_NUM") == 2
    assert {(r.order_id, r.batch_rows, r.stored) for r in found.collect()} == {(i, 2, False) for i in range(50) if i != 7} | {(140, 1, True)}


def test_staged_rows_meet_stored_rows_in_place(spark):
    name = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{name}", reporting=f"structured_{name}")
    store.create()
    staged = store.stage("orders", spark.range(20).withColumnRenamed("id", "order_id"))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Exchange" not in _plan(staged.join(store.table("orders"), "order_id", "left_anti"))
    assert staged.count() == 20
    assert [t.name for t in spark.catalog.listTables(f"landing_{name}") if t.name.startswith("staged")] == []


def test_new_line_keys_are_checked_in_place(spark):
    name = uuid.uuid4().hex[:8]
    store = landing.LandingStore(spark, landing=f"landing_{name}", reporting=f"structured_{name}")
    store.create()

    def lines(keys):
        return spark.createDataFrame([(*key, "A-1", 1, None, None, None) for key in keys],
                                     f"{cleaning.ORDER_ITEMS.ddl_columns().replace(' NOT NULL', '')}, _reason string")
    store.append("order_items", lines([(1, 1), (2, 1), (3, 3)]))
    judged = store.stage("order_items", lines([(1, 1), (1, 2), (2, 2), (4, 1), (4, 1), (4, 2), (None, 1), (None, 1)]))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = landing.clashing_keys(cleaning.landing_rows(judged, cleaning.ORDER_ITEMS), store.table("order_items"), ["order_id", "line_no"])
        assert "Exchange" not in _plan(found)
        assert sorted(map(tuple, found.collect())) == [(1, 1), (4, 1)]


def test_customers_are_moved_once(spark, data_root):
    """Delivered customers go to their number; nothing is joined to them by row id."""
    tables_dir = os.path.join(data_root, "sf0.001")
    typed = cleaning.work_copies(spark)(cleaning.typed_customers(read_table(spark, tables_dir, "raw_customers")), "customers_typed")
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        plan = _plan(cleaning.judge_customers(typed, read_table(spark, tables_dir, "landed_customers")))
    assert len(re.findall(r"Exchange hashpartitioning\(_place", plan)) == 1
    assert not re.search(r"(Exchange hashpartitioning|Join) ?[\[(]+_rid", plan), plan


def test_orders_and_lines_are_judged_without_a_copy_of_the_delivery(spark, data_root):
    stored, keep = [], cleaning.work_copies(spark)

    def noted(df, name):
        stored.append(name)
        return keep(df, name)
    tagged = cleaning.tag_delivery_set(spark, os.path.join(data_root, "sf0.001"), noted, cleaning.PARENTS, keep_rejects=False)
    assert len(tagged.items()) == 3
    assert stored == ["customers_typed", "customers", "customer_keys", "orders", "order_keys"]
