"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dockyard.functions import parse_utc_timestamp, utc_date, utc_month
from dockyard.plans import reports
from dockyard.sources.feed import parse_lines
from dockyard.sources.tables import read_table
from tests.conftest import tables_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return tables_folder(data_root, request.param)


def _within_rank(values, reported, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - reported) < 1e-9]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_distinct_customers_within_five_percent(spark, tables_dir):
    orders = read_table(spark, tables_dir, "landed_orders")
    exact = {r.month: (r.n, r.d) for r in orders.groupBy(utc_month("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")).collect()}
    got = reports.approx_distinct_customers_per_month(orders).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.month]
        assert r.orders_count == n and abs(r.distinct_customers - d) <= 0.05 * d


def test_order_value_quantiles_by_rank(spark, tables_dir):
    orders = read_table(spark, tables_dir, "landed_orders").filter(F.col("total_amount").isNotNull())
    values = {}
    for r in orders.select("status", F.col("total_amount").cast("double").alias("v")).collect():
        values.setdefault(r.status, []).append(r.v)
    for r in reports.approx_order_value_quantiles(orders).collect():
        assert r.orders_count == len(values[r.status])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values[r.status], v, q), (r.status, q)


def test_arrival_lag_quantiles_by_rank(spark, tables_dir):
    feed = read_table(spark, tables_dir, "order_feed")
    parsed = parse_lines(feed.select("received_at", "line"), fields=["order_ts"]).filter(F.col("_valid"))
    lags = parsed.select(utc_date("received_at").alias("d"), ((F.unix_micros("received_at") - F.unix_micros(
        parse_utc_timestamp("order_ts"))) / 1e6).alias("lag")).filter(F.col("lag").isNotNull()).collect()
    per_day = {}
    for r in lags:
        per_day.setdefault(r.d, []).append(r.lag)
    got = reports.feed_arrival_lag_quantiles(feed).collect()
    assert len(got) == len(per_day)
    for r in got:
        assert r.messages == len(per_day[r.received_date])
        assert _within_rank(per_day[r.received_date], r.lag_p50_seconds, 0.5)
        assert _within_rank(per_day[r.received_date], r.lag_p95_seconds, 0.95)
