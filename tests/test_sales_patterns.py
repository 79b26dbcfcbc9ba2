"""Last earlier sales, distinct buyers and SKU sets against plain counts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from dockyard.operators.asof import join_last_earlier
from dockyard.plans import baskets, buyers, cleaning, prices
from dockyard.session import fresh_dir

DAY = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_last_earlier_sale(spark, slice_seconds):
    rng = random.Random(4)
    sales = [(i, rng.choice(["A", "A", "A", "b", "B ", None]), DAY + dt.timedelta(minutes=rng.choice([rng.randint(0, 300), rng.randint(0, 90_000)])), rng.randint(0, 9))
             for i in range(400)] + [(900, "A", None, 1), (901, "new", DAY, 2)]
    rows = spark.createDataFrame(sales, "id int, sku string, sold timestamp, price int")
    history = rows.filter("id % 4 > 0 OR id > 800")
    got = {r.id: r.previous for r in join_last_earlier(rows, history, "sku", "sold", ["price"], ["id"], slice_seconds).collect()}
    assert len(got) == len(sales)
    for i, sku, sold, _ in sales:
        earlier = [(t, k, p) for k, s, t, p in sales if (k % 4 or k > 800) and None not in (sku, t, sold) and s == sku and t < sold]
        assert (got[i] and tuple(got[i])) == (max(earlier) if earlier else None), i


def test_distinct_buyers(spark, data_root):
    rng = random.Random(5)
    orders = [(rng.randint(1, 4000), DAY + dt.timedelta(days=rng.choice([0, 1, 2, 9, 40, 41, 97]), seconds=rng.randint(0, 86399)), rng.choice(["placed", "shipped", "refunded"]))
              for _ in range(20_000)]
    frame = spark.createDataFrame(orders, "customer_id int, order_ts timestamp, status string")
    path = fresh_dir(spark, "buyers")
    early = frame.filter("order_ts < '2024-02-11'")
    buyers.add_to_summaries(early, path)
    before = {r.date: r._metadata.file_name for r in buyers.summaries(spark, path).select("date", "_metadata").collect()}
    buyers.add_to_summaries(frame.filter("order_ts >= '2024-02-10'"), path)
    after = {r.date: r._metadata.file_name for r in buyers.summaries(spark, path).select("date", "_metadata").collect()}
    assert {d for d in after if before.get(d) != after[d]} == {dt.date(2024, 2, 10), dt.date(2024, 2, 11), dt.date(2024, 4, 7)}
    got = buyers.buyers_in_periods(buyers.summaries(spark, path), [1, 3, 7, 30, 90]).collect()
    assert len(got) == 5 * 7
    for r in got:
        want = len({c for c, t, s in orders if s != "refunded" and 0 <= (r.last_date - t.date()).days < r.days})
        assert abs(r.buyers - want) <= 0.05 * want, r
    assert buyers.buyers_in_periods(buyers.summaries(spark, fresh_dir(spark, "buyers")), [2]).count() == 0


def test_sku_sets(spark):
    rng = random.Random(7)
    orders = [(i, rng.choice(["placed", "shipped", "cancelled"])) for i in range(300)]
    held = {i: rng.sample("abcdefgh", rng.randint(0, 3)) + (["x", "y", "z"] if i % 9 == 0 else []) + ([f"rare{k}" for k in range(500)] if i == 7 else []) for i, _ in orders}
    lines = [(i, sku) for i, skus in held.items() for sku in skus for _ in range(rng.randint(1, 2))] + [(999, "a"), (999, "b")]
    got = baskets.skus_bought_together(spark.createDataFrame(orders, "order_id int, status string"), spark.createDataFrame(lines, "order_id int, sku string"), 3, 0.02)
    sold = [set(held[i]) for i, status in orders if status != "cancelled" and held[i]]
    least = max(3, -(-len(sold) // 50))
    common = {s for s, n in Counter(s for b in sold for s in b).items() if n >= least}
    counts = Counter(c for b in sold for k in range(2, 8) for c in combinations(sorted(b & common), k))
    want = {c: n for c, n in counts.items() if n >= least}
    found = {tuple(r.skus): r for r in got.collect()}
    assert {c: r.baskets for c, r in found.items()} == want and max(map(len, want)) > 2
    for skus, r in found.items():
        chance = 1.0
        for sku in skus:
            chance *= sum(sku in b for b in sold) / len(sold)
        assert r.lift == pytest.approx(r.baskets / len(sold) / chance)


def test_sku_sets_are_sought_in_more_tasks_the_more_baskets_there_are(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(baskets, "BASKETS_PER_TASK", 10)
    monkeypatch.setattr(baskets, "FPGrowth", lambda **how: asked.append(how["numPartitions"]) or FPGrowth(**how))
    orders = spark.range(200).selectExpr("id AS order_id", "'placed' AS status")
    lines = orders.selectExpr("order_id", "explode(array('a', 'b', concat('c', order_id % 50))) AS sku")
    found = {tuple(r.skus): r.baskets for r in baskets.skus_bought_together(orders, lines).collect()}
    assert asked == [20]
    assert found[("a", "b")] == 200 and len(found) == 1 + 50 * 3 and found[("a", "b", "c7")] == 4


def test_price_job_has_one_row_per_new_line(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    rows = prices.price_against_last_sale_job(spark, tables_dir).collect()
    assert len(rows) == cleaning.clean_order_items_job(spark, tables_dir).count() == len({(r.order_id, r.line_no) for r in rows})
    assert all(r.previous_order_ts is None or r.previous_order_ts < r.order_ts and r.price_change == r.unit_price - r.previous_price for r in rows)
    assert any(r.previous_price is not None for r in rows)
