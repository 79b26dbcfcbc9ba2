"""Merged customers and misspelt emails against plain searches."""

from __future__ import annotations

import os
import random

from dockyard.operators.groups import connected_groups
from dockyard.plans import identities
from dockyard.session import fresh_dir
from tests.conftest import tables_folder

CUSTOMER = "customer_id bigint, email string, signup_date string"


def _plain_groups(links):
    """The smallest member of every group by walking from each member."""
    found = {}
    for start in sorted({m for m, _ in links}):
        todo = [start] if start not in found else []
        while todo:
            member = todo.pop()
            if member not in found:
                found[member] = start
                values = {v for m, v in links if m == member}
                todo += [m for m, v in links if v in values]
    return found


def test_groups_match_a_plain_search(spark):
    rng = random.Random(6)
    links = [(rng.randint(1, 150), f"v{rng.randint(1, 170)}") for _ in range(260)]
    links += [(1000 + i, f"c{i + k}") for i in range(60) for k in (0, 1)] + [(m, "hot") for m in range(2000, 2400)]
    rows = spark.createDataFrame([*links, (None, "hot"), (5000, None), *links[:9]], "m bigint, v string")
    want = {m: g for m, g in _plain_groups(links).items() if sum(g == x for x in _plain_groups(links).values()) > 1}
    assert dict(map(tuple, connected_groups(rows, "m", "v").collect())) == want
    assert connected_groups(rows.limit(0), "m", "v").count() == 0


def test_orders_move_to_the_earliest_signup(spark):
    raw = spark.createDataFrame([
        (1, "A@shop.example ", "2023-05-01"), (2, "a@shop.example", "2023-01-01"), (2, "b@shop.example", None), (3, "b@shop.example", "x"),
        (4, "bad", "2020-01-01"), (5, "BAD", "2020-01-01"), (6, None, None), (None, "a@shop.example", "2001-01-01"), (7, "c@shop.example", None)], CUSTOMER)
    stored = spark.createDataFrame([(8, "c@shop.example", "2024-01-01"), (1, "a@shop.example", "2023-06-01")], CUSTOMER)
    orders = spark.createDataFrame([(10, 1, "x"), (10, 1, "x"), (11, 3, "y"), (12, 7, "z"), (13, None, "n"), (14, 99, "u"), (None, 1, "k"), (15, 2, "w")],
                                   "order_id bigint, customer_id int, note string")
    path = fresh_dir(spark, "merged")
    got = {r[0]: tuple(r)[1:] for r in identities.merge_duplicate_customers([raw, stored], {"raw": orders, "stored": orders.limit(1)}, path).collect()}
    assert got == {1: (2, 3, 1), 2: (2, 3, 0), 3: (2, 3, 1), 4: (4, 1, 0), 5: (5, 1, 0), 6: (6, 1, 0), 7: (8, 2, 1), 8: (8, 2, 0)}
    written = sorted(map(tuple, spark.read.parquet(f"{path}/raw").collect()), key=repr)
    assert written == sorted([(10, 2, "x"), (10, 2, "x"), (11, 2, "y"), (12, 8, "z"), (13, None, "n"), (14, 99, "u"), (None, 2, "k"), (15, 2, "w")], key=repr)


def _one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_all_misspelt_pairs(spark):
    rng = random.Random(2)
    names = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 5))) for _ in range(150)]
    rows = [(i % 70, f" {n.upper() if i % 3 else n}@x.io", None) for i, n in enumerate(names)] + [(None, "z", None), (1, "zz", None), (2, "", None), (3, None, None)]
    got = identities.misspelt_emails([spark.createDataFrame(rows, CUSTOMER)]).collect()
    users = {}
    for i, email, _ in rows:
        users.setdefault((email or "").strip().lower(), set()).add(i)
    users.pop("")
    want = {(a, b): (len(users[a] - {None}), len(users[b] - {None})) for a in users for b in users if a < b and _one_error(a, b)}
    assert {(r.email_1, r.email_2): (r.customers_1, r.customers_2) for r in got} == want and len(got) == len(want) > 100
    assert all(r.valid_1 == ("@x.io" in r.email_1 and r.email_1.isascii()) for r in got)


def test_filed_emails_are_never_broadcast(spark):
    """Each email is filed under as many texts as it has characters, which no size estimate counts."""
    pairs = identities.misspelt_emails([spark.createDataFrame([(1, "ab@x.io", None), (2, "ac@x.io", None)], CUSTOMER)])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan


def test_jobs_on_odd_tables(spark, data_root):
    tables_dir = tables_folder(data_root, "odd")
    merged = identities.merge_duplicate_customers_job(spark, tables_dir).collect()
    ids = {r[0] for t in ("raw_customers", "landed_customers")
           for r in spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")).select("customer_id").collect()} - {None}
    assert sorted(r.customer_id for r in merged) == sorted(ids)
    assert identities.customers_with_misspelt_emails_job(spark, tables_dir).filter("email_1 >= email_2").isEmpty()
