"""Verdicts against a plain look through all entries."""

from __future__ import annotations

import random
from datetime import date, timedelta

from dockyard.llm.url_lists import judge_captures

CAPTURES, ENTRIES = "id bigint, url string, fetched_on date", "host string, blocked boolean, listed_on date"
DAY = date(2024, 1, 1)


def test_matches_plain_search(spark):
    rng = random.Random(9)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "com", "x.org", "y.x.org"]
    entries = [(rng.choice(hosts), rng.random() < 0.6, DAY + timedelta(rng.randrange(60))) for _ in range(40)]
    captures = [(i, f"https://{rng.choice(hosts + ['ba.com', 'z.net'])}:8080/p?q=a.com", DAY + timedelta(rng.randrange(70))) for i in range(400)]
    got = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    for r in got:
        parts, want = r.host.split("."), (False, None, None)
        for k in range(len(parts)):
            rule = ".".join(parts[k:])
            active = [(d, b) for h, b, d in entries if h == rule and d <= r.fetched_on]
            if active:
                want = (max(active)[1], rule, max(active)[0])
                break
        assert (r.blocked, r.rule, r.listed_on) == want
    assert len(got) == 400 and 50 < sum(r.blocked for r in got) < 350


def test_odd_tables(spark):
    captures = spark.createDataFrame([(1, None, DAY), (2, "no url", DAY), (3, "http://U@A.com./", None), (4, "HTTP://u@A.com.", DAY), (4, "HTTP://u@A.com.", DAY)],
                                     CAPTURES).selectExpr("*", "'old' AS rule", "5 AS valid_to")
    entries = spark.createDataFrame([(None, True, DAY), ("a.com", None, DAY), ("A.com.", True, DAY), ("a.com", False, DAY), ("a.com", True, None)], ENTRIES)
    got = sorted((r.id, r.blocked, r.rule, r.valid_to) for r in judge_captures(captures, entries).collect())
    assert got == [(1, False, None, 5), (2, False, None, 5), (3, False, None, 5), (4, True, "a.com", 5), (4, True, "a.com", 5)]
    assert not any(r.blocked for r in judge_captures(captures, entries.limit(0)).collect())
    assert judge_captures(captures.limit(0), entries).count() == 0
