"""Targets by plain resharing, and what the mix takes against them."""

from __future__ import annotations

import random

import pytest

from dockyard.llm.mixing import mix_sources
from tests.llm.tables import documents, prose


def _plain_targets(sizes, weights=(3, 1, 2), share=1.5, limit=2.0):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > limit * sizes[s]}
        for s in full or open_:
            target[s] = limit * sizes[s] if full else unit * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    names = ["b", "a", "é", "Z", None, "tiny"]
    rows = [(rng.choices(names, [50, 9, 9, 9, 9, 1])[0], prose(rng, rng.randint(0, 40))) for _ in range(3000)]
    docs = documents(spark, [t for _, t in rows], sources=[s for s, _ in rows])
    got = mix_sources(docs).collect()
    sizes = dict.fromkeys(names, 0)
    for s, t in rows:
        sizes[s] += len(t.split())
    want = _plain_targets(sizes)
    taken = dict.fromkeys(names, 0)
    for r in got:
        source, text = rows[r.doc_id]
        assert (r.size, r.source_size) == (len(text.split()), sizes[source])
        assert r.target == pytest.approx(want[source]) and r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 40 for s in names)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_odd_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    docs = documents(spark, [None, "", "a b", "a b"], ids=[1, None, 7, 7], sources=[None, "x", "y", "y"]).selectExpr("*", "5 AS size", "6 AS mark")
    got = {(r.doc_id, r.size, r.taken) for r in mix_sources(docs).collect()}
    assert {x[:2] for x in got} == {(1, 0), (None, 0), (7, 2)} and len(got) == 3
