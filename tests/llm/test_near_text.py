"""Fingerprints and groups against a plain version over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from dockyard.llm import near_text
from tests.llm.tables import documents, prose


def _plain_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints, radius=4):
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and low[a] < low[b]:
                    low[b], changed = low[a], True
    return low


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "One two", "ONE TWO three"]
    for _ in range(25):
        base = prose(rng, rng.randint(30, 900)).split()
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    got = near_text.near_text_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == _plain_groups(prints)


def test_bit_sliced_comparison():
    rng = np.random.default_rng(3)
    marks = rng.integers(0, 2**64, 40, dtype=np.uint64)
    noisy = [m ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for m in marks for k in (0, 1, 3, 4, 5, 6, 40)]
    marks = np.array(noisy, dtype=np.uint64)
    for radius in (0, 3, 4, 7):
        a, b = near_text.close_pairs(marks, marks, radius)
        want = np.nonzero(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= radius)
        assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*(x.tolist() for x in want), strict=True))


@pytest.mark.parametrize("chunk", [3, 4096])
def test_large_groups_are_cut_up(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_text, "CHUNK", chunk)
    chain = [(1 << (2 * k)) - 1 for k in range(14)]
    marks = spark.createDataFrame([(i, x) for i, x in enumerate(chain)], "node bigint, fingerprint bigint")
    from dockyard.llm.graph import components
    got = components(near_text.close_links(marks, 4, 6), "a", "b").collect()
    assert {r.node: r.component for r in got} == dict.fromkeys(range(14), 0)


def test_odd_tables(spark):
    assert near_text.near_text_groups(documents(spark, [])).count() == 0
    got = near_text.near_text_groups(documents(spark, ["a b c"] * 4, ids=[5, None, 3, 3]).selectExpr("*", "1 AS fingerprint")).collect()
    assert len(got) == 4 and {r.component_id for r in got} == {3}
