"""Groups of close vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from dockyard.llm import near_vectors
from dockyard.llm.near_vectors import encode, likely_pairs, near_vector_groups, rotation

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _vectors(seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for base in rng.standard_normal((150, 32)):
        for noise in rng.choice([0, 0.03, 0.05, 0.08], rng.integers(1, 6)):
            rows.append((base / np.linalg.norm(base) + noise * rng.standard_normal(32)).astype(np.float32))
    return rows


@pytest.mark.parametrize("chunk", [5, 8192])
def test_matches_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_vectors, "CHUNK", chunk)
    rows = _vectors()
    unit = np.array(rows, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, True)
    low = np.arange(len(rows))
    for _ in range(len(rows)):
        low = np.where(close, low[None, :], len(rows)).min(axis=1)
    table = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(rows)], SCHEMA)
    got = {r.vec_id: r for r in near_vector_groups(table, probes=20).collect()}
    found = sum(r.n_links for r in got.values()) / (close.sum() - len(rows))
    assert 0.97 <= found <= 1
    assert np.mean([got[i].component_id == low[i] for i in range(len(rows))]) > 0.97
    assert all(got[i].n_links <= close[i].sum() - 1 and got[i].kept == (got[i].component_id == i) for i in got)


def test_large_group_of_near_copies(spark):
    """A third of all vectors are near copies of one; the default number of probes finds their links."""
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((6000, 64))
    rows[::3] = rows[0] + rng.uniform(0.1, 0.28, (2000, 1)) * rng.standard_normal((2000, 64))
    rows = rows.astype(np.float32)
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], SCHEMA)
    got = {r.vec_id: r for r in near_vector_groups(table).collect()}
    assert sum(r.n_links for r in got.values()) >= 0.999 * close.sum()
    assert all(got[i].n_links <= close[i] for i in got)
    assert {got[i].component_id for i in range(0, 6000, 3)} == {0}


def test_bounds_hold():
    rng = np.random.default_rng(2)
    unit = rng.standard_normal((300, 48))
    unit[150:] = unit[:150] + 0.3 * unit[150:]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turn = rotation(48)
    codes, fit = encode(unit, turn)
    a, b = likely_pairs(unit @ turn, codes, fit, 0.9)
    assert {(x, y) for x, y in zip(*np.nonzero(unit @ unit.T >= 0.9), strict=True)} <= set(zip(a, b, strict=True))
    assert len(a) < 0.1 * len(unit) ** 2


def test_odd_tables(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [1.0, 2.0], 1), (5, [1.0, 2.0], None),
            (None, [1.0, 2.0], 1), (7, [2.0, 4.0], 1), (8, [1.0, 2.0, 3.0], 1), (9, [float("inf"), 1.0], 1), (10, [], 1),
            (11, [2.0, 4.0, 6.1], 1), (12, [1.0, 2.0, 3.0, 4.0], 1), (13, [1.0, 2.0, 3.0, 4.0], 1)]
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (5, 2, 5, True), (5, 2, 5, True),
                   (7, 2, 5, False), (8, 1, 8, True), (9, 0, 9, True), (10, 0, 10, True), (11, 1, 8, False), (12, 1, 12, True), (13, 1, 12, False)]
