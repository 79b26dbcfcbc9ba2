"""The hash tree against a plain construction of the same tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockyard.llm.merkle import dataset_manifest, row_digest
from tests.llm.tables import documents

FIELDS = ["doc_id", "source", "text"]


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _climb(nodes):
    """The root of ``nodes``, and for each of them its siblings on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % 16
            paths[i].append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + 16])))
        nodes = [_hash("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [k // 16 for k in at]
    return nodes[0], paths


def _plain(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(((r[0] is not None, r[0] or 0, _leaf(r)) for r in rows if r[1] == s)) for s in sources]
    climbed = [_climb([x[2] for x in g]) for g in groups]
    root, upper = _climb([c[0] for c in climbed])
    return sorted((repr(i if known else None), leaf, subroot, root, _hash("".join(a + b for a, b in path + above)))
                  for g, (subroot, paths), above in zip(groups, climbed, upper, strict=True)
                  for (known, i, leaf), path in zip(g, paths, strict=True))


def _got(frame):
    return sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in frame.collect())


@pytest.mark.parametrize("block_levels", [0, 1, 3])
def test_same_tree_as_a_plain_build(spark, block_levels):
    sizes = {"b": 700, "a": 17, "é": 1, None: 16, "Z": 258} | {f"s{i}": 1 + i % 3 for i in range(30)}
    names = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 10_007, s, f"text {i}") for i, s in enumerate(names)]
    docs = documents(spark, [r[2] for r in rows], ids=[r[0] for r in rows], sources=names).repartition(5)
    changed = F.col("doc_id") % 3 == 0
    claim = row_digest(["doc_id", "source", F.when(changed, F.upper("text")).otherwise(F.col("text"))])
    found = dataset_manifest(docs, FIELDS, claim=claim, block_levels=block_levels).cache()
    assert _got(found) == _plain(rows)
    assert all(r.verified == (r.doc_id % 3 != 0) == (r.folded_root == r.root) for r in found.collect())


@pytest.mark.parametrize("n", [1, 2, 16, 17])
def test_small_trees(spark, n):
    rows = [(i, "x", "t") for i in range(n)]
    found = dataset_manifest(documents(spark, ["t"] * n, sources=["x"] * n), FIELDS, block_levels=1)
    assert _got(found) == _plain(rows) and found.filter("NOT verified").isEmpty()


def test_odd_tables(spark):
    rows = [(5, None, None), (5, None, None), (None, "", ""), (None, "x", "long " * 300_000), (5, None, "other"), (-2, "x", "-")]
    docs = documents(spark, [r[2] for r in rows], ids=[r[0] for r in rows], sources=[r[1] for r in rows])
    found = dataset_manifest(docs.selectExpr("*", "'q' AS leaf", "3 AS tree", "4 AS place"), FIELDS)
    assert _got(found) == _plain(rows)
    assert dataset_manifest(documents(spark, []), FIELDS).count() == 0
