"""Removed bytes against a plain table of all strings."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dockyard.llm import repeated_text, seen_twice
from dockyard.llm.repeated_text import remove_repeats
from tests.llm.tables import documents, prose


def _plain(rows, length):
    seen, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at:at + length], (i, at)) != (i, at):
                gone[at:at + length] = b"\1" * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), runs)
    return out


@pytest.mark.parametrize(("length", "rows", "spread_from"), [(100, 20_000, 200_000), (50, 40, 200_000), (100, 6, 200_000), (100, 40, 3)])
def test_matches_plain_table(spark, monkeypatch, length, rows, spread_from):
    monkeypatch.setattr(repeated_text, "ROWS", rows)
    monkeypatch.setattr(seen_twice, "COUNTED", 1)
    rng = random.Random(length)
    shared = [prose(rng, 40) for _ in range(6)]
    texts = [None, "", "ab" * 300, "ab" * 80, "x" * 400, "é" * 120, "x" * 99, "y" * 100, "y" * 100]
    for _ in range(120):
        parts = [prose(rng, rng.randint(1, 50)) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 3)):
            own = rng.choice(shared)
            a = rng.randint(0, 60)
            parts.insert(rng.randint(0, len(parts)), own[a:a + rng.randint(90, 180)])
        texts.append("".join(parts))
    texts += [texts[20], texts[21][:150] + "edit" + texts[21][150:]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = documents(spark, texts, ids=order).repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, length=length, filter_bits=1 << 18, spread_from=spread_from).collect()}
    assert got == _plain(list(zip(order, texts, strict=True)), length)
    assert sum(x[3] for x in got.values()) > 60


def test_odd_tables(spark):
    assert remove_repeats(documents(spark, []), filter_bits=1 << 16).count() == 0
    text = prose(random.Random(1), 40)
    docs = documents(spark, [text, text, text, text + "!", None], ids=[4, 4, None, 9, None]).selectExpr("*", "1 AS cuts", "2 AS sign")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs, filter_bits=1 << 16).collect())
    size = len(text.encode())
    assert got == [(0, 0), (0, size), (4, 0), (4, 0), (9, size)]


def _rows_of_one_passage(count: int):
    """A bucket as tasks receive it: ``count`` documents end one shared passage and go on with words of their own."""
    rng = np.random.default_rng(5)
    bodies = rng.integers(97, 123, (count, 168), dtype=np.uint8)
    bodies[:, :120] = bodies[0, :120]
    ids, zeros = np.arange(count), np.zeros(count, np.int64)
    ends = pa.py_buffer(np.arange(count + 1, dtype=np.int32) * 168)
    column = pa.Array.from_buffers(pa.binary(), count, [None, ends, pa.py_buffer(bodies.ravel())])
    table = pa.Table.from_batches([repeated_text._found(zeros + 7, ids, ids, zeros, (zeros + 68).astype(np.int32), column, zeros)])
    return table.to_batches(max_chunksize=10_000)


def test_memory_of_a_widely_shared_passage():
    count = 150_000
    batches = _rows_of_one_passage(count)
    tracemalloc.start()
    cut = sum(x.num_rows for x in repeated_text._compare(100)(batches))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cut >= count - 1
    assert peak < 900 << 20
