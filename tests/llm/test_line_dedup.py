"""Shared lines against a plain count over all texts."""

from __future__ import annotations

import random
from collections import defaultdict

from dockyard.llm.line_dedup import dedup_lines
from tests.llm.tables import documents, prose

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _plain(rows, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_chars:
                holders[_key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(_key(x), ())) < min_docs or i == max(holders[_key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_plain_count(spark):
    rng = random.Random(5)
    shared = [prose(rng, 12) for _ in range(6)] + ["É" * 40, "é" * 39, "x" * 39, "y" * 40]
    texts = []
    for i in range(120):
        lines = [prose(rng, rng.randint(1, 14)) for _ in range(rng.randint(0, 5))]
        for line in rng.sample(shared, rng.randint(0, 4)):
            lines.insert(rng.randint(0, len(lines)), rng.choice([line, f"  {line.upper()}\t", f"{line}\r", line + " "]))
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", shared[0], shared[0] + "\n" + shared[0]]
    got = dedup_lines(spark, documents(spark, texts).repartition(7), filter_bits=1 << 16).collect()
    want = _plain(list(enumerate(texts)))
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in got} == want
    assert sum(r.n_dropped for r in got) > 50


def test_crowded_filter_changes_nothing(spark):
    rng = random.Random(6)
    line = prose(rng, 15)
    docs = documents(spark, [prose(rng, 15) + "\n" + line for _ in range(60)])
    rows = [{(r.doc_id, r.text) for r in dedup_lines(spark, docs, filter_bits=bits).collect()} for bits in (64, 1 << 22)]
    assert rows[0] == rows[1]


def test_odd_tables(spark):
    line = "the same long line that every one of these documents has"
    assert dedup_lines(spark, documents(spark, [])).count() == 0
    docs = documents(spark, [line] * 7 + [None], ids=[1, 1, 2, 3, 4, None, 9, None]).selectExpr("*", "1 AS n_lines", "2 AS key")
    got = sorted(((r.doc_id is None, r.doc_id or 0, r.text, r.key) for r in dedup_lines(spark, docs).collect()), key=str)
    assert [x for x in got if x[2]] == [(False, 9, line, 2)] and len(got) == 8
