"""Shared passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from dockyard.llm.decontaminate import mark_passages
from tests.llm.tables import documents, prose


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def _plain(texts, items, window=10):
    out = {}
    for n, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for name, item in items:
            own = _words(item)
            span = min(window, len(own))
            for i in range(len(own) - span + 1 if own else 0):
                for j in range(len(words) - span + 1):
                    if words[j:j + span] == own[i:i + span]:
                        hit.update(range(j, j + span))
                        found.add(str(name))
        out[n] = (len(words), len(hit), sorted(found))
    return out


def _check(spark, texts, items, **options):
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = mark_passages(spark, documents(spark, texts), benchmark, **options).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == _plain(texts, items)
    assert all(r.n_hit == sum(b - a for a, b in r.hit_runs) for r in got)
    return sum(r.n_hit > 0 for r in got)


def test_matches_plain_search(spark):
    rng = random.Random(2)
    items = [(n, prose(rng, rng.randint(10, 40))) for n in range(30)]
    items += [(100, "Short one"), (101, "just-nine words, are in this item: no more"), (102, None), (103, "--"), (7, items[3][1]),
              (104, " ".join(["la"] * 14))]
    texts = [None, "", "la " * 30, "short ONE", "a short, one", "word"]
    for _ in range(80):
        words = prose(rng, rng.randint(5, 60)).split()
        for _, item in rng.sample(items, 2):
            own = (item or "").split()
            a = rng.randint(0, max(0, len(own) - 9))
            at = rng.randint(0, len(words))
            words[at:at] = [rng.choice([w, w.upper() if w.isascii() else w, w + ","]) for w in own[a:a + rng.randint(8, 14)]]
        texts.append(" ".join(words))
    assert _check(spark, texts, items) > 30
    assert _check(spark, texts, items, slice_bytes=900) > 30


def test_odd_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(None, "one two three")], "item_id bigint, text string")
    docs = documents(spark, ["one two three", None], ids=[None, None]).selectExpr("*", "1 AS n_hit", "2 AS name")
    assert [r.n_hit for r in mark_passages(spark, docs, none).collect()] == [0, 0]
    assert sorted((r.n_hit, r.item_ids, r.name) for r in mark_passages(spark, docs, some).collect()) == [(0, [], 2), (3, [], 2)]
    assert mark_passages(spark, documents(spark, []), some).count() == 0
