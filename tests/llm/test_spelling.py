"""Spelling variants against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from dockyard.llm import spelling
from dockyard.llm.spelling import count_words, near_words, spelling_forms


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _plain(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if _one_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[word] = (form, n, len(near), -near[0][0] if form else None)
    for word, (form, *rest) in list(out.items()):
        root = word
        while out[root][0] is not None:
            root = out[root][0]
        out[word] = (form, root, *rest)
    return out


def _words(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n bigint")


def test_all_pairs(spark):
    rng, counts = random.Random(8), {}
    for _ in range(120):
        word = "".join(rng.choice("abeé𝒳ñ") for _ in range(rng.randint(1, 9)))
        counts[word] = rng.choice([5, 25, 700, 4000])
        for _ in range(6):
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "é", "zz"]) + word[at + rng.randint(0, 1):]
            counts[word] = rng.choice([1, 5, 7, 30, 150])
    counts.pop("", None)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(_words(spark, counts)).collect()}
    want = _plain(counts)
    assert got == want
    for symbols, block in ((1, 40), (2, 9), (30, 1 << 20)):
        pairs = near_words(_words(spark, counts), symbols, block).groupBy("word").count().collect()
        assert dict(pairs) == {word: near for word, (_, _, _, near, _) in want.items() if near}
    assert max(len(w) for w in counts) > 9 and sum(f[0] is not None for f in got.values()) > 100


def test_generated_keys_cover_exactly_one_edit():
    word = np.array([[1, 2, 2, 5]], np.uint64)
    symbols = range(1, 7)
    w = word[0].tolist()
    near = ({(*w[:i], *w[i + 1:]) for i in range(4)} | {(*w[:i], x, *w[i + 1:]) for i in range(4) for x in symbols}
            | {(*w[:i], x, *w[i:]) for i in range(5) for x in symbols})
    want = {int(spelling.own_keys(np.array([x], np.uint64))[0]) for x in near}
    assert set(spelling.near_keys(word, 6, 0, 5)[0].tolist()) == want


def test_long_chain_very_long_word_and_odd_rows(spark):
    chain = {"aaaaaa" + "b" * k: 5 ** k for k in range(1, 12)}
    long = {"xy" * 2_000: 9, "xy" * 2_000 + "z": 1}
    table = _words(spark, chain | long | {"": 4, None: 3}).selectExpr("*", "1 AS length", "2 AS near_n", "'q' AS form")
    got = {r.word: r for r in spelling_forms(table).collect()}
    assert {got[w].root for w in chain} == {"aaaaaa" + "b" * 11}
    assert got["xy" * 2_000 + "z"].form == "xy" * 2_000 and (got[""].n_near, got[""].root) == (0, "")
    assert None not in got and len(got) == len(chain) + 3
    assert spelling_forms(_words(spark, {}).limit(0)).count() == 0 == near_words(_words(spark, {"a": 1})).count()


def test_counted_words(spark):
    texts = spark.createDataFrame([("Straße straße STRASSE! " * 3,), (None,), ("",), ("short Straße",)], "text string")
    got = {r.word: r.n for r in count_words(texts, "[A-Za-zÀ-ÿ]+", least_count=3).collect()}
    assert got == {"straße": 7, "strasse": 3}
