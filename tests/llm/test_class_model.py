"""Counts and base scores by hand, class scores against them on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockyard.llm import class_model
from dockyard.llm.slabs import flat_bytes
from tests.llm.tables import documents, prose


def _tongues(n, seed=1):
    """Texts in two made-up languages that never mix."""
    rng = random.Random(seed)
    words = {k: [f"{k}{prose(rng, 1)}{i}" for i in range(60)] for k in "ab"}
    return [" ".join(rng.choices(words[k], k=rng.randint(5, 60))) + f" rare{i % 90} once{i}" for i, k in ((i, rng.choice("ab")) for i in range(n))]


@pytest.mark.parametrize("common", [1e-6, 2e-3])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr(class_model, "COMMON_SHARE", common)
    texts = [*_tongues(400), None, "", "A A a É"]
    got = {r.doc_id: r for r in class_model.score_by_classes(documents(spark, texts).repartition(3), F.col("doc_id") % 5 != 0, classes=6).collect()}
    split = [[*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for t in texts]
    counts = Counter(w for i, x in enumerate(split) if i % 5 for w in x)
    total = sum(counts.values())
    for i, own in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base)
    unseen = [got[i] for i in range(0, 400, 5)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_end_of_text_counts_among_few_texts(spark, monkeypatch):
    monkeypatch.setattr(class_model, "COMMON_SHARE", 0.5)
    got = class_model.score_by_classes(documents(spark, ["a b a", "b c", "a"]), F.lit(True), classes=2).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in got} == {0: (4, 4), 1: (3, 3), 2: (2, 2)}
    assert {r.doc_id: r.base_score for r in got}[2] == pytest.approx(2 * math.log10(4 / 14))


def test_probabilities_add_up(spark):
    """After any class, all known words, the end and one unseen word per form make at most one."""
    docs = documents(spark, _tongues(200))
    texts = docs.select("text")
    words = texts.mapInArrow(class_model._word_counts, "word bigint, form int, n bigint").groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n"))
    model = class_model._fit(words, texts, words.agg(F.sum("n")).first()[0], 5)
    real = model.hashes[:-1]
    label, at = class_model._labels(model, real, model.label[:-1])
    inside = np.where(label < class_model.FORMS, np.log10(model.counts[at] + 1.0) - model.room[np.minimum(label, class_model.FORMS - 1)], model.within[label])
    for row in model.moves:
        total = (10 ** (row[model.group[label]] + inside)).sum() + (10 ** (row[:class_model.FORMS] - model.room)).sum()
        assert 0.9 < total <= 1 + 1e-9


def test_words_beyond_the_exchange_join_learned_classes(spark, monkeypatch):
    """Words far below one in 4000 tokens are classed by their neighbours: those of one language stay apart from the other's."""
    monkeypatch.setattr(class_model, "EXCHANGED", 100, raising=False)
    rng = random.Random(5)
    texts = []
    for i in range(3000):
        k = "ab"[i % 2]
        own = [f"{k}{rng.randrange(50)}x" for _ in range(60)]
        own[rng.randrange(1, 59)] = f"{k}{1000 + i // 2 % 50}x"
        texts.append(" ".join(own))
    texts = documents(spark, texts).select("text")
    words = texts.mapInArrow(class_model._word_counts, "word bigint, form int, n bigint").groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n"))
    model = class_model._fit(words, texts, words.agg(F.sum("n")).first()[0], 2)

    def classes(names):
        hashes, form, _ = class_model.tokens(*flat_bytes(pa.array([" ".join(names)])))
        return set(model.group[class_model._labels(model, hashes, form)[0][:-1]].tolist())

    a, b = (classes([f"{k}{1000 + i}x" for i in range(50)]) for k in "ab")
    assert min(a | b) > class_model.FORMS
    assert len(a) == len(b) == 1 and a != b
    assert a == classes([f"a{i}x" for i in range(50)])


def test_exchange_finds_groups():
    rng = np.random.default_rng(1)
    true = rng.integers(0, 3, 30)
    left, right = (x.ravel() for x in np.meshgrid(np.arange(1, 31), np.arange(1, 31)))
    n = np.where((true[left - 1] + 1) % 3 == true[right - 1], 50.0, 1.0)
    group = class_model.exchange(left, right, n, 31, 1, 3)[1:]
    assert len({(a, b) for a, b in zip(true, group, strict=True)}) == 3


def test_odd_tables(spark):
    assert class_model.score_by_classes(documents(spark, []), F.lit(True)).count() == 0
    docs = documents(spark, ["a b", "a b", None], ids=[1, 1, None]).selectExpr("*", "1 AS tokens", "2 AS word")
    got = class_model.score_by_classes(docs, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 3] and all(r.n_known == 0 and r.score < 0 for r in got)
