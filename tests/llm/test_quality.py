"""The byte network: held-out accuracy, long texts in pieces, odd tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dockyard.llm import quality
from dockyard.llm.slabs import flat_bytes
from tests.llm.tables import documents, prose


def _sample(n, seed):
    rng, texts, labels = random.Random(seed), [], []
    for i in range(n):
        text = prose(rng, rng.randint(20, 80))
        bad = i % 3 == 0
        if bad:
            text = " ".join([prose(rng, 1)] * 40) if i % 2 else text.replace(" ", " ## ")
        texts.append(text)
        labels.append(float(not bad))
    return texts, np.array(labels)


def test_tells_unseen_texts_apart(spark):
    texts, labels = _sample(900, 1)
    docs = documents(spark, texts)
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels) if i < 700], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, marks)).collect()}
    right = [(scores[i] >= 0.5) == bool(labels[i]) for i in range(700, 900)]
    assert np.mean(right) > 0.95


def test_text_over_the_budget_is_passed_over_alone(spark, monkeypatch):
    texts, labels = _sample(60, 3)
    first = documents(spark, texts).orderBy(F.xxhash64("doc_id")).first().doc_id
    texts[first] = "long " * 20_000
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)], "doc_id bigint, quality int")
    monkeypatch.setattr(quality, "train", lambda chosen, _: chosen)
    assert quality.fit_quality(documents(spark, texts), marks, sample_bytes=90_000) == [x for i, x in enumerate(texts) if i != first]


def test_pieces_give_the_same_scores(monkeypatch):
    texts, _ = _sample(40, 2)
    flat = flat_bytes(pa.array([*texts, None, "", " ".join(texts)]))
    net = quality.new_network()
    whole = quality.score_texts(net, *flat)
    for piece in (1, 7, 64):
        monkeypatch.setattr(quality, "PIECE", piece)
        assert np.allclose(quality.score_texts(net, *flat), whole, atol=1e-5)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    odd = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id bigint, quality int")
    docs = documents(spark, [None, "", "x", "x"], ids=[1, 2, None, 2]).selectExpr("*", "'a' AS score", "1 AS size")
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()] == [0.5] * 4
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, quality.fit_quality(docs, odd)).collect())
    assert quality.score_quality(documents(spark, []), quality.new_network()).count() == 0
