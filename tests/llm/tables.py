"""Small made-up tables for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "sza", "é") for b in ("n", "rt", "s", "lem", "dó", "x")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None) for i, t, s in zip(ids, texts, sources, strict=True)], SCHEMA)
