"""Language of texts: profiles by plain counting, held-out accuracy, odd tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from dockyard.llm import language
from dockyard.llm.slabs import flat_bytes
from tests.llm.tables import SCHEMA

# Made-up languages; those that share two endings stand for close relatives.
ENDINGS = {"en": ["ing", "th", "ed", "ly"], "de": ["ung", "th", "ed", "keit"], "fr": ["eau", "oir", "elle", "ais"], "es": ["ción", "oir", "elle", "ado"]}


def _text(rng, lang, words):
    return " ".join(rng.choice("bdklmprst") + rng.choice("aeiou") + rng.choice(ENDINGS[lang]) for _ in range(words))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(rows)], SCHEMA)


def test_profiles_match_plain_counts(monkeypatch):
    texts = ["Hello, World", "", None, "a", "12 - 3", "été  là", "ab ab ab " * 30]
    monkeypatch.setattr(language, "TEXTS", 3)
    for piece in (7, 64, 1 << 20):
        monkeypatch.setattr(language, "PIECE", piece)
        got = language.profiles(*flat_bytes(pa.array(texts)))
        for text, row in zip(texts, got, strict=True):
            data = re.sub(rb"[\x00-\x60\x7b-\x7f]", b" ", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
            grams = Counter(data[i:i + n] for n in (2, 3) for i in range(len(data) - n + 1) if data[i:i + 2] != b"  ")
            want = np.zeros(language.GRAMS)
            for gram, n in grams.items():
                want[int.from_bytes(gram, "little") * 0x9E3779B1 % 2**32 >> 20] += n
            assert np.allclose(row, np.sqrt(want / max(1, want.sum())), atol=1e-6)


def test_unseen_texts_of_close_languages(spark):
    rng = random.Random(3)
    rows = [(_text(rng, lang, rng.randint(8, 60)), lang) for lang in rng.choices(list(ENDINGS), [8, 2, 2, 1], k=900)]
    model = language.fit_languages(_documents(spark, rows[:600]), sample_docs=300)
    assert {f: m["classes"] for f, m in model["languages"].items()} == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    got = {r.doc_id: r for r in language.predict_languages(_documents(spark, rows), model, ["doc_id"]).collect()}
    assert len(got) == 900 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].lang_pred == rows[i][1] for i in range(600, 900)]) > 0.97


def test_very_long_text(spark):
    rng = random.Random(4)
    rows = [(_text(rng, lang, 50), lang) for lang in ENDINGS for _ in range(20)] + [(_text(rng, "es", 400_000), None)]
    docs = _documents(spark, rows)
    assert language.predict_languages(docs, language.fit_languages(docs), ["doc_id"]).filter("doc_id = 80").first().lang_pred == "es"


def test_odd_tables(spark):
    texts = [None, "", "123 !?", "the thing", "the thing", "žluť", "日本語"]
    odd = _documents(spark, [(t, None) for t in texts]).selectExpr("*", "7 AS score", "'x' AS letters", "2 AS mark")
    assert language.fit_languages(odd) is None
    assert {(r.lang_pred, r.score) for r in language.predict_languages(odd, None, ["doc_id"]).collect()} == {("und", 0.0)}
    one = language.fit_languages(_documents(spark, [("the thing", "en"), (None, "fr"), ("?", "de")]))
    got = language.predict_languages(odd, one, ["doc_id", "score"]).select("doc_id", "lang_pred").collect()
    assert dict(got) == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en", 5: "en", 6: "en"}
    assert language.predict_languages(_documents(spark, []), one, ["doc_id"]).count() == 0
