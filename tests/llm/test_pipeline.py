"""The corpus pipeline on a small made-up corpus with one document for every stage to catch."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.tables import documents, prose


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(12)
    passage, line = prose(rng, 14), prose(rng, 12)
    texts = [prose(rng, 60) for _ in range(400)]
    for i in range(0, 400, 4):
        texts[i] = texts[i].replace(" ", " ## ")
    for i in range(1, 60, 4):
        texts[i] += "\n" + line
    texts[101] = texts[105] = texts[102]
    texts[103] += " " + passage
    documents(spark, texts, sources=["ab"[i % 2] for i in range(400)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 101 in got and not {102, 103, 105} & set(got)
    assert len({i for i in got if i % 4 == 0}) <= 3 and len(got) >= 290
    assert got[1].size == 60 and got[57].size == 72
    assert got[1].text == texts[1].split("\n")[0] and got[57].text == texts[57] and got[57].source == "b"


def test_mix_of_odd_documents(spark, tmp_path):
    texts = [None, "", "a b c", "a b c", "d e"]
    docs = documents(spark, texts, ids=[1, 2, 3, 3, None], sources=[None, "x", "x", "x", "y"]).selectExpr("*", "'old' AS taken", "'s' AS _source", "'m' AS mark")
    got = corpus_pipeline.mix_by_source(spark, docs, str(tmp_path))
    assert got.columns == ["doc_id", "size", "source_size", "target", "taken", *[c for c in docs.columns if c not in ("doc_id", "taken")]]
    rows = got.collect()
    assert sorted((r.doc_id or 0, r.text, r.size) for r in rows if r.text) == [(0, "d e", 2), (3, "a b c", 3), (3, "a b c", 3)]
    assert len(rows) == 5 and {r["_source"] + r.mark for r in rows} == {"sm"}
    assert len({r.taken for r in rows if r.doc_id == 3}) == 1
    assert corpus_pipeline.mix_by_source(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_columns_named_like_results_stay(spark, tmp_path):
    rng = random.Random(9)
    texts = [None, "", *(prose(rng, 40) for _ in range(4))]
    documents(spark, texts).limit(0).selectExpr("'i' AS item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, texts).selectExpr("*", "'w' AS n_words", "'h' AS n_hit", "'l' AS n_lines", "'d' AS n_dropped", "'q' AS _quality")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_test_passages):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert [tuple(r)[5:] for r in got.collect()] == [("w", "h", "l", "d", "q")] * len(texts)
