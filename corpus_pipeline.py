"""Prepare a training corpus: five stages from raw documents to a weighted mix.

Each stage takes the documents that the one before it kept. ``run`` applies all
of them; a stage can also be run alone on any table with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.decontaminate import mark_passages
from dockyard.llm.line_dedup import dedup_lines
from dockyard.llm.mixing import mix_sources
from dockyard.llm.near_text import near_text_groups
from dockyard.llm.quality import fit_quality, held_out, score_quality
from dockyard.session import write_and_read

LEAST_QUALITY = 0.3
MIXED = ("doc_id", "size", "source_size", "target", "taken")
OWN = ("doc_id", "text", "lang", "source", "n_chars")


def other_columns_kept(stage: Callable) -> Callable:
    """Hand further columns of the documents through ``stage`` unchanged, whatever they are called."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"_given_{i}" for i, c in enumerate(docs.columns) if c not in OWN}
        return stage(spark, docs.withColumnsRenamed(others), sf_dir).withColumnsRenamed({new: c for c, new in others.items()})

    return run


@other_columns_kept
def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality network scores at 0.3 or more.

    Null texts are scored like empty ones. Rows that repeat an id are scored each
    by its own text. An empty table stays empty.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out("doc_id", 5, 0))
    scored = score_quality(docs, fit_quality(docs, labels), score="_quality")
    return scored.filter(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


@other_columns_kept
def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long lines that five or more documents share out of all but one.

    All documents stay, also those with a null or empty text. An empty table
    stays empty.
    """
    return dedup_lines(spark, docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@other_columns_kept
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates.

    Rows that repeat an id count as one document. Rows without an id can't be
    named as copies and stay.
    """
    copies = near_text_groups(docs).filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@other_columns_kept
def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item.

    Null and empty texts hold none and stay; rows that repeat an id are judged
    each by its own text. An empty table stays empty.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_passages(spark, docs, benchmark).filter(F.col("n_hit") == 0).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents, each with the words that a 3:1:2 mix of the sources takes from it.

    Adds ``size``, ``source_size``, ``target`` and ``taken``; they replace columns
    of the documents with these names. Null and empty texts stay with size 0,
    documents without a source form one of their own, rows that repeat an id are
    taken or left together, and an empty table stays empty.
    """
    return mix_sources(docs, keep=tuple(c for c in docs.columns if c not in MIXED))


STAGES = [
    ("quality", drop_bad_quality),
    ("shared lines", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("test passages", drop_test_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents that pass every stage; stages hand over by Parquet tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
