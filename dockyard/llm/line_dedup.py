"""Drop lines that many documents share, keeping each in one document.

Most lines of a corpus occur once, so they should never be shuffled. Two Bloom
filters find the others: one holds the hashes seen in any document, one those
seen in a second document. Only lines that the second filter knows are grouped
by their full text, counted exactly, and dropped from all documents but one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.seen_twice import maybe_in, seen_twice
from dockyard.session import write_and_read

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """What two lines must share to count as the same."""
    return line.strip(SPACE).lower()


def long_keys(text: str | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text's lines that have at least ``min_chars`` characters."""
    keys = {line_key(x) for x in (text or "").encode().split(b"\n") if len(x) >= min_chars}
    return {x for x in keys if len(x) >= min_chars and (x.isascii() or len(x.decode()) >= min_chars)}


def _hashes(keys: list[bytes]) -> np.ndarray:
    found = np.empty(len(keys), dtype=object)
    found[:] = keys
    return pd.util.hash_array(found, categorize=False) if keys else np.zeros(0, np.uint64)


def _suspects(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, min_chars: int, bits: int) -> DataFrame:
    def line_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield _hashes([key for text in batch.column(0) for key in long_keys(text.as_py(), min_chars)])

    known = spark.sparkContext.broadcast(seen_twice(docs.select(text), line_hashes, bits))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for i, value in enumerate(batch.column(1)):
                own = long_keys(value.as_py(), min_chars)
                keys.extend(own)
                rows.extend([i] * len(own))
            hit = np.flatnonzero(maybe_in(known.value, _hashes(keys)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([rows[i] for i in hit], pa.int64())),
                                              pa.array([keys[i].decode() for i in hit], pa.string())], ["id", "key"])

    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("key", T.StringType())])
    return docs.select(doc_id, text).mapInArrow(probe, schema)


def dedup_lines(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_chars: int = 40, min_docs: int = 5, filter_bits: int = 1 << 27) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share.

    Two lines are the same if they agree after stripping ASCII white space at
    both ends and lower-casing A-Z. Shared lines of at least ``min_chars``
    characters stay only in the document with the largest id. The result has
    all columns of ``docs``, with the new text, plus ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced.

    ``filter_bits`` (a power of two) fixes the size of the filter that is sent
    to the executors, 16 MB by default. A corpus that overfills it only has more
    lines confirmed by the exact count; about 16 bits per line keep that rare.

    A null text counts as one empty line and stays null. Rows with a null id
    count as documents and lose their shared lines if any row with an id has
    them. Rows that repeat an id are treated alike. An empty table gives an
    empty result.
    """
    suspects = _suspects(spark, docs, doc_id, text, min_chars, filter_bits)
    # Stored, so the join below can split a line that very many documents share.
    shared = write_and_read(suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
                            .filter(F.col("n") >= min_docs).select("key", "keeper"), "shared_lines")
    dropped = (suspects.join(shared, "key").filter(~F.coalesce(F.col("id") == F.col("keeper"), F.col("keeper").isNull()))
               .groupBy(F.col("id").alias("_line_owner")).agg(F.collect_set("key").alias("_shared_line_keys")))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*columns).join(dropped, F.col(doc_id).eqNullSafe(F.col("_line_owner")), "left").drop("_line_owner")

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, gone = [], [], []
            for value, keys in zip(batch.column(text).to_pylist(), batch.column("_shared_line_keys").to_pylist(), strict=True):
                before.append((value or "").count("\n") + 1)
                if value is None or not keys:
                    texts.append(value)
                    gone.append(0)
                    continue
                drop = {x.encode() for x in keys}
                kept = [x for x in value.encode().split(b"\n") if line_key(x) not in drop]
                texts.append(b"\n".join(kept).decode())
                gone.append(before[-1] - len(kept))
            arrays = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
                                             [*columns, "n_lines", "n_dropped"])

    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(rewrite, schema)


def shared_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them went as shared, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(spark, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
