"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``radius`` bits agree on some of their bit blocks, so each is
looked up under every choice of blocks that must then be equal. Fingerprints
that share such a key are compared bit-sliced: the n-th bits of 64 fingerprints
lie in one word, carry-save counters add up 64 distances at once, and a block of
fingerprints is given up as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.graph import components
from dockyard.session import write_and_read

HASH_SEED = 42
BITS = 64
#: Fingerprints compared with each other in one go.
BLOCK = 512
#: Most fingerprints of one key that meet in one piece of work.
CHUNK = 4096
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of each bit over the hashes of all word shingles; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=np.uint64)
    # Eight one-byte counters per word; 255 hashes fit before they are emptied.
    counts = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(hashes), 255 * 64):
        part = hashes[first:first + 255 * 64]
        cuts = np.arange(0, len(part), 255)
        for bit in range(8):
            lanes = np.add.reduceat((part >> np.uint64(bit)) & _LANES, cuts)
            counts[bit::8] += lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(doc_id, text).mapInArrow(run, schema)


def _planes(marks: np.ndarray) -> np.ndarray:
    """Bit planes: word w of plane n holds bit n of fingerprints 64w to 64w+63."""
    padded = np.zeros(-(-len(marks) // 64) * 64, dtype=np.uint64)
    padded[:len(marks)] = marks
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(queries: np.ndarray, marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, mark) of all pairs that differ in at most ``radius`` bits."""
    planes = _planes(marks)
    width = planes.shape[1]
    digits = radius.bit_length() + 1
    rows = np.arange(len(queries))
    counter = [np.zeros((len(queries), width), np.uint64) for _ in range(digits)]
    over = np.zeros((len(queries), width), np.uint64)
    for bit in range(BITS):
        flip = np.where((queries[rows] >> np.uint64(bit)) & np.uint64(1), np.uint64(2**64 - 1), np.uint64(0))
        carry = planes[bit] ^ flip[:, None]
        for digit in counter:
            carry, digit[...] = digit & carry, digit ^ carry
        over |= carry
        if bit % 8 == 7:
            beyond = over | _above(counter, radius)
            alive = (beyond != np.uint64(2**64 - 1)).any(axis=1)
            if not alive.all():
                rows, over, counter = rows[alive], over[alive], [x[alive] for x in counter]
                if not len(rows):
                    break
    near = ~(over | _above(counter, radius))
    row, word = np.nonzero(near)
    bits = np.unpackbits(near[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, place = np.nonzero(bits)
    found = word[hit] * 64 + place
    real = found < len(marks)
    return rows[row[hit]][real], found[real]


def _above(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is larger than ``radius``."""
    above = np.zeros_like(counter[0])
    equal = ~above
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal = equal & counter[k]
        else:
            above = above | (equal & counter[k])
            equal = equal & ~counter[k]
    return above


def _spanning(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as hold the same positions together: each member with its group's first."""
    low = np.arange(len(ids))
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (before == low).all():
            break
    member = np.flatnonzero(low != np.arange(len(ids)))
    return ids[member], ids[low[member]]


def _block_masks(blocks: int, radius: int) -> list[int]:
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    whole = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [sum(x) for x in combinations(whole, blocks - radius)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_links(marks: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links that join all fingerprints within ``radius`` bits of each other.

    ``marks`` has distinct ``fingerprint`` values and a bigint ``node`` each.
    Returns pairs of nodes (``a``, ``b``); a group is linked by a tree inside
    every piece of work instead of by all its pairs.
    """
    keys = F.array(*(F.struct(F.lit(k).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("part"))
                     for k, m in enumerate(_block_masks(blocks, radius))))
    placed = marks.select("node", "fingerprint", F.explode(keys).alias("k")).select("node", "fingerprint", "k.way", "k.part")
    sizes = placed.groupBy("way", "part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("node"), chunks).cast("int")
    # A key with more than CHUNK fingerprints is cut up, and every two pieces meet once.
    met = (placed.join(sizes, ["way", "part"]).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .select("node", "fingerprint", F.xxhash64("way", "part", F.least("own", "other"), F.greatest("own", "other")).alias("work")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, prints, works = (np.zeros(0, t) for t in (np.int64, np.uint64, np.int64))
        for batch in batches:
            nodes = np.concatenate([nodes, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            works = np.concatenate([works, batch.column(2).to_numpy()])
            last = int(np.searchsorted(works, works[-1])) if len(works) else 0
            if last:
                yield links(nodes[:last], prints[:last], works[:last])
                nodes, prints, works = nodes[last:], prints[last:], works[last:]
        if len(works):
            yield links(nodes, prints, works)

    def links(nodes: np.ndarray, prints: np.ndarray, works: np.ndarray) -> pa.RecordBatch:
        ends = np.append(np.flatnonzero(works[1:] != works[:-1]) + 1, len(works))
        found, first = [], 0
        while first < len(works):
            # Small keys are compared together; a key is never torn apart.
            whole = np.searchsorted(ends, first, "right")
            last = int(ends[max(whole, np.searchsorted(ends, first + BLOCK, "right") - 1)])
            rows, marks_ = nodes[first:last], prints[first:last]
            a, b = [], []
            for at in range(0, len(rows), BLOCK):
                x, y = close_pairs(marks_[at:at + BLOCK], marks_, radius)
                apart = x + at < y
                a.append(x[apart] + at)
                b.append(y[apart])
            found.append(_spanning(rows, np.concatenate(a), np.concatenate(b)))
            first = last
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in found])) for i in (0, 1)], ["a", "b"])

    return (met.repartition("work").sortWithinPartitions("work").mapInArrow(compare, "a bigint, b bigint")
            .filter("a <> b").distinct())


def near_text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                     radius: int = 4, blocks: int = 6) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    A text is lower-cased (A-Z) and split at ASCII white space; its fingerprint
    is the bitwise majority over the hashes of all runs of ``shingle`` words.
    Documents are linked if their fingerprints differ in at most ``radius``
    bits, and ``component_id`` is the smallest id that links lead to. ``blocks``
    sets how many bit blocks a fingerprint has: more make keys longer (fewer
    chance meetings in very large corpora) and more numerous.

    Ids are whole numbers. Rows with a null id get a fingerprint, and the group
    that their fingerprint belongs to. Null and empty texts have fingerprint
    zero and are linked like any other. An empty table gives an empty result.
    """
    marked = write_and_read(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    # Copies share a fingerprint: only one row for each value is compared.
    distinct = write_and_read(marked.groupBy("fingerprint").agg(F.min("id").cast("bigint").alias("node")), "fingerprints")
    groups = components(close_links(distinct.filter("node is not null"), radius, blocks), "a", "b")
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near-duplicates."""
    return near_text_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
