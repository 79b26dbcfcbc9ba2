"""Near-duplicate embeddings by randomly rotated one-bit codes.

Every vector is rotated at random and reduced to its signs, plus one number that
tells how well the signs stand for it. From a code and another vector follows an
unbiased estimate of their inner product with a known confidence bound. Only
pairs whose bound reaches the threshold are computed exactly.

Vectors meet in cells around pivots, several cells for each vector, so the work
does not grow with the square of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.graph import components
from dockyard.llm.slabs import whole_runs
from dockyard.session import write_and_read

#: Most vectors of one cell that meet in one piece of work, and how many are compared at a time.
CHUNK = 8192
BLOCK = 1024
#: Standard errors that an estimate may be off before a pair is missed.
CONFIDENCE = 4.0
#: No two pivots have a cosine of this or more, so all of a dense group is near the same pivot.
PIVOTS_APART = 0.7


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the product of each vector with its code."""
    turned = vectors @ turn
    signs = turned > 0
    return np.packbits(signs, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def _signs(codes: np.ndarray, dims: int) -> np.ndarray:
    return (np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(dims))


def likely_pairs(turned: np.ndarray, codes: np.ndarray, fit: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (vector, code) whose inner product may reach the threshold."""
    dims = turned.shape[1]
    estimate = (turned.astype(np.float32) @ _signs(codes, dims).T) / fit.astype(np.float32)
    slack = CONFIDENCE * np.sqrt(np.maximum(0, 1 - fit ** 2) / (fit ** 2 * max(1, dims - 1)))
    return np.nonzero(estimate >= (threshold - slack - 1e-4).astype(np.float32))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _thinned(pivots: np.ndarray) -> np.ndarray:
    """The pivots that are not close to an earlier one."""
    kept = pivots[:0]
    for at in range(0, len(pivots), BLOCK):
        block = pivots[at:at + BLOCK]
        block = block[~(block @ kept.T >= PIVOTS_APART).any(axis=1)]
        close = block @ block.T >= PIVOTS_APART
        apart = np.ones(len(block), dtype=bool)
        for i in range(len(block)):
            if apart[i]:
                apart[i + 1:] &= ~close[i, i + 1:]
        kept = np.concatenate([kept, block[apart]])
    return kept


def _placed(distinct: DataFrame, dims: int, probes: int, turn: np.ndarray) -> DataFrame:
    """Vectors with their code and nearest cells."""
    count = distinct.count()
    amount = int(min(1 << 16, max(1, 2 * np.sqrt(count))))
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(amount).select("vector").collect()
    pivots = _thinned(_unit(np.array([r[0] for r in sample], dtype=np.float64)).astype(np.float32)) if sample else np.zeros((1, dims), np.float32)
    shared = distinct.sparkSession.sparkContext.broadcast((pivots, turn))
    near = min(probes, len(pivots))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, turn = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                unit = _unit(_matrix(batch.column("vector"), np.float64))
                codes, fit = encode(unit, turn)
                cells = np.sort(np.argpartition(-(unit.astype(np.float32) @ pivots.T), near - 1, axis=1)[:, :near].astype(np.int32), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), batch.column("vector"),
                     pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(fit, pa.float64()),
                     pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * near, cells.ravel())],
                    ["node", "copies", "vector", "code", "fit", "cells"])

    return distinct.select("node", "copies", "vector").mapInArrow(
        run, "node bigint, copies bigint, vector array<double>, code binary, fit double, cells array<int>")


def close_vectors(distinct: DataFrame, dims: int, threshold: float, probes: int) -> DataFrame:
    """Links and link counts of distinct vectors, as rows (``node``, ``other``, ``links``).

    Rows with ``other`` join close vectors, by a tree in every piece of work;
    rows without carry how many vectors a node is close to, copies included.
    """
    turn = rotation(dims)
    placed = write_and_read(_placed(distinct, dims, probes, turn), "vectors")
    apart = placed.withColumn("cell", F.explode("cells"))
    sizes = write_and_read(apart.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "vectors")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    met = (apart.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64("node"), chunks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .withColumn("inside", F.col("own") == F.col("other"))
           .withColumn("work", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "work"):
            works = table.column("work").to_numpy()
            for lo, hi in _runs(works):
                yield _links(table.slice(lo, hi - lo), turn, threshold)

    return (met.repartition("work").sortWithinPartitions("work")
            .select("work", "cell", "own", "inside", "node", "copies", "vector", "code", "fit", "cells")
            .mapInArrow(compare, "node bigint, other bigint, links bigint"))


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return zip(cuts, cuts[1:], strict=False)


def _links(rows: pa.Table, turn: np.ndarray, threshold: float) -> pa.RecordBatch:
    unit = _unit(_matrix(rows.column("vector"), np.float64))
    turned = unit @ turn
    codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(unit), -1)
    fit, cells, own = rows.column("fit").to_numpy(), _matrix(rows.column("cells"), np.int32), rows.column("own").to_numpy()
    node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
    cell, inside = rows.column("cell")[0].as_py(), rows.column("inside")[0].as_py()
    links, low = np.zeros(len(unit), np.int64), np.arange(len(unit))
    for at in range(0, len(unit), BLOCK):
        a, b = likely_pairs(turned[at:at + BLOCK], codes[at:], fit[at:], threshold)
        a, b = a + at, b + at
        real = (a < b) & (inside | (own[a] != own[b]))
        for part in np.array_split(np.flatnonzero(real), 1 + len(a) // (1 << 18)):
            x, y = a[part], b[part]
            # A pair that shares several cells counts in the first of them.
            both = (cells[x][:, :, None] == cells[y][:, None, :]).any(axis=2)
            first = cells[x, both.argmax(axis=1)] == cell
            x, y = x[first], y[first]
            close = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            x, y = x[close], y[close]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            low = _joined(low, x, y)
    counted, tied = np.flatnonzero(links), np.flatnonzero(low != np.arange(len(low)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([node[counted], node[tied]])),
         pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(node[low[tied]], pa.int64())]),
         pa.array(np.concatenate([links[counted], np.zeros(len(tied), np.int64)]))], ["node", "other", "links"])


def _joined(low: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; each position points to its group's first."""
    while True:
        least = np.minimum(low[x], low[y])
        new = low.copy()
        for side in (x, y):
            np.minimum.at(new, side, least)
            np.minimum.at(new, low[side], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def near_vector_groups(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                       probes: int = 6) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links lead to) and ``kept``
    (whether that is its own id). No pair below the threshold is linked. Pairs
    above it are found if they share one of their ``probes`` nearest pivots;
    more probes find more. The pivots are a sample of about twice the square
    root of the number of vectors, at most 65536, without those that lie close
    to another: members of a large group of near copies then share a pivot.

    Link with nothing: vectors that are null, all zero or hold null or
    non-finite values, and rows without an id, whose ``component_id`` is null.
    Vectors are compared with those of their own length, one length after the
    other; a table should hold few lengths. Rows that repeat an id share their
    group. An empty table gives an empty result.
    """
    given = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Copies have the same two hashes and are compared as one vector.
    keyed = write_and_read(given.select("id", F.when(usable, F.col("vector")).alias("vector"))
                           .withColumn("h1", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
                           .withColumn("h2", F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit("copy"), "vector"))), "vectors")
    distinct = write_and_read(keyed.filter("vector is not null").groupBy("h1", "h2").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    lengths = [r["dims"] for r in distinct.groupBy(F.size("vector").alias("dims")).count().filter("count > 1").orderBy("dims").collect()]
    links = write_and_read(reduce(DataFrame.unionByName, [
        close_vectors(distinct.filter(F.size("vector") == dims), dims, threshold, probes) for dims in lengths or [1]]), "vectors")
    groups = components(links.filter("other is not null"), "node", "other").withColumnRenamed("component", "lowest")
    counts = links.filter("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    known = write_and_read(distinct.drop("vector").join(groups, "node", "left").join(counts, "node", "left").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("lowest", "node").alias("component_id")), "vectors")
    return keyed.drop("vector").join(known, ["h1", "h2"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def vectors_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of close vectors and its group."""
    return near_vector_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
