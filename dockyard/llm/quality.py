"""Text quality from raw bytes: a small convolutional network in numpy.

Every byte is embedded, and learned filters look at overlapping chunks that
cover the whole text. The strongest answer of each filter anywhere in the text
is kept and combined into one probability. The network needs no vocabulary and
no language, and a text of any length is scored completely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.slabs import flat_bytes, slabs

#: Bytes between the starts of two chunks; a chunk is twice as long.
STRIDE = 12
EMBEDDING = 8
FILTERS = 48
HIDDEN = 16
#: Rows that are embedded at a time while scoring.
PIECE = 1 << 15
#: A byte is an echo if it ends a run of ECHO_RUN bytes that also stands up to ECHO_REACH bytes earlier.
ECHO_RUN = 8
ECHO_REACH = 32


def _echoes(data: np.ndarray) -> np.ndarray:
    echo = np.zeros(len(data), dtype=bool)
    for lag in range(1, min(ECHO_REACH + 1, len(data) - ECHO_RUN)):
        same = data[lag:] == data[:-lag]
        for step in (1, 2, 4):
            same = same[step:] & same[:-step]
        echo[len(data) - len(same):] |= same
    return echo


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in rows of ``STRIDE``, and each text's first row.

    A byte counts from 1, one that echoes what stands just before it from 257,
    and 0 is padding, so the network can tell prose from a word said many times.

    Every text ends with a row of padding: it has at least one chunk, and no
    chunk reaches into the next text.
    """
    rows = -(-np.diff(offsets) // STRIDE) + 1
    first = np.concatenate([[0], np.cumsum(rows)])
    out = np.zeros(first[-1] * STRIDE, dtype=np.int16)
    shift = first[:-1] * STRIDE - offsets[:-1]
    out[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data + np.where(_echoes(data), np.int16(257), np.int16(1))
    return out.reshape(-1, STRIDE), first


def new_network(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    wide = 2 * STRIDE * EMBEDDING

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    plain = normal(256, EMBEDDING, scale=0.5)
    symbols = np.concatenate([np.zeros((1, EMBEDDING), np.float32), plain, plain + normal(EMBEDDING, scale=0.5)])
    net = {"bytes": symbols, "filters": normal(wide, FILTERS, scale=wide ** -0.5),
           "bias": np.zeros(FILTERS, np.float32), "mix": normal(FILTERS, HIDDEN, scale=FILTERS ** -0.5),
           "mix_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, scale=HIDDEN ** -0.5), "out_bias": np.zeros(1, np.float32)}
    return net


def _answers(net: dict[str, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each filter makes of each chunk, and the embedded rows."""
    seen = net["bytes"][rows].reshape(len(rows), -1)
    half = seen.shape[1]
    answers = seen @ net["filters"][:half]
    answers[:-1] += seen[1:] @ net["filters"][half:]
    return answers, seen


def _combine(net: dict[str, np.ndarray], pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features = np.tanh(pooled + net["bias"])
    hidden = np.tanh(features @ net["mix"] + net["mix_bias"])
    return 1 / (1 + np.exp(-(hidden @ net["out"] + net["out_bias"]).astype(np.float64))), hidden, features


def score_texts(net: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text, however long, in steady memory."""
    rows, first = _padded(data, offsets)
    pooled = np.full((len(offsets) - 1, FILTERS), -np.inf, dtype=np.float32)
    for lo in range(0, len(rows), PIECE):
        piece = rows[lo:lo + PIECE + 1]
        inside = np.unique(np.clip(first[:-1] - lo, 0, None)[first[1:] > lo])
        inside = inside[inside < min(PIECE, len(piece))]
        text = np.searchsorted(first, inside + lo, "right") - 1
        # The last row only completes the chunk before it, unless the texts end here.
        answers = _answers(net, piece)[0][:PIECE]
        pooled[text] = np.maximum(pooled[text], np.maximum.reduceat(answers, inside, axis=0))
    return _combine(net, pooled)[0]


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 3e-3,
          seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network by gradient descent; equal input gives an equal network."""
    net, rng = new_network(seed), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    made = [_padded(*flat_bytes(pa.array([t], pa.string())))[0] for t in texts]
    step, steps = 0, max(1, epochs * -(-len(texts) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            first = np.concatenate([[0], np.cumsum([len(made[i]) for i in own])])
            step += 1
            slope = _slopes(net, np.concatenate([made[i] for i in own]), first, labels[own])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in slope.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                net[k] -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            net["bytes"][0] = 0
    if not texts:
        net["out"][:] = 0
    return net


def _slopes(net: dict[str, np.ndarray], rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    answers, seen = _answers(net, rows)
    pooled = np.maximum.reduceat(answers, first[:-1], axis=0)
    score, hidden, features = _combine(net, pooled)
    wrong = ((score - labels) / len(labels)).astype(np.float32)
    to_hidden = wrong[:, None] * net["out"] * (1 - hidden ** 2)
    to_pool = (to_hidden @ net["mix"].T) * (1 - features ** 2)
    # Only the chunk that gave a filter's largest answer learns from it.
    best = np.stack([first[i] + answers[first[i]:first[i + 1]].argmax(axis=0) for i in range(len(labels))])
    after = np.minimum(best + 1, len(rows) - 1)
    chunk = np.concatenate([seen[best], seen[after] * (best + 1 < len(rows))[..., None]], axis=2)
    to_filters = np.einsum("df,dfw->wf", to_pool, chunk)
    back = (to_pool[..., None] * net["filters"].T[None]).reshape(*best.shape, 2 * STRIDE, EMBEDDING)
    to_bytes = np.zeros_like(net["bytes"])
    used = np.concatenate([rows[best], rows[after]], axis=2)
    for k in range(EMBEDDING):
        to_bytes[:, k] = np.bincount(used.ravel(), back[..., k].ravel(), minlength=513)
    return {"bytes": to_bytes, "filters": to_filters, "bias": to_pool.sum(axis=0), "mix": features.T @ to_hidden,
            "mix_bias": to_hidden.sum(axis=0), "out": hidden.T @ wrong, "out_bias": wrong.sum(keepdims=True)}


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                sample_docs: int = 3000, sample_bytes: int = 12 << 20) -> dict[str, np.ndarray]:
    """Train the network on labelled documents.

    Training happens in one place on at most ``sample_docs`` whole texts of
    together at most ``sample_bytes``, chosen by a hash of their id; a text that
    no longer fits is passed over, and smaller ones after it still count. ``label``
    is 1 for good and 0 for bad texts; null labels are passed over, and of
    several labels for one id the largest counts. Without labelled texts every
    text later scores 0.5.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label")).filter("id is not null and label is not null")
    sizes = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).alias("size")).join(known, "id")
             .orderBy(F.xxhash64("id"), "id", "size").limit(sample_docs).collect())
    needed: dict = {}
    for row in sizes:
        needed[row["id"]] = (needed.get(row["id"], (0,))[0] + row["size"], float(row["label"]))
    total, chosen = 0, {}
    for key, (size, mark) in needed.items():
        if total + size <= sample_bytes:
            total += size
            chosen[key] = mark
    texts = docs.filter(F.col(doc_id).isin(list(chosen))).select(doc_id, text).collect() if chosen else []
    texts.sort(key=lambda r: (r[0], r[1] or ""))
    return train([r[1] for r in texts], np.array([chosen[r[0]] for r in texts]))


def score_quality(docs: DataFrame, net: dict[str, np.ndarray], text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a ``score`` from 0 (bad) to 1 (good) for every whole text.

    An existing column of that name is replaced. Null and empty texts get the
    score of a text without any chunk but padding. Nothing is shuffled.
    """
    columns = [c for c in docs.columns if c != score]
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slabs(batches, text):
            scores = score_texts(shared.value, data, offsets)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(scores, pa.float64())], [*columns, score])

    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField(score, T.DoubleType())])
    return docs.select(*columns).mapInArrow(run, schema)


def held_out(doc_id: str, parts: int, part: int) -> F.Column:
    """Whether a document is kept from training: a fixed part of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a network that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out("doc_id", 5, 0))
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
