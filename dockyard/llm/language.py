"""Language of texts: first the language family, then the language within it.

Texts are compared by how often pairs and triples of bytes occur in them. Linear
support vector machines, one for every two classes, tell families apart. Others,
trained on the languages of one family alone, separate close relatives, which a
single model over all languages mixes up most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.quality import held_out
from dockyard.llm.slabs import LOWER, flat_bytes, slabs

#: ISO 639-1 codes by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayo-polynesian": "id jv mg mi ms su tl",
}
UNKNOWN = "und"
#: Values of the hash that byte pairs and triples share.
GRAMS = 4096
#: Texts and bytes that are counted at a time.
TEXTS = 256
PIECE = 1 << 20

# Only letters count: other ASCII characters become spaces.
_LETTERS = LOWER.copy()
_LETTERS[:128][~np.isin(_LETTERS[:128], np.arange(97, 123))] = 32


def profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of length 1 per text: the root of each byte group's share of the text."""
    counts = np.zeros((len(offsets) - 1, GRAMS), dtype=np.float32)
    for low in range(int(offsets[0]), int(offsets[-1]), PIECE):
        high = min(low + PIECE, int(offsets[-1]))
        part = _LETTERS[data[low:min(high + 2, int(offsets[-1]))]].astype(np.uint32)
        for size in (2, 3):
            gram = sum(part[k:len(part) - size + 1 + k] << np.uint32(8 * k) for k in range(size))[:high - low]
            start = np.arange(low, low + len(gram))
            owner = np.searchsorted(offsets, start, "right") - 1
            # Groups may not reach into the next text, and gaps say nothing.
            used = (start + size <= offsets[owner + 1]) & ((gram & 0xFFFF) != 0x2020)
            place = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAMS.bit_length() + 1)
            first, last = owner[[0, -1]] if len(owner) else (0, -1)
            found = np.bincount((owner[used] - first) * GRAMS + place[used], minlength=(last + 1 - first) * GRAMS)
            counts[first:last + 1] += found.reshape(-1, GRAMS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_machine(x: np.ndarray, side: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine, the last one the bias; ``side`` is 1 or -1.

    Minimises the squared hinge loss by dual coordinate descent, where each side
    weighs the same however many texts it has.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    slack = np.where(side > 0, (side > 0).sum(), (side < 0).sum()) / (len(side) * cost)
    scale = (x * x).sum(axis=1) + slack
    weights, dual, rng = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(len(x)):
            new = max(0.0, dual[i] - (side[i] * float(weights @ x[i]) - 1 + slack[i] * dual[i]) / scale[i])
            weights += np.float32((new - dual[i]) * side[i]) * x[i]
            dual[i] = new
    return weights


def _fit_classes(x: np.ndarray, names: np.ndarray) -> dict:
    """One machine for every two of ``names``."""
    classes = sorted(set(names))
    pairs = list(combinations(range(len(classes)), 2))
    machines = [fit_machine(x[near], np.where(names[near] == classes[a], 1.0, -1.0))
                for a, b in pairs for near in [np.isin(names, [classes[a], classes[b]])]]
    return {"classes": classes, "pairs": pairs, "machines": np.array(machines, np.float32).reshape(len(pairs), GRAMS + 1)}


def _choose(model: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class that does best against all others, and its mean chance against them."""
    chance = np.zeros((len(x), len(model["classes"])))
    margins = x @ model["machines"][:, :-1].T + model["machines"][:, -1]
    for (a, b), margin in zip(model["pairs"], margins.T, strict=True):
        first = 1 / (1 + np.exp(-3 * np.clip(margin, -10, 10)))
        chance[:, a] += first
        chance[:, b] += 1 - first
    best = chance.argmax(axis=1)
    return best, chance[np.arange(len(x)), best] / max(1, len(model["classes"]) - 1) if model["pairs"] else np.ones(len(x))


def train(x: np.ndarray, languages: list[str], families: dict[str, str] = FAMILIES) -> dict | None:
    """A model from profiles and their languages: machines for the families, and for the languages of each."""
    if not len(languages):
        return None
    family_of = {code: name for name, codes in families.items() for code in codes.split()}
    known = np.array(languages, dtype=object)
    family = np.array([family_of.get(x, x) for x in languages], dtype=object)
    return {"families": _fit_classes(x, family), "languages": {f: _fit_classes(x[family == f], known[family == f]) for f in set(family)}}


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 1600,
                  families: dict[str, str] = FAMILIES) -> dict | None:
    """Train on labelled texts.

    Training happens in one place, on at most ``sample_docs`` whole texts that
    all languages share evenly, chosen by a hash of the text. Texts without a
    language or a letter are left out. ``lang`` holds language codes; every value
    becomes a class. Without labelled texts there is no model (None), and
    every text is ``und``.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(F.col("lang").isNotNull() & has_letter("text"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    each = max(1, sample_docs // len(counts))
    # Twice the share needed, so that few texts meet to be ranked.
    share = F.create_map(*(F.lit(v) for code, n in counts.items() for v in (code, min(1.0, 2 * each / n + 20 / n))))
    drawn = known.withColumn("mark", F.xxhash64("text")).filter(F.pmod("mark", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _profiled(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("mark"), pa.array([v.tobytes() for v in x.astype(np.float16)])],
                                             ["lang", "mark", "profile"])

    order = Window.partitionBy("lang").orderBy("mark", "profile")
    chosen = (drawn.mapInArrow(run, "lang string, mark bigint, profile binary").withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= each).collect())
    chosen.sort(key=lambda r: (r["lang"], r["rank"]))
    x = np.frombuffer(b"".join(r["profile"] for r in chosen), np.float16).reshape(-1, GRAMS).astype(np.float32)
    return train(x, [r["lang"] for r in chosen], families)


def has_letter(text: str) -> F.Column:
    return F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))


def _profiled(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for rows, _, _ in slabs(batches, text):
        for first in range(0, rows.num_rows, TEXTS):
            part = rows.slice(first, TEXTS)
            yield part, profiles(*flat_bytes(part.column(text)))


def predict_languages(docs: DataFrame, model: dict | None, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the chance of the family times that of the language
    within it. Null texts and texts without any letter are ``und`` with score 0. Repeated
    rows get the same answer; an empty table gives an empty result. Nothing is shuffled.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(*(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)), F.col(text).alias("text"), has_letter(text).alias("letters"))
    kept = [f"keep_{i}" for i in range(len(keep))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, x in _profiled(batches, "text"):
            names, scores = np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
            if model is not None:
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                family, sure = _choose(model["families"], x)
                for k, name in enumerate(model["families"]["classes"]):
                    own = np.flatnonzero(letters & (family == k))
                    if len(own):
                        inner = model["languages"][name]
                        best, chance = _choose(inner, x[own])
                        names[own], scores[own] = np.array(inner["classes"], dtype=object)[best], sure[own] * chance
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)],
                                             [*kept, "lang_pred", "score"])

    schema = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept), "lang_pred string, score double"])
    return rows.mapInArrow(run, schema).toDF(*keep, "lang_pred", "score")


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, from a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 3, 1))
    found = predict_languages(docs, fit_languages(docs.filter(~F.col("held_out"))), ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")
