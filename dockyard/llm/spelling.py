"""Spelling variants: words one letter apart, and the common word that each stands for.

Letters are mapped to a few symbols. For every word all symbol strings one edit
away are generated and looked up among the mapped words, so that candidates come
from one join on equal keys. Mapping letters never adds an edit: words one edit
apart always meet. Those that meet are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.slabs import mix64
from dockyard.session import write_and_read

#: Generated strings that are held at a time.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """The code points, well mixed, of words that all have ``length`` letters, one row per word."""
    return mix64(np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, length))


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def own_keys(mapped: np.ndarray) -> np.ndarray:
    """The key of each mapped word."""
    return mix64((mapped * _powers(mapped.shape[1])).sum(axis=1, dtype=np.uint64))


def near_keys(mapped: np.ndarray, symbols: int, first: int, last: int) -> np.ndarray:
    """Keys of all strings with one symbol inserted, deleted or replaced at places ``first`` up to ``last``.

    Symbols count from 1. A place may be one past the end, where only an insertion
    is possible. Keys of one row can repeat.
    """
    rows, length = mapped.shape
    power = _powers(length + 1)
    terms = mapped * power[:length]
    before = np.zeros((rows, length + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    at = np.arange(first, last)
    inner = at[at < length]
    back = np.uint64(pow(int(_BASE), -1, 1 << 64))
    every = np.arange(1, symbols + 1, dtype=np.uint64)
    deleted = before[:, inner] + (whole - before[:, inner + 1]) * back
    replaced = (whole - terms[:, inner])[..., None] + power[inner][:, None] * every
    inserted = (before[:, at] + (whole - before[:, at]) * _BASE)[..., None] + power[at][:, None] * every
    return mix64(np.concatenate([deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)], axis=1))


def _keyed(symbols: int, near: bool, block: int = BLOCK):
    """Give each word its own key, or all keys one edit away.

    ``bits`` says which letters a word has: one edit changes two bits at most. The
    words themselves, which can be long, don't go along with the many keys.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in map(int, np.unique(lengths)):
                same = np.flatnonzero(lengths == length)
                places = min(length + 1, max(1, block // (2 * symbols + 1)))
                step = max(1, block // ((2 * symbols + 1) * places))
                for top in range(0, len(same), step):
                    rows = batch.take(pa.array(same[top:top + step]))
                    letters = _letters(rows.column("word"), length)
                    mapped = letters % np.uint64(symbols) + np.uint64(1)
                    bits = np.bitwise_or.reduce(np.uint64(1) << (letters >> np.uint64(58)), axis=1).view(np.int64)
                    ids = rows.column("id").to_numpy()
                    if not near:
                        yield pa.RecordBatch.from_arrays([pa.array(own_keys(mapped).view(np.int64)), pa.array(ids), pa.array(bits)], ["key", "id", "bits"])
                        continue
                    for first in range(0, length + 1, places):
                        keys = np.sort(near_keys(mapped, symbols, first, min(first + places, length + 1)), axis=1)
                        new = np.ones(keys.shape, dtype=bool)
                        new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                        times = new.sum(axis=1)
                        yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(np.repeat(ids, times)),
                                                          pa.array(np.repeat(bits, times))], ["key", "id", "bits"])

    return run


def near_words(words: DataFrame, symbols: int = 6, block: int = BLOCK) -> DataFrame:
    """All pairs of different ``word`` values one inserted, deleted or replaced letter apart.

    ``words`` has one row per ``word`` with its count ``n``. Returns ``word``,
    ``near`` and ``near_n``; each pair appears in both directions. More
    ``symbols`` mean more generated strings and fewer false candidates, never
    another result.
    """
    words = write_and_read(words.filter("word <> ''").select("word", "n", F.length("word").alias("length"),
                                                             F.monotonically_increasing_id().alias("id")), "spelling")
    schema = "key bigint, id bigint, bits bigint"
    known = words.mapInArrow(_keyed(symbols, near=False, block=block), schema).select("key", F.col("id").alias("near_id"), F.col("bits").alias("near_bits"))
    asked = words.mapInArrow(_keyed(symbols, near=True, block=block), schema)
    met = asked.join(known, "key").filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= 2).select("id", "near_id")
    named = met.join(words.select("id", "word"), "id").join(words.select(F.col("id").alias("near_id"), F.col("word").alias("near"),
                                                                         F.col("n").alias("near_n")), "near_id")
    return named.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def spelling_forms(words: DataFrame, least_ratio: int = 5) -> DataFrame:
    """The common word behind each spelling.

    ``words`` has one row per ``word`` with its count ``n``. A word's ``form`` is
    its near word of largest count (ties: the first in code-point order) if that
    is ``least_ratio`` times as frequent or more, else null. ``root`` is reached by following
    forms to the last one. ``n_near`` counts the near words, ``form_n`` is the form's count.

    Null words are dropped; the empty word is near nothing. Case and spaces count. An
    empty table gives an empty result.
    """
    words = write_and_read(words.filter("word is not null").select("word", F.col("n").cast("bigint").alias("n")), "spelling")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * least_ratio
    forms = write_and_read(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "spelling")
    # Each pass doubles the number of forms that a root lies ahead. Counts grow by the
    # ratio with every form, so chains are short and have no circles.
    steps = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = write_and_read(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return (forms.join(steps.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def count_words(texts: DataFrame, pattern: str, least_letters: int = 6, least_count: int = 5, text: str = "text") -> DataFrame:
    """How often each run of letters that matches ``pattern`` occurs over all texts, A-Z in lower case.

    Words with fewer letters or occurrences are left out; null texts have none.
    """
    found = texts.select(F.explode(F.regexp_extract_all(ascii_lower(text), F.lit(pattern), F.lit(0))).alias("word"))
    return frequent_words(found, least_letters, least_count)


def frequent_words(found: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Each ``word`` with its number of rows ``n``, if it is long and frequent enough."""
    return found.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def ascii_lower(text: str) -> F.Column:
    small = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.col(text), small.upper(), small)
