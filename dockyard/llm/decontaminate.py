"""Find test-set passages inside training documents by winnowing.

Of every window of consecutive word k-grams only the one with the smallest hash
is kept as a fingerprint. Two texts that share a long enough run of words keep
the same fingerprint inside it, so looking up few fingerprints finds every shared
run. Each hit is then extended word by word on both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.slabs import LOWER, flat_bytes, mix64, slabs, span_hashes, word_spans

#: Letters, digits and everything beyond ASCII make up words.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Candidate pairs of positions that are extended at a time.
PAIRS = 1 << 16


@dataclass
class ItemIndex:
    """Fingerprints of test items, ready for looking up.

    ``words`` are the word hashes of all items end to end with a zero between
    items. ``marks`` maps a k-gram length to the sorted fingerprints of that
    length and their positions in ``words``.
    """

    names: list[str]
    words: np.ndarray
    item: np.ndarray
    marks: dict[int, tuple[np.ndarray, np.ndarray]]


def _grams(words: np.ndarray, k: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
    for i in range(k):
        out = mix64(out * np.uint64(3) + words[i:len(words) - k + 1 + i])
    return out


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window, the first one if several do."""
    if len(grams) < window:
        return np.zeros(0, dtype=np.int64)
    best = np.arange(len(grams) - window + 1)
    for i in range(1, window):
        other = np.arange(i, len(grams) - window + 1 + i)
        best = np.where(grams[other] < grams[best], other, best)
    return np.unique(best)


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets, IN_WORD)
    return span_hashes(LOWER[data], starts, ends) | np.uint64(1), first


def index_items(rows: list[tuple[str, str | None]], window: int, gram: int) -> ItemIndex:
    """Index items, given as (name, text)."""
    words, item, places = [np.zeros(window, np.uint64)], [np.full(window, -1)], {}
    at = window
    for n, (_, text) in enumerate(rows):
        own, _ = _hashed_words(*flat_bytes(pa.array([text], pa.string())))
        if len(own):
            # An item shorter than a window is looked up as one gram of its length, unless it has room to winnow.
            k = gram if len(own) >= window else len(own)
            grams = _grams(own, k)
            found = winnow(grams, window - gram + 1) if len(own) >= window else np.arange(1)
            places.setdefault((k, len(own) < window), []).append((grams[found], found + at))
        words += [own, np.zeros(window, np.uint64)]
        item += [np.full(len(own), n), np.full(window, -1)]
        at += len(own) + window
    marks = {}
    for key, found in places.items():
        hashes, spots = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        marks[key] = (hashes[order], spots[order])
    return ItemIndex([name for name, _ in rows], np.concatenate(words), np.concatenate(item), marks)


def find_passages(words: np.ndarray, first: np.ndarray, tests: ItemIndex, window: int,
                  gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of words (start, end) that occur in a test item, and the item of each.

    ``words`` are hashed words of several texts, ``first`` says where each text begins.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Zeros around every text keep runs inside it.
    padded = np.zeros(len(words) + window * len(first), dtype=np.uint64)
    place = np.arange(len(words)) + window * (text + 1)
    padded[place] = words
    back = np.zeros(len(padded), dtype=np.int64)
    back[place] = np.arange(len(words))
    runs = []
    for (k, short), (hashes, spots) in tests.marks.items():
        grams = _grams(padded, k)
        span = k if short else window
        at = np.arange(len(grams)) if short else winnow(grams, window - gram + 1)
        lo, hi = np.searchsorted(hashes, grams[at], "left"), np.searchsorted(hashes, grams[at], "right")
        at, lo, many = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
        upto = np.concatenate([[0], np.cumsum(many)])
        begin = 0
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + PAIRS, "right")) - 1)
            here = np.repeat(at[begin:end], many[begin:end])
            there = spots[np.repeat(lo[begin:end] - upto[begin:end] + upto[begin], many[begin:end]) + np.arange(len(here))]
            runs.append(_extend(padded, here, tests, there, k, span))
            begin = end
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end, item = (np.concatenate(x) for x in zip(*runs, strict=True))
    return back[start], back[end - 1] + 1, item


def _extend(words: np.ndarray, here: np.ndarray, tests: ItemIndex, there: np.ndarray, k: int,
            span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow equal words on both sides of a shared gram, as far as one window reaches."""
    reach = span - k
    alive = np.ones(len(here), dtype=bool)
    for i in range(k):
        alive &= (words[here + i] == tests.words[there + i]) & (words[here + i] != 0)
    here, there = here[alive], there[alive]
    left, right = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
    for far, step in ((left, -1), (right, 1)):
        on = np.ones(len(here), dtype=bool)
        for i in range(1, reach + 1):
            shift = -i if step < 0 else k - 1 + i
            own = words[here + shift]
            on &= (own == tests.words[there + shift]) & (own != 0)
            far += on
    full = left + k + right >= span
    here, there, left, right = here[full], there[full], left[full], right[full]
    return here - left, here + k + right, tests.item[there]


def _slices(benchmark: DataFrame, item_id: str, text: str, slice_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """All test items in pieces of about ``slice_bytes`` of text."""
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = -(-total // slice_bytes)
    for k in range(pieces):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(pieces)) == k).collect()]


def mark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, gram: int = 4, slice_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with what each text shares with the test items.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Shared is every run of ``window`` words of an item, or the whole of an item
    that has fewer. Adds ``n_words``, ``n_hit`` (words inside shared runs),
    ``hit_runs`` (first word and end of each run, merged) and ``item_ids``
    (sorted as text); columns of these names are replaced.

    Documents are scanned where they lie, without a shuffle. Test items travel
    to them in slices of about ``slice_bytes`` of text, and a larger test set
    only means more slices. Items without an id mark words but can't be named.
    Null and empty texts have no words; an empty table or test set gives no hits.
    """
    added = {"n_words": T.LongType(), "n_hit": T.LongType(), "hit_runs": T.ArrayType(T.ArrayType(T.LongType())),
             "item_ids": T.ArrayType(T.StringType())}
    columns = [c for c in docs.columns if c not in added]
    schema = T.StructType([*(docs.schema[c] for c in columns), *(T.StructField(k, v) for k, v in added.items())])

    def scan(known, earlier: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in slabs(batches, text):
                words, first = _hashed_words(data, offsets)
                start, end, item = find_passages(words, first, known.value, window, gram)
                names = known.value.names
                runs = rows.column("hit_runs").to_pylist() if earlier else [[] for _ in range(rows.num_rows)]
                items = [set(x) for x in rows.column("item_ids").to_pylist()] if earlier else [set() for _ in range(rows.num_rows)]
                owner = np.searchsorted(first, start, "right") - 1
                for n, a, b, i in set(zip(owner.tolist(), start.tolist(), end.tolist(), item.tolist(), strict=True)):
                    runs[n].append([a - int(first[n]), b - int(first[n])])
                    if names[i] is not None:
                        items[n].add(names[i])
                runs = [_merged(x) for x in runs]
                new = [np.diff(first), [sum(b - a for a, b in x) for x in runs], runs, [sorted(x) for x in items]]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns),
                     *(pa.array(x, t) for x, t in zip(new, (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())), strict=True))],
                    [*columns, *added])
        return run

    out = docs.select(*columns)
    for n, items in enumerate([*_slices(benchmark, item_id, item_text, slice_bytes)] or [[]]):
        out = out.mapInArrow(scan(spark.sparkContext.broadcast(index_items(items, window, gram)), n > 0), schema)
    return out


def _merged(runs: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def documents_with_test_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words come from benchmark items, and from which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = mark_passages(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
