"""Remove long byte strings that already stand earlier in the corpus.

Sorting all suffixes of a corpus would move many times its size. Only suffixes
that may repeat are sorted here, bucket by bucket:

* Each string of ``length`` bytes has an anchor: the gram inside it with the
  smallest hash. Equal strings have equal anchors at equal distances, so anchors
  seen only once rule out everything around them.
* The suffixes around one repeated anchor form a bucket. They are sorted by few
  bytes, and long ties are resolved by ranks of sample positions that are
  computed before: from any suffix the next sample is less than ``STEP`` bytes
  away, and its rank stands for all bytes but ``STEP`` of the string.
* The strings around a very frequent anchor are dealt out by a hash of their own
  bytes, so a passage that many documents share does not meet in one task. A
  bucket that is still large is read in parts, and what is left of these is
  compared one distance from the anchor at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.seen_twice import maybe_in, seen_twice_and_often
from dockyard.llm.slabs import flat_bytes, mix64, rolling_hashes, slabs, span_hashes

GRAM = 32
STEP = 16
#: Suffix groups that are sorted at a time.
ROWS = 20_000
#: Single strings that are passed on at a time.
STRINGS = 50_000
FOUND = "key bigint, id bigint, sign bigint, start bigint, anchor int, body binary, cut bigint"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: first start, count, the anchor's place and hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    hashes = rolling_hashes(data, GRAM)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least = (hashes & ~low) | at.astype(np.uint64)
    window, reach = length - GRAM + 1, 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if window > reach:
        least = np.minimum(least[:reach - window], least[window - reach:])
    place = (least & low).astype(np.int64)
    inside = np.zeros(len(place) + 1, np.int64)
    sizes = np.diff(offsets)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    valid = np.cumsum(inside)[:-1] > 0
    border = np.zeros(len(place), dtype=bool)
    border[offsets[:-1][long]] = True
    new = valid.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~valid[:-1] | border[1:]
    first = np.flatnonzero(new)
    many = np.add.reduceat(valid.astype(np.int64), first) if len(first) else none
    return first, many, place[first], hashes[place[first]]


def repeats(body: np.ndarray, begin: np.ndarray, many: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """For every string: the row that holds its first copy.

    Row r has ``many[r]`` strings that start at ``begin[r]`` and the bytes after
    it in ``body``; ``anchor[r]`` is where its anchor lies from ``begin[r]``. Rows
    come in the order of the corpus. Strings are numbered row by row.
    """
    upto = np.concatenate([[0], np.cumsum(many)])
    row = np.repeat(np.arange(len(many)), many)
    step = np.arange(upto[-1]) - upto[row]
    # Samples lie STEP bytes apart, counted from the anchor.
    lead = anchor % STEP
    count = np.maximum(0, many - 1 - lead + STEP - 1) // STEP + 1
    numbers = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(numbers[-1]) - np.repeat(numbers[:-1], count)
    sample = np.repeat(begin + lead, count) + place * STEP
    spans = np.lib.stride_tricks.sliding_window_view(np.append(body, np.zeros(length, np.uint8)), length - STEP)
    ranks = np.unique(np.ascontiguousarray(spans[sample]).view(f"V{length - STEP}").ravel(), return_inverse=True)[1]
    ahead = (anchor[row] - step) % STEP
    rank = ranks[numbers[row] + (step + ahead - lead[row]) // STEP]
    # The bytes before the sample and those after its span: STEP in all.
    rest = np.arange(STEP)[None, :]
    rest = body[(begin[row] + step)[:, None] + rest + (rest >= ahead[:, None]) * (length - STEP)]
    words = np.ascontiguousarray(rest).view(np.uint64)
    columns = ((rank * STEP + ahead).astype(np.uint64), words[:, 0], words[:, 1])
    # One sort by all three; equal neighbours are then compared exactly.
    order = np.argsort(mix64(columns[0] + mix64(columns[1] + mix64(columns[2]))), kind="stable")
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for column in columns:
        column = column[order]
        same[1:] &= column[1:] == column[:-1]
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    owner = np.zeros(len(row), dtype=np.int64)
    owner[order] = order[leader]
    return owner


def _several(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[at] > 1


def _strings(rows: dict[str, np.ndarray], body: np.ndarray, begin: np.ndarray, row: np.ndarray, step: np.ndarray, length: int,
             keys: np.ndarray) -> pa.RecordBatch:
    """One row for each chosen string: the one that starts ``step`` bytes into its row's."""
    bytes_ = np.lib.stride_tricks.sliding_window_view(body, length)[begin[row] + step].ravel()
    ends = np.arange(len(row) + 1, dtype=np.int32) * length
    bodies = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bytes_)])
    return _found(keys, rows["id"][row], rows["sign"][row], rows["start"][row] + step, (rows["anchor"][row] - step).astype(np.int32),
                  bodies, np.zeros(len(row), np.int64))


def _by_distance(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Cut copies within one bucket of any size: equal strings lie equally far from their anchor."""
    table = table.combine_chunks()
    rows = {k: table.column(k).to_numpy() for k in ("id", "sign", "start", "anchor")}
    body, begin = flat_bytes(table.column("body").combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    many = np.diff(begin) - length + 1
    for distance in range(length - GRAM + 1):
        step = rows["anchor"].astype(np.int64) - distance
        own = np.flatnonzero((step >= 0) & (step < many))
        if len(own) > 1:
            strings = _strings(rows, body, begin, own, step[own], length, np.zeros(len(own), np.int64))
            yield from _sorted_out(pa.Table.from_batches([strings]), length, keep=False)


def _sorted_out(table: pa.Table, length: int, keep: bool, often: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Cut what has an earlier copy among these rows; with ``keep``, pass on rows that still have first copies.

    Of rows whose anchor is in the filter ``often``, each first copy is passed on
    by itself, under a key of its own bytes.
    """
    if not table.num_rows:
        return
    table = table.combine_chunks()
    rows = {k: table.column(k).to_numpy() for k in ("key", "id", "sign", "start", "anchor")}
    bodies = table.column("body").combine_chunks()
    order = np.lexsort((rows["start"], rows["sign"], rows["id"]))
    rows, bodies = {k: v[order] for k, v in rows.items()}, bodies.take(pa.array(order))
    body, begin = flat_bytes(bodies.cast(pa.large_binary()).view(pa.large_string()))
    many = np.diff(begin) - length + 1
    first = repeats(body, begin[:-1], many, rows["anchor"], length)
    row = np.repeat(np.arange(len(many)), many)
    step = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    # Rows that stand for the same place of the same text are no copies of each other.
    apart = np.zeros(len(row), dtype=bool)
    for column in ("id", "sign"):
        apart |= rows[column][row] != rows[column][row[first]]
    apart |= rows["start"][row] + step != rows["start"][row[first]] + step[first]
    new = apart.copy()
    new[1:] &= ~apart[:-1] | (row[1:] != row[:-1])
    starts = np.flatnonzero(new)
    if len(starts):
        runs = np.add.reduceat(apart.astype(np.int64), starts)
        own = row[starts]
        # Results need no partner any more, so they spread over all tasks.
        spread = mix64(rows["id"][own] ^ rows["start"][own]).view(np.int64)
        yield _found(spread, rows["id"][own], rows["sign"][own], rows["start"][own] + step[starts], np.zeros(len(own), np.int32),
                     pa.nulls(len(own), pa.binary()), runs + length - 1)
    if keep:
        left = np.flatnonzero(np.bincount(row, ~apart, len(many)) > 0)
        if often is not None:
            spread = maybe_in(often, rows["key"].view(np.uint64))
            left = left[~spread[left]]
            single = np.flatnonzero(~apart & spread[row])
            if len(single):
                at = begin[row[single]] + step[single]
                keys = span_hashes(body, at, at + length).view(np.int64)
            for i in range(0, len(single), STRINGS):
                own = single[i:i + STRINGS]
                yield _strings(rows, body, begin, row[own], step[own], length, keys[i:i + STRINGS])
        yield _found(*(rows[k][left] for k in ("key", "id", "sign", "start", "anchor")), bodies.take(pa.array(left)), np.zeros(len(left), np.int64))


def _found(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], [x.split()[0] for x in FOUND.split(", ")])


def _candidates(known, length: int):
    """Per task: strings around repeated anchors, after sorting out copies within the task.

    ``known`` broadcasts two filters: repeated anchors and very frequent ones.
    """

    def flush(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        keys = table.column("key").to_numpy()
        compared = _several(keys) | maybe_in(known.value[1], keys.view(np.uint64))
        yield from table.filter(pa.array(~compared)).to_batches()
        yield from _sorted_out(table.filter(pa.array(compared)), length, keep=True, often=known.value[1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for rows, data, offsets in slabs(batches, "text", 1 << 20):
            first, many, place, hashes = anchors(data, offsets, length)
            maybe = np.flatnonzero(maybe_in(known.value[0], hashes))
            first, many, place, hashes = first[maybe], many[maybe], place[maybe], hashes[maybe]
            text = np.searchsorted(offsets, first, "right") - 1
            sizes = many + length - 1
            ends = np.concatenate([[0], np.cumsum(sizes)])
            body = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
            bodies = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(body)])
            ids, signs = (rows.column(k).to_numpy() for k in ("id", "sign"))
            held.append(_found(hashes.view(np.int64), ids[text], signs[text], first - offsets[text], (place - first).astype(np.int32), bodies, np.zeros(len(first), np.int64)))
            if sum(x.num_rows for x in held) >= ROWS:
                yield from flush(held)
                held = []
        if held:
            yield from flush(held)

    return run


def _tables(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Join batches to tables of ``least`` rows or more, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= least:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _compare(length: int):
    """Compare whole buckets of rows that come sorted by key.

    The last bucket of each table may go on in the next one. It is held back;
    copies within a long part of it are sorted out first.
    """
    rows = ROWS

    def finish(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(x.num_rows for x in held) > 1:
            table = pa.Table.from_batches(held)
            yield from _sorted_out(table, length, keep=False) if table.num_rows <= rows else _by_distance(table, length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for table in _tables(batches, rows):
            cut = table.column("cut").to_numpy() > 0
            if cut.any():
                yield from table.filter(pa.array(cut)).to_batches()
                table = table.filter(pa.array(~cut))
            if not table.num_rows:
                continue
            keys = table.column("key").to_numpy()
            if held and keys[0] != last:
                yield from finish(held)
                held = []
            begin, end = np.searchsorted(keys, last, "right") if held else 0, np.searchsorted(keys, keys[-1])
            if begin and end:
                yield from finish([*held, *table.slice(0, begin).to_batches()])
                held = []
            if begin < end:
                inner = table.slice(begin, end - begin)
                yield from _sorted_out(inner.filter(pa.array(_several(keys[begin:end]))), length, keep=False)
            part, last = table.slice(end), keys[-1]
            if part.num_rows <= rows // 4:
                held += part.to_batches()
                continue
            for found in _sorted_out(part, length, keep=True):
                if found.num_rows and found.column("cut")[0].as_py():
                    yield found
                else:
                    held.append(found)
        yield from finish(held)

    return run


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, filter_bits: int = 1 << 28,
                   spread_from: int = 200_000) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id or further ahead in the same
    one; copies may overlap, and all strings are judged on the given texts.
    Returns ``doc_id``, ``kept`` (the remaining bytes; a cut can fall inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    ``filter_bits`` fixes the size of the filter of repeated anchors, 32 MB by
    default. There is an anchor for about every 35 bytes of text; a fuller filter
    only lets more strings through to the exact comparison. The strings around
    an anchor that occurs ``spread_from`` times or more are spread over all tasks.

    Ids are whole numbers. Documents without one come last. Documents that
    repeat an id are ordered by a hash of their text, and equal ones among them
    are not cut for each other. Null and empty texts stay empty; an empty table
    gives an empty result.
    """
    given = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("sign", F.xxhash64("text"))
    placed = given.withColumn("id", F.coalesce("id", F.lit(2**63 - 1)))

    def anchor_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, data, offsets in slabs(batches, "text", 1 << 20):
            yield anchors(data, offsets, length)[3]

    known = docs.sparkSession.sparkContext.broadcast(seen_twice_and_often(placed.select("text"), anchor_hashes, filter_bits, spread_from))
    cuts = (placed.mapInArrow(_candidates(known, length), FOUND).repartition("key").sortWithinPartitions("key")
            .mapInArrow(_compare(length), FOUND).groupBy("id", "sign")
            .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("cut")).alias("end"))).alias("cuts")))

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, spans = [], [], [], []
            for value, runs in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist(), strict=True):
                value, parts, at, count = value.encode(), [], 0, 0
                # ``at`` is where the last removed run ends.
                for start, end in sorted((r["start"], r["end"]) for r in runs or []):
                    if start > at or not count:
                        parts.append(value[at:start])
                        count += 1
                    at = max(at, end)
                kept.append(b"".join([*parts, value[at:]]))
                sizes.append(len(value))
                gone.append(len(value) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, gone, spans))],
                                             [doc_id, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([T.StructField(doc_id, T.LongType()), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans"))])
    keyed = given.withColumn("place", F.coalesce("id", F.lit(2**63 - 1)))
    return (keyed.join(cuts.withColumnRenamed("id", "place"), ["place", "sign"], "left").select("id", "text", "cuts").mapInArrow(cut_out, schema))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it stood earlier in the corpus, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
