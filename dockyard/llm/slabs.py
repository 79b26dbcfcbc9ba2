"""Text columns as flat byte arrays, for numpy work inside Arrow tasks.

A *slab* is a run of whole texts of a few megabytes. Its bytes lie end to end in
one array with one offset per text, so words, windows and hashes of all its
texts come from a few array operations. Memory follows the slab, not the batch;
only a single text longer than a slab makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15

#: ASCII letters in lower case; every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to a word when words are split at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slabs(batches: Iterable[pa.RecordBatch], text: str,
          limit: int = SLAB_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slabs: the rows, their text bytes and the texts' offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = flat_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words lie before each text.

    ``in_word`` says of each byte value whether it belongs to words. No word
    crosses from one text into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up_to(_BASE), up_to(pow(_BASE, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    up, down = _powers(1 << max(21, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_KEYS[data] * up[:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive bytes."""
    up, down = _powers(1 << max(21, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_KEYS[data] * up[:len(data)], out=sums[1:])
    out = sums[width:] - sums[:-width]
    out *= down[:len(out)]
    return mix64(out)


def whole_runs(batches: Iterable[pa.RecordBatch], key: str, least: int = 0) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is torn apart.

    Pieces have at least ``least`` rows, except the last.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        changed = held and held[-1].column(key)[-1].as_py() != keys[0]
        if changed or cut:
            ready = [*held, batch.slice(0, cut)] if cut else held
            if sum(x.num_rows for x in ready) >= least:
                yield pa.Table.from_batches(ready)
                held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
