"""Find hashes that occur more than once, with two Bloom filters.

One filter holds all hashes, the other those that came a second time. Every task
fills its own pair; pairs are merged slice by slice, and what is set in the first
filter of both was seen twice. The result never misses a repeated hash. It may
hold others, the more the fuller the filters are.

Hashes that come very often are counted on the way, so that later steps can
spread their rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockyard.llm.slabs import mix64

SLICE_BITS = 1 << 20
FLUSH_KEYS = 4_000_000
#: Hashes are counted where a task holds them this often at once.
COUNTED = 8
#: Size of the filter of very frequent hashes, in bits.
OFTEN_BITS = 1 << 22
PARTS = "slice int, once binary, twice binary, often binary, counts binary"


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions for each hash."""
    return np.stack([hashes % np.uint64(bits), mix64(hashes) % np.uint64(bits)], axis=1).astype(np.int64)


def maybe_in(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter, given as packed bits, may hold."""
    at = _places(hashes, len(packed) * 8)
    return ((packed[at >> 3] >> (7 - (at & 7))) & 1).all(axis=1)


def _partial_filters(hashes_of: Callable, bits: int):
    """Per task: the filters of its own rows, in compressed slices."""

    def rows(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.unique(np.concatenate(hashes), return_counts=True)
        once, twice = np.unique(_places(seen, bits)), np.unique(_places(seen[counts > 1], bits))
        often, counts = seen[counts >= COUNTED], counts[counts >= COUNTED]
        home = _places(often, bits)[:, 0] // SLICE_BITS
        packed = []
        for k in range(max(1, bits // SLICE_BITS)):
            own = []
            for found in (once, twice):
                lo, hi = np.searchsorted(found, [k * SLICE_BITS, (k + 1) * SLICE_BITS])
                slice_ = np.zeros(min(bits, SLICE_BITS), dtype=bool)
                slice_[found[lo:hi] - k * SLICE_BITS] = True
                own.append(zlib.compress(np.packbits(slice_).tobytes(), 1) if hi > lo else b"")
            if own[0]:
                packed.append((k, *own, often[home == k].tobytes(), counts[home == k].tobytes()))
        if packed:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in packed], pa.int32()),
                                              *(pa.array([x[i] for x in packed], pa.binary()) for i in (1, 2, 3, 4))],
                                             ["slice", "once", "twice", "often", "counts"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = [], 0
        for found in hashes_of(batches):
            hashes.append(found)
            held += len(hashes[-1])
            if held >= FLUSH_KEYS:
                yield from rows(hashes)
                hashes, held = [], 0
        if held:
            yield from rows(hashes)

    return build


def _merge_filters(bits: int, many: int):
    """Fold partial filters one by one; what two of them share was seen twice. Add up the counts."""
    empty = bytes(min(bits, SLICE_BITS) // 8)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[np.ndarray]] = {}
        totals: dict[int, Counter[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[x]) if row[x] else empty, np.uint8)
                               for x in ("once", "twice"))
                counted = (np.frombuffer(row["often"], np.uint64).tolist(), np.frombuffer(row["counts"], np.int64).tolist())
                totals.setdefault(row["slice"], Counter()).update(dict(zip(*counted, strict=True)))
                if row["slice"] in seen:
                    had = seen[row["slice"]]
                    had[1] |= twice | (had[0] & once)
                    had[0] |= once
                else:
                    seen[row["slice"]] = [once.copy(), twice.copy()]
        for k, (_, twice) in seen.items():
            if twice.any():
                often = np.array([x for x, count in totals[k].items() if count >= many], np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (twice, often))],
                                                 ["slice", "twice", "often"])

    return merge


def seen_twice_and_often(rows: DataFrame, hashes_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], bits: int,
                         many: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter of repeated hashes, and a small one of those that come ``many`` times or more.

    Both are packed bits of a fixed size, whatever the table's. Occurrences count
    where a task holds ``COUNTED`` or more of them at once, so the second filter
    can miss a hash that is spread thinly.
    """
    parts = rows.mapInArrow(_partial_filters(hashes_of, bits), PARTS)
    merged = parts.repartition("slice").mapInArrow(_merge_filters(bits, many), "slice int, twice binary, often binary")
    out, often = np.zeros(bits // 8, dtype=np.uint8), np.zeros(OFTEN_BITS // 8, dtype=np.uint8)
    size = min(bits, SLICE_BITS) // 8
    for row in merged.toLocalIterator():
        out[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
        at = _places(np.frombuffer(row["often"], np.uint64), OFTEN_BITS).ravel()
        np.bitwise_or.at(often, at >> 3, (128 >> (at & 7)).astype(np.uint8))
    return out, often


def seen_twice(rows: DataFrame, hashes_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Packed bits of the filter of hashes that ``hashes_of`` gives more than once over all rows.

    ``bits``, a power of two, fixes the size of the result whatever the table's.
    """
    return seen_twice_and_often(rows, hashes_of, bits, 1 << 62)[0]
