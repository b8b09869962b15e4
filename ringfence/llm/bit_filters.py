"""Bit filters of hashes: built in tasks, merged in parts and small enough to send to every task.

A filter never misses a hash that was added.  It can take others for known, the
more the fuller it is, so whoever uses one confirms what it lets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PLACES = 4
_PART_BYTES = 1 << 16
#: Columns of the rows that ``SeenFilters.parts`` gives.
PARTS_SQL = "part int, once binary, twice binary"


def filter_size(expected: int, largest: int = 1 << 30) -> int:
    """Bits for ``expected`` hashes: a power of two, 16 or more for each hash, ``largest`` at most."""
    return min(largest, max(8 * _PART_BYTES, 1 << (16 * max(1, expected) - 1).bit_length()))


class BitFilter:
    """A set of 64-bit hashes in a fixed number of bits, a power of two."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.data = np.zeros(bits // 8, dtype=np.uint8) if data is None else data
        self._last = np.uint64(bits - 1)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        step = (mixed >> np.uint64(33)) | np.uint64(1)
        for i in range(_PLACES):
            place = (mixed + np.uint64(i) * step) & self._last
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for byte, bit in self._places(hashes):
            found &= (self.data[byte] & bit) != 0
        return found


class SeenFilters:
    """Which hashes were seen once or more, and which of them twice or more."""

    def __init__(self, bits: int):
        self.once, self.twice = BitFilter(bits), BitFilter(bits)

    def see(self, hashes: np.ndarray) -> None:
        distinct, counts = np.unique(hashes, return_counts=True)
        self.twice.add(distinct[(counts > 1) | self.once.holds(distinct)])
        self.once.add(distinct)

    def parts(self) -> Iterator[pa.RecordBatch]:
        """The filters cut into parts, empty ones left out."""
        for first in range(0, len(self.once.data), _PART_BYTES):
            once, twice = (f.data[first:first + _PART_BYTES] for f in (self.once, self.twice))
            if once.any():
                yield pa.record_batch({"part": pa.array([first // _PART_BYTES], type=pa.int32()),
                                       "once": pa.array([_packed(once)]), "twice": pa.array([_packed(twice)])})


def merged_filters(built: DataFrame, bits: int) -> SeenFilters:
    """The filters of all tasks as one; ``built`` has the parts that the tasks made.

    What two tasks have each seen once was seen twice.  Every part is merged in one
    place, batch by batch, so only the finished filters reach the driver.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = map(_unpacked, packed)
                if part in merged:
                    before, again = merged[part]
                    once, twice = before | once, again | twice | (before & once)
                merged[part] = once, twice
        for part, (once, twice) in merged.items():
            yield pa.record_batch({"part": pa.array([part], type=pa.int32()),
                                   "once": pa.array([_packed(once)]), "twice": pa.array([_packed(twice)])})

    seen = SeenFilters(bits)
    for part, *packed in zip(*(c.to_pylist() for c in built.repartition("part").mapInArrow(merge, PARTS_SQL).toArrow().columns)):
        for whole, own in zip((seen.once, seen.twice), packed):
            whole.data[part * _PART_BYTES:(part + 1) * _PART_BYTES] = _unpacked(own)
    return seen


def _packed(data: np.ndarray) -> bytes:
    return pa.compress(data.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=_PART_BYTES, codec="zstd", asbytes=True), dtype=np.uint8)
