"""Which hashed keys may occur more than once in a whole corpus.

A count-min sketch in bounded memory: each task sends the cells that its keys
hit, the cells are added up by region, and what comes back is one bit per cell,
set where at least two keys met. A key is *maybe repeated* if its bit is set in
every row of the sketch. Counts are only ever overestimated, so a key that
occurs twice is never missed; a full sketch only lets more keys through.
An almost empty one is folded, so that a small corpus sends a small sketch around.
On request a second bit tells where many keys met, which separates common keys
from rare ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import mix

REGION_BITS = 16
# A task sends its cells whenever it holds this many keys.
FLUSH_KEYS = 500_000
# A sketch is folded in half while fewer than one in this many of its cells is set.
SPARSE = 512


def cells_of(keys: np.ndarray, bits: int, depth: int) -> Iterator[np.ndarray]:
    """The key's cell in each row of the sketch, rows laid one after the other."""
    for row in range(depth):
        own = keys if not row else mix(keys + np.uint64(row))
        yield (own & np.uint64((1 << bits) - 1)) + np.uint64(row << bits)


class Repeated:
    """One bit per cell of the merged sketch for each level; ``maybe`` tests keys against
    the first level (at least two hits), ``common`` against the second, if there is one."""

    def __init__(self, packed: np.ndarray, bits: int, depth: int, many: np.ndarray | None = None):
        self.packed, self.bits, self.depth, self.many = packed, bits, depth, many

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        return self._set(self.packed, keys)

    def common(self, keys: np.ndarray) -> np.ndarray:
        return np.zeros(len(keys), bool) if self.many is None else self._set(self.many, keys)

    def _set(self, packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for cells in cells_of(keys, self.bits, self.depth):
            found &= (packed[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _folded(packed: np.ndarray, bits: int, depth: int) -> tuple[np.ndarray, int]:
    """The sketch's levels with as few cells as still tell keys apart, and their bits.
    Cells of keys that differ only in the highest bit are joined, and one that was set stays set."""
    packed = packed.reshape(len(packed), depth, -1)
    while bits > REGION_BITS and np.bitwise_count(packed[0]).sum(dtype=np.int64) * SPARSE < depth << bits:
        lower, upper = np.split(packed, 2, axis=2)
        packed, bits = lower | upper, bits - 1
    return packed.reshape(len(packed), -1), bits


def _packed_cells(keys: list[np.ndarray], bits: int, depth: int, most: int) -> pa.RecordBatch:
    cells = np.sort(np.concatenate([c for part in keys for c in cells_of(part, bits, depth)]))
    # ``most`` hits are as good as any number: a common key costs no more than that.
    spare = np.zeros(len(cells), bool)
    spare[most:] = cells[most:] == cells[:-most]
    cells = cells[~spare]
    regions, at = np.unique(cells >> np.uint64(REGION_BITS), return_index=True)
    offsets = np.append(at, len(cells)).astype(np.int32) * 2
    low = cells.astype(np.uint16)
    hits = pa.Array.from_buffers(pa.binary(), len(regions), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
    return pa.RecordBatch.from_arrays([pa.array(regions.astype(np.int32)), hits], names=["region", "hits"])


def find_repeated(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int, depth: int, many: int = 2) -> Repeated:
    """Sketch the keys that ``keys`` draws from each batch of ``df``.

    ``2 ** bits`` cells in each of ``depth`` rows; the result takes at most an eighth
    of a byte per cell, whatever the size of the corpus, and twice that if keys that
    occur at least ``many`` (up to 127) times are to be told apart.
    """
    levels = sorted({2, many})

    def hit(batches):
        held, count = [], 0
        for batch in batches:
            for part in keys(batch):
                held.append(part)
                count += len(part)
                if count >= FLUSH_KEYS:
                    yield _packed_cells(held, bits, depth, many)
                    held, count = [], 0
        if count:
            yield _packed_cells(held, bits, depth, many)

    def add(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for region, hits in zip(batch.column("region").to_pylist(), batch.column("hits"), strict=True):
                cells = np.frombuffer(hits.as_buffer(), np.uint16)
                own = counts.setdefault(region, np.zeros(1 << REGION_BITS, np.uint8))
                at = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
                own[cells[at]] = np.minimum(own[cells[at]] + np.diff(np.append(at, len(cells))), many)
        for region, own in counts.items():
            packed = b"".join(np.packbits(own >= level, bitorder="little").tobytes() for level in levels)
            yield pa.RecordBatch.from_pydict({"region": pa.array([region], pa.int32()), "repeated": pa.array([packed], pa.binary())})

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (
        df.mapInArrow(hit, "region int, hits binary")
        .repartition(parts, F.col("region"))
        .mapInArrow(add, "region int, repeated binary")
    )
    packed = np.zeros((len(levels), (depth << bits) // 8), np.uint8)
    step = (1 << REGION_BITS) // 8
    for row in merged.toLocalIterator():
        packed[:, row["region"] * step : (row["region"] + 1) * step] = np.frombuffer(row["repeated"], np.uint8).reshape(len(levels), step)
    packed, bits = _folded(packed, bits, depth)
    return Repeated(packed[0], bits, depth, packed[1] if len(levels) > 1 else None)
