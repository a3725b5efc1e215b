"""Token ids of many small byte strings, each distinct one encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# A worker forgets its cache beyond this many entries; results do not depend on it.
CACHE_PIECES = 1_000_000


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings that lie one after the other in ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class PieceCache:
    """Encodes pieces with ``encode``, which gets distinct pieces that it has not seen.
    Known ids are kept as bytes, which need far less memory than lists."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[list[int]]]):
        self.encode: Callable[[list[bytes]], Iterable[list[int]]] = encode
        self.known: dict[bytes, bytes] = {}

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each piece has."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        missing = [p for p in distinct if p not in self.known]
        self.known.update((p, array("i", ids).tobytes()) for p, ids in zip(missing, self.encode(missing), strict=True))
        found = [self.known[p] for p in distinct]
        length = np.fromiter(map(len, found), np.int64, len(found)) // array("i").itemsize
        flat = np.frombuffer(b"".join(found), np.intc).astype(np.int32, copy=False)
        chosen = coded.indices.to_numpy()
        counts = length[chosen]
        return flat[spans((np.cumsum(length) - length)[chosen], counts)], counts


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive places from ``starts[i]`` on, for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
