"""Words of whole texts as numpy arrays: positions and 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls tab to
carriage return. Texts are taken from Arrow batches in slices of a few
megabytes, so memory stays bounded by the slice or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
# Words longer than this many bytes are hashed one by one.
LONG_WORD = 256

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # for each text its first word; one more entry at the end


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; one text is never cut."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each, plus the end; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _SECOND
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, taken eight bytes at a time."""
    length = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = length.astype(np.uint64) * _MULTIPLIER
    rows, done = np.arange(len(starts)), 0
    long = np.flatnonzero(length > LONG_WORD)
    while len(rows) and done < LONG_WORD:
        rest = length[rows] - done
        block = blocks[starts[rows] + done]
        spare = (np.maximum(8 - rest, 0) * 8).astype(np.uint64)
        hashes[rows] = mix(hashes[rows] ^ ((block << spare) * _MULTIPLIER))
        rows, done = rows[rest > 8], done + 8
    for i in long:
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def hash_words(words: Words) -> np.ndarray:
    return hash_slices(words.data, words.starts, words.ends)


def hash_windows(hashes: np.ndarray, size: int, row: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes, text borders ignored; empty if there are fewer.
    Hashes with another ``row`` are independent of each other."""
    total = max(len(hashes) - size + 1, 0)
    factors = mix(np.arange(1 + row * size, 1 + (row + 1) * size, dtype=np.uint64) * _SECOND) | np.uint64(1)
    out = np.zeros(total, np.uint64)
    for k in range(size):
        out += hashes[k : k + total] * factors[k]
    return mix(out)
