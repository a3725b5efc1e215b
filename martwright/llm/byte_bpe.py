"""Byte-level BPE: encode texts into token ids, and back.

Texts are first cut into pieces, the way this pattern would match them:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No pattern is run. Every code point has a class, and each class is a function
from the tokenizer's state before it to the state after it. Such functions
compose associatively, so the states of a whole batch come from a scan over
composed functions, many stretches at a time, and a piece begins wherever class
and state say so. Pieces are then merged by rank, each distinct one once.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.pieces import PieceCache, binary_array, spans
from martwright.llm.words import slices, text_bytes

# Code point classes. STMD are the letters that end a contraction such as 's; RV and L can
# begin one such as 're or 'll, which depends on the letter after them.
LETTER, STMD, RV, L, NUMBER, SPACE, WHITE, QUOTE, OTHER, BORDER = range(10)
# Symbols are the classes, but for these: a letter that begins a two-letter ending, and
# white space that is the last of its run with more text after it.
OPENING, LAST_WHITE = RV, L
LAST_SPACE = BORDER + 1
# White space code points.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States: what kind of piece the last code point left open. DONE leaves nothing open,
# BLANK is a space that the next run joins, TICK a quote that began a piece, and ENDING
# the first letter of a two-letter contraction.
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, BLANK, TICK, ENDING = range(8)
_OPENED = {
    LETTER: IN_LETTERS, STMD: IN_LETTERS, OPENING: IN_LETTERS, NUMBER: IN_NUMBERS, QUOTE: TICK, OTHER: IN_OTHERS,
    SPACE: IN_WHITE, WHITE: IN_WHITE, LAST_WHITE: DONE, LAST_SPACE: BLANK, BORDER: DONE,
}
STRETCH = 64
# Longer pieces are merged with a heap.
SHORT_PIECE = 40


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins with it."""
    if symbol == BORDER:
        return DONE, False
    opened = _OPENED[symbol]
    if state == ENDING:
        return DONE, False
    if state == TICK and symbol in (STMD, OPENING):
        return (DONE if symbol == STMD else ENDING), False
    run = IN_OTHERS if opened == TICK else opened
    if run in (IN_LETTERS, IN_NUMBERS, IN_OTHERS) and (state in (run, BLANK) or (state == TICK and run == IN_OTHERS)):
        return run, False
    if symbol in (SPACE, WHITE) and state == IN_WHITE:
        return IN_WHITE, False
    return opened, True


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """State functions, the function of each symbol, their composition, and where pieces begin."""
    symbols = range(LAST_SPACE + 1)
    moves = [tuple(step(s, x)[0] for s in range(8)) for x in symbols]
    functions = [tuple(range(8)), *dict.fromkeys(moves)]
    functions = list(dict.fromkeys(functions))
    for f in functions:  # grows until it holds every composition
        functions += [h for h in dict.fromkeys(tuple(m[s] for s in f) for m in moves) if h not in functions]
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    begins = np.array([[step(s, x)[1] for s in range(8)] for x in symbols])
    return np.array(functions, np.uint8), np.array([number[m] for m in moves], np.uint16), compose, begins


def scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all functions up to and including each place; 0 is the identity."""
    if len(functions) <= STRETCH:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    lanes = -(-len(functions) // STRETCH)
    padded = np.zeros(lanes * STRETCH, np.uint16)
    padded[: len(functions)] = functions
    columns = np.ascontiguousarray(padded.reshape(lanes, STRETCH).T)
    flat, width = compose.ravel(), np.uint32(len(compose))
    for i in range(1, STRETCH):
        columns[i] = flat[columns[i - 1] * width + columns[i]]
    before = np.concatenate([np.zeros(1, np.uint16), scan(columns[-1], compose)[:-1]])
    return flat[before * width + columns].T.ravel()[: len(functions)]


@cache
def _classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    kinds = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    table[[k == "L" for k in kinds]] = LETTER
    table[[k == "N" for k in kinds]] = NUMBER
    table[WHITE_SPACE] = WHITE
    for letters, kind in (("stmd", STMD), ("rv", RV), ("l", L), (" ", SPACE), ("'", QUOTE), ("\ud800", BORDER)):
        table[[ord(c) for c in letters]] = kind
    return table


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces of all texts in order, and how many each text has. A null text has none."""
    data, _ = text_bytes(texts)
    # A code point that no text can hold marks where each text ends.
    joined = "".join(f"{t or ''}\ud800" for t in texts.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[points]
    after, next_point = np.append(kind[1:], BORDER), np.append(points[1:], 0)
    white = (kind == SPACE) | (kind == WHITE)
    last = white & (after != SPACE) & (after != WHITE) & (after != BORDER)
    symbols = np.where((kind == RV) | (kind == L), LETTER, kind)
    symbols[((kind == RV) & (next_point == ord("e"))) | ((kind == L) & (next_point == ord("l")))] = OPENING
    symbols[last] = np.where(kind[last] == SPACE, LAST_SPACE, LAST_WHITE)

    functions, of_symbol, compose, begins = _tables()
    states = functions[scan(of_symbol[symbols], compose), DONE]
    first = begins[symbols, np.append(np.uint8(DONE), states[:-1])]
    size = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
    border = kind == BORDER
    size[border] = 0
    offsets = np.append((np.cumsum(size) - size)[first], len(data))
    return binary_array(data, offsets), np.diff(np.cumsum(first)[border], prepend=0)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join neighbouring parts of a piece, lowest rank first and then leftmost, until none can be joined."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) <= SHORT_PIECE:
        return _merge_short(piece, ranks)
    ends = list(range(1, len(piece) + 1))  # end of the part that starts at each place
    before = list(range(-1, len(piece) - 1))

    def offer(at: int) -> None:
        if at >= 0 and ends[at] < len(piece) and (rank := ranks.get(piece[at : ends[ends[at]]])) is not None:
            heapq.heappush(waiting, (rank, at, ends[ends[at]]))

    waiting: list[tuple[int, int, int]] = []
    for at in range(len(piece) - 1):
        offer(at)
    while waiting:
        _, at, end = heapq.heappop(waiting)
        if ends[at] and ends[at] < len(piece) and ends[ends[at]] == end:
            gone = ends[at]
            ends[at], ends[gone] = end, 0
            if end < len(piece):
                before[end] = at
            offer(at)
            offer(before[at])
    parts, at = [], 0
    while at < len(piece):
        parts.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return parts


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge`` by looking at all pairs each time, which is faster while they are few."""
    rank, never = ranks.get, 1 << 62
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < never:
        at = pairs.index(lowest)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = rank(parts[at] + parts[at + 1], never)
        if at:
            pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
    return [ranks[p] for p in parts]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, as stored one per line in base64."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, offsets``: the tokens of each whole ``text`` and the byte where each begins.

    Null and empty texts have no tokens. Other columns are ignored. Special
    tokens in a text are ordinary text. A text is encoded in one task's memory.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held.value
        length = _token_lengths(own)
        pieces = PieceCache(lambda missing: [merge(p, own) for p in missing])
        for batch in batches:
            for part in slices(batch):
                cut, per_text = cut_pieces(part.column("text"))
                ids, per_piece = pieces.ids(cut)
                ends = np.cumsum(np.append(0, per_piece))[np.cumsum(np.append(0, per_text))]
                start = np.cumsum(length[ids]) - length[ids]
                start -= np.repeat(text_bytes(part.column("text"))[1][:-1], np.diff(ends))
                limits = pa.array(ends.astype(np.int32))
                lists = [pa.ListArray.from_arrays(limits, pa.array(x.astype(np.int32))) for x in (ids, start)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], names=["doc_id", "ids", "offsets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, offsets array<int>")


def _token_lengths(ranks: dict[bytes, int]) -> np.ndarray:
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    length[list(ranks.values())] = [len(t) for t in ranks]
    return length


def _small(batch: pa.RecordBatch, ids: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows that hold about so many ids."""
    offsets, at = batch.column("ids").offsets.to_numpy(), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + ids, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``bytes``, put together from its ``ids`` at their ``offsets``."""
    held = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = _token_lengths(held.value)
        by_id = sorted(held.value, key=held.value.get)
        table = np.frombuffer(b"".join(by_id), np.uint8)
        place = np.cumsum(length) - length
        for batch in batches:
            for part in _small(batch):
                ids, starts = (part.column(c).flatten().to_numpy() for c in ("ids", "offsets"))
                data = table[spans(place[ids], length[ids])]
                ends = np.append(0, np.cumsum(length[ids]))
                limits = part.column("ids").offsets.to_numpy()
                limits = limits - limits[0]
                # Where a text's first token lies in the decoded data; later ones follow from their offsets.
                texts = binary_array(data, ends[limits]).cast(pa.binary())
                assert np.array_equal(starts, ends[:-1] - np.repeat(ends[limits[:-1]], np.diff(limits)))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "bytes"])

    return encoded.mapInArrow(run, encoded.select("doc_id", "ids", "offsets").schema.add("bytes", "binary"))


def _digest(batches):
    for batch in batches:
        for part in _small(batch):
            lists = part.column("ids")
            ids = [sha256(" ".join(map(str, lists[i].values.to_pylist())).encode()).hexdigest() for i in range(len(lists))]
            texts = [sha256(b.as_buffer()).hexdigest() for b in part.column("bytes")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists.value_lengths().cast(pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )


def encoding_report(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give digests of ids and bytes.
    ``ranks_path`` defaults to a file in the folder ``TOKENIZER_DIR``."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return decode(encode(docs, ranks), ranks).mapInArrow(
        _digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
