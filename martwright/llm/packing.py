"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Pieces and gaps are sorted by size. A sweep from the longest pieces down finds
for each length the successor gap: the smallest one it fits into. All pieces of
one length are matched at once, conflicts between them are settled by their
rank, gaps shrink, and the sweep goes on. No size exceeds the capacity, so the
sweep works on counts per size, however many documents there are; ranks and
places of the pieces themselves are worked out on the executors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.pieces import spans
from martwright.llm.storage import stored
from martwright.llm.word_tokens import read_tokenizer, worker_tokenizer
from martwright.llm.words import slices

CAPACITY = 4096
END_OF_TEXT = 1
# Pieces of one length are ranked in groups of about this many.
GROUP_PIECES = 500_000


class Match(NamedTuple):
    """Pieces of one length, from a rank on, that fill equal gaps of neighbouring sequences."""

    length: int
    rank: int
    sequence: int
    per_sequence: int
    offset: int


def match_sizes(counts: dict[int, int], capacity: int) -> list[Match]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences that have it, as (first, count)
    sizes: list[int] = []
    matches, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                heapq.heappush(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank = 0
        too_small = []
        while rank < counts[length]:
            while sizes and sizes[0] < length:
                too_small.append(heapq.heappop(sizes))
            left = counts[length] - rank
            if sizes:
                gap = sizes[0]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[heapq.heappop(sizes)]
            else:
                gap, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = gap // length
            placed = min(left, each * count)
            matches.append(Match(length, rank, first, each, capacity - gap))
            full, more = divmod(placed, each)
            leave(gap - each * length, first, full)
            leave(gap - more * length, first + full, 1 if more else 0)
            used = full + bool(more)
            leave(gap, first + used, count - used)
            rank += placed
        for gap in too_small:
            heapq.heappush(sizes, gap)
    return matches


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its gapless place in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``;
    other columns stay. It is read several times, so it should be a stored table.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    matches = match_sizes(lengths, capacity)
    table = np.array(sorted(matches), np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    # A common length is dealt into groups, each of which is ranked by itself.
    groups = np.ones(capacity + 1, np.int64)
    for length, count in lengths.items():
        groups[length] = count // GROUP_PIECES + 1
    dealt = F.element_at(F.lit(groups.tolist()), F.col("length").cast("int") + 1)
    ranked = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), dealt))
    sizes = ranked.groupBy("length", "_group").count().toPandas().sort_values(["length", "_group"])
    sizes["_before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    before = pieces.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in sizes[["length", "_group", "_before"]].itertuples(index=False)],
        "length bigint, _group bigint, _before bigint",
    )

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = table[np.searchsorted(keys, (length.to_numpy() << 48) | rank.to_numpy(), side="right") - 1]
        turn, seat = np.divmod(rank.to_numpy() - own[:, 1], own[:, 3])
        return pd.DataFrame({"sequence_id": own[:, 2] + turn, "offset": own[:, 4] + seat * own[:, 0]})

    return (
        ranked.selectExpr("*", "row_number() over (partition by length, _group order by doc_id, piece) - 1L as _rank")
        .join(F.broadcast(before), ["length", "_group"])
        .withColumn("_place", F.pandas_udf(place, "sequence_id bigint, offset bigint")(F.col("length"), F.col("_before") + F.col("_rank")))
        .select(*pieces.columns, "_place.*")
    )


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids`` of every document.

    A document is its text's ids and one end token; null texts are empty. Only
    documents longer than ``capacity`` are cut, into full pieces and a rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition)
        for batch in batches:
            for part in slices(batch):
                ids, ends = tokenizer.ids(part.column("text"))
                ids = np.insert(ids, ends[1:], END_OF_TEXT).astype("<u4")
                ends = ends + np.arange(len(ends))
                count = -(-np.diff(ends) // capacity)
                row = np.repeat(np.arange(len(count)), count)
                piece = spans(np.zeros(len(count), np.int64), count)
                start = piece * capacity
                first = ends[row] + start
                length = np.minimum(ends[row + 1] - first, capacity)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(row)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist(), strict=True)], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_pydict(columns)

    kinds = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, kinds)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = stored(token_pieces(docs, read_tokenizer(tokenizer), capacity, with_ids=False), "token_pieces")
    return pack(pieces, capacity)


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
