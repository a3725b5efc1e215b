"""Remove passages that an earlier document holds word for word.

A window is ``WINDOW`` consecutive words. Every word covered by a window that
also starts in a document with a smaller id is removed; windows are judged on
the input. The work is done in two passes:

1. A count-min sketch, merged from all partitions, overestimates how often each
   window occurs. It counts one anchor per window: the smallest hash among its
   ``ANCHOR``-word pieces. Neighbouring windows mostly share their anchor, so the
   sketch sees a fifth of the keys, and equal windows have equal anchors.
2. Windows estimated to repeat are grouped exactly, by 128 bits of their words.

Copies of a whole text go through both passes once: the first document holds
them all, so its copies lose every word that a window covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.llm.repeats import find_repeated
from martwright.llm.storage import stored
from martwright.llm.words import Words, hash_windows, hash_words, slices, split_words

WINDOW = 13
ANCHOR = 5
SKETCH_BITS = 28
# Text that is worked on at once. Its words, hashes and windows take some thirty times as much.
SLICE_BYTES = 1 << 20
# Rows may share an id and differ in text, so what is cut is looked up by both.
ROW_KEY = ["doc_id", "text_hash"]


def _window_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window that lies in one text, and that text's row."""
    counts = np.diff(words.first)
    windows = np.maximum(counts - WINDOW + 1, 0)
    row = np.repeat(np.arange(len(counts)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return words.first[row] + within, row


def _anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the window at each word: its smallest piece hash, and the word where that piece starts."""
    pieces = hash_windows(hashes, ANCHOR)
    span = WINDOW - ANCHOR + 1
    total = max(len(pieces) - span + 1, 0)
    best, place = pieces[:total].copy(), np.arange(total)
    for k in range(1, span):
        less = pieces[k : k + total] < best
        best[less] = pieces[k : k + total][less]
        place[less] = np.flatnonzero(less) + k
    return best, place


def _sketched(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in slices(batch, limit=SLICE_BYTES):
        words = split_words(part.column("text"))
        at, _ = _window_rows(words)
        best, place = _anchors(hash_words(words))
        if len(at):
            yield best[at[np.append(True, np.diff(place[at]) != 0)]]


def _windows(repeated):
    def run(batches):
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words = split_words(part.column("text"))
                hashes = hash_words(words)
                at, row = _window_rows(words)
                kept = repeated.value.maybe(_anchors(hashes)[0][at]) if len(at) else np.zeros(0, bool)
                at, row = at[kept], row[kept]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(name).take(pa.array(row)) for name in ROW_KEY),
                        pa.array((at - words.first[row]).astype(np.int64)),
                        *(pa.array(hash_windows(hashes, WINDOW, k)[at].view(np.int64)) for k in (0, 1)),
                    ],
                    names=[*ROW_KEY, "word", "high", "low"],
                )

    return run


def _covered(starts: list[int] | None, words: int, whole: bool) -> np.ndarray:
    """Which words of a text are covered by the windows that start at ``starts``."""
    if whole:
        return np.full(words, words >= WINDOW)
    change = np.zeros(words + 1, np.int64)
    if starts:
        at = np.asarray(starts)
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _cut(batches):
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            words = split_words(part.column("text"))
            kept, total, removed = [], [], []
            for row, (starts, copy) in enumerate(zip(part.column("starts").to_pylist(), part.column("copy").to_pylist(), strict=True)):
                begin, end = words.first[row], words.first[row + 1]
                gone = _covered(starts, end - begin, copy)
                text = part.column("text")[row]
                if gone.any():
                    spans = zip(words.starts[begin:end][~gone].tolist(), words.ends[begin:end][~gone].tolist(), strict=True)
                    data = words.data
                    text = b" ".join(data[s:e].tobytes() for s, e in spans).decode()
                else:
                    text = text.as_py()
                kept.append(text)
                total.append(int(end - begin))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("rest"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["rest", "text", "n_words", "n_removed"],
            )


def repeated_windows(docs: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``doc_id, text_hash, starts``: for each text of ``docs`` (those two and ``text``) the
    windows, by their first word, that also start in a document with a smaller ``doc_id``.
    Texts without any are left out."""
    docs = docs.select(*ROW_KEY, "text")
    repeated = docs.sparkSession.sparkContext.broadcast(find_repeated(docs, _sketched, sketch_bits, depth=2))
    # Both uses below hash the texts again, which takes less than keeping all windows would.
    windows = docs.mapInArrow(_windows(repeated), "doc_id bigint, text_hash bigint, word bigint, high bigint, low bigint")
    first = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    return (
        windows.join(first, ["high", "low"])
        .where("doc_id > first")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("word").alias("starts"))
    )


def remove_passages(docs: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    A text that loses words comes back as its other words joined by one space;
    any other text, null included, is unchanged. Rows that repeat a ``doc_id``
    are one document: they lose nothing to each other, and each loses the passages
    of its own text that earlier documents hold. Rows without an id never lose words.
    ``sketch_bits`` bounds memory only: results do not depend on it. The
    columns ``n_words`` and ``n_removed`` replace ones of the same name.
    """
    added = ["n_words", "n_removed"]
    others = [c for c in docs.columns if c not in ("text", *added)]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.struct(*(f"`{c}`" for c in others)).alias("rest"))
    keys = stored(rows.where("doc_id is not null and text is not null").select(*ROW_KEY, F.sha2("text", 256).alias("digest")), "text_digests")
    groups = keys.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(keys.join(groups, "digest").where("doc_id > first").select(*ROW_KEY).distinct(), "text_copies")
    starts = repeated_windows(rows.where("doc_id is not null").join(copies, ROW_KEY, "left_anti"), sketch_bits)
    cut = (
        rows.join(copies.withColumn("copy", F.lit(True)), ROW_KEY, "left")
        .withColumn("copy", F.coalesce("copy", F.lit(False)))
        .join(starts, ROW_KEY, "left")
        .mapInArrow(_cut, StructType([rows.schema["rest"]]).add("text", "string").add("n_words", "long").add("n_removed", "long"))
    )
    names = [c for c in docs.columns if c not in added]
    return cut.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in names), *added)


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, how many are removed, and a digest of those kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    # Plain SQL, because a second Python step here would keep a second worker for every task.
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
