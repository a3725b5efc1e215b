"""Exact duplicates, within a new batch and against an immutable snapshot.

A snapshot keeps one row per distinct text: its SHA-256 digest, how many
documents hold it and the largest of their ids. Its digests are dealt into
buckets, and each bucket carries a static binary-fuse filter: about nine bits
per digest that never miss a member. A new batch is first grouped by itself;
its distinct digests meet the filters of their buckets, and only those that a
filter lets through are joined with the stored digests, byte for byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.storage import stored
from martwright.llm.words import mix

# Digests that one bucket, and so one task, holds on average.
BUCKET_DIGESTS = 500_000
_GOLDEN = 0x9E3779B97F4A7C15


class FuseFilter(NamedTuple):
    """A static filter: a key is a member if three cells together give its 8-bit fingerprint."""

    seed: int
    segment: int  # cells in a segment, a power of two
    cells: np.ndarray

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three cells in consecutive segments, and the fingerprint, of each key."""
        hashes = mix(keys ^ np.uint64(self.seed * _GOLDEN & 0xFFFF_FFFF_FFFF_FFFF))
        starts = len(self.cells) // self.segment - 2
        base = ((hashes >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
        inner = mix(hashes)
        mask = np.uint64(self.segment - 1)
        at = [(base + np.uint64(k)) * np.uint64(self.segment) + ((inner >> np.uint64(21 * k)) & mask) for k in range(3)]
        return np.stack(at, axis=1).astype(np.int64), hashes.astype(np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at, fingerprint = self.places(keys)
        return np.bitwise_xor.reduce(self.cells[at], axis=1) == fingerprint


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of distinct 64-bit keys, built by peeling cells that one key alone uses."""
    keys = np.unique(keys)
    segment = 1 << max(2, min(18, int(np.log(max(len(keys), 2)) / np.log(3.33) + 1)))
    cells = max(int(len(keys) * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 2)))), segment)
    seed = 0
    while True:
        seed += 1
        # Every few failures the filter gets more room, so small sets always end.
        size = (-(-int(cells * 1.1 ** (seed // 4)) // segment) + 2) * segment
        empty = FuseFilter(seed, segment, np.zeros(size, np.uint8))
        at, fingerprint = empty.places(keys)
        if (order := _peel(at, size)) is not None:
            break
    for rows, own in reversed(order):
        # A key's own cell is still 0 here, and no other key of its layer uses it.
        empty.cells[own] = fingerprint[rows] ^ np.bitwise_xor.reduce(empty.cells[at[rows]], axis=1)
    return empty


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Layers of keys with a cell of their own once earlier layers are gone; None if some never get one."""
    uses = np.bincount(at.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    for column in at.T:
        np.bitwise_xor.at(owner, column, np.arange(len(at)))
    layers, left = [], len(at)
    single = np.flatnonzero(uses == 1)
    while len(single):
        rows, first = np.unique(owner[single], return_index=True)
        layers.append((rows, single[first]))
        left -= len(rows)
        touched = at[rows].ravel()
        np.subtract.at(uses, touched, 1)
        np.bitwise_xor.at(owner, touched, np.repeat(rows, 3))
        touched = np.unique(touched)
        single = touched[uses[touched] == 1]
    return None if left else layers


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), "<u8")


def _bucket(buckets: int) -> Column:
    """Buckets come from the digest's last bytes, filter keys from its first."""
    return F.pmod(F.xxhash64(F.expr("substring(digest, 25, 8)")), F.lit(buckets)).cast("int")


def _filter_bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    made = build_filter(_keys(rows["digest"]))
    return pd.DataFrame({"bucket": [key[0]], "seed": [made.seed], "segment": [made.segment], "cells": [made.cells.tobytes()]})


def _screen_bucket(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    if not len(filters) or not len(rows):
        return rows.iloc[:0]
    (f,) = filters.itertuples()
    return rows[FuseFilter(f.seed, f.segment, np.frombuffer(f.cells, np.uint8)).holds(_keys(rows["digest"]))]


class Snapshot(NamedTuple):
    """Distinct texts of an immutable set of documents, and a filter per bucket."""

    texts: DataFrame  # digest, keep_id, group_size
    filters: DataFrame  # bucket, seed, segment, cells
    buckets: int


def group_texts(digests: DataFrame) -> DataFrame:
    """One row per distinct text: ``digest, keep_id`` (largest id) and ``group_size``."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def build_snapshot(digests: DataFrame) -> Snapshot:
    """Store the distinct texts of ``digests`` (``doc_id, digest``) with their filters."""
    texts = stored(group_texts(digests), "snapshot_texts")
    buckets = texts.count() // BUCKET_DIGESTS + 1
    filters = (
        texts.select("digest", _bucket(buckets).alias("bucket"))
        .groupBy("bucket")
        .applyInPandas(_filter_bucket, "bucket int, seed bigint, segment bigint, cells binary")
    )
    return Snapshot(texts, stored(filters, "snapshot_filters"), buckets)


def add_batch(snapshot: Snapshot, digests: DataFrame) -> DataFrame:
    """The groups of all documents once the batch ``digests`` has joined the snapshot."""
    new = stored(group_texts(digests), "batch_texts")
    # A batch far larger than the snapshot is screened in several groups for each filter.
    parts = new.count() // (snapshot.buckets * BUCKET_DIGESTS) + 1
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    known = (
        filters.groupBy("bucket", "part")
        .cogroup(new.select("digest", _bucket(snapshot.buckets).alias("bucket"), part.alias("part")).groupBy("bucket", "part"))
        .applyInPandas(_screen_bucket, "digest binary, bucket int, part int")
        .select("digest")
    )
    shared = stored(known.join(snapshot.texts, "digest"), "known_texts")
    return (
        snapshot.texts.join(shared.select("digest"), "digest", "left_anti")
        .union(new.join(shared.select("digest"), "digest", "left_anti"))
        .union(
            new.join(shared.withColumnsRenamed({"keep_id": "old_id", "group_size": "old_size"}), "digest").select(
                "digest", F.greatest("keep_id", "old_id"), F.expr("group_size + old_size")
            )
        )
    )


def duplicate_groups(docs: DataFrame, new: Column) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when their whole UTF-8 bytes are; a null text counts as empty.
    Rows where ``new`` holds are the batch, all others the snapshot it is
    checked against; the groups do not depend on that split. The row with the
    largest ``doc_id`` of a text stays. Rows without a ``doc_id`` count in
    ``group_size`` and are never kept unless their text has no other row. Rows
    that repeat both id and text are all marked as kept.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    digests = stored(docs.select("doc_id", digest.alias("digest"), new.alias("new")), "digests")
    snapshot = build_snapshot(digests.where("not coalesce(new, false)"))
    groups = add_batch(snapshot, digests.where("new"))
    # Most texts occur once and need no partner; a text held by many rows is a
    # large partition of the left side, which adaptive execution splits.
    return digests.join(groups.where("group_size > 1"), "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def odd_half() -> Column:
    """Half of all documents as a batch that arrives after the others."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, one half arriving as a batch after the other."""
    return duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), odd_half())


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per text: one with the largest ``doc_id``, or without an id if no row has one."""
    copies = duplicate_groups(docs, odd_half()).where("group_size > 1").groupBy("doc_id", "text_sha256", "kept")
    marked = stored(copies.agg(F.count("*").alias("rows")).where("not kept or rows > 1"), "text_copies")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)

    def same(marks: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(marks["doc_id"]) & (digest == marks["text_sha256"])

    others = docs.join(marked, same(marked), "left_anti")
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return others
    # These rows agree in id and text, so any one of them can stand for all.
    one = docs.join(repeated, same(repeated), "left_semi").groupBy(digest.alias("digest")).agg(F.first(F.struct("*")).alias("row"))
    return others.union(one.select("row.*"))
