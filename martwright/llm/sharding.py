"""Shards of nearly equal size, cut from a sorted key space by sampled splitters.

Records are ordered by a hash of their text and then by id, so equal texts lie
next to each other. A size-weighted sample of that order gives quantile
boundaries; the exact weight of every range is then measured, and ranges that
came out too heavy are sampled and cut again. Finally neighbouring ranges are
joined into shards. Only boundaries and range totals reach the driver, and both
are bounded by ``RANGES_PER_SHARD``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.storage import stored

# A shard is made of about this many ranges, which bounds how far it can miss its size.
RANGES_PER_SHARD = 64
# Key samples drawn for each range that is to be cut.
SAMPLES_PER_RANGE = 8
ROUNDS = 6


class Splitters(NamedTuple):
    """Sorted boundaries in (hash, id) order; range ``k`` ends before boundary ``k``."""

    hashes: np.ndarray
    ids: np.ndarray

    def range_of(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.hashes, hashes, side="left")
        high = np.searchsorted(self.hashes, hashes, side="right")
        # Only texts that a boundary cuts through need their ids compared.
        for first in np.unique(low[low < high]):
            rows = (low == first) & (high > first)
            end = high[rows][0]
            low[rows] = first + np.searchsorted(self.ids[first:end], ids[rows], side="right")
        return low.astype(np.int32)

    def and_more(self, hashes: np.ndarray, ids: np.ndarray) -> Splitters:
        both = np.unique(np.stack([np.append(self.hashes, hashes), np.append(self.ids, ids)], axis=1), axis=0)
        return Splitters(both[:, 0], both[:, 1])


def _range(splitters: Splitters) -> Column:
    def find(hashes: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(splitters.range_of(hashes.to_numpy(np.int64), ids.to_numpy(np.int64)))

    return F.pandas_udf(find, "int")("key", "tie")


def _cut_points(sample: pd.DataFrame, pieces: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of each range's sample, as many as turn it into its number of pieces."""
    chosen = []
    for number, own in sample.groupby("range"):
        own = own.sort_values(["key", "tie"])
        at = np.unique(np.arange(1, pieces[number]) * len(own) // pieces[number])
        chosen.append(own.iloc[at][["key", "tie"]].to_numpy(np.int64))
    both = np.concatenate([*chosen, np.zeros((0, 2), np.int64)])
    return both[:, 0], both[:, 1]


def find_splitters(records: DataFrame, shards: int) -> tuple[Splitters, pd.DataFrame]:
    """Boundaries for ``records`` (``key, tie, size``), and rows and size of each range."""
    splitters = Splitters(np.zeros(0, np.int64), np.zeros(0, np.int64))
    for attempt in range(ROUNDS + 1):
        totals = (
            records.groupBy(_range(splitters).alias("range"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
            .toPandas()
            .sort_values("range")
        )
        share = int(totals["size"].sum()) / (shards * RANGES_PER_SHARD)
        heavy = totals[(totals["size"] > 2 * share) & (totals["rows"] > 1)]
        if attempt == ROUNDS or not len(heavy):
            return splitters, totals
        pieces = {int(r.range): int(r.size // share) + 1 for r in heavy.itertuples(index=False)}
        # The larger a record, the likelier it is drawn; the draw is a hash, so a retry repeats it.
        draw = F.pmod(F.xxhash64("key", "tie", F.lit(attempt)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        chance = F.col("size") * F.lit(SAMPLES_PER_RANGE / max(share, 1.0))
        sample = (
            records.select("key", "tie", "size", _range(splitters).alias("range"))
            .where(F.col("range").isin(list(pieces)) & (draw < chance))
            .select("key", "tie", "range")
            .toPandas()
        )
        splitters = splitters.and_more(*_cut_points(sample, pieces))
    raise AssertionError


def assign_shards(df: DataFrame, key: Column, tie: Column, size: Column, shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    Shards hold nearly equal sums of ``size``: they differ by about one range, a
    ``RANGES_PER_SHARD``-th of a shard, or by the largest record if that is more.
    Rows with equal ``key`` stay together unless they overfill a range. Rows equal
    in ``key`` and ``tie`` can't be told apart and stay in one range; null keys and
    ties count as 0. Columns ``shard`` and ``slot`` of the input are replaced.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    rest = F.struct(*(f"`{c}`" for c in names)).alias("rest")
    zero = F.lit(0).cast("bigint")
    records = df.select(rest, F.coalesce(key, zero).alias("key"), F.coalesce(tie, zero).alias("tie"), size.alias("size"))
    splitters, totals = find_splitters(records.select("key", "tie", "size"), shards)
    ends = totals["size"].cumsum()
    middle = ends - totals["size"] / 2
    totals["shard"] = np.minimum((middle * shards // max(int(totals["size"].sum()), 1)).astype(int), shards - 1)
    totals["before"] = totals.groupby("shard")["rows"].cumsum() - totals["rows"]
    plan = df.sparkSession.createDataFrame(
        [(int(r.range), int(r.shard), int(r.before)) for r in totals.itertuples(index=False)],
        "range int, shard int, before bigint",
    )
    return (
        records.withColumn("range", _range(splitters))
        .selectExpr("*", "row_number() over (partition by range order by key, tie) as place")
        .join(F.broadcast(plan), "range")
        .select("rest.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write assigned rows as one folder per shard, in slot order within each file."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, sized by its UTF-8 bytes plus 8 for its length."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "document_sizes",
    )
    placed = assign_shards(slim, F.col("text_hash"), F.col("doc_id"), F.col("size"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
