"""Exact top-k by inner product, a term at a time.

Vectors are rows of integer weights. Items are dealt into blocks and, within a
block, stored as postings: for each dimension, the items that have a weight
there. A query scatters its own weights over those postings into one score per
item of the block, and only the best ``k`` of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ITEMS = 8192
BLOCK_QUERIES = 2048


def integer_weights(vector: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component as a double, or null if any is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _postings(weights: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each dimension the items with a weight other than 0 there, and those weights."""
    lengths = [len(w) for w in weights]
    item = np.repeat(np.arange(len(weights)), lengths)
    term = np.concatenate([np.arange(n) for n in lengths])
    weight = np.concatenate(weights)
    item, term, weight = (x[weight != 0] for x in (item, term, weight))
    if not len(item):
        return {}
    order = np.argsort(term, kind="stable")
    terms, at = np.unique(term[order], return_index=True)
    return {
        int(t): (rows, own)
        for t, rows, own in zip(terms, np.split(item[order], at[1:]), np.split(weight[order], at[1:]), strict=True)
    }


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _search(k: int):
    def run(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(items):
            ids = items["vec_id"].to_numpy(np.int64)
            postings = _postings([np.asarray(w, np.int64) for w in items["weights"]])
            for query, weights in zip(queries["query_id"], queries["weights"], strict=True):
                scores = np.zeros(len(ids), np.int64)
                for term in np.flatnonzero(weights):
                    if int(term) in postings:
                        rows, own = postings[int(term)]
                        scores[rows] += own * weights[term]
                others = np.flatnonzero(ids != query)
                best = others[_best(scores[others], ids[others], k)]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    return run


def top_k(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` items with the highest inner product for each query.

    Both inputs have ``vec_id`` and ``weights`` (integers). Rows with a null in
    either take no part. A vector that ends early has zeros there. Items with the
    query's own ``vec_id`` are left out; ties go to the smaller ``vec_id``.
    Scores must fit into 64 bits. Every query meets every item: each block of
    queries is sent to each block of items.
    """
    queries = queries.where("vec_id is not null and weights is not null").select(F.col("vec_id").alias("query_id"), "weights")
    items = items.where("vec_id is not null and weights is not null").select("vec_id", "weights")
    query_blocks = queries.count() // BLOCK_QUERIES + 1
    item_blocks = items.count() // BLOCK_ITEMS + 1

    def blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt_queries = queries.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn("i", blocks(item_blocks))
    dealt_items = items.withColumn("i", F.pmod(F.xxhash64("vec_id"), F.lit(item_blocks)).cast("int")).withColumn("q", blocks(query_blocks))
    best = (
        dealt_queries.groupBy("q", "i")
        .cogroup(dealt_items.groupBy("q", "i"))
        .applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, root: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` best matches of every ``every``-th embedding among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", integer_weights("embedding").alias("weights"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
