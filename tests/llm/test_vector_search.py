import math
import random

import pytest
from pyspark.sql import functions as F

from martwright.llm import vector_search


def brute_force(vectors, queries, k):
    found = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("block", [8192, 17])
def test_equals_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    rng = random.Random(1)
    vectors = {i: [rng.choice([0, 0, -2, -1, 1, 3]) for _ in range(rng.choice([0, 3, 6]))] for i in range(150)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, weights array<bigint>")
    found = vector_search.top_k(df.where("vec_id % 3 = 0"), df, 5).collect()
    assert {tuple(r) for r in found} == brute_force(vectors, [i for i in vectors if i % 3 == 0], 5)
    assert vector_search.top_k(df.limit(0), df.limit(0), 5).collect() == []
    assert vector_search.top_k(df.where("vec_id < 2"), df.where("vec_id < 3"), 5).count() == 4


def test_blocks_of_zero_vectors_and_repeated_ids(spark):
    zeros = spark.createDataFrame([(i, [0, 0]) for i in (3, 1, 2, 1)], "vec_id bigint, weights array<bigint>")
    found = vector_search.top_k(zeros.where("vec_id = 2"), zeros, 2).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 1, 0), (2, 2, 1, 0)]


def test_weights_are_floored_doubles_and_odd_vectors_take_no_part(spark):
    rows = [(1, [0.1, -0.1]), (2, None), (3, [0.5, None]), (4, [math.nan, 1.0]), (5, [math.inf]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r.w for r in df.select("vec_id", vector_search.integer_weights("embedding").alias("w")).collect()}
    assert got == {1: [102, -103], 2: None, 3: None, 4: None, 5: None, 6: []}
    assert vector_search.top_k(df.select("vec_id", F.lit(None).cast("array<bigint>").alias("weights")), df.select("vec_id", F.lit(None).cast("array<bigint>").alias("weights")), 3).count() == 0
