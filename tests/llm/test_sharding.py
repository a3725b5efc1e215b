import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from martwright.llm import sharding
from tests.llm.corpus import documents, family_corpus


def check(rows, shards, largest):
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(size.values()) / shards
    assert all(abs(size[k] - share) <= 4 * share / sharding.RANGES_PER_SHARD + largest for k in range(shards))


@pytest.mark.parametrize("hot", [0, 4000])
def test_shards_are_near_equal_and_slots_gapless(spark, hot):
    """With ``hot``, one text is held by half of all rows and must be cut."""
    rng = random.Random(4)
    rows = [(i, 0 if i < hot else i, rng.randint(8, 400)) for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text bigint, size bigint").withColumn("shard", F.lit("replaced"))
    found = sharding.assign_shards(df, F.xxhash64("text"), F.col("doc_id"), F.col("size"), 7).collect()
    assert sorted((r.doc_id, r.text, r.size) for r in found) == rows
    check(found, 7, 400)


def test_report_covers_every_row(spark, workdir):
    texts = family_corpus() | {9999: "a giant " * 20000}
    documents(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    found = sharding.shard_report(spark, workdir, 3).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {
        i: (8 + len((t or "").encode()), crc32((t or "").encode())) for i, t in texts.items()
    }
    check(found, 3, max(r.size for r in found))


def test_repeated_rows_null_keys_and_empty_table(spark):
    df = spark.createDataFrame([(1, 5)] * 40 + [(None, 5)] * 3, "doc_id bigint, size bigint")
    found = sharding.assign_shards(df, F.col("doc_id"), F.col("doc_id"), F.col("size"), 4).collect()
    check(found, 4, 5 * 43)
    assert sharding.assign_shards(df.limit(0), F.col("doc_id"), F.col("doc_id"), F.col("size"), 4).collect() == []


def test_written_shards_read_back(spark, workdir):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(9).alias("size"))
    placed = sharding.assign_shards(df, F.xxhash64("doc_id"), F.col("doc_id"), F.col("size"), 4)
    sharding.write_shards(placed, f"{workdir}/shards")
    assert spark.read.parquet(f"{workdir}/shards").select(*placed.columns).exceptAll(placed).count() == 0
