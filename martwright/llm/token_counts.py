"""Token counts with a cache of texts that were counted before.

A stored count is found by two digests: of the text and of the tokenizer. Only
distinct texts without a count are encoded, and their counts are appended.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.storage import stored
from martwright.llm.word_tokens import read_tokenizer, worker_tokenizer
from martwright.llm.words import slices
from martwright.session import scratch_path

CACHE = "digest binary, tokenizer binary, n_tokens bigint"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts; none if nothing was ever written to ``path``."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id, text``).

    ``definition`` is the tokenizer's JSON, ``cache`` the folder of stored counts,
    which grows by the new texts of this call. A null text counts as empty; texts
    are the same content when their bytes are. One writer at a time: counts that
    two runs add at once are stored twice, which later runs tolerate.
    """
    spark = docs.sparkSession
    version = sha256(definition.encode()).digest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = stored(texts.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")), "text_digests")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition)
        for batch in batches:
            for part in slices(batch):
                counts = np.diff(tokenizer.ids(part.column("text"))[1])
                columns = [part.column("digest"), pa.array([version] * len(counts), pa.binary()), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", "tokenizer", "n_tokens"])

    known = read_cache(spark, cache).where(F.col("tokenizer") == F.lit(version)).select("digest")
    misses = texts.select("digest", "text").join(known, "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(run, CACHE).write.mode("append").parquet(cache)

    counts = read_cache(spark, cache).where(F.col("tokenizer") == F.lit(version)).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counted = count_tokens(docs, read_tokenizer(tokenizer), scratch_path(spark, "token_counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
