"""A text-quality classifier: logistic regression on hashed word n-grams.

Tokens are runs of word characters or of marks, so ``Free!!`` gives two. Each
token, each pair of neighbours, and each token that repeats its neighbour is
hashed into one of ``2 ** BITS`` weights. Weights are learned one document at a
time with follow-the-regularised-leader updates, and a text's score is the
sparse dot product of its n-gram frequencies with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.words import SEPARATOR, hash_slices, hash_windows, slices, text_bytes

BITS = 20
# The classifier learns from about this many labelled documents, drawn by a hash of
# their ids; all labelled documents if there are fewer.
TRAINING_DOCUMENTS = 8_000
EPOCHS = 2
# Learning rate, its smoothing, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.0005, 0.0
# Frequencies are multiplied by this before they meet the weights.
SCALE = 20.0

_MARK = np.ones(256, bool)
_MARK[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_KIND = np.where(SEPARATOR, 0, np.where(_MARK, 2, 1)).astype(np.uint8)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each n-gram of each text uses, and where every text's n-grams begin and end."""
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    cut = np.append(True, kind[1:] != kind[:-1])[: len(kind)]
    cut[offsets[offsets < len(kind)]] = True
    edges = np.append(np.flatnonzero(cut), len(kind))
    token = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][token], edges[1:][token]
    single = hash_slices(data, starts, ends)
    pairs = hash_windows(single, 2)
    pairs[single[1:] == single[:-1]] = 0
    # Tokens and pairs alternate; the pair over a text's end is left out.
    both = np.zeros(2 * len(single), np.uint64)
    both[::2], both[1:-1:2] = single, pairs
    first = np.searchsorted(starts, offsets)
    kept = np.ones(len(both), bool)
    kept[2 * first[1:][first[1:] > first[:-1]] - 1] = False
    return (both[kept] >> np.uint64(64 - BITS)).astype(np.int32), np.append(0, np.cumsum(kept))[2 * first]


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights, and the bias last, from ``(places, frequencies, label)`` in the given order."""
    z, n, w = (np.zeros((1 << BITS) + 1) for _ in range(3))
    for places, frequency, label in examples * EPOCHS:
        at, x = np.append(places, 1 << BITS), np.append(frequency * SCALE, 1.0)
        own = z[at]
        w[at] = np.where(np.abs(own) <= L1, 0.0, (np.sign(own) * L1 - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))
        slope = (probability(w[at] @ x) - label) * x
        z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w[at]
        n[at] += slope**2
    return w.astype(np.float32)


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    places, ends = features(texts)
    total = np.append(0, np.cumsum(weights[places], dtype=np.float64))
    count = np.maximum(np.diff(ends), 1)
    return probability(SCALE * (total[ends[1:]] - total[ends[:-1]]) / count + weights[-1])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct places and their frequencies of each labelled text."""
    for batch in batches:
        for part in slices(batch):
            places, ends = features(part.column("text"))
            own = [np.unique(places[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("draw"),
                    part.column("label"),
                    pa.array([u.tobytes() for u, _ in own], pa.binary()),
                    pa.array([(c / max(c.sum(), 1)).astype(np.float32).tobytes() for _, c in own], pa.binary()),
                ],
                names=["draw", "label", "places", "frequency"],
            )


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [
        (np.frombuffer(places.as_buffer(), np.int32), np.frombuffer(frequency.as_buffer(), np.float32), label.as_py())
        for batch in batches
        for label, places, frequency in zip(*(batch.column(c) for c in ("label", "places", "frequency")), strict=True)
    ]
    if examples:
        yield pa.RecordBatch.from_pydict({"weights": pa.array([learn(examples).tobytes()], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from ``docs`` (``doc_id, text``) by ``labels`` (``doc_id, label`` 0 or 1).

    About ``documents`` labelled documents are used, drawn by a hash of the id, so
    the drawn labels are few enough to broadcast and one task can learn from them
    in order. Null labels and ids take no part; of repeated labels the largest
    counts. Without labels every weight is 0 and every score one half.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, documents / max(labels.count(), 1))
    drawn = labels.withColumn("draw", F.xxhash64("doc_id")).where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))
    model = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("draw", F.col("label").cast("int").alias("label"), "text")
        .mapInArrow(_examples, "draw bigint, label int, places binary, frequency binary")
        .repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(_learn, "weights binary")
        .first()
    )
    return np.frombuffer(model.weights, np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(text: str, weights: np.ndarray, spark: SparkSession) -> Column:
    """How likely a whole text is a good one, from 0 to 1; null and empty texts get the bias alone."""
    held = spark.sparkContext.broadcast(weights)

    def run(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(score(p.column("text"), held.value) for p in parts)]))

    return F.arrow_udf(run, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_score(spark: SparkSession, root: str) -> Column:
    """The score of column ``text``, trained on the documents and labels in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality_score("text", train(docs, labels.where(~held_out())), spark)


def quality_report(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), trained_score(spark, root).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor(docs: DataFrame, root: str, threshold: float = 0.3) -> DataFrame:
    """Keep the documents that score at least ``threshold``."""
    return docs.where(trained_score(docs.sparkSession, root) >= threshold)
