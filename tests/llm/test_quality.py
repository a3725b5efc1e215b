import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martwright.llm import quality
from tests.llm.corpus import WORDS, documents, sentence


def labelled(count):
    """Plain sentences are good; shouted, marked or repeating ones are not."""
    rng, rows = random.Random(6), []
    for i in range(count):
        words = sentence(rng, rng.randint(5, 60))
        poor = i % 4 == 0
        if poor:
            words = [[w.upper() + "!!" for w in words], [w + "$$" for w in words], [rng.choice(WORDS)] * 40][i // 4 % 3]
        rows.append((i, " ".join(words), int(not poor)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = labelled(1200)
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None)], "doc_id bigint, label int")
    weights = quality.train(docs, labels.where(~quality.held_out()), documents=800)
    scored = docs.where(quality.held_out()).select("doc_id", quality.quality_score("text", weights, spark).alias("s")).collect()
    truth = {i: y for i, _, y in rows}
    assert len(scored) > 150
    assert np.mean([(r.s >= 0.3) == truth[r.doc_id] for r in scored]) > 0.97


def test_score_is_the_sparse_dot_product():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(1 << quality.BITS) + 1).astype(np.float32)
    texts = [None, "", "one", "one one!! two\n(two)", "é é é", "  ", "x" * 1000]
    together = quality.score(pa.array(texts), weights)
    for text, got in zip(texts, together, strict=True):
        places, ends = quality.features(pa.array([text], pa.string()))
        assert list(ends) == [0, len(places)]
        mean = weights[places].astype(float).mean() if len(places) else 0.0
        assert abs(got - quality.probability(quality.SCALE * mean + weights[-1])) < 1e-6
    assert len(quality.features(pa.array(["one one!! two"]))[0]) == 7


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    none = spark.createDataFrame([], "doc_id bigint, label int")
    weights = quality.train(docs, none)
    assert [r.s for r in docs.select(quality.quality_score("text", weights, spark).alias("s")).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(quality.quality_score("text", weights, spark)).collect() == []
    assert docs.select(F.max(quality.held_out("doc_id").cast("int"))).first()[0] in (0, 1)
