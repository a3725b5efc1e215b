import random

import numpy as np
import pyarrow as pa

from martwright.llm import toxicity
from tests.llm.corpus import WORDS, documents, sentence

# Stems that stand for insults in the made-up texts below.
INSULTS = ["zwackel", "quorpig", "xifflum"]


def labelled(count):
    """Made-up sentences in two languages; the toxic ones hold a few words that begin with an insult."""
    rng, rows = random.Random(8), []
    for i in range(count):
        words = sentence(rng, rng.randint(8, 60)) + (["the", "of", "and"] if i % 2 else ["der", "und", "nicht"])
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(WORDS))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_with_unseen_forms_are_told_apart(spark):
    rows = labelled(1500)
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None)], "doc_id bigint, label int")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()), documents=600)
    scored = docs.where(toxicity.held_out()).select("doc_id", toxicity.toxicity_score("text", model, spark).alias("s")).collect()
    truth = {i: y for i, _, y in rows}
    assert len(scored) > 200
    assert np.mean([(r.s >= 0.5) == truth[r.doc_id] for r in scored]) > 0.97
    assert len(set(model.thresholds[:2])) == 2


def test_texts_beyond_the_first_ones_count_too(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PARTITION_DOCUMENTS", 400)
    rows = labelled(1500)
    docs = documents(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, label int")
    # Too few first texts to set any threshold.
    model = toxicity.train(docs, labels, documents=40)
    assert 0 not in model.thresholds and len(set(model.thresholds[:2])) == 2
    scores = toxicity.score(pa.array([t for _, t, _ in rows]), model)
    assert np.mean((scores >= 0.5) == [y for _, _, y in rows]) > 0.97


def test_only_texts_with_a_label_are_moved(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'made up' as text")
    chosen = spark.range(0, 2000, 10).selectExpr("id as doc_id", "xxhash64(id) as draw")
    left = {r.doc_id for r in toxicity.may_be_among(docs, chosen).collect()}
    assert set(range(0, 2000, 10)) <= left and len(left) < 220


def plain_score(text, model):
    """The network's score of one text, worked out filter by filter and place by place."""
    numbers, first, language = toxicity.read_words(pa.array([text], pa.string()))
    assert list(first) == [0, len(numbers)]
    x = [sum(model.words[n] for n in word) for word in numbers]
    best, column = [], 0
    for width in toxicity.WIDTHS:
        for f in range(toxicity.FILTERS):
            own = [
                sum(float(x[at + step] @ model.filters[:, column + step, f]) for step in range(width) if at + step < len(x))
                for at in range(len(x))
            ]
            best.append(max(0.0, max(own) + model.bias[len(best)]))
        column += width
    return toxicity.probability(best @ model.weights[:-1] + model.weights[-1] - model.thresholds[language[0]])


def test_scores_equal_a_plain_network():
    rng = np.random.default_rng(2)
    model = toxicity.Model(*(rng.normal(size=part.shape).astype(np.float32) for part in toxicity._blank_model()))
    texts = [None, "", "one", "one, two!\nthree four", "der Hund und die Katze", " . ", "x" * 3000, "", "é ü", None]
    got = toxicity.score(pa.array(texts), model)
    assert np.allclose(got, [plain_score(t, model) for t in texts], atol=1e-4)
    assert len(toxicity.score(pa.array([], pa.string()), model)) == 0


def test_gradient_steps_follow_the_slope():
    rng = np.random.default_rng(4)
    numbers = rng.integers(0, 1 << toxicity.BITS, (30, 1 + len(toxicity.STEMS))).astype(np.int32)
    first, labels = np.array([0, 1, 12, 30]), np.array([1, 0, 1])
    start = toxicity._blank_model()

    def loss(model):
        p = toxicity.probability(toxicity.raw_scores(model, numbers, first).astype(float))
        return -np.log(np.where(labels == 1, p, 1 - p)).sum()

    moved, seen = toxicity._blank_model(), toxicity.Model(*(np.zeros_like(part) for part in start))
    toxicity._step(moved, seen, numbers, first, labels)
    # The squared slopes of the first step, against differences of the loss.
    for part, squares in enumerate(seen[:4]):
        for place in np.argsort(-squares.ravel())[:5]:
            changed = [toxicity.Model(*(p.astype(np.float64) for p in start)) for _ in range(2)]
            for model, by in zip(changed, (1e-4, -1e-4), strict=True):
                model[part].ravel()[place] += by
            slope = (loss(changed[0]) - loss(changed[1])) / 2e-4
            assert abs(abs(slope) - np.sqrt(squares.ravel()[place])) < 0.02 * abs(slope) + 1e-3


def test_languages_are_guessed_from_function_words():
    texts = pa.array(["The cat of the house", "der Hund und die Maus", "el gato de los perros y una casa", "dans le jardin, et par la rue des", "xyz", None])
    names = [*toxicity.FUNCTION_WORDS, None]
    assert [names[i] for i in toxicity.read_words(texts)[2]] == ["en", "de", "es", "fr", None, None]


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert [r.s for r in docs.select(toxicity.toxicity_score("text", model, spark).alias("s")).collect()] == [0.0, 0.0]
    one = toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, label int"))
    assert docs.limit(0).select(toxicity.toxicity_score("text", one, spark)).collect() == []
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity.toxicity_score("text", one, spark).alias("s")).collect())
