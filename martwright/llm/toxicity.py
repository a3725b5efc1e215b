"""A toxicity classifier: a small convolutional network over hashed word embeddings.

Words are runs of letters and digits, lower-cased. A word's vector is the sum of
the vectors of the word itself and of its first few bytes, so that unseen forms
of a known stem count too. Filters over one, two and three neighbouring words
slide along the whole text; each keeps its highest answer, and a weighted sum of
these is the text's score. A text's language is guessed from its most common
function words, and each language gets its own threshold, which the scores are
shifted by: 0.5 is the threshold in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.quality import held_out, probability
from martwright.llm.repeats import find_repeated
from martwright.llm.words import LOWER, hash_slices, slices, text_bytes

BITS = 17
SIZE = 12
# Bytes at the start of a word that have vectors of their own.
STEMS = (4, 6, 8)
WIDTHS = (1, 2, 3)
FILTERS = 8
# The first model comes from about this many documents of each label, drawn by a hash of their ids.
FIRST_DOCUMENTS = 4_000
# All labelled documents are then learned from in partitions of about this many.
PARTITION_DOCUMENTS = 10_000
# Cells, as a power of two, in each row of the sketch of labelled ids.
SKETCH_BITS = 26
# Weights whose changes are added up together.
BLOCK = 1 << 17
# Passes over the first texts, more if they would give fewer steps than this.
EPOCHS, LEAST_STEPS = 5, 400
BATCH = 16
RATE = 0.08
# A language has a threshold of its own if this many toxic texts are there to set it.
LEAST_TOXIC = 15

# Common function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "de": "der die das und den von zu mit ist nicht ein auf für",
    "en": "the of and to in is that it for with on was by",
    "es": "el la los las de que y en un por con para una",
    "fr": "le la les de des et en un que dans pour est par",
}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Model(NamedTuple):
    words: np.ndarray  # a vector for each hashed word or stem
    filters: np.ndarray  # (vector size, places of all widths, filters)
    bias: np.ndarray  # of each width's filters
    weights: np.ndarray  # of each filter's highest answer, and the bias last
    thresholds: np.ndarray  # by language, the one for unknown languages last


def _known_words() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all function words, sorted, and for each the languages that use it."""
    hashes = {}
    for number, words in enumerate(FUNCTION_WORDS.values()):
        for word in words.split():
            data = np.frombuffer(word.encode(), np.uint8)
            at = int(hash_slices(data, np.array([0]), np.array([len(data)]))[0])
            hashes.setdefault(at, np.zeros(len(FUNCTION_WORDS), np.int64))[number] = 1
    known = np.array(sorted(hashes), np.uint64)
    return known, np.array([hashes[int(h)] for h in known])


_KNOWN, _USED_BY = _known_words()


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector numbers of every word of each text (``words x (1 + stems)``), where each text's
    words begin and end, and each text's guessed language. A text without words has one empty word."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = np.concatenate([_LETTER[data], [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins[:-1])
    breaks = np.flatnonzero(~inside)
    ends = np.minimum(breaks[np.searchsorted(breaks, starts)], offsets[np.searchsorted(offsets, starts, side="right")])
    own = hash_slices(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    place = np.minimum(np.searchsorted(_KNOWN, own), len(_KNOWN) - 1)
    hits = np.flatnonzero(_KNOWN[place] == own)
    votes = np.zeros((len(texts), len(FUNCTION_WORDS) + 1))
    np.add.at(votes[:, :-1], np.searchsorted(first, hits, side="right") - 1, _USED_BY[place[hits]])
    votes[:, -1] = 0.5
    parts = [own, *(hash_slices(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in STEMS)]
    numbers = np.stack([(p * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32) for p in parts], axis=1)
    empty = first[1:] == first[:-1]
    if empty.any():
        numbers = np.insert(numbers, first[:-1][empty], 0, axis=0)
        first = first + np.append(0, np.cumsum(empty))
    return numbers, first, votes.argmax(axis=1)


def _answers(model: Model, x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What every filter says to the words from each place on (``words x (widths * filters)``);
    a filter that reaches over its text's end sees the words up to there."""
    parts = x @ model.filters.reshape(SIZE, -1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out, column = np.empty((len(x), len(WIDTHS) * FILTERS), np.float32), 0
    for number, width in enumerate(WIDTHS):
        own = out[:, number * FILTERS : (number + 1) * FILTERS]
        own[:] = parts[:, column : column + FILTERS]
        for step in range(1, width):
            column += FILTERS
            own[:-step] += parts[step:, column : column + FILTERS] * (text[step:] == text[:-step])[:, None]
        column += FILTERS
    return out + model.bias


def raw_scores(model: Model, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The score of each text on an open scale, before thresholds."""
    x = model.words[numbers].sum(axis=1)
    best = np.maximum(np.maximum.reduceat(_answers(model, x, first), first[:-1]), 0)
    return best @ model.weights[:-1] + model.weights[-1]


def score(texts: pa.Array, model: Model) -> np.ndarray:
    if not len(texts):
        return np.zeros(0)
    numbers, first, language = read_words(texts)
    return probability((raw_scores(model, numbers, first) - model.thresholds[language]).astype(np.float64))


def _blank_model() -> Model:
    rng, places = np.random.default_rng(0), sum(WIDTHS)
    return Model(
        rng.normal(0, 0.3, (1 << BITS, SIZE)).astype(np.float32),
        rng.normal(0, 0.3, (SIZE, places, FILTERS)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        np.append(np.full(len(WIDTHS) * FILTERS, 0.3), -1).astype(np.float32),
        np.zeros(len(FUNCTION_WORDS) + 1, np.float32),
    )


def _step(model: Model, seen: Model, numbers: np.ndarray, first: np.ndarray, labels: np.ndarray) -> None:
    """One gradient step on a few texts; ``seen`` holds the squared slopes so far."""
    x = model.words[numbers].sum(axis=1)
    answers = _answers(model, x, first)
    where = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:], strict=True)])
    best = np.maximum(np.take_along_axis(answers, where, axis=0), 0)
    miss = probability(best @ model.weights[:-1] + model.weights[-1]) - labels
    slope = miss[:, None] * model.weights[:-1] * (best > 0)
    filters, rows, moves, column = np.zeros_like(model.filters), [], [], 0
    for number, width in enumerate(WIDTHS):
        part = slice(number * FILTERS, (number + 1) * FILTERS)
        for step in range(width):
            at = where[:, part] + step
            own = slope[:, part] * (at < first[1:, None])
            at = np.minimum(at, len(x) - 1)
            filters[:, column] = np.einsum("tf,tfd->df", own, x[at])
            rows.append(at.ravel())
            moves.append((own[..., None] * model.filters[:, column].T).reshape(-1, SIZE))
            column += 1
    used, back = np.unique(numbers[np.concatenate(rows)], return_inverse=True)
    words = np.zeros((len(used), SIZE), np.float32)
    for stem in back.reshape(-1, numbers.shape[1]).T:
        np.add.at(words, stem, np.concatenate(moves))
    slopes = [(used, words), (slice(None), filters), (slice(None), slope.sum(axis=0)), (slice(None), np.append(miss @ best, miss.sum()))]
    for weights, squares, (at, own) in zip(model[:4], seen[:4], slopes, strict=True):
        squares[at] += own**2
        weights[at] -= RATE * own / np.sqrt(squares[at] + 1e-6)
    np.maximum(model.weights[:-1], 0, out=model.weights[:-1])


def _threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The score from which on texts are best called toxic, by the mean of precision and recall (F1).
    ``toxic`` and ``texts`` count the toxic texts and all texts of each score."""
    order = np.argsort(-scores)
    right = np.cumsum(toxic[order])
    f1 = 2 * right / (np.cumsum(texts[order]) + toxic.sum())
    best = int(f1.argmax())
    ordered = np.append(scores[order], scores[order][-1:] - 1)
    return float(ordered[best : best + 2].mean())


def _pass(model: Model, seen: Model, texts: list[np.ndarray], labels: np.ndarray) -> None:
    """Learn from each text once, in the given order."""
    for at in range(0, len(texts), BATCH):
        batch = texts[at : at + BATCH]
        _step(model, seen, np.concatenate(batch), np.append(0, np.cumsum([len(t) for t in batch])), labels[at : at + BATCH])


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Each text's word numbers, their labels and languages, a slice of the batch at a time."""
    for part in slices(batch):
        numbers, first, languages = read_words(part.column("text"))
        yield [numbers[a:b] for a, b in zip(first[:-1], first[1:], strict=True)], part.column("label").to_numpy(), languages


def _begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A first model of a few texts, and its squared slopes."""
    parts = [part for batch in batches for part in _texts(batch)]
    if not parts:
        return
    texts, labels = [t for part in parts for t in part[0]], np.concatenate([part[1] for part in parts])
    model, rng = _blank_model(), np.random.default_rng(1)
    seen = Model(*(np.zeros_like(part) for part in model))
    for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // len(texts)))):
        order = rng.permutation(len(texts))
        _pass(model, seen, [texts[i] for i in order], labels[order])
    yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in (*model, *seen)], names=_BEGUN)


_BEGUN = [*Model._fields, *(f"{part}_seen" for part in Model._fields)]


def _go_on(held: Broadcast):
    """Learn from the texts of one partition, starting from a common model; return what changed, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, before = held.value
        model, seen = (Model(*(part.copy() for part in own)) for own in held.value)
        for batch in batches:
            for texts, labels, _ in _texts(batch):
                _pass(model, seen, texts, labels)
        for number in range(4):
            change, moved = (model[number] - start[number]).ravel(), (seen[number] > before[number]).ravel()
            for block in range(0, len(change), BLOCK):
                own = slice(block, block + BLOCK)
                if moved[own].any():
                    values = [number, block, change[own].tobytes(), moved[own].tobytes()]
                    yield pa.RecordBatch.from_pylist([dict(zip(("part", "block", "change", "moved"), values, strict=True))], _CHANGES)

    return run


_CHANGES = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("change", pa.binary()), ("moved", pa.binary())])


def _mean_change(rows: pa.Table) -> pa.Table:
    """The mean change of each weight over the partitions that moved it."""
    total = sum(np.frombuffer(c.as_buffer(), np.float32).astype(np.float64) for c in rows.column("change"))
    count = sum(np.frombuffer(m.as_buffer(), bool).astype(np.int64) for m in rows.column("moved"))
    mean = (total / np.maximum(count, 1)).astype(np.float32)
    return rows.slice(0, 1).select(["part", "block"]).append_column("change", pa.array([mean.tobytes()], pa.binary()))


def _judge(held: Broadcast):
    """Language, label and score, in steps of a hundredth, of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, labels, languages in _texts(batch):
                first = np.append(0, np.cumsum([len(t) for t in texts]))
                scores = np.clip(raw_scores(held.value, np.concatenate(texts), first), -30, 30)
                columns = [languages.astype(np.int32), labels, np.round(scores * 100).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["language", "label", "score"])

    return run


def _set_thresholds(model: Model, judged: DataFrame) -> None:
    """Set each language's threshold from the scores of ``judged`` texts, which are counted first."""
    counts = judged.groupBy("language", "score").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts")).collect()
    language, scores, toxic, texts = np.array(counts, np.float64).reshape(-1, 4).T
    for place, own in [(slice(None), language >= 0), *((n, language == n) for n in range(len(FUNCTION_WORDS)))]:
        if toxic[own].sum() >= LEAST_TOXIC:
            model.thresholds[place] = _threshold(scores[own] / 100, toxic[own], texts[own])


def _draws(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    # Twice each, because the sketch shows what occurs twice.
    yield np.repeat(batch.column("draw").to_numpy().view(np.uint64), 2)


def may_be_among(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` is not in ``chosen`` (``doc_id, draw``).
    A sketch of bounded size tells them where they lie, so their texts need not be moved for a join."""
    held = docs.sparkSession.sparkContext.broadcast(find_repeated(chosen.select("draw"), _draws, SKETCH_BITS, depth=2))

    def run(draws: pa.Array) -> pa.Array:
        return pa.array(held.value.maybe(draws.to_numpy().view(np.uint64)))

    # Ids of another type than the labels' have other hashes.
    own = F.col("doc_id").try_cast(chosen.schema["doc_id"].dataType)
    return docs.where(F.arrow_udf(run, "boolean")(F.xxhash64(own)))


def train(docs: DataFrame, labels: DataFrame, documents: int = FIRST_DOCUMENTS) -> Model | None:
    """A model learned from ``docs`` (``doc_id, text``) by ``labels`` (``doc_id, label``; 1 is toxic).

    About ``documents`` texts of each label, drawn by a hash of the id, give a first
    model in one task. From there every partition learns from its share of all labelled
    texts, and the mean of what they change is added. A fifth of the texts is kept out of
    both, and all of it sets the thresholds. Null labels and ids take no part; of
    repeated labels the largest counts. Without labelled documents there is no model.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    labels = labels.withColumn("draw", F.xxhash64("doc_id"))
    judges = F.pmod("draw", F.lit(5)) == 4
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    partitions = -(-sum(counts.values()) // PARTITION_DOCUMENTS)
    shares = [min(1.0, documents / max(counts.get(label, 0), 1)) for label in (0, 1)]
    share = F.when(F.col("label") == 1, shares[1]).otherwise(shares[0])
    drawn = labels.where(~judges & (F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30)))

    def texts(chosen: DataFrame, among: DataFrame = docs) -> DataFrame:
        return among.select("doc_id", "text").join(chosen, "doc_id").select("draw", "label", "text")

    def dealt(chosen: DataFrame) -> DataFrame:
        """``texts``, in partitions by id. Both sides are dealt before they are joined, so each text moves once."""
        own = may_be_among(docs.select("doc_id", "text"), chosen).repartition(partitions, "doc_id")
        return texts(chosen.repartition(partitions, "doc_id"), own)

    row = texts(F.broadcast(drawn)).repartition(1).sortWithinPartitions("draw").mapInArrow(_begin, ", ".join(f"{p} binary" for p in _BEGUN)).first()
    if row is None:
        return None
    blank = _blank_model()
    begun = [np.frombuffer(part, np.float32).reshape(like.shape) for part, like in zip(row, (*blank, *blank), strict=True)]
    model = Model(*(part.copy() for part in begun[: len(blank)]))
    changes = (
        dealt(labels.where(~judges))
        .sortWithinPartitions("draw")
        .mapInArrow(_go_on(spark.sparkContext.broadcast((model, Model(*begun[len(blank) :])))), "part int, block int, change binary, moved binary")
        .groupBy("part", "block")
        .applyInArrow(_mean_change, "part int, block int, change binary")
    )
    learned = Model(*(part.copy() for part in model))
    for part, block, change in changes.collect():
        learned[part].reshape(-1)[block : block + BLOCK] += np.frombuffer(change, np.float32)
    judged = dealt(labels.where(judges)).mapInArrow(_judge(spark.sparkContext.broadcast(learned)), "language int, label int, score int")
    _set_thresholds(learned, judged)
    return learned


def toxicity_score(text: str, model: Model | None, spark: SparkSession) -> Column:
    """How likely a whole text is toxic, from 0 to 1; its language's threshold is at 0.5.

    Null and empty texts count as one empty word. Without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)
    held = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]))
        return pa.array(np.concatenate([np.zeros(0), *(score(p.column("text"), held.value) for p in parts)]))

    return F.arrow_udf(run, "double")(text)


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Score every document with a model of the labelled ones outside the held-out fifth;
    ``predicted`` is 1 from ``threshold`` on."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
