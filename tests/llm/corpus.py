"""Small corpora that the tests build. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "s", "rt", "")]


def sentence(rng: random.Random, words: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(words)]


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple]) -> DataFrame:
    """A documents table; ``source`` is there as a column that operators must leave alone."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id bigint, text string, source string")


def family_corpus(seed: int = 5) -> dict[int, str | None]:
    """Groups of copies with few or many changed words, shared passages, and odd texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n ", "one", "One", "one two three", "a b c d e", "a b c d e", "x" * 5000, "é ü ß   x y z"]
    passage = sentence(rng, 40)
    for _ in range(25):
        base = sentence(rng, rng.randint(5, 160))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    for _ in range(15):
        texts.append(" ".join(sentence(rng, rng.randint(3, 30)) + passage + sentence(rng, rng.randint(3, 30))))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return {10 * i + 7: texts[k] for i, k in enumerate(order)}
