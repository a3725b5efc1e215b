from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import exact_dedup
from tests.llm.corpus import documents, family_corpus


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_filter_holds_every_member_and_few_others(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 1 << 63, size, dtype=np.uint64)
    made = exact_dedup.build_filter(keys)
    assert made.holds(keys).all()
    assert made.holds(rng.integers(0, 1 << 63, 50_000, dtype=np.uint64)).mean() < 0.01
    assert size < 200_000 or len(made.cells) < 1.25 * size


def expected(texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    return {i: (max(g := groups[t or ""]), len(g), i == max(g), sha256((t or "").encode()).hexdigest()) for i, t in texts.items()}


@pytest.mark.parametrize("new", ["false", "true", "doc_id % 3 = 0"])
def test_groups_do_not_depend_on_what_is_new(spark, new):
    texts = family_corpus() | {5000 + i: t for i, t in list(family_corpus().items())[::7]}
    rows = exact_dedup.duplicate_groups(documents(spark, texts), F.expr(new)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected(texts)


def test_small_buckets_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 7)
    texts = family_corpus(2) | {5000 + i: t for i, t in family_corpus(2).items()}
    rows = exact_dedup.duplicate_groups(documents(spark, texts), exact_dedup.odd_half()).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected(texts)


def test_dropping_keeps_the_last_copy(spark):
    rows = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "a"), (None, "b")]
    kept = exact_dedup.drop_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "b"), (2, "a"), (3, "A"), (5, "")]
    assert exact_dedup.drop_duplicates(documents(spark, [])).collect() == []


def test_dropping_keeps_one_row_of_each_text_when_ids_repeat_or_are_missing(spark):
    rows = [(5, "A"), (5, "B"), (9, "A"), (9, "A"), (7, None), (7, ""), (None, "C"), (None, "C"), (None, "B")]
    docs = documents(spark, rows)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "C"), (5, "B"), (7, ""), (9, "A")]
