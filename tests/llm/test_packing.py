import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import packing
from martwright.llm.word_tokens import read_tokenizer
from tests.llm.corpus import documents, family_corpus


def best_fit(lengths, capacity):
    """Number of sequences that packing one piece after the other needs."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        gap = min(fitting) if fitting else capacity
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - n)
    return len(gaps)


def check(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize(("seed", "group"), [(1, 500_000), (2, 10), (3, 500_000)])
def test_as_few_sequences_as_one_by_one(spark, monkeypatch, seed, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    rng = random.Random(seed)
    lengths = [min(64, max(1, int(rng.expovariate(1 / 18)))) for _ in range(600)] + [7] * 200 * (seed == 3)
    pieces = spark.createDataFrame([(i, 0, n, "kept") for i, n in enumerate(lengths)], "doc_id bigint, piece int, length bigint, note string")
    rows = packing.pack(pieces, 64).collect()
    assert sorted((r.doc_id, r.length, r.note) for r in rows) == [(i, n, "kept") for i, n in enumerate(lengths)]
    assert check(rows, 64) == best_fit(lengths, 64)


def test_documents_are_cut_and_packed_whole(spark):
    texts = family_corpus() | {9999: "tall " * 700}
    library = Tokenizer.from_str(read_tokenizer())
    rows = packing.pack_documents(documents(spark, texts), capacity=256).collect()
    check(rows, 256)
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 256):
            expected[i, k // 256] = (k, len(ids[k : k + 256]), crc32(ids[k : k + 256].tobytes()))
    assert found == expected
    with_ids = packing.token_pieces(documents(spark, texts), read_tokenizer(), 256).collect()
    assert all(crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in with_ids)


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, [])).collect() == []
