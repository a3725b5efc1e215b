import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from martwright.llm import near_dedup
from martwright.llm.repeats import Repeated
from tests.llm.corpus import documents, family_corpus


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if either and 100 * both >= 75 * either:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize(("seed", "bits"), [(5, 20), (6, 17)])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed, bits):
    texts = family_corpus(seed)
    found = near_dedup.similar_documents(documents(spark, texts), sketch_bits=bits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts)


def test_a_useless_sketch_and_split_blocks_lose_nothing(spark, monkeypatch):
    """Every shingle counts as repeated and blocks are searched in parts of a few documents."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 4)
    full = Repeated(np.full((2 << 17) // 8, 255, np.uint8), 17, 2)
    monkeypatch.setattr(near_dedup, "find_repeated", lambda *args, **kwargs: full)
    texts = family_corpus(7)
    found = near_dedup.similar_documents(documents(spark, texts), sketch_bits=17).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts)


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(3)
    counts = rng.poisson(1, (300, near_dedup.GROUPS)).astype(np.int32)
    counts[100:200] = counts[:100]
    component = np.arange(300)
    tree = near_dedup.CountTree(counts, component)
    found = {(a, b) for x, y in tree.join(tree) for a, b in zip(x.tolist(), y.tolist(), strict=True) if a < b}
    size = counts.sum(axis=1)
    expected = {
        (a, b)
        for a in range(300)
        for b in range(a + 1, 300)
        if np.minimum(counts[a], counts[b]).sum() * 175 >= 75 * (size[a] + size[b])
    }
    assert expected and found == expected


def test_empty_table_and_repeated_rows(spark):
    assert near_dedup.similar_documents(documents(spark, [])).collect() == []
    rows = near_dedup.similar_documents(documents(spark, [(3, "a b c d e f")] * 3 + [(None, "a b c d e f")]))
    assert sorted(r.component_id for r in rows.collect()) == [3, 3, 3, 3]


def test_dropping_keeps_one_of_each_group(spark):
    texts = family_corpus()
    kept = near_dedup.drop_similar(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "source"]
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(texts).items() if i == c}


def test_dropping_keeps_one_of_each_group_when_ids_repeat_or_are_missing(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(3, a), (5, f"{a} more"), (5, b), (5, f"{b} more"), (None, f"{a} again"), (None, c), (None, f"{c} more")]
    docs = documents(spark, rows)
    kept = near_dedup.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept.collect()) == [(0, "c0"), (3, "a0"), (5, "b0")]


def test_fine_counts_never_rule_out_a_linked_pair():
    rng = np.random.default_rng(5)
    lefts, rights, linked = [], [], []
    for size in [1, 2, 3, 7, 40, 255, 256, 300, 5000]:
        for share in [0, 0.5, 0.74, 0.75, 0.8, 1]:
            for extra in [0, size // 3]:
                common = rng.integers(0, 1 << 63, max(int(size * share), 1))
                a = np.append(common, rng.integers(0, 1 << 63, size - len(common)))
                b = np.append(common, rng.integers(0, 1 << 63, extra))
                lefts.append(a)
                rights.append(b)
                linked.append(100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)))
    kept = near_dedup._may_be_similar(near_dedup._fine(pd.Series(lefts)), near_dedup._fine(pd.Series(rights)))
    assert any(linked) and not (np.array(linked) & ~kept.to_numpy()).any()
    assert not kept.all()


def test_a_dense_block_returns_fewer_links_than_members():
    rng = np.random.default_rng(9)
    core = rng.integers(0, 1 << 62, 200)
    sets = [np.unique(np.append(core, rng.integers(0, 1 << 62, 10))) for _ in range(40)] + [rng.integers(0, 1 << 62, 210)]
    nodes = np.arange(len(sets))
    block = pd.DataFrame({"mark": 1, "left": 0, "right": 0, "node": nodes, "component": nodes, "part": 0, "shingles": sets})
    links = pd.concat(near_dedup._connecting_links(block))
    assert len(links) == 39
    assert set(links["a"]) | set(links["b"]) == set(range(40))


def test_common_shingles_come_last_in_the_order(spark):
    rows = [f"v w x y z own{i}" for i in range(near_dedup.COMMON)] + ["k l m n o", "k l m n o"]
    repeated = near_dedup.find_repeated(documents(spark, list(enumerate(rows))), near_dedup._sketched, 20, depth=2, many=near_dedup.COMMON)
    batch = pa.RecordBatch.from_pydict({"text": ["v w x y z", "k l m n o", "p q r s t"]})
    common, twice, once = (s for s in near_dedup.shingle_sets(batch))
    assert [bool(repeated.maybe(s)[0]) for s in (common, twice, once)] == [True, True, False]
    assert [bool(repeated.common(s)[0]) for s in (common, twice, once)] == [True, False, False]
