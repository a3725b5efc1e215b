import random
from hashlib import sha256

import pytest

from martwright.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    """All nodes from a dictionary of openings."""
    members = {}
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns) == depth))
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c, last in own if last))
        parent = min(c for c, _ in members[path[:-1]]) if path else None
        least = min(c for c, _ in own)
        rows.append((least, len(path), parent, len(own), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed):
    """Made-up chats with few different turns, so that many share openings; one is very common."""
    rng = random.Random(seed)
    rows = [(i, [(rng.choice("ab"), rng.choice(["", "x", "yé", "😀z"])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]) for i in range(150)]
    rows += [(200_000 * i, [("a", "same"), ("b", "words")]) for i in range(1, 60)]
    rows += [(1000 + i, [("a", "same")] * 4 + [("b", str(i % 7))] * (i % 3)) for i in range(40)]
    return rows + [(-3, None), (900, [(None, "x"), ("b", None)]), (901, [("", "x"), ("b", "")])]


@pytest.mark.parametrize("limit", [1, 4, 30, 1000])
def test_nodes_equal_a_plain_trie(spark, limit):
    rows = made_up(limit)
    nodes = trie.conversation_trie(spark.createDataFrame(rows + [(None, [("a", "x")])], SCHEMA), limit)
    assert nodes.columns == trie.NODE_COLUMNS
    assert sorted((tuple(r) for r in nodes.collect()), key=str) == plain_trie(rows)


def test_no_conversations_and_one_without_turns(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    (only,) = trie.conversation_trie(spark.createDataFrame([(5, [])], SCHEMA)).collect()
    assert tuple(only) == (5, 0, None, 1, 0, 1, 0, sha256(b"5").hexdigest())


def test_turns_are_gathered_in_order(spark):
    # Turns made up for the test; the extra column is left out.
    rows = [(1, 2, "b", "two", 0), (1, None, None, "first", 0), (1, 2, "a", None, 0), (2, 0, "a", "x", 0), (2, 0, "a", "x", 0)]
    got = trie.gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path int")).collect()
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in got}
    assert turns == {1: [("", "first"), ("a", ""), ("b", "two")], 2: [("a", "x"), ("a", "x")]}
