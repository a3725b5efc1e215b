"""The prefix trie of conversations: which openings they share, and what sharing saves.

A turn is named by a digest of its role and text, and a conversation by the digests
of its turns in a row, so that sorting these names puts shared openings together.
The trie starts as one container of all conversations. A container with too many
different ones bursts: its conversations go on into one container for each next
turn. What remains is dealt over tasks, which sweep each sorted container into
nodes. The few nodes above the containers are added up from what lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.storage import stored

# Containers with more different conversations than this burst.
CONTAINER_CONVERSATIONS = 4096
# Bytes that name a turn.
TURN = 16
# Ids of conversations are joined to text in runs of this many numbers.
ID_RUN = 1 << 16

NO_ENDS = sha256(b"").hexdigest()
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_SEQUENCE = "path binary, sizes array<int>, n_convs bigint, conv_id bigint, ends_sha256 string"
_SWEPT = (
    "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, path binary, sizes array<int>, below int"
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from ``conv_id, turn, role, text``: an array of each conversation's
    roles and texts by turn (null first; ties by role, then text). Null roles and texts are empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns"))


def _opening(path: str, turns: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(TURN) * turns)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its sorted runs of ids; ids are hashed as they pass by."""
    current, digest, done = None, None, []

    def finished() -> pa.RecordBatch:
        rows = [dict(zip(("path", "sizes", "n_convs", "conv_id", "ends_sha256"), r, strict=True)) for r in done]
        done.clear()
        return pa.RecordBatch.from_pylist(rows, schema=_ARROW_SEQUENCE)

    for batch in batches:
        for path, sizes, count, least, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "n", "least", "ids")), strict=True):
            if current is not None and current[0] == path:
                digest.update(b",")
                current[2] += count
            else:
                if current is not None:
                    done.append([*current, digest.hexdigest()])
                current, digest = [path, sizes, count, least], sha256()
            digest.update(ids.encode())
        yield finished()
    if current is not None:
        done.append([*current, digest.hexdigest()])
    yield finished()


_ARROW_SEQUENCE = pa.schema(
    [("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())]
)
_ARROW_SWEPT = pa.schema(
    [
        *((name, pa.int64()) for name in NODE_COLUMNS[:7]),
        ("ends_sha256", pa.string()),
        ("path", pa.binary()),
        ("sizes", pa.list_(pa.int32())),
        ("below", pa.int32()),
    ]
).set(1, pa.field("depth", pa.int32()))


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of turns, with its members' number, smallest id and
    the hash of all their ids. A group of copies is joined in runs of ids before it meets in one task."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t: F.coalesce(t.role, F.lit(""))), (lambda t: F.coalesce(t.text, F.lit("")))
    named = F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    members = conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(named, "")).alias("path"), F.transform(turns, lambda t: F.length(text(t))).alias("sizes")
    )
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = members.groupBy("path", F.floor(F.col("conv_id") / ID_RUN).alias("run")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids")
    )
    return runs.repartition("path").sortWithinPartitions("path", "run").mapInArrow(_combine, _SEQUENCE)


def burst(sequences: DataFrame, limit: int) -> DataFrame:
    """``sequences`` with ``head``, the number of turns above each one's container.

    A container that bursts opens below the turns that all of its conversations
    share. A conversation that ends there has fewer turns than its ``head``.
    """
    settled, open_ = None, sequences.withColumn("head", F.lit(0))
    while True:
        open_ = open_.withColumn("container", _opening("path", F.col("head")))
        full = open_.groupBy("container").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        turns = F.sequence(F.lit(0), (F.least(F.length("low"), F.length("high")) / TURN).cast("int"))
        shared = F.array_max(F.filter(turns, lambda t: _opening("low", t) == _opening("high", t)))
        full = stored(full.where(F.col("n") > limit).select("container", (shared + 1).cast("int").alias("next")), "full_containers")
        if full.isEmpty():
            last = open_.drop("container")
            return last if settled is None else settled.unionByName(last)
        dealt = stored(open_.join(full, "container", "left").drop("container"), "containers")
        done = dealt.where("next is null").drop("next")
        settled = done if settled is None else settled.unionByName(done)
        open_ = dealt.where("next is not null").withColumn("head", F.col("next")).drop("next")


class _Node:
    __slots__ = ("depth", "chars", "conv_id", "n_convs", "leaves", "saved", "ends", "children")

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars = depth, chars
        self.conv_id, self.n_convs, self.leaves, self.saved, self.ends, self.children = None, 0, 0, 0, NO_ENDS, []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def row(self, parent: int | None, path=None, sizes=None, below=None) -> tuple:
        children = len(self.children)
        return (self.conv_id, self.depth, parent, self.n_convs, children, self.leaves, self.saved, self.ends, path, sizes, below)


def _close(stack: list[_Node], rows: list[tuple]) -> None:
    """Take the deepest node off the stack, count it towards its parent, and emit its children."""
    node = stack.pop()
    node.leaves = sum(c.leaves for c in node.children) or 1
    node.saved = sum(c.saved for c in node.children) + (node.n_convs - 1) * node.chars
    for child in node.children:
        rows.append(child.row(node.conv_id))
        child.children = ()
    if stack:
        stack[-1].add(node.conv_id, node.n_convs)
        stack[-1].children.append(node)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers. The top of each, and conversations that end above their
    container, also carry their path for the nodes above."""
    stack, last, rows = [], None, []

    def close_container() -> None:
        top, (path, sizes, head) = stack[0], last
        while stack:
            _close(stack, rows)
        rows.append(top.row(None, path[: TURN * head], sizes[:head], head))

    def finished() -> pa.RecordBatch:
        columns = [list(c) for c in zip(*rows, strict=True)] if rows else [[] for _ in _ARROW_SWEPT]
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SWEPT, strict=True)], schema=_ARROW_SWEPT)

    names = ("path", "sizes", "head", "n_convs", "conv_id", "ends_sha256")
    for batch in batches:
        for path, sizes, head, n_convs, conv_id, ends in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            if stack and (last[2] != head or last[0][: TURN * head] != path[: TURN * head]):
                close_container()
            if len(sizes) < head:
                rows.append((conv_id, None, None, n_convs, 0, 0, 0, ends, path, sizes, head))
                continue
            shared = head - 1
            if stack:
                shared = head
                while shared < min(len(sizes), len(last[1])) and path[TURN * shared : TURN * (shared + 1)] == last[0][TURN * shared : TURN * (shared + 1)]:
                    shared += 1
                while stack[-1].depth > shared:
                    _close(stack, rows)
            for depth in range(shared + 1, len(sizes) + 1):
                stack.append(_Node(depth, sizes[depth - 1] if depth else 0))
            stack[-1].add(conv_id, n_convs)
            stack[-1].ends = ends
            last = (path, sizes, head)
        yield finished()
    if stack:
        close_container()
    yield finished()


def _upper_nodes(below: DataFrame) -> DataFrame:
    """Nodes above the containers, with their ``path``, from the containers' tops and the
    conversations that end there (``depth`` null)."""
    at = F.explode(F.sequence(F.lit(0), F.col("below") - 1)).alias("depth")
    ends = F.when(F.col("top_depth").isNull() & (F.col("depth") == F.col("below") - 1), F.col("ends_sha256"))
    added = below.withColumnRenamed("depth", "top_depth").select("*", at).groupBy(_opening("path", F.col("depth")).alias("path"), "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_below"),
        F.max(F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0)).alias("chars"),
        F.coalesce(F.max(ends), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    added = stored(added.withColumn("own", (F.col("n_convs") - 1) * F.col("chars")), "upper_nodes")
    saved = added.select("path", "own", F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("d")).groupBy(_opening("path", F.col("d")).alias("path")).agg(F.sum("own").alias("saved_above"))
    tops = below.where("depth is not null").select("path", "depth")
    children = tops.unionByName(added.select("path", "depth").where("depth > 0"))
    children = children.groupBy(_opening("path", F.col("depth") - 1).alias("path")).agg(F.count("*").alias("n_children"))
    return added.join(saved, "path").join(children, "path").withColumn("saved_tokens", F.col("saved_below") + F.col("saved_above"))


def conversation_trie(conversations: DataFrame, limit: int = CONTAINER_CONVERSATIONS) -> DataFrame:
    """Every distinct opening of ``conversations`` (``conv_id, turns``) as a node.

    The members of a node are the conversations that start with its turns; the root
    has no turns and all members. Each node has its smallest member as ``conv_id``,
    its ``depth`` in turns, its parent's ``conv_id``, the numbers of members,
    children and leaves, the characters saved in its subtree if shared turns are
    stored once, and the hash of the ids of the conversations that end at it.

    Null ``turns`` count as none, null roles and texts as empty, and rows without
    ``conv_id`` take no part. Without conversations there are no nodes. Digests and
    lengths of one conversation's turns must fit into a row.
    """
    sequences = stored(distinct_sequences(conversations.select("conv_id", "turns")), "sequences")
    dealt = burst(sequences, limit).repartition(_opening("path", F.col("head"))).sortWithinPartitions("path")
    swept = stored(dealt.mapInArrow(_sweep, _SWEPT), "swept_nodes")
    inner = swept.where("below is null or below = 0").select(*NODE_COLUMNS).withColumn("depth", F.col("depth").cast("bigint"))
    below = swept.where("below > 0")
    if below.isEmpty():
        return inner
    upper = _upper_nodes(below)
    parents = upper.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hanging = below.where("depth is not null").unionByName(upper, allowMissingColumns=True).drop("parent_conv_id")
    hanging = hanging.withColumn("parent", F.when(F.col("depth") > 0, _opening("path", F.col("depth") - 1)))
    return inner.unionByName(hanging.join(parents, "parent", "left").select(*NODE_COLUMNS))
