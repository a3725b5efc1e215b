"""Similarity join of documents on their sets of word shingles.

Two documents are linked when the Jaccard similarity of their distinct
``SHINGLE``-word shingles is at least ``SIMILARITY`` percent. The join is exact:

1. A sketch of all shingles tells which ones may be shared at all. Shingles that
   are surely unique come first in each document's order, and by the prefix
   rule two linked documents must share one of the first quarter or so. Most
   documents have nothing but unique shingles there and are done.
2. Documents that share such a signature form a block. Linking each block to its
   smallest document joins dense groups without looking at all their pairs.
3. Blocks that still hold several components are searched with an R-tree:
   shingles are hashed into ``GROUPS`` groups, a document's group counts are a
   point, and the summed minima of two points (or of two nodes' upper corners)
   bound the overlap from above. Members without a possible partner in another
   component drop out. The others are compared in full inside their block, which
   returns only links that join components: fewer than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.repeats import Repeated, find_repeated
from martwright.llm.storage import stored
from martwright.llm.words import hash_windows, hash_words, slices, split_words

SHINGLE = 5
SIMILARITY = 75
# Points have this many counts; nodes and a first look at points use sums of FOLD neighbours.
GROUPS = 256
FOLD = 4
NODE_ENTRIES = 16
# Larger blocks are searched part against part, each pair of parts in its own group.
BLOCK_DOCUMENTS = 4096
BLOCK_SHINGLES = 4_000_000
SKETCH_BITS = 27
# Shingles that occur about this often come last in a document's order.
COMMON = 12


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of ``batch``."""
    words = split_words(batch.column("text"), lower=True)
    hashes = hash_words(words)
    windows = hash_windows(hashes, SHINGLE)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= SHINGLE:
            yield np.unique(windows[begin : end - SHINGLE + 1])
        else:
            yield hash_windows(hashes[begin:end], end - begin, row=1) if end > begin else hashes[:0]


def _sketched(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in slices(batch):
        yield np.concatenate(list(shingle_sets(part)))


def signature(shingles: np.ndarray, repeated: Repeated) -> np.ndarray:
    """Those shingles of the document's prefix that another document may hold too.

    In the order that all documents follow, surely unique shingles come first and
    common ones last, so that few documents are found by a common one.
    """
    shared = shingles[repeated.maybe(shingles)]
    need = len(shingles) - -(-SIMILARITY * len(shingles) // 100) + 1 - (len(shingles) - len(shared))
    if need <= 0:
        return shared[:0]
    common = repeated.common(shared)
    return np.concatenate([shared[~common], shared[common]])[:need]


def _longs(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _features(repeated):
    from hashlib import blake2b

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part))
                marks = [signature(s, repeated.value) if len(s) else s for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        _longs(marks),
                        _longs([s if len(m) else s[:0] for s, m in zip(sets, marks, strict=True)]),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "signature", "shingles"],
                )

    return run


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many of a document's shingles fall into each group."""
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


class CountTree:
    """An R-tree over group counts, packed from sorted points.

    Level 0 holds the points; each node above keeps the largest count of every
    group, and the range of set sizes and of components below it.
    """

    def __init__(self, counts: np.ndarray, component: np.ndarray):
        size = counts.sum(axis=1)
        self.counts = counts
        folded = counts.reshape(-1, GROUPS // FOLD, FOLD).sum(axis=2, dtype=np.int32)
        self.levels = [(folded, size, size, component, component)]
        while len(self.levels[-1][0]) > NODE_ENTRIES:
            at = np.arange(0, len(self.levels[-1][0]), NODE_ENTRIES)
            largest, smallest = np.maximum.reduceat, np.minimum.reduceat
            ways = (largest, smallest, largest, smallest, largest)
            self.levels.append(tuple(way(column, at) for way, column in zip(ways, self.levels[-1], strict=True)))

    def may_link(self, other: CountTree, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which node pairs of one level may hold a linked pair of different components."""
        (upper, least, most, low, high), (upper_b, least_b, most_b, low_b, high_b) = self.levels[level], other.levels[level]
        found = (low[a] != high[a]) | (low_b[b] != high_b[b]) | (low[a] != low_b[b])
        found &= (100 * most[a] >= SIMILARITY * least_b[b]) & (100 * most_b[b] >= SIMILARITY * least[a])
        for own, others in [(upper, upper_b), (self.counts, other.counts)][: 1 if level else 2]:
            left = np.flatnonzero(found)
            for at in range(0, len(left), 1 << 14):
                rows = left[at : at + (1 << 14)]
                x, y = a[rows], b[rows]
                overlap = np.minimum(own[x], others[y]).sum(axis=1, dtype=np.int32)
                found[rows] = overlap * (100 + SIMILARITY) >= SIMILARITY * (least[x] + least_b[y])
        return found

    def join(self, other: CountTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points that the bound lets through, found from the root down.
        A tree joined with itself gives each pair once."""
        top = min(len(self.levels), len(other.levels)) - 1
        roots, others = np.arange(len(self.levels[top][0])), np.arange(len(other.levels[top][0]))
        # In a deep tree one root at a time bounds the pairs held at once.
        for start in np.array_split(roots, len(roots) if top > 1 else 1):
            a, b = np.repeat(start, len(others)), np.tile(others, len(start))
            for level in range(top, -1, -1):
                if self is other:
                    once = a <= b if level else a < b
                    a, b = a[once], b[once]
                keep = self.may_link(other, level, a, b)
                a, b = a[keep], b[keep]
                if level:
                    a, b = self._below(level, a, b, other)
            yield a, b

    def _below(self, level, a, b, other):
        step = np.arange(NODE_ENTRIES)
        x = np.repeat((a[:, None] * NODE_ENTRIES + step), NODE_ENTRIES, axis=1).ravel()
        y = np.tile((b[:, None] * NODE_ENTRIES + step), (1, NODE_ENTRIES)).ravel()
        inside = (x < len(self.levels[level - 1][0])) & (y < len(other.levels[level - 1][0]))
        return x[inside], y[inside]


def _by_block(search):
    """Apply ``search`` to each block and pair of parts; their rows lie together in a partition."""
    keys = ["mark", "left", "right"]

    def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, block in rows.groupby(keys, sort=False):
            yield from search(block.reset_index(drop=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            unfinished = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            if held and not (batch[keys].iloc[0] == held[0][keys].iloc[0]).all():
                yield from blocks(pd.concat(held))
                held = []
            if not unfinished.all():
                yield from blocks(pd.concat([*held, batch[~unfinished]]))
                held = []
            held.append(batch[unfinished])
        if held:
            yield from blocks(pd.concat(held))

    return run


def _bounded_pairs(block: pd.DataFrame, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of different components that the R-tree's bound lets through."""
    component, part = block["component"].to_numpy(), block["part"].to_numpy()
    left, right = block.loc[0, ["left", "right"]]
    # Neighbours in a tree should have similar sizes, and one component where possible.
    order = np.lexsort((component, np.log(counts.sum(axis=1)) // 0.1))
    one, two = order[part[order] == left], order[part[order] == right]
    if len(one) and len(two):
        tree = CountTree(counts[one], component[one])
        for a, b in tree.join(tree if left == right else CountTree(counts[two], component[two])):
            yield one[a], two[b]


def _with_partner(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows that may have a link to another component, at most the block's own rows.

    A pair that shares several blocks counts in one of them only.
    """
    counts = np.frombuffer(b"".join(block["counts"]), np.int32).reshape(-1, GROUPS)
    mark = block["mark"].iloc[0]
    marks, fine = [set(m) for m in block["marks"]], block["fine"].tolist()
    found = [False] * len(block)
    for a, b in _bounded_pairs(block, counts):
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            if not (found[i] and found[j]) and min(marks[i] & marks[j]) == mark and may_be_similar(fine[i], fine[j]):
                found[i] = found[j] = True
    if any(found):
        yield block.loc[found, ["mark", "left", "right", "node", "component", "part"]]


def _connecting_links(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Links that join the block's components, each pair compared in full: fewer than it has rows."""
    sets = [np.asarray(s, np.int64).view(np.uint64) for s in block["shingles"]]
    size = np.array([len(s) for s in sets])
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(flat, np.cumsum(size)[:-1])
    inside = np.zeros(len(known), bool)
    node = block["node"].tolist()
    # Components that have met carry the same label.
    label = np.unique(block["component"], return_inverse=True)[1]
    links = []
    for a, b in _bounded_pairs(block, np.stack([group_counts(s) for s in sets])):
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        for i, others in zip(np.unique(a), np.split(b, np.flatnonzero(np.diff(a)) + 1), strict=False):
            others = others[label[others] != label[i]]
            if not len(others):
                continue
            inside[places[i]] = True
            begins = np.cumsum(size[others]) - size[others]
            both = np.add.reduceat(inside[np.concatenate([places[j] for j in others])], begins, dtype=np.int64)
            inside[places[i]] = False
            for j in others[both * (100 + SIMILARITY) >= SIMILARITY * (size[i] + size[others])]:
                if label[i] != label[j]:
                    label[label == label[j]] = label[i]
                    links.append((node[i], node[j]))
    if links:
        yield pd.DataFrame(links, columns=["a", "b"])


def _counts(shingles: pd.Series) -> pd.Series:
    return shingles.map(lambda s: group_counts(np.asarray(s, np.int64).view(np.uint64)).tobytes())


def fine_counts(shingles: np.ndarray) -> np.ndarray:
    """Group counts with about as many groups as the document has shingles.

    A tree's few groups tell nothing about long documents, where any two have
    nearly equal counts. The number of groups is a power of two, so that counts
    of two documents can be brought to the same groups.
    """
    groups = 1 << max(len(shingles).bit_length() - 1, 0)
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups)


def _fine(shingles: pd.Series) -> pd.Series:
    def packed(s) -> bytes | None:
        counts = fine_counts(np.asarray(s, np.int64).view(np.uint64))
        # Counts that need more than a byte are left out, and their pairs compared in full.
        return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None

    return shingles.map(packed)


def may_be_similar(a: bytes | None, b: bytes | None) -> bool:
    """Whether the summed minima of two documents' fine counts leave room for a link."""
    if a is None or b is None:
        return True
    x, y = (np.frombuffer(c, np.uint8) for c in (a, b))
    groups = min(len(x), len(y))
    x, y = (c if len(c) == groups else c.reshape(-1, groups).sum(axis=0) for c in (x, y))
    return bool(np.minimum(x, y).sum(dtype=np.int64) * (100 + SIMILARITY) >= SIMILARITY * (x.sum(dtype=np.int64) + y.sum(dtype=np.int64)))


def _may_be_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([may_be_similar(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)


def _linked(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those pairs ``a, b`` whose shingle sets are similar enough, compared in full.

    Fine counts, a tenth of the sets' size or less, first rule out most pairs.
    Then only sets that some pair names are sent anywhere, where Spark sees that
    the pairs are few.
    """
    points = nodes.select("node", "fine")
    pairs = stored(
        pairs.join(points.toDF("b", "b_fine"), "b")
        .join(points.toDF("a", "a_fine"), "a")
        .where(F.pandas_udf(_may_be_similar, "boolean")("a_fine", "b_fine"))
        .select("a", "b"),
        "shingle_pairs",
    )

    def sets(side: str) -> DataFrame:
        named = pairs.select(F.col(side).alias("node"))
        return nodes.join(named, "node", "left_semi").select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set"))

    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(sets("b"), "b")
        .join(sets("a"), "a")
        .where(both * (100 + SIMILARITY) >= SIMILARITY * (F.size("a_set") + F.size("b_set")))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links. Null and empty texts have no shingles and stay alone; fewer than five
    words count as one shingle. Equal sets are linked; rows that repeat a
    ``doc_id`` are kept, one output row each. Other columns are ignored.
    ``sketch_bits`` bounds memory only: results do not depend on it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    repeated = spark.sparkContext.broadcast(find_repeated(docs, _sketched, sketch_bits, depth=2, many=COMMON))
    features = stored(
        docs.mapInArrow(
            _features(repeated),
            "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>, shingles array<bigint>",
        ),
        "shingles",
    )
    sets = features.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(
        features.where("size(signature) > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.min_by(F.struct("signature", "shingles"), "doc_id").alias("s"))
        .select("node", "s.signature", "s.shingles", F.pandas_udf(_fine, "binary")("s.shingles").alias("fine")),
        "shingle_nodes",
    )
    marks = nodes.select("node", F.size("shingles").alias("size"), F.explode("signature").alias("mark"))
    # Documents that share one shingle mostly share many; blocks with the same members count once.
    blocks = (
        marks.groupBy("mark")
        .agg(
            F.min("node").alias("hub"),
            F.min_by("size", "node").alias("hub_size"),
            F.count("*").alias("members"),
            F.sum("size").alias("shingles"),
            F.bit_xor(F.xxhash64("node")).alias("x"),
            F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
        )
        .where("members > 1")
        .groupBy("hub", "hub_size", "members", "x", "y")
        .agg(F.min("mark").alias("mark"), F.max("shingles").alias("shingles"))
        .select("mark", "hub", "hub_size", "members", "shingles")
    )
    members = stored(marks.join(blocks, "mark"), "shingle_blocks")
    # Sets of too different sizes cannot be linked, so they are not fetched for comparison.
    close = 100 * F.least("size", "hub_size") >= SIMILARITY * F.greatest("size", "hub_size")
    hubs = members.where("node != hub").where(close).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_linked(hubs, nodes), "shingle_links")
    labels = connected_components(links)

    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        labelled.groupBy("mark")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("mark")
    )
    parts = F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    labelled = stored(labelled.join(mixed, "mark").select("mark", "node", "component", parts.alias("parts")), "shingle_blocks")
    searched = labelled.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).select(
        "mark", "node", "component", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    searched = searched.select("mark", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "node", "component", "part")
    points = labelled.groupBy("node").agg(F.collect_set("mark").alias("marks")).join(
        nodes.select("node", "fine", F.pandas_udf(_counts, "binary")("shingles").alias("counts")), "node"
    )
    keys = ["mark", "left", "right"]
    possible = stored(
        searched.join(points, "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(_by_block(_with_partner), searched.schema),
        "shingle_candidates",
    )
    more = stored(
        possible.join(nodes.select("node", "shingles"), "node")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(_by_block(_connecting_links), "a bigint, b bigint"),
        "shingle_links",
    )
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    groups = sets.join(labels, "node", "left").where("copies > 1 or component is not null")
    return (
        features.select("doc_id", "n_shingles", "set_key")
        .join(groups.select("set_key", F.coalesce("component", "node").alias("component")), "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def similar_document_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest ``doc_id``, or
    without an id if no row of the group has one."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        dropped = similar_documents(docs).where("doc_id != component_id").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # Ids do not tell these rows apart, so the join gets numbers instead. They are
    # stored with the rows, since a second reading could number them differently.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered_rows")
    groups = similar_documents(rows.select(F.col("number").alias("doc_id"), "row.text"))
    order = F.struct(F.col("id").isNull(), "id", "number")
    kept = (
        rows.select("number", F.col("row.doc_id").alias("id"))
        .join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
        .groupBy("component_id")
        .agg(F.min_by("number", order).alias("number"))
    )
    return rows.join(kept, "number", "left_semi").select("row.*")
