"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``. Returns ``node, component``, one
    row per node that has a link to another one. Each round links every
    neighbour of a node to the smallest one (first the larger neighbours, then
    the smaller ones), which keeps all components whole and turns them into
    stars within a few rounds. Minima combine before the shuffle, and joins on
    a popular node are ones that adaptive execution can split.
    """
    edges = stored(_oriented(links), "components")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a"))
        smaller = _to_smallest(larger, F.lit(True))
        edges = stored(smaller, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _oriented(links: DataFrame) -> DataFrame:
    """Links from the larger node ``a`` to the smaller node ``b``, each once."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _to_smallest(edges: DataFrame, chosen) -> DataFrame:
    """Link the ``chosen`` neighbours of each node, and the node, to its smallest neighbour."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.where(chosen).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _oriented(moved.union(smallest.select("a", F.col("least").alias("b"))))
