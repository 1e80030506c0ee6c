"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _joined_trees(batches):
    """Union-find over the links of one partition: each node with the smallest node of its tree."""
    import pyarrow as pa

    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array([root(x) for x in nodes], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, longs); a component is named by its smallest node.

    Union-find shortens the links of every partition to trees.  Then each node's
    links are bent towards its smallest neighbour, first those to larger nodes
    and then those to smaller ones, until every node hangs on the smallest of
    its component.  Smallest neighbours are grouped minimums, so a node with
    very many links is no single task's work.  Each round is cut off by a
    checkpoint.
    """
    one_way = lambda t: t.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = one_way(links.select("a", "b").mapInArrow(_joined_trees, "a long, b long")).checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Larger neighbours of a node now hang on its smallest neighbour.
        outward = one_way(edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a").select(F.col("far").alias("a"), F.col("least").alias("b")))
        below = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(below, "a")
        bent = one_way(inward.select(F.col("b").alias("a"), F.col("least").alias("b")).union(below.select("a", F.col("least").alias("b")))).checkpoint()
        # Done when nothing hangs on a node that hangs itself.
        if bent.join(bent.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and not _split(bent):
            break
        edges = bent
    tops = bent.select(F.col("b").alias("node")).distinct()
    return bent.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("node", "node"))


def _split(edges: DataFrame) -> bool:
    """Whether a node still hangs on two others."""
    return not edges.groupBy("a").count().where("count > 1").isEmpty()
