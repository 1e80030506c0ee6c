"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Each vector keeps its nearest vectors found so far.  A neighbour of a neighbour
is likely to be a neighbour: in each round every vector is compared with those
around its neighbours, and keeps the best.  A query then walks the finished
graph, always on from the best vectors that it has found, until none of them is
left to go on from.

A graph over a whole table would move every vector many times.  Here Spark deals
the vectors at random into shares that a task can hold, and sends each query to
every share; a share consists of small graphs, and the best of what a query finds
in all of them are its nearest.  How many vectors a walk keeps on its way is
settled in each share on some of the queries, compared with all its vectors.

Equal vectors are one node, however many there are.  For a graph all vectors are
brought to one length by an extra coordinate, after which the largest inner
product is the smallest angle.  Vectors that are null, zero, or hold null or
non-finite components take no part.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours that a node keeps, and how many of each direction lead on in a round.
DEGREE = 30
MEETING = 10
#: A graph is finished when a round changes no more than this share of its edges.
SETTLED = 0.02
#: Vectors in a graph, about, and the most numbers that the vectors of a share have, about.
GRAPH = 4096
SHARE = 1 << 23
#: There are so many shares, if they are graphs at least, for as many tasks.
TASKS = 16
#: Share of the nearest vectors that the sample's walks have to find, and the sample's size.
RECALL = 0.95
SAMPLE = 64
#: The most queries that a task takes, about.
QUERIES = 1 << 16


def inner_product(a: Column, b: Column) -> Column:
    """Inner product of two arrays in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def usable_vectors(vectors: DataFrame, id_: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, vector`` of the vectors that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(id_).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    return vectors.where(usable).select(F.col(id_).cast("long").alias("id"), F.col(vector).alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    flat = np.asarray(pa.chunked_array([c.flatten() for c in column.chunks], column.type.value_type))
    return flat.reshape(len(column), -1)


def _directions(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1: each of ``x`` divided by the longest one's length, and a coordinate that fills up the rest."""
    square = (x.astype(float) ** 2).sum(1)
    longest = square.max()
    return np.column_stack([x / longest**0.5, np.sqrt(1 - square / longest)]).astype(np.float32)


def _best(score: np.ndarray, keep: int, *columns: np.ndarray) -> list[np.ndarray]:
    """The ``keep`` largest scores of each row in any order, and what stands at their places in ``columns``."""
    top = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
    return [np.take_along_axis(c, top, 1) for c in (score, *columns)]


def _products(x: np.ndarray, at: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of each row of ``y`` with its own choice of rows of ``x``."""
    return (x[at] @ y[:, :, None])[:, :, 0]


def _backward(near: np.ndarray) -> np.ndarray:
    """For each node up to ``MEETING`` nodes that have it among their nearest, filled up with the node itself."""
    n = len(near)
    order = np.argsort(near.T.ravel(), kind="stable")  # those that have it high up come first
    node = near.T.ravel()[order]
    place = np.arange(len(node)) - np.searchsorted(node, node)
    found = np.repeat(np.arange(n)[:, None], MEETING, 1)
    found[node[place < MEETING], place[place < MEETING]] = (order % n)[place < MEETING]
    return found


def neighbour_graph(x: np.ndarray, seed: int = 3) -> np.ndarray:
    """For each of the directions ``x`` the ``DEGREE`` nearest others found (all, if fewer), nearest first, by NN-descent.  A single one leads to itself."""
    n, keep = len(x), min(DEGREE, len(x) - 1)
    if not keep:
        return np.zeros((n, 1), int)
    around = []
    for line in np.random.default_rng(seed).normal(size=(2, x.shape[1])).astype(np.float32):
        near = np.empty((n, keep), int)
        for side_by_side in np.array_split(np.argsort(x @ line, kind="stable"), max(1, n // 1024)):
            score = x[side_by_side] @ x[side_by_side].T
            np.fill_diagonal(score, -np.inf)
            near[side_by_side] = _best(score, keep, np.broadcast_to(side_by_side, score.shape))[1]
        around.append(near)
    near, beyond = np.concatenate(around, 1), None
    while True:  # edges only get better, so this ends
        better, changed = np.empty((n, keep), int), 0
        for start in range(0, n, 256):
            own = np.arange(start, min(n, start + 256))
            met = near[own] if beyond is None else np.concatenate([near[own], beyond[beyond[own]].reshape(len(own), -1)], 1)
            met = np.sort(met, 1)
            score = _products(x, met, x[own])
            score[:, 1:][met[:, 1:] == met[:, :-1]] = -np.inf
            score[met == own[:, None]] = -np.inf
            score, found = _best(score, keep, met)
            better[own] = np.take_along_axis(found, np.argsort(-score, 1, kind="stable"), 1)
            changed += keep * len(own) - (better[own][:, :, None] == near[own][:, None, :]).any(2).sum()
        finished = beyond is not None and changed <= SETTLED * better.size
        near = better
        if finished:
            return near
        beyond = np.concatenate([near[:, :MEETING], _backward(near)], 1)


def _walks(x: np.ndarray, near: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nodes with the largest inner products that each query reaches, in any order, and these products."""
    n, number = len(x), len(queries)
    beam = min(beam, n)
    begin = np.unique(np.linspace(0, n - 1, max(beam, int(2 * n**0.5))).astype(int))
    seen = np.zeros((number, n), bool)
    seen[:, begin] = True
    score, nodes = _best(queries @ x[begin].T, beam, np.broadcast_to(begin, (number, len(begin))))
    open_ = np.ones(nodes.shape, bool)  # what the walk has not gone on from
    walking = np.arange(number)
    while len(walking):
        left = open_[walking]
        ahead = np.where(left, score[walking], -np.inf)
        step = np.argpartition(-ahead, min(8, beam) - 1, axis=1)[:, :8]
        onward = near[np.take_along_axis(nodes[walking], step, 1)]
        onward[np.take_along_axis(ahead, step, 1) == -np.inf] = begin[0]  # seen already
        onward = np.sort(onward.reshape(len(walking), -1), 1)
        new = ~seen[walking[:, None], onward]
        new[:, 1:] &= onward[:, 1:] != onward[:, :-1]
        seen[walking[:, None], onward] = True
        np.put_along_axis(left, step, False, 1)
        found = np.where(new, _products(x, onward, queries[walking]), -np.inf)
        both = [np.concatenate(c, 1) for c in ((score[walking], found), (nodes[walking], onward), (left, new))]
        score[walking], nodes[walking], open_[walking] = _best(both[0], beam, *both[1:])
        walking = walking[open_[walking].any(1)]
    return nodes, score


def _sufficient_beam(x: np.ndarray, near: np.ndarray, sample: np.ndarray, wanted: int, beam: int) -> int:
    """``beam``, raised until walks of the sample find a share of ``RECALL`` of their ``wanted`` nearest nodes."""
    products = sample @ x.T
    least = -np.partition(-products, wanted - 1, axis=1)[:, wanted - 1 : wanted]
    nearest = products >= least
    while beam < len(x):
        nodes, _ = _walks(x, near, sample, beam)
        if np.take_along_axis(nearest, nodes, 1).sum() >= RECALL * nearest.sum():
            break
        beam += beam // 2 + 1
    return beam


def _search(k: int, beam: int, shares: int):
    """A function of a share's vectors and the queries: the ``k + 1`` best vectors found for each query, with exact products."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        q, b, score = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        if len(vectors) and len(queries):
            ids, exact = np.asarray(vectors["id"]), _matrix(vectors["vector"])
            asking, sought = np.asarray(queries["q"]), _matrix(queries["query"])
            short = sought.astype(np.float32)
            graphs = []
            for own in np.array_split(np.argsort(ids), ceil(len(ids) / GRAPH)):
                x = exact[own].astype(np.float32)
                near = neighbour_graph(_directions(exact[own]))
                # Vectors are dealt at random, so few of a query's k nearest are in the same graph.
                wanted = min(k + 1, len(own), ceil(2 * k / (shares * ceil(len(ids) / GRAPH))) + 1)
                graphs.append((own, x, near, _sufficient_beam(x, near, short[:SAMPLE], wanted, max(beam, k + 1))))
            for start in range(0, len(asking), 128):
                part = slice(start, start + 128)
                found = [(own[nodes], product) for own, x, near, enough in graphs for nodes, product in [_walks(x, near, short[part], enough)]]
                products, at = (np.concatenate(c, 1) for c in ([p for _, p in found], [a for a, _ in found]))
                _, at = _best(products, min(2 * k + 1, at.shape[1]), at)
                # Added up in order, as inner_product does.
                products = np.cumsum(exact[at].astype(float) * sought[part].astype(float)[:, None, :], 2)[:, :, -1]
                first = np.lexsort((ids[at], -products))[:, : k + 1]
                q.append(np.repeat(asking[part], first.shape[1]))
                b.append(ids[np.take_along_axis(at, first, 1)].ravel())
                score.append(np.take_along_axis(products, first, 1).ravel())
        return pa.table({"q": np.concatenate(q), "b": np.concatenate(b), "score": np.concatenate(score)})

    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, beam: int = 40) -> DataFrame:
    """``query_id, rank, vec_id, score``: for the vectors where ``queries`` holds, the ``k`` other vectors with the largest inner product found.

    ``vectors`` has ``vec_id`` and ``embedding``.  A walk keeps ``beam`` vectors of
    a graph, or more if a sample of the queries needs it.  Ties go to the smaller
    id.  If there are no more than ``k`` others, all are found.
    """
    usable = usable_vectors(vectors).withColumnRenamed("id", "vec_id").select("vec_id", "vector", F.coalesce(queries, F.lit(False)).alias("asked"))
    # Every vector with the smallest id among its equals; of them only the first k + 1 can be results.
    nodes = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.max("asked").alias("asked")).checkpoint()
    # Two hashes stand for a vector, so that it is not moved again.
    same = [F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("i")]
    equals = usable.select("vec_id", "asked", *same).join(nodes.select(F.col("id").alias("node"), *same), ["h", "i"]).select("vec_id", "node", "asked").checkpoint()
    by_id = Window.partitionBy("node").orderBy("vec_id")
    first_equals = equals.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).select(F.col("node").alias("b"), "vec_id")

    number, asked, size = nodes.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector"))).first()
    shares = max(1, ceil(number * (size or 0) / SHARE), min(TASKS, number // GRAPH))
    parts = max(1, ceil(asked / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    place = ["share", "part"]
    held = nodes.select(dealt(shares).alias("share"), every(parts).alias("part"), "id", "vector")
    sought = nodes.where("asked").select(every(shares).alias("share"), dealt(parts).alias("part"), F.col("id").alias("q"), F.col("vector").alias("query"))
    held, sought = (side.repartition(4 * shares * parts, *place).groupBy(*place) for side in (held, sought))
    reached = held.cogroup(sought).applyInArrow(_search(k, beam, shares), "q long, b long, score double")

    order = lambda of: Window.partitionBy(of).orderBy(F.desc("score"), "vec_id")
    best = reached.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "b"))).where(F.col("n") <= k + 1)
    found = best.join(first_equals, "b").withColumn("n", F.row_number().over(order("q"))).where(F.col("n") <= k + 1)
    queried = equals.where("asked").select(F.col("vec_id").alias("query_id"), F.col("node").alias("q"))
    results = queried.join(found.select("q", "vec_id", "score"), "q").where("vec_id <> query_id")
    ranked = results.withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
