"""The trie of conversation prefixes: which conversations begin alike, and what that saves.

Each distinct sequence of a conversation's first turns is a node.  Most
conversations soon become unique, and from there on their nodes need no other
row.  So prefixes are counted in a count-min sketch first.  Its estimates are
never too low: where it says one, the prefix is a single conversation's, and the
nodes from there on are written on the spot.  Only prefixes that may be shared are
shuffled and grouped exactly.

Texts stay where they are read; what moves are hashes of turns.

Sums over subtrees need no walk through the trie.  A node belongs to its smallest
conversation, and if a conversation has a node, it has all below it on its way.
So each conversation has the nodes from some depth on (``own``), which tells how
much it adds to each node above.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import mixed
from kiln.llm.words import word_count
from kiln.operators.lookups import spread_join
from kiln.session import checkpoint_dir

#: Rows of the count-min sketch.
SKETCH_ROWS = 4
#: Conversations whose ids are joined into one text before they are hashed, by ranges of ids.
IDS_TOGETHER = 4096

_STEPS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
_SEEDS = np.array([[0x165667B19E3779F9 * (i + 1) & (1 << 64) - 1] for i in range(SKETCH_ROWS)], np.uint64)
_NODES = "conv_id long, depth int, low long, high long, above_low long, above_high long, words long, before long, end boolean"


def _prefixes(batches):
    """Each turn as the end of a prefix, from turns in order; holds one turn until it knows whether another follows."""
    import pyarrow as pa

    held, depth, sums, before = None, 0, np.zeros((2, 1), np.uint64), 0  # of the held turn's conversation, without that turn

    def made(batch, last):
        nonlocal held, depth, sums, before
        ids, words = (np.asarray(batch[c], np.int64) for c in ("conv_id", "words"))
        first = np.ones(len(ids), bool)
        first[1:] = ids[1:] != ids[:-1]
        begins = np.flatnonzero(first)
        group = np.cumsum(first) - 1
        deep = np.arange(len(ids)) - begins[group] + 1 + np.where(group == 0, depth, 0)
        turns = np.stack([np.asarray(batch[c], np.int64).view(np.uint64) for c in ("one", "two")])
        total = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(mixed(turns + deep.astype(np.uint64) * _STEPS), axis=1, dtype=np.uint64)], axis=1)
        base = -total[:, begins[group]] + np.where(group == 0, sums, np.uint64(0))
        above, here = total[:, :-1] + base, total[:, 1:] + base
        counted = np.concatenate([[0], np.cumsum(words)])
        earlier = counted[:-1] - counted[begins[group]] + np.where(group == 0, before, 0)
        n = len(ids) if last else len(ids) - 1
        end = np.append(first[1:], True)
        columns = [ids, deep.astype(np.int32), *here.view(np.int64), *above.view(np.int64), words, earlier, end]
        held, depth, sums, before = batch.slice(n), int(deep[-1]) - 1, above[:, -1:], int(earlier[-1])
        return pa.RecordBatch.from_arrays([pa.array(c[:n]) for c in columns], [c.split()[0] for c in _NODES.split(", ")])

    for batch in batches:
        if batch.num_rows:
            yield made(batch if held is None else pa.concat_batches([held, batch]), last=False)
    if held is not None:
        yield made(held, last=True)


def _cells(low: np.ndarray, width: int) -> np.ndarray:
    """The sketch's cells for each prefix, one in every row."""
    return (mixed(low[None, :] ^ _SEEDS) % np.uint64(width)).astype(np.int64) + np.arange(SKETCH_ROWS)[:, None] * width


def _sketch(nodes: DataFrame, width: int) -> np.ndarray:
    """How often each cell was hit, up to 2; its size is fixed by ``width``."""
    size = 1 << 16

    def count(batches):
        import pyarrow as pa

        cells = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            hit, times = np.unique(_cells(np.asarray(batch["low"], np.int64).view(np.uint64), width), return_counts=True)
            cells[hit] = np.minimum(cells[hit] + times, 2)
        parts = cells.reshape(-1, min(size, len(cells)))
        for number in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([parts[number].tobytes()])], ["part", "cells"])

    def add(batches):
        import pyarrow as pa

        total = {}
        for batch in batches:
            for number, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                cells = np.frombuffer(cells, np.uint8)
                total[number] = np.minimum(total[number] + cells, 2) if number in total else cells
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["part", "cells"])

    counted = nodes.select("low").mapInArrow(count, "part long, cells binary").repartition("part").mapInArrow(add, "part long, cells binary")
    whole = np.zeros(SKETCH_ROWS * width, np.uint8)
    for row in counted.toLocalIterator():
        start = row.part * min(size, len(whole))
        whole[start : start + len(row.cells)] = np.frombuffer(row.cells, np.uint8)
    return whole


def _screened(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` with ``tail``: 0 where a prefix may be shared, 1 at a conversation's first that isn't, 2 after that."""
    sketch = nodes.sparkSession.sparkContext.broadcast(_sketch(nodes, width))  # at most SKETCH_ROWS * width bytes

    def run(batches):
        import pyarrow as pa

        conversation, alone = None, False  # of the last row
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.asarray(batch["conv_id"], np.int64)
            single = (sketch.value[_cells(np.asarray(batch["low"], np.int64).view(np.uint64), width)] < 2).any(axis=0)
            first = np.ones(len(ids), bool)
            first[1:] = ids[1:] != ids[:-1]
            begins = np.flatnonzero(first)
            so_far = np.concatenate([[0], np.cumsum(single)])
            earlier = so_far[:-1] - so_far[begins[np.cumsum(first) - 1]] > 0
            if ids[0] == conversation and alone:
                earlier[: begins[1] if len(begins) > 1 else len(ids)] = True
            conversation, alone = ids[-1], bool(single[-1] or earlier[-1])
            tail = np.where(earlier, 2, np.where(single, 1, 0)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail)], [*batch.schema.names, "tail"])

    return nodes.mapInArrow(run, f"{_NODES}, tail int")


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``low, high, ends_sha256``: the hash of the ascending ids of the conversations that end at each node.

    Ids are joined by ranges first.  Then the hash runs over a node's texts in
    order, so a node where very many conversations end needs no memory for them.
    """
    texts = ends.groupBy("low", "high", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches):
        import pyarrow as pa

        node, digest = None, None
        for batch in batches:
            done = []
            for low, high, ids in zip(*(batch[c].to_pylist() for c in ("low", "high", "ids")), strict=True):
                if (low, high) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (low, high), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("low", "high", "ends_sha256"), d, strict=True)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(("low", "high", "ends_sha256"), (*node, digest.hexdigest()), strict=True))], schema)

    import pyarrow as pa

    schema = pa.schema([("low", pa.int64()), ("high", pa.int64()), ("ends_sha256", pa.string())])
    return texts.repartition("low", "high").sortWithinPartitions("low", "high", "range").mapInArrow(run, "low long, high long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 1 << 20) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns go by ``turn``, null first; equal ones in an order that depends on their
    content only.  A null role or text counts as an empty one.  ``conversations``
    may name further ones (``conv_id``), which have no turns.  Rows without a
    ``conv_id`` are left out.

    * ``conv_id``: the smallest conversation that begins so; ``depth``: with how
      many turns (0 for the root, with which all begin); ``parent_conv_id``: that
      of the node with one turn less
    * ``n_convs``: conversations that begin so; ``n_children``: nodes with one turn
      more; ``n_leaves``: nodes in its subtree that no conversation goes beyond
    * ``saved_tokens``: words that need no second reading if each node of the
      subtree is read once
    * ``ends_sha256``: hash of the ids of the conversations that end here

    ``width`` times four bytes is the size of the sketch.  With far more prefixes
    than that, more of them are grouped exactly; the result is the same.
    """
    checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two")]
    short = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *hashes, word_count(text).alias("words"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "one", "two"]
    # By a hash: Spark takes a union of parts that are each dealt by ``conv_id`` for dealt already.
    nodes = short.repartition(F.xxhash64("conv_id")).sortWithinPartitions(*order).drop("turn").mapInArrow(_prefixes, _NODES).checkpoint()
    nodes = _screened(nodes, width).checkpoint()
    shared = nodes.where("tail = 0")

    # From which depth on each conversation has its nodes, and what it has read before.
    claims = shared.groupBy("low", "high").agg(
        F.min(F.struct("conv_id", "depth", "before", "above_low", "above_high")).alias("first"), F.min("end").alias("leaf")
    )
    claims = claims.select("first.*", "leaf")
    singles = nodes.where("tail = 1").select("conv_id", "depth", "before", "above_low", "above_high", F.lit(True).alias("leaf"))
    none = F.lit(None).cast("long")
    beyond = nodes.where("end").select("conv_id", (F.col("depth") + 1).alias("depth"), (F.col("before") + F.col("words")).alias("before"), none, none, F.lit(False))
    claims = claims.union(singles).union(beyond)
    if conversations is not None:
        idle = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(nodes.where("end").select("conv_id"), "conv_id", "left_anti")
        claims = claims.union(idle.select("conv_id", F.lit(1), F.lit(0).cast("long"), none, none, F.lit(False)))
    owners = claims.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before", "above_low", "above_high")).alias("own"), F.max("leaf").cast("int").alias("leaf"), F.max("depth").alias("past")
    )
    owners = owners.select("conv_id", F.col("own.depth").alias("own"), F.col("own.before").alias("own_before"), "own.above_low", "own.above_high", "leaf", "past").checkpoint()

    # Every conversation adds to the nodes that it shares.
    saved = F.greatest(F.col("own_before") - F.col("before"), F.lit(0))
    child = (~F.col("end") & (F.col("own") <= F.col("depth") + 1)).cast("long")
    grouped = shared.join(owners.select("conv_id", "own", "own_before", "leaf"), "conv_id").groupBy("low", "high").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.sum(child).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens"),
    ).checkpoint()
    ended = _hashed_ids(shared.where("end").select("low", "high", "conv_id"))
    grouped = grouped.join(ended, ["low", "high"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    turnless = _hashed_ids(owners.where("past = 1").select(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), "conv_id")).first()
    lowest = owners.agg(F.min("conv_id")).first()[0]
    root = owners.agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("own") == 1) & (F.col("past") > 1)).alias("n_children"),
        F.greatest(F.sum("leaf"), F.lit(1)).cast("long").alias("n_leaves"),
        F.sum("own_before").alias("saved_tokens"),
        F.lit(0).alias("depth"),
        none.alias("parent_conv_id"),
        F.lit(turnless.ends_sha256 if turnless else hashlib.sha256().hexdigest()).alias("ends_sha256"),
    ).where("n_convs > 0")

    # A conversation's first own node hangs below another one's.
    names = grouped.select(F.col("low").alias("node_low"), F.col("high").alias("node_high"), F.col("conv_id").alias("upper"))
    below = owners.where("past > own").select("conv_id", "own", "above_low", "above_high")
    parents = spread_join(below.where("own > 1"), names, "above_low", "node_low", F.col("above_high") == F.col("node_high")).select("conv_id", "own", "upper")
    parents = parents.union(below.where("own = 1").select("conv_id", "own", F.lit(lowest).cast("long")))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    alone = nodes.where("tail > 0").select(
        "conv_id",
        "depth",
        F.lit(1).cast("long").alias("n_convs"),
        (~F.col("end")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("end"), F.col("conv_id").cast("string")).otherwise(F.lit("")), 256).alias("ends_sha256"),
        "tail",
    )
    tails = alone.where("tail = 2").withColumn("parent_conv_id", F.col("conv_id"))
    tops = grouped.select(*[c for c in alone.columns if c != "tail"]).union(alone.where("tail = 1").drop("tail"))
    tops = tops.join(parents, "conv_id", "left").withColumn("parent_conv_id", F.when(F.col("depth") == F.col("own"), F.col("upper")).otherwise(F.col("conv_id")))
    found = tails.select(*columns).union(tops.select(*columns)).union(root.select(*columns))
    return found.withColumn("depth", F.col("depth").cast("long"))
