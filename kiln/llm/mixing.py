"""Mixing of sources to target weights with nested hash thresholds.

Every document has a fixed random number, a hash of its id and text.  A source
gives all documents whose number is below its threshold, so a smaller budget
always takes a subset of a larger one (but for one document that fills the rest
of the budget), and nothing is sorted.  The threshold
comes from sums by source and hash bucket: the bucket in which the budget runs
out is the only one that is split again, until it holds one document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.words import word_count

HASH_BITS = 60
#: Each pass splits a bucket into 2 ** LEVEL_BITS.
LEVEL_BITS = 10
#: Rows of under 100 bytes, 10 MB at most; with more sources, Spark chooses the join.
MOST_SENT = 100_000


def share_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float = 3.0) -> dict[str | None, float]:
    """Target size of each source: its weight's share of the total of ``sizes``, at most ``most`` times its own size.

    What a source cannot take goes to the others by weight, until none is above its limit.
    """
    targets: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    free = dict(sizes)
    while free:
        weight = sum(weights[s] for s in free)
        full = [s for s, size in free.items() if left * weights[s] > most * size * weight]
        if not full:
            return targets | {s: left * weights[s] / weight for s in free}
        for s in full:
            targets[s] = most * free.pop(s)
        left -= sum(targets[s] for s in full)
    return targets


def document_hash(seed: int = 0) -> Column:
    """A fixed number of ``HASH_BITS`` bits for each document; rows equal in id and text share it."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def source_key(source: Column) -> Column:
    """``source`` as a text that joins can compare, null included."""
    return F.when(source.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), source.cast("string")))


def _key(source: str | None) -> str:
    return "-" if source is None else f"+{source}"


def _by_source(spark: SparkSession, rows: list[tuple], kinds: str) -> DataFrame:
    """A row for each source.  Up to ``MOST_SENT`` of them go to all machines, so that a source with many documents isn't joined in one task."""
    frame = spark.createDataFrame(rows, kinds)
    return F.broadcast(frame) if len(rows) <= MOST_SENT else frame


def thresholds(sized: DataFrame, budgets: Mapping[str, float]) -> dict[str, tuple[int, float]]:
    """For each ``key`` the hash below which whole documents fit into its budget, and what is left of the budget.

    ``sized`` has ``key``, ``size`` and ``hash``.  The driver holds one row a source.
    """
    spark = sized.sparkSession
    found: dict[str, tuple[int, float]] = {}
    open_ = [(key, 0, float(budget)) for key, budget in budgets.items()]
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        if not open_:
            break
        shift = HASH_BITS - level * LEVEL_BITS
        cells = _by_source(spark, open_, "key string, cell long, budget double")
        bucket = F.shiftright("hash", shift)
        in_cell = sized.select("key", "size", bucket.alias("bucket"), F.shiftright(bucket, LEVEL_BITS).alias("cell"))
        summed = in_cell.join(cells, ["key", "cell"]).groupBy("key", "budget", "bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        upto = Window.partitionBy("key").orderBy("bucket")
        crossed = (
            summed.withColumn("upto", F.sum("size").over(upto))
            .where("upto > budget")
            .groupBy("key")
            .agg(F.min_by(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("size")).alias("rest"), "size", "n"), "bucket").alias("at"))
        )
        rows = {r["key"]: r["at"] for r in crossed.collect()}
        still_open = []
        for key, cell, _ in open_:
            if key not in rows:  # everything in the cell fits
                found[key] = ((cell + 1) << (shift + LEVEL_BITS), 0.0)
            elif rows[key]["n"] == 1 or shift == 0:
                found[key] = (rows[key]["bucket"] << shift, rows[key]["rest"])
            else:
                still_open.append((key, rows[key]["bucket"], float(rows[key]["rest"])))
        open_ = still_open
    return found


def fillers(sized: DataFrame, ends: Mapping[str, tuple[int, float]]) -> dict[str, int]:
    """For each ``key`` the hash of the document past the threshold whose size is nearest to what the budget has left."""
    rests = _by_source(sized.sparkSession, [(k, t, r) for k, (t, r) in ends.items()], "key string, threshold long, rest double")
    off = F.abs(F.col("size") - F.col("rest"))
    fits = sized.join(rests, "key").where((F.col("hash") >= F.col("threshold")) & (off < F.col("rest")))
    nearest = fits.groupBy("key").agg(F.min(F.struct(off.alias("off"), "hash")).alias("at"))
    return {r["key"]: r["at"]["hash"] for r in nearest.collect()}


def taken_copies() -> Column:
    """How often a document is taken, from its ``hash`` and its source's row."""
    once_more = (F.col("hash") < F.col("threshold")) | (F.col("hash") == F.col("filler"))
    return F.col("whole") + once_more.cast("int")


def plan_mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, most: int = 3, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """What a mix takes from every document: (one row per document, one row per source).

    ``docs`` has ``doc_id``, ``text`` and ``source``; the size of a document is
    its number of words.  ``weights`` gives each source's weight (by default 1,
    2, 3, repeating, in code-point order of the sources, null last).  The first
    result has ``doc_id, size, source_size, target, copies, taken``; the second
    has ``key, source_size, target, whole, threshold, filler``.  A source above
    its own size is taken ``whole`` times; documents below the threshold, and the
    one that fills the rest of the budget, are taken once more.
    Empty and null texts have size 0.
    """
    sized = docs.select("doc_id", source_key(F.col("source")).alias("key"), word_count(F.col("text")).alias("size"), document_hash(seed).alias("hash"))
    sized = sized.checkpoint()  # small rows, read once for each level; texts are read once
    sizes = {None if r["key"] == "-" else r["key"][1:]: r["size"] for r in sized.groupBy("key").agg(F.sum("size").alias("size")).collect()}
    if weights is None:
        named = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
        weights = {s: 1 + i % 3 for i, s in enumerate(named)}
    targets = share_targets(sizes, weights, most)
    whole = {s: min(most, int(targets[s] // sizes[s])) if sizes[s] else 0 for s in sizes}
    part = {_key(s): targets[s] - whole[s] * sizes[s] for s in sizes if sizes[s] and whole[s] < most}
    ends = thresholds(sized, part)
    fill = fillers(sized, ends)
    rows = [(k := _key(s), sizes[s], float(targets[s]), whole[s], ends.get(k, (0, 0.0))[0], fill.get(k, -1)) for s in sizes]
    kinds = "key string, source_size long, target double, whole int, threshold long, filler long"
    sources = _by_source(docs.sparkSession, rows, kinds)
    taken = sized.join(sources, "key").select("doc_id", "size", "source_size", "target", taken_copies().alias("copies"))
    return taken.withColumn("taken", F.col("copies") * F.col("size")), sources


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None, most: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents with the columns of ``docs``; a document taken more than once is repeated."""
    _, sources = plan_mix(docs, weights, most, seed)
    numbered = docs.select(F.struct("*").alias("row"), source_key(F.col("source")).alias("key"), document_hash(seed).alias("hash"))
    taken = numbered.join(sources, "key").withColumn("copies", taken_copies()).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
