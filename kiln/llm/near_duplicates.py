"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find.

Documents are compared as sets of word shingles.  The steps are:

1. Documents with equal sets form a class, which is searched once.
2. Each class gets a SuperMinHash signature: every shingle gives the signature's
   places ranks from a random permutation, so the places share out a set's
   elements instead of drawing them independently, and the estimate varies less.
   Most places are settled after a few ranks, where the work stops.
3. Classes that agree in a band of the signature share a bucket.  Each is
   compared with the bucket's oldest class only, on full sets, so a bucket of
   many copies costs as many comparisons as it has members.
4. Members that did not link to the oldest may still link to each other.  The
   sets' differences from the oldest class's set tell that exactly, because the
   difference between two sets is the difference of their differences.
5. Union-find over the links gives the groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import connected_components

#: Places of a signature in each band.
BAND = 5


def bands_for(similarity: float, missed: float = 1e-5) -> int:
    """How many bands find a pair of that similarity but for a share of ``missed``."""
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(similarity, 0.999) ** BAND)))


def superminhash(elements, firsts, places: int):
    """Signature of each set: ``elements`` are distinct 64-bit hashes, ``firsts`` each set's first, with the total added.

    Step ``j`` gives each element's ``j``-th random place the value ``j`` plus a
    random fraction, and a place keeps its smallest value.  A set is done when
    all its places have values below the next step's.
    """
    import numpy as np

    from kiln.llm.arrays import mixed, owners

    sets = len(firsts) - 1
    best = np.full(sets * places, np.inf)
    owner = owners(firsts)
    order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.uint16), (len(elements), 1))
    for j in range(places):
        drawn = mixed(elements + np.uint64((j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        rows = np.arange(len(elements))
        other = j + (drawn >> np.uint64(40)).astype(np.int64) % (places - j)
        place = order[rows, other].astype(np.int64)
        order[rows, other] = order[:, j]
        value = j + (drawn & np.uint64((1 << 40) - 1)).astype(np.float64) / (1 << 40)
        np.minimum.at(best, owner * places + place, value)
        going = best.reshape(sets, places).max(axis=1) > j + 1
        if not going.all():
            keep = going[owner]
            elements, owner, order = elements[keep], owner[keep], order[keep]
        if not len(elements):
            break
    return best.reshape(sets, places)


def _shingle_sets(batch, size: int):
    from kiln.llm import arrays

    data, starts = arrays.text_bytes(batch["text"])
    data = arrays.LOWER[data]
    begins, ends, first_words = arrays.word_spans(data, starts)
    hashes, firsts = arrays.shingles(arrays.span_hashes(data, begins, ends), first_words, size)
    return arrays.distinct(hashes, firsts)


def _set_name(values, firsts):
    """Two 64-bit sums that name a set, whatever its order."""
    import numpy as np

    from kiln.llm.arrays import mixed

    def sums(x):
        total = np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])
        return (total[firsts[1:]] - total[firsts[:-1]]).view(np.int64)

    return sums(values), sums(mixed(values ^ np.uint64(0xD6E8FEB86659FD93)))


def _signatures(size: int, bands: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from kiln.llm import arrays

        for batch in arrays.slices(batches):
            values, firsts = _shingle_sets(batch, size)
            one, two = _set_name(values, firsts)
            signature = superminhash(values, firsts, bands * BAND)
            parts = signature.view(np.uint64).reshape(-1, bands, BAND)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
            for i in range(BAND):
                keys = arrays.mixed(keys * np.uint64(31) + parts[:, :, i])
            lists = arrays.as_lists(keys.reshape(-1), np.arange(len(keys) + 1) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(np.diff(firsts), pa.int64()), pa.array(one), pa.array(two), lists],
                ["id", "text_hash", "n", "one", "two", "keys"],
            )

    return run


def _sets(size: int):
    def run(batches):
        import pyarrow as pa

        from kiln.llm import arrays

        for batch in arrays.slices(batches):
            values, firsts = _shingle_sets(batch, size)
            one, two = _set_name(values, firsts)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(one), pa.array(two), arrays.as_lists(values, firsts)], ["id", "one", "two", "set"])

    return run


def _known(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``id`` to search by and a hash of the text; rows without an id get one above all real ones, from their text."""
    text_hash = F.xxhash64("text")
    stand_in = F.lit((1 << 63) - 1) - text_hash.bitwiseAND(F.lit((1 << 61) - 1))
    return docs.withColumns({"id": F.coalesce(F.col("doc_id").cast("long"), stand_in), "text_hash": text_hash})


def _grouped(known: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """``id, text_hash, n, component`` of every row of ``known``."""
    permille = round(1000 * similarity)
    kinds = "id long, text_hash long, n long, one long, two long, keys array<long>"
    signed = known.select("id", "text_hash", "text").mapInArrow(_signatures(shingle_words, bands_for(similarity)), kinds).checkpoint()

    classes = signed.where("n > 0").groupBy("one", "two").agg(F.min(F.struct("id", "n", "keys")).alias("of")).select("one", "two", "of.*").checkpoint()
    members = classes.select(F.explode("keys").alias("key"), "id")
    oldest = members.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = members.join(oldest.select("key", "hub"), "key").where("id <> hub").select("hub", "id").distinct().checkpoint()

    wanted = pairs.select("id").union(pairs.select("hub")).distinct()
    texts = known.select("id", "text").join(wanted, "id")
    sets = texts.mapInArrow(_sets(shingle_words), "id long, one long, two long, set array<long>")
    sets = sets.join(classes.select("id", "one", "two"), ["id", "one", "two"], "left_semi").select("id", "set").dropDuplicates(["id"])
    compared = _compared(pairs, sets, permille).checkpoint()
    links = compared.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    links = links.union(_links_beside(compared, permille))
    groups = connected_components(links)

    named = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("one", "two", F.coalesce("component", "id").alias("component"))
    found = signed.drop("keys").join(named, ["one", "two"], "left")
    return found.select("id", "text_hash", "n", F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component")).alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    Two documents are linked if the Jaccard similarity of their shingle sets is
    ``similarity`` or more.  ``component_id`` is the smallest id that links
    reach, and ``kept`` marks that document.  Letters A to Z count as lower
    case.  A text with fewer words than a shingle is one shingle.  Null, empty
    and blank texts have no shingles, link with nothing and are kept.  Rows that
    repeat an id and its text have the same result.  A row without an id is
    kept, with no component id, unless it is linked to one that has an id.
    """
    found = _grouped(_known(docs.select("doc_id", "text")), shingle_words, similarity)
    real = lambda c: F.when(F.col(c) <= F.lit((1 << 63) - 1 - (1 << 61)), F.col(c))
    kept = F.col("component") == F.col("id")
    return found.select(real("id").alias("doc_id"), F.col("n").alias("n_shingles"), real("component").alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id."""
    row = F.struct("*").alias("row")
    known = _known(docs.select("doc_id", "text", row))
    out = _grouped(known, shingle_words, similarity).where("id <> component").select("id", "text_hash").distinct()
    left = known.select("id", "text_hash", "row").join(out, ["id", "text_hash"], "left_anti")
    return left.dropDuplicates(["id", "text_hash"]).select("row.*")


def _similar(apart: Column, sizes: Column, permille: int) -> Column:
    """Whether sets of ``sizes`` elements together, ``apart`` of them in one set only, are similar enough."""
    # intersection = (sizes - apart) / 2 and union = (sizes + apart) / 2
    return 1000 * (sizes - apart) >= permille * (sizes + apart)


def _compared(pairs: DataFrame, sets: DataFrame, permille: int) -> DataFrame:
    """Each pair with the sizes of its sets, whether they link, and how they differ where a third member may need it."""
    members = pairs.groupBy("hub").agg(F.count("*").alias("members"))
    mine = sets.select("id", F.col("set"))
    hubs = sets.select(F.col("id").alias("hub"), F.col("set").alias("hub_set")).join(members, "hub")
    both = pairs.join(mine, "id").join(hubs, "hub")
    common = F.size(F.array_intersect("set", "hub_set"))
    sized = both.select("*", F.size("set").alias("n"), (F.size("set") + F.size("hub_set")).alias("sizes"), common.alias("common"))
    difference = F.concat(F.array_except("set", "hub_set"), F.array_except("hub_set", "set"))
    return sized.select(
        "hub", "id", "n", _similar(F.col("sizes") - 2 * F.col("common"), F.col("sizes"), permille).alias("linked"), F.when(F.col("members") > 1, difference).alias("difference")
    )


def _links_beside(compared: DataFrame, permille: int) -> DataFrame:
    """Links between members of a bucket of which one at least did not link to the oldest."""
    unlinked = compared.where("NOT linked AND difference IS NOT NULL").select("hub", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("difference").alias("d_a"))
    others = compared.where("difference IS NOT NULL").select("hub", F.col("id").alias("b"), F.col("n").alias("n_b"), "linked", F.col("difference").alias("d_b"))
    sizes = F.col("n_a") + F.col("n_b")
    # Sets whose differences vary too much in number can't be similar; this spares most intersections.
    least = F.abs(F.size("d_a") - F.size("d_b"))
    apart = F.size("d_a") + F.size("d_b") - 2 * F.size(F.array_intersect("d_a", "d_b"))
    once = F.col("linked") | (F.col("a") < F.col("b"))
    on = (unlinked["hub"] == others["hub"]) & (F.col("a") != F.col("b")) & once & _similar(least, sizes, permille) & _similar(apart, sizes, permille)
    return unlinked.join(others, on).select("a", "b").distinct()
