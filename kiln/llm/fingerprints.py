"""Document fingerprints: a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors modulo a power of two.  So the fingerprint does
not depend on the order of the paragraphs, and adding or removing a paragraph
adds or subtracts its vector; nothing else has to be read again.

A paragraph's vector has two parts:

* ``EXACT_LANES`` independent 62-bit hashes of the whole paragraph.  Two
  documents agree in all of them if their paragraphs are the same multiset.
* 60 small counters over the phrases of the paragraph (short runs of
  words, cut where a word ends in one of ``PHRASE_ENDS`` so that an edit moves
  only the cuts beside it).  Each phrase adds one random bit to each counter,
  so the angle between two documents' counters estimates how many phrases they
  share.  Two 31-bit counters lie in one long; no text has so many phrases
  that they overflow.

Null and empty texts are one empty paragraph.  Everything here is built from
Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_LANES = 8
#: Word endings (letters frequent in European languages, and punctuation) after which a phrase ends.
PHRASE_ENDS = r"[degy\p{P}]"

_LOW_62 = (1 << 62) - 1
_LOW_31 = (1 << 31) - 1
#: Where the two counters of a long begin, and how many longs there are.
_COUNTERS = (0, 31)
_PACKED = 30
_UNITS = sum(1 << s for s in _COUNTERS)


def paragraph_sums(text: Column) -> Column:
    """Array of longs, the sum of the paragraph vectors of ``text``: exact lanes, number of phrases, counters.

    It is one array, not a struct, so that Spark computes it once however often it is read.
    """
    whole = F.coalesce(text, F.lit(""))
    zero = F.lit(0).cast("long")
    paragraphs = F.split(whole, "\n")
    # Spaces between phrases don't include line ends, so a paragraph's phrases don't depend on its neighbours.
    phrases = F.transform(F.split(whole, rf"(?<={PHRASE_ENDS})[^\S\n]+|\n"), lambda p: F.xxhash64(p))

    def exact(lane: Column) -> Column:
        # The lane number is hashed first: it seeds the hash, so lanes collide independently.
        step = lambda total, p: (total + F.xxhash64(lane, p).bitwiseAND(F.lit(_LOW_62))).bitwiseAND(F.lit(_LOW_62))
        return F.aggregate(paragraphs, zero, step)

    def counters(hashes: Column) -> Column:
        def summed(shift: int) -> Column:
            step = lambda total, h: (total + F.shiftright(h, shift).bitwiseAND(F.lit(_UNITS))).bitwiseAND(F.lit(_LOW_62))
            return F.aggregate(hashes, zero, step)

        return F.concat(F.array(F.size(hashes).cast("long")), F.array(*[summed(shift) for shift in range(_PACKED)]))

    lanes = F.transform(F.array(*[F.lit(i) for i in range(EXACT_LANES)]), exact)
    # A lambda binds the phrases' hashes, which are then computed once for all counters.
    return F.concat(lanes, F.flatten(F.transform(F.array(phrases), counters)))


def add_paragraph(sums: Column, paragraph: Column) -> Column:
    """The sums of a document after a paragraph (a text without line breaks) is put in anywhere."""
    return F.zip_with(sums, paragraph_sums(paragraph), lambda a, b: (a + b).bitwiseAND(F.lit(_LOW_62)))


def remove_paragraph(sums: Column, paragraph: Column) -> Column:
    """The sums of a document after one of its paragraphs is taken out."""
    return F.zip_with(sums, paragraph_sums(paragraph), lambda a, b: (a - b).bitwiseAND(F.lit(_LOW_62)))


def fingerprint_text(sums: Column) -> Column:
    """The sums as a string of hexadecimal digits; equal strings exactly for equal sums."""
    return F.array_join(F.transform(sums, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def directions(sums: Column) -> Column:
    """Twice the counters' distances from their mean as an array of doubles."""
    n = F.element_at(sums, EXACT_LANES + 1)
    packed = F.slice(sums, EXACT_LANES + 2, _PACKED)

    def apart(x: Column) -> Column:
        twice = [2 * F.shiftright(x, s).bitwiseAND(F.lit(_LOW_31)) - n for s in _COUNTERS]
        return F.array(*[t.cast("double") for t in twice])

    return F.flatten(F.transform(packed, apart))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases in common, from 0 to 1, estimated from two documents' ``directions``."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    norm = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(norm > 0, dot(a, b) / norm).otherwise(F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next_document(docs: DataFrame, columns: list[str], order: str, rows_per_range: int = 100_000) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the next row by descending ``order``; the last row gets the first's.

    Rows are dealt into ranges of ``order`` whose upper ends are values of the
    column itself, and the row at the upper end of a range is also sent to the
    range before it.  So every range finds all its next rows by itself: the
    texts are shuffled once and no task sees more than a range.  Rows without a
    value come last; rows with equal values follow each other in the order of
    ``columns``.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(1 << 63)).cast("long")
    key = F.coalesce(F.col(order).cast("long"), lowest)
    n = docs.count()
    if not n:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    ranges = max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // rows_per_range)
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)])
    found = docs.select(F.percentile_approx(key, shares, max(10_000, 10 * ranges)).alias("ends"), F.max(key).alias("top")).first()
    ends = sorted({*found["ends"], found["top"]}, reverse=True)

    ends_column = F.array(*[F.lit(e).cast("long") for e in ends])
    number = F.size(F.filter(ends_column, lambda e: e >= key))  # from 1, by descending value
    before = F.when(number == 1, F.lit(len(ends))).otherwise(number - 1)
    own = F.struct(number.alias("range"), F.lit(0).alias("borrowed"))
    lent = F.struct(before.alias("range"), F.lit(1).alias("borrowed"))
    at_end = F.array_contains(ends_column, key)
    dealt = docs.select(
        F.struct("*").alias("row"), key.alias("key"), F.explode(F.when(at_end, F.array(own, lent)).otherwise(F.array(own))).alias("at")
    )
    following = Window.partitionBy("at.range").orderBy(F.col("at.borrowed"), F.col("key").desc(), *[F.col(f"row.{c}") for c in columns])
    following_row = F.lead(F.struct(*[F.col(f"row.{c}") for c in columns])).over(following)
    return (
        dealt.withColumn("following", following_row)
        .where("at.borrowed = 0")
        .select("row.*", *[F.col(f"following.{c}").alias(f"next_{c}") for c in columns])
    )


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column for ``text``; a column of that name is replaced."""
    return docs.withColumn("fingerprint", fingerprint_text(paragraph_sums(F.col(text))))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    ``docs`` needs ``doc_id`` and ``text``.  The edited text has its last third
    replaced by as much of the start of the next document.  One row per row of
    ``docs``; null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    summed = docs.select("doc_id", text.alias("text")).withColumn("sums", paragraph_sums(F.col("text")))
    paired = with_next_document(summed, ["text", "sums"], "doc_id")
    n = F.length("text")
    replaced = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - replaced), F.left("next_text", replaced))
    compared = (
        paired.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sums", "next_sums")
        .withColumn("edited_sums", paragraph_sums(F.col("edited")))
        .withColumns({f"{x}way": directions(F.col(f"{x}sums")) for x in ("", "next_", "edited_")})
    )
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("sums")).alias("fingerprint"),
        fingerprint_text(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("way"), F.col("edited_way")).alias("near_edited"),
        likeness(F.col("way"), F.col("next_way")).alias("near_next"),
    )
