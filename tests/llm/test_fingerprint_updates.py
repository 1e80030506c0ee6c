"""Fingerprints depend on the paragraphs alone, and follow them as they come and go."""

import random

from pyspark.sql import functions as F

from kiln.llm.fingerprints import add_paragraph, paragraph_sums, remove_paragraph


def test_order_and_updates(spark):
    rng = random.Random(3)
    paragraphs = ["one.", "", "two ended. ", "  three, four", "", "good. Day\tand", "ü!\r", "one."]
    orders = [paragraphs, *(rng.sample(paragraphs, len(paragraphs)) for _ in range(12))]
    rows = [("\n".join(order), "\n".join(order[1:]), order[0]) for order in orders]
    found = spark.createDataFrame(rows, "a string, b string, first string").select(
        paragraph_sums(F.col("a")).alias("whole"),
        paragraph_sums(F.col("b")).alias("rest"),
        add_paragraph(paragraph_sums(F.col("b")), F.col("first")).alias("added"),
        remove_paragraph(paragraph_sums(F.col("a")), F.col("first")).alias("removed"),
    ).collect()
    assert len({tuple(r.whole) for r in found}) == 1
    assert all(r.added == r.whole and r.removed == r.rest for r in found)
