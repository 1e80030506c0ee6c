"""Small made-up documents for the tests, with the odd rows that real tables have."""

import random
import re

SCHEMA = "doc_id long, text string, source string, key string, id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    """``n`` made-up words."""
    return " ".join("".join(rng.choice("ab cd ef gh ij kl mn".split()) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents():
    """Documents with copies, near copies, shared passages, nulls, blanks, a repeated row, one very long text and columns named like the operators' own."""
    rng = random.Random(4)
    passage, base = prose(rng, 60), prose(rng, 120)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(20)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(4)]
    texts += [base, base, base.replace("ab", "AB"), " ".join(base.split()[:115]), " ".join(base.split()[5:])]
    texts += [None, "", " \t\n", "é▁ ü word", prose(rng, 6000), "a " * 300]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "k", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, prose(rng, 10), "s1", None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
