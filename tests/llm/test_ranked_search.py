"""Ranked search against scoring each document and item by itself."""

import math
import random
import re
from collections import Counter

from kiln.llm import ranked_search
from kiln.llm.ranked_search import search, share_sums
from tests.llm.corpus import documents, frame, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    documents, length = len(counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in having.items()}
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * documents // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t]), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found)


def test_best_documents_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    docs = [(i, *r[1:]) for i, r in enumerate(documents())]
    items = [(i, f"{prose(rng, 12)} Word, ü") for i in range(9)] + [(20, None), (21, "?!"), (22, "notthere")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force([r[:2] for r in docs], items, 7)
    assert sorted(map(tuple, search(frame(spark, docs), table, 7).collect())) == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 100)  # several blocks of items
    assert sorted(map(tuple, search(frame(spark, docs), table, 7).collect())) == want
    assert search(frame(spark, []), table).count() == search(frame(spark, docs), table.limit(0)).count() == 0


def test_shared_sums_add_up_to_the_items():
    rng = random.Random(9)
    common = [set(rng.sample(range(60), 12)) for _ in range(4)]
    items = [set().union(*rng.sample(common, 2), rng.sample(range(60, 200), 5)) for _ in range(40)] + [set()]
    sums = share_sums(items, 200)
    sets = [set() for _ in range(sums.set_of.max() + 1)]
    for term, of in enumerate(sums.set_of):
        sets[of].add(term)
    for a, b in sums.joined:
        assert not sets[a] & sets[b]
        sets.append(sets[a] | sets[b])
    for item, parts in zip(items, sums.parts, strict=True):
        assert set().union(*(sets[p] for p in parts)) == item and sum(len(sets[p]) for p in parts) == len(item)
    assert sums.additions < sum(map(len, items)) / 2
