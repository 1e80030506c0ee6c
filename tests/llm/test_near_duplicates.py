"""Near-duplicate groups against brute force, and the parts they rest on."""

import random

import numpy as np

from kiln.llm.components import connected_components
from kiln.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, superminhash
from tests.llm.corpus import WORD, documents, frame


def brute_force(rows, size, permille):
    sets = {}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 1000 * common >= permille * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_brute_force(spark):
    want = brute_force([(i, t) for i, t, *_ in documents() if i is not None], 3, 850)
    got = near_duplicate_groups(frame(spark), 3, 0.85).collect()
    assert len(got) == len(documents())
    for r in got:
        assert r.doc_id is None and r.component_id is None and r.kept or (r.n_shingles, r.component_id, r.kept) == want[r.doc_id]


def test_links_between_members_that_miss_the_oldest(spark):
    """Copies with ever more words changed link each to the next, but the last ones not to the first."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(12):
        rows.append((i, " ".join(words), "s", "k", 1))
        words[rng.randrange(200)] = f"new{i}"
    want = brute_force([r[:2] for r in rows], 3, 950)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame(spark, rows), 3, 0.95).collect()} == want


def test_one_row_of_each_group_stays(spark):
    left = drop_near_duplicates(frame(spark), 3, 0.85)
    assert left.columns == frame(spark).columns
    ids = [r.doc_id for r in left.collect()]
    want = brute_force([(i, t) for i, t, *_ in documents() if i is not None], 3, 850)
    assert sorted(i for i in ids if i is not None) == [i for i, (_, _, kept) in want.items() if kept] and ids.count(None) == 1
    assert drop_near_duplicates(frame(spark, [])).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (300, 100, 100))
    signature = superminhash(np.concatenate([shared, a, shared, b]), np.array([0, 400, 800]), 200)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.12


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
