"""The prefix trie against one that is built conversation by conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from kiln.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth long"


def brute_force(conversations):
    members, below, sums = defaultdict(list), defaultdict(list), {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    found = set()
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        leaves = sum(sums[b][0] for b in below[node]) or 1
        saved = sum(sums[b][1] for b in below[node]) + (len(inside) - 1) * (len(node[-1][1].split()) if node else 0)
        sums[node] = leaves, saved
        ends = ",".join(str(i) for i in sorted(inside) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(inside), len(node), parent, len(inside), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("width", [1 << 16, 1])  # the narrow sketch takes every prefix for shared
def test_nodes_equal_brute_force(spark, width):
    rng = random.Random(11)
    turns = [("user", "hello there"), ("user", ""), ("bot", "hello there"), ("bot", "a  b c")]  # made up for the test
    conversations = {i: [rng.choice(turns) for _ in range(rng.randint(1, 5))] for i in range(-3, 150)}
    conversations |= {i: [("user", "same"), ("bot", "long answer")] * 8 for i in range(5000, 5040)}
    conversations |= {900: [("user", f"turn {i}") for i in range(3000)], 901: []}
    rows = [(i, n or None, r, t or None, 7) for i, c in conversations.items() for n, (r, t) in enumerate(c)]
    rows.append((None, 1, "user", "nobody's", 7))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(901,), (900,), (901,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, width)
    assert set(map(tuple, found.collect())) == brute_force(conversations)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    idle = prefix_trie(none, spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r)[:7] for r in idle] == [(0, 0, None, 3, 0, 1, 0)]
