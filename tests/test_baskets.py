"""Frequent sets and rules against a brute-force count over the same baskets."""

import itertools
import os
from collections import Counter

import pytest

from kiln.plans.baskets import association_rules, baskets, frequent_itemsets
from kiln.plans.model import SalesModel
from tests.conftest import data_root


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel.from_folder(spark, os.path.join(data_root(), "sf0.001"))


def _brute(model, min_support):
    sets = [tuple(r["items"]) for r in baskets(model).collect()]
    counts = Counter()
    for items in sets:
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    n = len(sets)
    return {s: c for s, c in counts.items() if c / n >= min_support}, n


def test_frequent_itemsets_complete_and_exact(model):
    want, n = _brute(model, 0.002)
    got = {tuple(r["items"]): r["baskets"] for r in frequent_itemsets(model, 0.002).collect()}
    assert got == want


def test_association_rules(model):
    freq, n = _brute(model, 0.002)
    want = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for x in s:
            ante = tuple(i for i in s if i != x)
            conf = c / freq[ante]
            if conf >= 0.05:
                want[(ante, x)] = (round(c / n, 12), round(conf, 12), round(conf / (freq[(x,)] / n), 9))
    got = {
        (tuple(r["antecedent"]), r["consequent"]): (round(r["support"], 12), round(r["confidence"], 12), round(r["lift"], 9))
        for r in association_rules(model).collect()
    }
    assert got == want
