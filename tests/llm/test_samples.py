"""Segmentation, mixing, fingerprints and nearest neighbours."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from kiln.llm import segmentation
from kiln.llm.fingerprints import compare_with_edits, directions, fingerprint_documents, likeness, paragraph_sums
from kiln.llm.mixing import mix_documents, plan_mix, share_targets
from kiln.llm.neighbours import nearest_neighbours
from kiln.llm.queries import sampled_segmentations
from pyspark.sql import functions as F
from tests.llm.corpus import WORD, documents, frame


@pytest.fixture(scope="module")
def vocabulary_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_segmentations_decode_to_the_text(spark, vocabulary_file):
    encoded = segmentation.encode_samples(frame(spark), vocabulary_file, k=3)
    rows = segmentation.decode_samples(encoded, vocabulary_file).collect()
    assert all(r.decoded == (r.text or "") for r in rows)
    ways = defaultdict(list)
    for r in rows:
        ways[r.doc_id, r.text].append(tuple(r.pieces))
    repeated = documents()[3][:2]
    assert all(len(set(w)) == len(w) for k, w in ways.items() if k != repeated)
    again = segmentation.encode_samples(frame(spark).repartition(5), vocabulary_file, k=3).collect()
    assert Counter((r.doc_id, r.sample, *r.pieces) for r in again) == Counter((r.doc_id, r.sample, *r.pieces) for r in rows)


def test_stored_segmentations_name_the_text_they_decode_to(spark, vocabulary_file, workdir):
    frame(spark).write.parquet(f"{workdir}/documents.parquet")
    texts = Counter(hashlib.sha256((t or "").encode()).hexdigest() for _, t, *_ in documents())
    got = sampled_segmentations(spark, workdir, vocabulary_file).where("sample = 1").collect()
    assert Counter(r.decoded_sha256 for r in got) == texts


def test_unlikely_segmentations_count_too(spark, vocabulary_file):
    rows = [(1, "a", "s", "k", 1), (2, "I", "s", "k", 1)]
    encoded = segmentation.encode_samples(frame(spark, rows), vocabulary_file, k=2).collect()
    assert len({(r.doc_id, *r.pieces) for r in encoded}) == len(encoded) == 4


def test_second_sample_is_drawn_without_replacement(vocabulary_file):
    n = 4000
    with open(vocabulary_file, "rb") as file:
        known = segmentation.vocabulary(file.read())
    data, begins, ends, text_of = segmentation._words_of(["hello"] * n)
    lattice = segmentation.Lattice(known, data, ends, 1.0)
    first, second, _ = segmentation.sample_segmentations(lattice, begins, text_of, np.arange(n, dtype=np.uint64), 2)
    ways = [defaultdict(tuple), defaultdict(tuple)]
    for found, (owner, ids, _, _) in zip(ways, (first, second), strict=True):
        for text, piece in zip(owner.tolist(), ids.tolist(), strict=True):
            found[text] += (piece,)
    share = {ways[0][i]: math.exp(first[3][i]) for i in range(n)}
    top = max(share, key=share.get)
    assert abs(sum(ways[0][i] == top for i in range(n)) / n - share[top]) < 0.03
    expected = sum(p * share[top] / (1 - p) for way, p in share.items() if way != top)
    assert abs(sum(ways[1][i] == top for i in range(n)) / n - expected) < 0.03


def test_targets_stop_at_the_limit_and_the_rest_is_shared():
    assert share_targets({"a": 10, "b": 100, "c": 90}, {"a": 2, "b": 1, "c": 1}) == {"a": 30, "b": 85, "c": 85}
    assert share_targets({"a": 0}, {"a": 1}) == {"a": 0}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 20), rng.choice(["a", "a", "a", "b", None]), "k", 1) for i in range(600)]
    taken = plan_mix(frame(spark, rows))[0].collect()
    source = {r[0]: r[2] for r in rows}
    total, target = Counter(), {}
    for r in taken:
        assert r.size == len(WORD.findall(rows[r.doc_id][1])) and 0 <= r.taken <= 3 * r.size
        total[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(total[s] - target[s]) <= 20 for s in target)
    mixed = Counter(r.doc_id for r in mix_documents(frame(spark, rows)).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in taken if r.copies})
    assert mix_documents(frame(spark, [])).count() == 0 and mix_documents(frame(spark)).columns == frame(spark).columns


def test_fingerprints_ignore_the_order_of_paragraphs(spark):
    rows = [(1, "one two\nthree", "s", "k", 1), (2, "three\none two", "s", "k", 1), (3, "one two\nthree\nthree", "s", "k", 1), (4, None, "s", "k", 1), (5, "", "s", "k", 1)]
    found = {r.doc_id: r.fingerprint for r in fingerprint_documents(frame(spark, rows)).collect()}
    assert found[1] == found[2] != found[3] and found[4] == found[5]


def test_likeness_of_texts_with_a_very_frequent_phrase(spark):
    often = lambda n: "\n".join(["the same line"] * n + ["another line"])
    docs = spark.createDataFrame([(often(5000), often(3000))], "a string, b string")
    ways = docs.select(*[directions(paragraph_sums(F.col(c))).alias(c) for c in "ab"])
    assert ways.select(likeness(F.col("a"), F.col("b"))).first()[0] > 0.99


def test_edited_texts(spark):
    rows = [(i, t) for i, t, *_ in documents()[:-2]]
    order = sorted(rows, reverse=True)
    following = {i: order[(k + 1) % len(order)][1] or "" for k, (i, _) in enumerate(order)}
    got = compare_with_edits(frame(spark, documents()[:-2])).collect()
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[r.doc_id][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (edited != text or r.near_edited == 1)
    assert compare_with_edits(frame(spark, [])).count() == 0


def test_nearest_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(1500, 12)).astype(np.float32)
    x[100:130] = x[100]  # equal vectors
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (None, x[0].tolist())]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.vec_id)
    exact = x.astype(float)
    hits = 0
    for q in range(0, 1500, 20):
        near = exact @ exact[q]
        near[q] = -np.inf
        want = np.lexsort((np.arange(1500), -near))[:10].tolist()
        hits += len(set(want) & set(found[q]))
        if q in (100, 120):
            assert {*range(100, 130)} & {*want} == {*range(100, 130)} & {*found[q]}
    assert set(found) == set(range(0, 1500, 20)) and hits / (75 * 10) >= 0.9


def test_walks_keep_as_many_vectors_as_they_need(spark):
    x = np.random.default_rng(2).normal(size=(2500, 24)).astype(np.float32)
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, F.col("vec_id") % 25 == 0, k=10, beam=12).collect()
    near = x[::25].astype(float) @ x.T.astype(float)
    near[np.arange(100), np.arange(0, 2500, 25)] = -np.inf
    want = {(25 * i, b) for i, row in enumerate(np.argsort(-near)[:, :10].tolist()) for b in row}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_search_stores_little_beside_the_vectors(spark):
    x = np.random.default_rng(5).normal(size=(9000, 16)).astype(np.float32)
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    stored = lambda: sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("*") if f.is_file())
    before = stored()
    got = nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10).collect()
    assert stored() - before <= 4 * x.nbytes
    near = x[::100].astype(float) @ x.T.astype(float)
    near[np.arange(90), np.arange(0, 9000, 100)] = -np.inf
    want = {(100 * i, b) for i, row in enumerate(np.argsort(-near)[:, :10].tolist()) for b in row}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_a_few_vectors_find_all_others(spark):
    schema = "vec_id long, embedding array<float>"
    for n in (0, 1, 2, 4):
        vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(n)], schema)
        got = nearest_neighbours(vectors, F.lit(True), k=5).collect()
        assert {(r.query_id, r.vec_id, r.score) for r in got} == {(a, b, 1.0 + a * b) for a in range(n) for b in range(n) if a != b}
