"""Both removers of repeated text against brute force."""

import random
from collections import Counter, defaultdict

import pytest

from kiln.llm.long_matches import RunLengthIndex, remove_long_matches
from kiln.llm.phrases import remove_repeated_phrases
from kiln.llm.repeats import named_rows, repeated_pieces
from tests.llm.corpus import WORD, documents, frame, prose


def test_matching_lengths_of_the_index():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 25))) for _ in range(20)]
    suffixes = [s[i:] for s in strings for i in range(len(s) + 1)]

    def common(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    want = [max(common(a, b) for j, b in enumerate(suffixes) if i != j) for i, a in enumerate(suffixes)]
    assert RunLengthIndex(strings).matching_lengths().tolist() == want


def test_long_matches_equal_brute_force(spark):
    length = 50
    texts = [(i, (t or "").encode()) for i, t, *_ in documents()]
    seen = Counter(t[j : j + length] for _, t in texts for j in range(len(t) - length + 1))
    want = Counter()
    for i, t in texts:
        gone = {k for j in range(len(t) - length + 1) if seen[t[j : j + length]] > 1 for k in range(j, j + length)}
        spans = sum(k - 1 not in gone for k in gone)
        want[(i, len(t), len(gone), spans, bytes(b for k, b in enumerate(t) if k not in gone))] += 1
    got = remove_long_matches(frame(spark), length)
    assert got.columns == ["doc_id", "source", "key", "id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == want


def test_repeated_phrases_equal_brute_force(spark):
    window = 12
    words = {i: WORD.findall(t or "") for i, t, *_ in documents()}
    first = {}
    for i in sorted(words, key=lambda i: (i is None, i)):
        for j in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][j : j + window]), (i, j))
    for r in remove_repeated_phrases(frame(spark), window).collect():
        mine = words[r.doc_id]
        gone = {k for j in range(len(mine) - window + 1) if first[tuple(mine[j : j + window])] != (r.doc_id, j) for k in range(j, j + window)}
        assert (r.n_words, r.n_removed, r.kept) == (len(mine), len(gone), " ".join(w for k, w in enumerate(mine) if k not in gone))


def test_empty_table(spark):
    assert remove_long_matches(frame(spark, [])).count() == remove_repeated_phrases(frame(spark, [])).count() == 0


@pytest.mark.parametrize("by_words", [True, False])
def test_pieces_around_a_common_line_are_split(spark, by_words):
    rng = random.Random(3)
    window, gram, most = (12, 4, 2000) if by_words else (60, 20, 2000)
    line, passage = prose(rng, 8), prose(rng, 40)
    texts = [f"{prose(rng, 20)} {line if i % 4 else passage} {prose(rng, 20)}" for i in range(200)]
    docs = named_rows(frame(spark, [(i, t, "s", "k", 1) for i, t in enumerate(texts)]))
    pieces = repeated_pieces(docs, window, gram, by_words, most).collect()
    sizes = defaultdict(dict)
    for p in pieces:
        sizes[p.key][bytes(p.piece)] = len(p.piece)
    assert max(sum(s.values()) for s in sizes.values() if len(s) > 1) <= most
    # Every window that occurs twice is still in pieces of one key, and in one piece at each place.
    units = [WORD.findall(t) if by_words else t.encode() for t in texts]
    places, keys = Counter(), defaultdict(set)
    for p in pieces:
        n = len(bytes(p.piece).split()) if by_words else len(p.piece)
        for j in range(p.start, p.start + n - window + 1):
            places[p.doc_id, j] += 1
            keys[tuple(units[p.doc_id][j : j + window])].add(p.key)
    seen = Counter(tuple(u[j : j + window]) for u in units for j in range(len(u) - window + 1))
    twice = {(i, j) for i, u in enumerate(units) for j in range(len(u) - window + 1) if seen[tuple(u[j : j + window])] > 1}
    assert twice and twice <= set(places) and set(places.values()) == {1}
    assert all(len(keys[w]) == 1 for w, n in seen.items() if n > 1)
