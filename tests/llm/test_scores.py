"""Classifiers on held-out texts, and licence notices; all texts are made up for the test."""

import random

from kiln.llm.licences import find_licences, fit_licences, train_licences
from kiln.llm.quality import score_quality, train_quality
from kiln.llm.toxicity import score_toxicity, suspects, train_toxicity
from tests.llm.corpus import frame, prose


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    make = lambda bad: " ".join([prose(rng, 40), *(rng.choice(["stupid", "moron", "worthless"]) for _ in range(2 * bad)), prose(rng, 20)])
    labels = [i % 3 == 0 for i in range(240)]
    model = train_toxicity([make(b) for b in labels], labels)
    rows = [(i, make(i % 2), "s", "k", 1) for i in range(40)] + [(40, None, "s", "k", 1), (41, "", "s", "k", 1), (42, f"{prose(rng, 5)} m.o.r.o.n {prose(rng, 5)}", "s", "k", 1)]
    scores = {r.doc_id: r.toxicity for r in score_toxicity(frame(spark, rows), model).collect()}
    assert all((scores[i] >= 0.7) == i % 2 for i in range(40))
    assert scores[40] == scores[41] < 0.7 < scores[42]
    assert score_toxicity(frame(spark, []), model).count() == 0


def test_words_spelled_letter_by_letter():
    assert "moron" in suspects("you M O R O N there")


def test_long_words_are_scored_to_their_end():
    rng = random.Random(5)
    make = lambda bad: " ".join([prose(rng, 40), *["stupid", "moron"][: 2 * bad], prose(rng, 20)])
    labels = [i % 3 == 0 for i in range(240)]
    model = train_toxicity([make(b) for b in labels], labels)
    worst = lambda text: model.probability(max(model.margins(sorted(suspects(text, closely=True)))))
    for between in ("-", "_", "/", ""):
        clean = between.join(prose(rng, 60).split())
        assert worst(clean) < 0.7 <= worst(between.join([clean, "stupid", clean]))


def test_toxicity_without_both_labels():
    assert train_toxicity([], []).probability(0) < 0.5 < train_toxicity(["a"], [True]).probability(0)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    make = lambda good: prose(rng, 60) if good else " ".join(f"{w}$$%" for w in prose(rng, 60).split())
    sample = spark.createDataFrame([(make(i % 2), float(i % 2)) for i in range(200)], "text string, label double")
    model = train_quality(sample, trees=5)
    rows = [(i, make(i % 2), "s", "k", 1) for i in range(40)] + [(40, None, "s", "k", 1)]
    scores = {r.doc_id: r.quality_score for r in score_quality(frame(spark, rows), model).collect()}
    assert all((scores[i] >= 0.7) == i % 2 for i in range(40)) and 0 <= scores[40] <= 1


def test_licence_notices(spark):
    rng = random.Random(7)
    model = train_licences([prose(rng, 30) for _ in range(200)], spark=spark)
    notice = "Released under the MIT License."
    rows = [(1, f"{prose(rng, 20)}\n{notice}\n{prose(rng, 5)}", "s", "k", 1), (2, f"{prose(rng, 90)} {notice} {prose(rng, 90)}", "s", "k", 1)]
    rows += [(3, prose(rng, 300), "s", "k", 1), (4, None, "s", "k", 1), (5, "", "s", "k", 1)]
    found = find_licences(frame(spark, rows), model).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1, 1, "mit"), (2, 0, "mit")]


def test_every_licence_of_a_paragraph_is_found(spark):
    rng = random.Random(7)
    model = train_licences([prose(rng, 30) for _ in range(200)], spark=spark)
    mit, share_alike = "Released under the MIT License.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    lesser = "you can redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"
    rows = [(1, f"{prose(rng, 90)} {mit} {prose(rng, 90)} {share_alike} {prose(rng, 50)} {share_alike}", "s", "k", 1), (2, f"{mit} {share_alike}", "s", "k", 1)]
    rows += [(3, f"Released under the License, licensed under the License. {prose(rng, 60)} {mit}", "s", "k", 1), (4, lesser, "s", "k", 1)]
    found = find_licences(frame(spark, rows), model).where("confirmed").collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(1, "cc-by-sa"), (1, "mit"), (2, "cc-by-sa"), (2, "mit"), (3, "mit"), (4, "lgpl")]


def test_licence_background_comes_from_the_corpus(spark):
    notice = frame(spark, [(1, "ab cd\nReleased under the MIT License.\nef", "s", "k", 1)])
    for docs in (frame(spark), frame(spark, [])):
        found = find_licences(notice, fit_licences(docs)).where("confirmed").collect()
        assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(1, 1, "mit")]
