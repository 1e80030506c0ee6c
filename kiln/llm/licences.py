"""Finds licence notices: a trained paragraph classifier, confirmed by templates.

Passages of up to ``PASSAGE`` words of each paragraph are scored by a
multinomial logistic regression on hashed words and word pairs, with a lasso
penalty that leaves most weights at zero.  It is trained on well-known notices,
varied by dropped words and words of the corpus around them, and on paragraphs
of the corpus, which are the class "unknown".  That class's offset is then set
so that at most a given share of other corpus paragraphs would pass for a
licence.  A prediction is confirmed if the passage has most word pairs of a
notice of that family.  A paragraph can have notices of several families; each
word pair counts for one notice only, so that a notice doesn't also confirm
another family that words its notices alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 24
STEP = 8
CELLS = 1 << 14
UNKNOWN = "unknown"

#: Well-known notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED',
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

#: Everything in ASCII but letters and digits lies between words.
_BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _grams(data: np.ndarray, starts: np.ndarray):
    """Cells of each word and of each pair with the next word of the same text; each text's first word."""
    from kiln.llm import arrays

    data = arrays.LOWER[data]
    begins, ends, firsts = arrays.word_spans(data, starts, _BETWEEN)
    words = arrays.span_hashes(data, begins, ends)
    pairs = arrays.mixed(words + np.append(words[1:], np.uint64(0)) * np.uint64(3))
    lone = firsts[1:][np.diff(firsts) > 0] - 1  # the last word of a text has no pair
    cells = [(h % np.uint64(CELLS - 1)).astype(np.int64) + 1 for h in (words, pairs)]
    cells[1][lone] = 0
    return *cells, firsts, begins, ends, pairs


def _text_grams(text: str):
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return _grams(data, np.array([0, len(data)]))


@dataclass(frozen=True)
class LicenceModel:
    """Weights of each cell for each class (unknown first), their offsets, and the word pairs of every notice."""

    classes: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray
    notices: tuple[tuple[str, frozenset[int]], ...]

    def likeness(self, family: str, pairs: set[int]) -> tuple[float, frozenset[int]]:
        """Largest share of a notice's word pairs that are among ``pairs``, and that notice's pairs."""
        return max(((len(p & pairs) / len(p), p) for f, p in self.notices if f == family), key=lambda found: found[0], default=(0.0, frozenset()))


def train_licences(background: list[str], notices: dict[str, list[str]] | None = None, passing: float = 0.001, copies: int = 20, seed: int = 11, spark=None) -> LicenceModel:
    """Fit the classifier to notices and to paragraphs of other text; a share of ``passing`` of these may pass for a licence."""
    notices = NOTICES if notices is None else notices
    known = [(f, t, frozenset(_text_grams(t)[5][:-1].tolist())) for f in sorted(notices) for t in notices[f]]
    random = np.random.default_rng(seed)
    looks_known = lambda t: any(len(p & set(_text_grams(t)[5].tolist())) * 2 > len(p) for _, _, p in known)
    other = [" ".join(t.split()[:PASSAGE]) for t in background]
    other = [t for t in other if t and not looks_known(t)]
    spare = [w for t in other[:500] for w in t.split()] or ["text"]
    classes = (UNKNOWN, *sorted(notices))
    rows = [(0, t) for t in other[::2]]
    for family, text, _ in known:
        for i in range(copies):
            words = [w for w in text.split() if i == 0 or random.random() > 0.08]
            around = random.choice(spare, int(random.integers(0, 16)) if i > 2 else 0).tolist()
            cut = int(random.integers(0, len(around) + 1))
            rows.append((classes.index(family), " ".join([*around[:cut], *words, *around[cut:]])))

    def features(text: str) -> SparseVector:
        one, two, *_ = _text_grams(text)
        counts = np.bincount(np.concatenate([one, two]), minlength=CELLS)[:CELLS]
        counts[0] = 0
        at = np.flatnonzero(counts)
        return SparseVector(CELLS, at, np.minimum(counts[at], 1).astype(float))

    frame = spark.createDataFrame([(float(y), features(t)) for y, t in rows], ["label", "features"]).coalesce(1).checkpoint()
    lasso = LogisticRegression(family="multinomial", elasticNetParam=0.9, regParam=0.002, standardization=False, maxIter=60)
    fitted = lasso.fit(frame)
    weights = np.ascontiguousarray(fitted.coefficientMatrix.toArray().T).astype(np.float32)
    offsets = fitted.interceptVector.toArray().copy()
    # The other half of the background says how far "unknown" has to be ahead.
    ahead = []
    for text in other[1::2]:
        scores = offsets + features(text).toArray() @ weights
        ahead.append(scores[1:].max() - scores[0])
    if ahead:
        offsets[0] += max(0.0, float(np.quantile(ahead, 1 - passing)))
    return LicenceModel(classes, weights, offsets, tuple((f, p) for f, _, p in known))


def fit_licences(docs: DataFrame, most: int = 2000) -> LicenceModel:
    """Train with the longest paragraphs of at most ``most`` documents, drawn by a hash, as background."""
    chance = F.xxhash64("doc_id", "text")
    # About twice as many rows as needed pass the bound, however many there are, so each task sends only a few.
    bound = min((1 << 63) - 1, (2 * most << 64) // max(1, docs.count()) - (1 << 63))
    longest = F.array_max(F.transform(F.split("text", "\n"), lambda p: F.struct(F.length(p).alias("length"), F.left(p, F.lit(400)).alias("opening"))))
    drawn = docs.where(F.col("text").isNotNull() & (chance <= F.lit(bound))).select(longest["opening"].alias("opening"), chance.alias("chance"))
    return train_licences([r["opening"] for r in drawn.orderBy("chance", "opening").limit(most).collect()], spark=docs.sparkSession)


def _finder(model, confirm: float):
    def run(batches):
        import pyarrow as pa

        from kiln.llm import arrays

        known = model.value
        for batch in arrays.slices(batches):
            data, starts = arrays.text_bytes(batch["text"])
            breaks = np.flatnonzero(data == 10) + 1
            paragraphs = np.unique(np.concatenate([starts, breaks]))
            one, two, firsts, begins, ends, pairs = _grams(data, paragraphs)
            sums = np.zeros((len(one) + 1, len(known.classes)))
            np.cumsum(known.weights[one] + known.weights[two], axis=0, dtype=float, out=sums[1:])
            # Passages begin every few words; the last ends with the paragraph.
            counts = np.diff(firsts)
            n = np.where(counts > 0, np.maximum(0, -(-(counts - PASSAGE) // STEP)) + 1, 0)
            owner = np.repeat(np.arange(len(n)), n)
            at = firsts[owner] + STEP * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
            upto = np.minimum(at + PASSAGE, firsts[owner + 1])
            scores = sums[upto] - sums[at] + known.offsets
            lead = scores[:, 1:] - scores[:, :1]
            passage_of, family_of = np.nonzero(lead > 0)
            # Each paragraph's predictions, the surest first.
            order = np.lexsort((-lead[passage_of, family_of], owner[passage_of]))
            chosen: dict[tuple[int, int], tuple[int, float]] = {}  # passage and likeness by paragraph and family
            doubtful: dict[int, tuple[int, int, float]] = {}
            used: set[int] = set()  # places of word pairs that belong to a confirmed notice
            for i, f in zip(passage_of[order].tolist(), (family_of[order] + 1).tolist(), strict=True):
                p, places = int(owner[i]), range(int(at[i]), int(upto[i]) - 1)
                here = dict(zip(places, pairs[places.start : places.stop].tolist(), strict=True))
                like, notice = known.likeness(known.classes[f], {h for j, h in here.items() if j not in used})
                if like >= confirm:
                    used.update(j for j, h in here.items() if h in notice)
                    chosen.setdefault((p, f), (i, like))
                else:
                    doubtful.setdefault(p, (i, f, like))
            confirmed = {p for p, _ in chosen}
            chosen.update({(p, f): (i, like) for p, (i, f, like) in doubtful.items() if p not in confirmed})
            rows = []
            for (p, f), (i, like) in chosen.items():
                a, b = int(at[i]), int(upto[i])
                name = known.classes[f]
                weights = np.exp(scores[i] - scores[i].max())
                doc = int(np.searchsorted(starts, paragraphs[p], "right") - 1)
                number = int(p - np.searchsorted(paragraphs, starts[doc]))
                passage = data[begins[a] : ends[b - 1]].tobytes().decode("utf-8", "replace")
                rows.append((doc, number, name, float(weights[f] / weights.sum()), like, like >= confirm, passage))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.bool_(), pa.string())
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            names = ["doc_id", "paragraph", "family", "probability", "likeness", "confirmed", "passage"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(made[0]), *made[1:]], names)

    return run


def find_licences(docs: DataFrame, model: LicenceModel, confirm: float = 0.6) -> DataFrame:
    """``doc_id, paragraph, family, probability, likeness, confirmed, passage``: one row for each paragraph and family of licence notices in it.

    A paragraph without a confirmed notice has one row for its surest passage, if any passes for a licence.  All paragraphs of all texts are read.  ``paragraph`` counts from 0;
    ``confirmed`` says that the passage has a share of ``confirm`` or more of a
    notice's word pairs.  Null and empty texts have no notices.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by CELLS and the notices
    kinds = "doc_id long, paragraph long, family string, probability double, likeness double, confirmed boolean, passage string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_finder(shared, confirm), kinds)
