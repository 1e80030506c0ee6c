"""Byte-pair tokens against the merge rule applied to whole words, and against the tokenizers library where a vocabulary is given."""

import os
import random

import pytest

from kiln.llm.merge_tokens import MergeList, decode_ids, encode_texts, sufficient_lookahead
from tests.llm.corpus import documents, frame


def some_merges(rng):
    """A random merge list over a few letters, in which every merge follows those of its parts."""
    known, merges = list("abc"[: rng.randint(2, 3)]), []
    letters = len(known)
    for _ in range(rng.randint(1, 14)):
        left, right = rng.choice(known), rng.choice(known)
        if left + right not in known:
            merges.append((left, right))
            known.append(left + right)
    return known, letters, merges


def whole_word(word, merges):
    """One merge after the other over the whole word."""
    while True:
        pairs = [(merges.index(p), i) for i, p in enumerate(zip(word, word[1:], strict=False)) if p in merges]
        if not pairs:
            return word
        _, i = min(pairs)
        word = [*word[:i], word[i] + word[i + 1], *word[i + 2 :]]


def test_streamed_tokens_equal_those_of_the_whole_word():
    rng = random.Random(5)
    for _ in range(300):
        known, letters, merges = some_merges(rng)
        number = {t: i for i, t in enumerate(known)}
        made = MergeList([(number[a], number[b], number[a + b]) for a, b in merges], sufficient_lookahead(merges))
        word = [rng.choice(known[:letters]) for _ in range(rng.randint(1, 300))]
        want = [number[t] for t in whole_word(word, merges)]
        assert list(made.stream(map(number.__getitem__, word))) == want == made.merge(map(number.__getitem__, word))


def test_tokens_within_the_lookahead_never_change():
    rng = random.Random(6)
    for _ in range(200):
        known, letters, merges = some_merges(rng)
        ahead = sufficient_lookahead(merges)
        word = [rng.choice(known[:letters]) for _ in range(40)]
        whole = whole_word(word, merges)
        for cut in range(1, 40):
            end = 0
            for i, token in enumerate(whole_word(word[:cut], merges)):
                end += len(token)
                assert end > cut - ahead or token == whole[i]


@pytest.fixture()
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    odd = ["It's 42 <|endoftext|>ΣΑΣ été!!'s \x1c x", "ab" * 3000, ("word " * 20000) + "é" * 500, "<|startoftext|>", "퟿ \U0001f600‍"]
    rows = [*documents(), *((1000 + i, t, None, "k", 1) for i, t in enumerate(odd))]
    docs = frame(spark, rows).withColumnRenamed("key", "ids")
    encoded = encode_texts(docs, vocabulary, decoded=True)
    assert encoded.columns == ["doc_id", "text", "source", "id", "ids", "decoded"]
    for r in encoded.collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    again = decode_ids(encoded, vocabulary).where("doc_id = 1002").first()
    assert again.decoded == encoded.where("doc_id = 1002").first().decoded
    plain = decode_ids(encode_texts(frame(spark, [(1, "Étés, 12 Words", None, None, None)]), vocabulary), vocabulary, plain=True)
    assert plain.first().decoded == "étés , 1 2 words"
    assert encode_texts(frame(spark, []), vocabulary).count() == 0
