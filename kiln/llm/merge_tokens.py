"""Byte-pair encoding as a transducer with bounded lookahead, and decoding as a state machine.

A merge list settles how far a token's surroundings can matter: whether a token
is taken by a merge depends on the symbols to its right only through merges of
ever lower rank, so their lengths add up to a bound, the lookahead.  The encoder
reads a word symbol by symbol and writes a token as soon as that many symbols
follow it; it holds a bounded window however long the word is.

The vocabulary is a ``tokenizers`` file: a byte-level merge list with word ends,
a pattern that finds the words, and special tokens that are found as they stand.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters of a text that are looked at together; a longer text is cut at white space.
PIECE = 1 << 16
#: Strings between spaces whose tokens a Python process remembers, and the longest of them.
KNOWN_WORDS, KNOWN_LENGTH = 1 << 18, 48


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is printable, else the next free one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], length=len) -> int:
    """How many symbols after a token settle whether it stays as it is, for merges in order of rank.

    ``taken[x]`` is how far the merges so far look that take ``x`` from the left;
    ``inside[x]`` how far those did that could take the end of ``x`` before ``x`` was formed.
    """
    taken: dict[str, int] = {}
    inside: dict[str, int] = {}
    most = 0
    for left, right in merges:
        beyond = max(taken.get(right, 0), inside.get(right, 0))
        inside[left + right] = max(inside.get(left + right, 0), beyond)
        taken[left] = max(taken.get(left, 0), length(right) + beyond)
        most = max(most, taken[left])
    return most


class MergeList:
    """Merges symbols (integers) in order of rank, leftmost first; ``merges`` are (left, right, made)."""

    def __init__(self, merges: list[tuple[int, int, int]], lookahead: int):
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        self.made = [made for *_, made in merges]
        self.lookahead = lookahead
        self.length: dict[int, int] = {}
        for left, right, made in merges:
            self.length[made] = self.length.get(left, 1) + self.length.get(right, 1)

    def merge(self, symbols: Iterable[int]) -> list[int]:
        """The tokens of ``symbols``."""
        tokens, rank_of, none = list(symbols), self.ranks.get, len(self.made)
        ranks = [rank_of(pair, none) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.made[best]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), none)
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), none)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The same tokens, each as soon as it can't change any more; holds a few times the lookahead."""
        window: list[int] = []
        size = 2 * self.lookahead + 64
        for symbol in symbols:
            window.append(symbol)
            if len(window) == size:
                end = 0
                for token in self.merge(window):
                    if end + self.length.get(token, 1) > size - self.lookahead:
                        break
                    end += self.length.get(token, 1)
                    yield token
                del window[:end]
        yield from self.merge(window)


class MergeVocabulary:
    """A vocabulary file: finds words, encodes them, and spells tokens."""

    def __init__(self, file: bytes):
        import regex

        made = json.loads(file)
        model, steps = made["model"], made["normalizer"]["normalizers"]
        split = made["pre_tokenizer"]["pretokenizers"][0]
        added = made["added_tokens"]
        supported = (
            model["type"] == "BPE"
            and [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and (split["type"], split["behavior"], split["invert"]) == ("Split", "Removed", True)
            and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
            and made["decoder"] is None
        )
        if not supported:
            raise ValueError("the vocabulary must be a byte-level merge list for lower-case words with word ends")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + end] for c in letters]
        merges = [tuple(m) for m in model["merges"]]
        known = {*letters, *(c + end for c in letters)}
        for left, right in merges:
            if left not in known or right not in known:
                raise ValueError("a merge must follow those that form its parts")
            known.add(left + right)
        self.list = MergeList([(ids[a], ids[b], ids[a + b]) for a, b in merges], sufficient_lookahead(merges, lambda t: len(t.removesuffix(end))))
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in added}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if added else "(?!)").split
        self.known = _Known(self)

        spelled = {i: token for token, i in [*ids.items(), *self.special.items()]}
        byte_of = {c: b for b, c in enumerate(letters)}
        #: What each token adds to a decoded text, as UTF-8: its spelling and a space ...
        self.spelling = [f"{spelled.get(i, '')} ".encode() for i in range(max(spelled) + 1)]
        #: ... or the bytes that it stands for, with a space at a word's end.
        self.plain = [
            f"{t} ".encode() if t in self.special else bytes(byte_of[c] for c in t.removesuffix(end)) + b" " * t.endswith(end)
            for t in (spelled.get(i, "") for i in range(max(spelled) + 1))
        ]

    def tokens(self, word: str) -> Iterable[int]:
        """The tokens of one word; of a long one, each as soon as it is known."""
        data = word.encode("utf-8", "surrogatepass")
        symbols = chain(map(self.inner.__getitem__, memoryview(data)[:-1]), [self.last[data[-1]]])
        return self.list.merge(symbols) if len(data) <= self.list.lookahead else self.list.stream(symbols)

    def encode(self, text: str) -> np.ndarray:
        """The tokens of ``text``."""
        found = []
        for piece in _pieces(text):
            for i, part in enumerate(self.find_special(piece)):
                if i % 2:
                    found.append(array("i", [self.special[part]]))
                else:
                    # Each letter by itself: a sigma at a word's end is like any other.
                    plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    found.append(b"".join(map(self.known.__getitem__, plain.replace("\n", " ").split(" "))))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: Sequence[int], plain: bool = False) -> str:
        """The text of ``ids``: their spellings with spaces between, or the plain words."""
        machine = Decoder(self.plain if plain else self.spelling)
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        return "".join([*(machine.read(ids[i : i + PIECE]) for i in range(0, len(ids), PIECE)), machine.end()])


class _Known(dict):
    """The tokens of strings between spaces, as bytes of 32-bit integers.

    A Python process remembers short ones.  When there are too many, those that
    were not used since the last time go.
    """

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, written: str) -> bytes:
        tokens = self.older.get(written)
        if tokens is None:
            tokens = array("i", chain.from_iterable(map(self.vocabulary.tokens, self.vocabulary.find_words(written)))).tobytes()
        if len(written) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.older = dict(self)
                self.clear()
            self[written] = tokens
        return tokens


class Decoder:
    """Turns tokens into text as they come; bytes of a character that isn't complete wait for the next tokens."""

    def __init__(self, outputs: list[bytes]):
        self.outputs = outputs
        self.bytes = codecs.getincrementaldecoder("utf-8")("replace")
        self.space = ""

    def read(self, ids: Iterable[int]) -> str:
        text = self.space + self.bytes.decode(b"".join(map(self.outputs.__getitem__, ids)))
        self.space = " " if text.endswith(" ") else ""  # written only if more follows
        return text.removesuffix(" ")

    def end(self) -> str:
        rest = self.bytes.decode(b"", final=True)
        return self.space + rest if rest else ""


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces that begin at white space, where no word or composed letter goes on."""
    space = re.compile(r"\s")
    begin = 0
    while begin < len(text):
        cut = space.search(text, begin + PIECE) if len(text) - begin > PIECE else None
        end = cut.start() if cut else len(text)
        yield text[begin:end]
        begin = end


@lru_cache(maxsize=1)
def merge_vocabulary(file: bytes) -> MergeVocabulary:
    return MergeVocabulary(file)


def _read(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file; it doesn't grow with the data


def encode_texts(docs: DataFrame, vocabulary_path: str, keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with the tokens ``ids`` of its ``text``.

    With ``decoded`` also the text that the tokens spell.  Special tokens that
    stand in a text are found.  A null, empty or blank text has no tokens.  Kept
    columns that are named like a new one are replaced.
    """
    file = _read(docs, vocabulary_path)
    made = ["ids", "decoded"][: 1 + decoded]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in made]
    rows = docs.select(*kept, docs["text"].alias("encoded_text"))
    schema = T.StructType([*rows.schema.fields[:-1], *T.StructType.fromDDL("ids array<int>, decoded string").fields[: len(made)]])

    def run(batches):
        import pyarrow as pa

        from kiln.llm.arrays import slices

        vocabulary = merge_vocabulary(file.value)
        for batch in slices(batches, text="encoded_text"):
            found = [vocabulary.encode(t or "") for t in batch["encoded_text"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            columns = [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))]
            if decoded:
                columns.append(pa.array(map(vocabulary.decode, found), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, vocabulary_path: str, plain: bool = False) -> DataFrame:
    """``encoded`` with the text ``decoded`` from its column ``ids``; null or no tokens give an empty text.

    The text has the tokens' spellings with spaces between, or with ``plain`` the
    words as they are read: lower case, one space after each.
    """
    file = _read(encoded, vocabulary_path)
    rows = encoded.drop("decoded")

    def run(batches):
        import pyarrow as pa

        vocabulary = merge_vocabulary(file.value)
        for batch in batches:
            texts = [vocabulary.decode(ids or (), plain) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))
