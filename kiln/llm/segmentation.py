"""Sampled SentencePiece segmentations: Gumbel top-k without replacement.

The pieces of a SentencePiece vocabulary span a lattice over a text.  A random
segmentation takes at each place one of the pieces that fit, by the share of
the lattice's probability behind it.  To get ``k`` different ones, each
segmentation's log-probability is perturbed with Gumbel noise and the ``k``
largest win.  They are found best first, as in A* search: the largest perturbed
value behind a branch is known before the branch is followed, so after each
segmentation the search goes on at the best branch that was left aside, in
whichever segmentation that was.

All random numbers come from the row's key, so a row is segmented alike in
every run and on every cluster.  Pieces never go across the beginning of a
word, so the lattice is worked out once for each word that a worker meets, and the
texts of a batch are followed together.

The vocabulary file's scores are ranks; a piece of rank ``r`` gets a probability
in proportion to ``1 / r``.  Characters without a piece are spelled in bytes, so
decoding always gives back the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A longer word is cut; every piece fits into this many bytes.
WORD_BYTES = 48
#: Log-probability of spelling one byte.
BYTE_SCORE = -25.0
#: Added for each byte of a piece: half of what spelling takes away.
BYTE_FACTOR = 12.0
#: Places are looked up by a hash of so many bytes from there on: one for shorter and one for longer pieces.
OPENINGS = (2, 5)
OPENING_BITS = 18
_SPACE = "▁".encode()
#: Stands for that sign where a text has it itself, which no piece may take for a space.  These bytes are in no UTF-8 text.
_SIGN = b"\xff\xfe\xfd"


class Vocabulary:
    """Pieces of a SentencePiece model file, found by the hash of their bytes."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        from kiln.llm.arrays import span_hashes

        read = sentencepiece_model_pb2.ModelProto()
        read.ParseFromString(model)
        kinds = type(read).SentencePiece
        self.bytes: list[bytes] = [b""] * len(read.pieces)
        self.byte_ids = np.zeros(256, np.int32)
        normal = []
        for i, piece in enumerate(read.pieces):
            if piece.type == kinds.BYTE:
                self.bytes[i] = bytes([int(piece.piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                raw = piece.piece.encode()
                self.bytes[i] = raw.replace(_SPACE, b" ")
                if len(raw) <= WORD_BYTES:
                    normal.append((i, raw))
        self.byte_ids[list(_SIGN)] = self.byte_ids[list(_SPACE)]
        joined = np.frombuffer(b"".join(raw for _, raw in normal), np.uint8)
        ends = np.cumsum([len(raw) for _, raw in normal])
        hashes = span_hashes(joined, np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([i for i, _ in normal], np.int32)[order]
        ranks = np.arange(1, len(normal) + 1)
        scores = -np.log(ranks) - np.log(np.sum(1 / ranks))
        self.scores = scores[order]
        # The piece of each single byte, or how it is spelled.
        self.single_ids, self.single_scores = self.byte_ids.copy(), np.full(256, BYTE_SCORE)
        for (i, raw), score in zip(normal, scores, strict=True):
            if len(raw) == 1:
                self.single_ids[raw[0]], self.single_scores[raw[0]] = i, score
        # Which lengths, bit by bit, pieces with the same opening have; most places are ruled out by it.
        begins, bits = ends - [len(raw) for _, raw in normal], np.array([1 << len(raw) - 1 for _, raw in normal], np.uint64)
        self.possible = np.zeros((2, 1 << OPENING_BITS), np.uint64)
        for table, size in zip(self.possible, OPENINGS, strict=True):
            np.bitwise_or.at(table, self.openings(joined, size)[begins], np.where(bits >> np.uint64(size - 1) > 0, bits, np.uint64(0)))
        # Which range of ``hashes`` begins with which 16 bits: one step of the search instead of sixteen.
        self.first = np.searchsorted(self.hashes, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))

    @staticmethod
    def openings(data: np.ndarray, size: int) -> np.ndarray:
        """A number of ``OPENING_BITS`` bits for the ``size`` bytes from each place on."""
        padded = np.concatenate([data, np.zeros(size, np.uint8)]).astype(np.uint64)
        total = padded[: len(data)]
        for i in range(1, size):
            total = total << np.uint64(8) | padded[i : i + len(data)]
        return (total * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - OPENING_BITS)).astype(np.int64)

    def fitting(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and lengths of all pieces that may fit, in order; ``left`` bytes are left of each word.  Each byte has one of length 1."""
        short, long = (table[self.openings(data, size)] for table, size in zip(self.possible, OPENINGS, strict=True))
        lengths = (short & np.uint64((1 << OPENINGS[1] - 1) - 1)) | long
        lengths &= (np.uint64(1) << left.astype(np.uint64)) - np.uint64(1)
        lengths[(data & 0xC0) == 0x80] = 0  # no piece begins inside a character
        lengths |= np.uint64(1)  # but each byte can be spelled
        counts = np.bitwise_count(lengths)
        to = np.cumsum(counts, dtype=np.int64) - counts
        place, length = np.repeat(np.arange(len(data)), counts), np.empty(counts.sum(dtype=np.int64), np.uint8)
        while len(to):
            rest = lengths & (lengths - np.uint64(1))  # without the shortest
            length[to] = np.bitwise_count((lengths ^ rest) - np.uint64(1)) + 1
            more = np.flatnonzero(rest)
            lengths, to = rest[more], to[more] + 1
        return place, length

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash in ``hashes``, or -1."""
        at = self.first[(hashes >> np.uint64(48)).astype(np.int64)]
        found = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for _ in range(12):  # few hashes begin alike
            inside = at < len(self.hashes)
            at, left, hashes = at[inside], left[inside], hashes[inside]
            there = self.hashes[at]
            found[left[there == hashes]] = at[there == hashes]
            more = there < hashes
            if not more.any():
                break
            at, left, hashes = at[more] + 1, left[more], hashes[more]
        return found


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Pieces that fit at each byte of some words, with the probability of taking each.

    The pieces of byte ``i`` are ``first[i]`` to ``first[i + 1]`` of ``ids``,
    ``lengths``, ``share`` and ``upto``, the shares added up; ``last`` is the
    number of bytes to the end of the word.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, ends: np.ndarray, temperature: float) -> None:
        from kiln.llm.arrays import span_hashes

        n = len(data)
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
        place, lengths = vocabulary.fitting(data, left)
        ids, scores = vocabulary.single_ids[data[place]], vocabulary.single_scores[data[place]]
        longer = np.flatnonzero(lengths > 1)
        found = vocabulary.find(span_hashes(data, place[longer], place[longer] + lengths[longer]))
        ids[longer], scores[longer] = vocabulary.ids[found], vocabulary.scores[found]
        there = np.ones(len(place), bool)
        there[longer] = found >= 0
        # A character that has a piece isn't spelled in bytes; above all a space must not be, as it would read as a sign of the text.
        opening = data[place[longer]]
        character = 2 + (opening >= 0xE0).astype(np.uint8) + (opening >= 0xF0)
        has_piece = np.zeros(n, bool)
        has_piece[place[longer[(found >= 0) & (opening >= 0xC0) & (lengths[longer] == character)]]] = True
        there[(lengths == 1) & has_piece[place]] = False
        place, self.ids, self.lengths, scores = place[there], ids[there], lengths[there], scores[there]
        scores[scores > BYTE_SCORE] /= temperature
        self.last = left.astype(np.uint8)
        self.first = np.searchsorted(place, np.arange(n + 1)).astype(np.int32)
        # The same factor for each byte changes no share, and keeps the products within a double's range.
        weight = np.exp(scores + BYTE_FACTOR * self.lengths)
        share = self._shares(place, weight)
        total = np.concatenate([[0.0], np.cumsum(share)])
        self.share = share.astype(np.float32)
        self.upto = (total[1:] - total[self.first[place]]).astype(np.float32)
        self.upto[self.first[1:] - 1] = np.inf  # rounding must not lead past the last piece

    def _shares(self, place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Each piece's share of the total weight from its byte to the end of the word, shortest rests first."""
        n = len(self.last)
        behind = np.ones(n + 1)
        after = np.where(self.lengths == self.last[place], n, place + self.lengths)
        by_rest, pieces = np.argsort(self.last, kind="stable"), np.argsort(self.last[place], kind="stable")
        counts = np.diff(self.first)[by_rest]
        begins = np.concatenate([[0], np.cumsum(counts)])
        weight, after = weight[pieces], after[pieces]
        cuts = np.searchsorted(self.last[by_rest], np.arange(1, WORD_BYTES + 2))
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                part = slice(begins[a], begins[b])
                weight[part] *= behind[after[part]]
                total = np.add.reduceat(weight[part], begins[a:b] - begins[a])
                behind[by_rest[a:b]] = total
                weight[part] /= np.repeat(total, counts[a:b])
        shares = np.empty(len(weight))
        shares[pieces] = weight
        return shares

    def extend(self, other: Lattice) -> None:
        """Puts the bytes of ``other`` after this lattice's own."""
        self.first = np.concatenate([self.first[:-1], other.first + np.int32(len(self.ids))])
        for name in ("share", "upto", "ids", "lengths", "last"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(other, name)]))

    def choose(self, at: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        """A random piece at each byte."""
        piece = self.first[at]
        on = np.flatnonzero(self.upto[piece] <= drawn)
        while len(on):
            piece[on] += 1
            on = on[self.upto[piece[on]] <= drawn[on]]
        return piece

    def free(self, at: np.ndarray, barred: np.ndarray) -> np.ndarray:
        """Shares of the pieces at each byte, one a column; 0 for those that ``barred`` marks, bit by bit."""
        counts = self.first[at + 1] - self.first[at]
        columns = np.arange(counts.max(initial=1))
        there = (columns < counts[:, None]) & ((barred[:, None] >> columns) & 1 == 0)
        return np.where(there, self.share[np.where(there, self.first[at][:, None] + columns, 0)], 0.0)

    def choose_free(self, at: np.ndarray, drawn: np.ndarray, barred: np.ndarray) -> np.ndarray:
        """A random piece at each byte that ``barred`` doesn't mark."""
        upto = np.cumsum(self.free(at, barred), axis=1)
        column = (upto <= drawn[:, None] * upto[:, -1:]).sum(axis=1)
        return self.first[at] + np.minimum(column, (upto < upto[:, -1:]).sum(axis=1))


def _seeds(*parts: np.ndarray | int) -> np.ndarray:
    """A 64-bit number for each row of ``parts``, the same for the same parts."""
    from kiln.llm.arrays import mixed

    total = np.zeros(1, np.uint64)
    for i, part in enumerate(parts):
        total = mixed(total + np.asarray(part).astype(np.uint64) + np.uint64(i + 1))
    return total


def _random(seeds: np.ndarray, steps: np.ndarray | int = 0) -> np.ndarray:
    """Numbers between 0 and 1: the one of each seed at that step."""
    from kiln.llm.arrays import mixed

    total = mixed(seeds + np.asarray(steps).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((total >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def _walk(lattice, begin, word, key, turn):
    """Random pieces from the bytes ``begin`` of ``word`` to the words' ends: words, bytes and pieces, in order."""
    words, places, pieces = [], [], []
    seeds = _seeds(key, turn, 1)
    step = 0
    while len(begin):
        piece = lattice.choose(begin, _random(seeds, step))
        words.append(word)
        places.append(begin)
        pieces.append(piece)
        length = lattice.lengths[piece]
        going = np.flatnonzero(lattice.last[begin] > length)
        begin, word, seeds = begin[going] + length[going], word[going], seeds[going]
        step += 1
    if not words:
        return (np.zeros(0, np.int64),) * 3
    word = np.concatenate(words)
    order = np.argsort(word, kind="stable")
    return word[order], np.concatenate(places)[order], np.concatenate(pieces)[order]


class _Path:
    """One segmentation of every text of a batch: its pieces, and the best perturbed value left aside at each."""

    def __init__(self, lattice, text_of, keys, word, at, piece, barred, bound, turn, texts):
        self.word, self.at, self.piece, self.barred = word, at, piece, barred
        self.text = text_of[word]
        self.firsts = np.searchsorted(self.text, np.arange(texts + 1))
        share = np.maximum(lattice.share[piece].astype(float), 1e-300)
        upto = np.concatenate([[0.0], np.cumsum(np.log(share))])
        self.before = upto[:-1] - upto[self.firsts[:-1]][self.text]
        self.total = upto[self.firsts[1:]] - upto[self.firsts[:-1]]
        rest = 1 - share
        # What is left beside a very likely piece is lost in the difference, so the others are added up.
        forks = np.flatnonzero((barred > 0) | (rest < 1e-3) & (lattice.first[at + 1] - lattice.first[at] > 1))
        rest[forks] = lattice.free(at[forks], barred[forks] | 1 << piece[forks] - lattice.first[at[forks]]).sum(axis=1)
        noise = -np.log(-np.log(_random(_seeds(keys, turn, 2)[self.text], np.arange(len(at)) - self.firsts[:-1][self.text])))
        with np.errstate(divide="ignore"):
            aside = self.before + np.log(rest) + noise
        self.aside = -np.logaddexp(-bound[self.text], -aside)  # no branch has more than the path itself


def sample_segmentations(lattice: Lattice, starts: np.ndarray, text_of: np.ndarray, keys: np.ndarray, k: int):
    """``k`` different segmentations of each text, as far as there are so many, the largest perturbed value first.

    ``starts`` is the byte of the lattice where each word of the texts begins,
    ``text_of`` the word's text.  Gives for each turn the pieces' texts and ids,
    whether each text has one, and its log-probability; and last, for each text,
    the largest value that was not taken.
    """
    texts = len(keys)
    has = np.bincount(text_of, minlength=texts) > 0
    position = np.arange(len(starts)) - np.searchsorted(text_of, np.arange(texts))[text_of]
    word_key = _seeds(keys[text_of], position)
    everything = np.arange(len(starts))
    bound = -np.log(-np.log(_random(keys)))
    word, at, piece = _walk(lattice, starts, everything, word_key, 0)
    paths = [_Path(lattice, text_of, keys, word, at, piece, np.zeros(len(at), np.int64), bound, 0, texts)]
    yield paths[0].text, lattice.ids[piece], has, paths[0].total
    for turn in range(1, k + 1):
        best, which, where = np.full(texts, -np.inf), np.zeros(texts, np.int64), np.zeros(texts, np.int64)
        for i, path in enumerate(paths):
            full = np.flatnonzero(np.diff(path.firsts) > 0)
            if not len(full):
                continue
            most = np.full(texts, np.inf)
            most[full] = np.maximum.reduceat(path.aside, path.firsts[full])
            tops = np.flatnonzero(path.aside == most[path.text])
            top = tops[np.searchsorted(path.text[tops], full)]
            better = path.aside[top] > best[full]
            best[full[better]], which[full[better]], where[full[better]] = path.aside[top[better]], i, top[better]
        if turn == k:
            yield best
            return
        going = best > -np.inf
        pieces = []
        for i, path in enumerate(paths):
            mine = np.flatnonzero(going & (which == i))
            if not len(mine):
                continue
            fork = where[mine]
            barred = path.barred[fork] | 1 << path.piece[fork] - lattice.first[path.at[fork]]
            piece = lattice.choose_free(path.at[fork], _random(_seeds(keys[mine], turn, 3)), barred)
            path.aside[fork] = -np.inf
            limit = np.full(texts, -1)
            limit[mine] = fork
            kept = np.flatnonzero(np.arange(len(path.at)) < limit[path.text])
            # What was left aside before the fork stays with the older path.
            pieces.append((path.word[kept], path.at[kept], path.piece[kept], np.full(len(kept), -1)))
            pieces.append((path.word[fork], path.at[fork], piece, barred))
            length = lattice.lengths[piece]
            inside = lattice.last[path.at[fork]] > length
            fork_word = np.full(texts, len(starts))
            fork_word[mine] = path.word[fork]
            later = np.flatnonzero(everything > fork_word[text_of])
            begin = np.concatenate([(path.at[fork] + length)[inside], starts[later]])
            begun = np.concatenate([path.word[fork][inside], later])
            w, a, c = _walk(lattice, begin, begun, word_key[begun], turn)
            pieces.append((w, a, c, np.zeros(len(w), np.int64)))
        if not pieces:
            yield np.zeros(0, np.int64), np.zeros(0, np.int32), going, np.zeros(texts)
            continue
        word, at, piece, barred = (np.concatenate(x) for x in zip(*pieces, strict=True))
        order = np.argsort(word * (WORD_BYTES + 1) - lattice.last[at], kind="stable")
        path = _Path(lattice, text_of, keys, word[order], at[order], piece[order], barred[order], np.where(going, best, 0.0), turn, texts)
        path.aside[path.barred == -1] = -np.inf
        paths.append(path)
        yield path.text, lattice.ids[path.piece], going, path.total


def _words_of(texts: list[str]):
    """Bytes of the texts as the vocabulary spells them, the ends of their words, and each word's text."""
    from kiln.llm.arrays import owners

    spelled = [b"" if not t else _SPACE + t.encode("utf-8", "surrogatepass").replace(_SPACE, _SIGN).replace(b" ", _SPACE) for t in texts]
    data = np.frombuffer(b"".join(spelled), np.uint8)
    text_ends = np.cumsum([len(s) for s in spelled])
    space = np.zeros(len(data) + 3, bool)
    space[: max(0, len(data) - 2)] = (data[:-2] == _SPACE[0]) & (data[1:-1] == _SPACE[1]) & (data[2:] == _SPACE[2])
    begins = np.flatnonzero(space[: len(data)] & ~np.concatenate([np.zeros(3, bool), space])[: len(data)])
    begins = np.unique(np.concatenate([begins, text_ends[:-1][text_ends[:-1] < len(data)], [0][: len(data)]])).astype(np.int64)
    sizes = np.diff(np.append(begins, len(data)))
    while (sizes > WORD_BYTES).any():  # cut long words at a character
        long = np.flatnonzero(sizes > WORD_BYTES)
        cut = begins[long] + WORD_BYTES
        for _ in range(3):
            cut = np.where((data[cut] & 0xC0) == 0x80, cut - 1, cut)
        begins = np.sort(np.concatenate([begins, cut]))
        sizes = np.diff(np.append(begins, len(data)))
    return data, begins, begins + sizes, np.searchsorted(text_ends, begins, "right")


class _Words:
    """The lattice of the words seen last; it starts anew when it holds ``most_bytes`` of words."""

    def __init__(self, vocabulary: Vocabulary, temperature: float, most_bytes: int = 6_000_000) -> None:
        self.vocabulary, self.temperature, self.most_bytes = vocabulary, temperature, most_bytes
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.lattice = np.zeros(0, np.uint64), np.zeros(0, np.int64), None

    def find(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The byte of the lattice where each word ``data[begin:end]`` begins; new words are added."""
        from kiln.llm.arrays import span_hashes

        hashes, first, number = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
        if self.lattice is not None and len(self.lattice.last) > self.most_bytes:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        new = ~known
        starts = np.zeros(len(hashes), np.int64)
        starts[known] = self.starts[at[known]]
        if new.any() or self.lattice is None:
            first = first[new]
            sizes = (ends - begins)[first]
            word_ends = np.cumsum(sizes)
            inside = np.repeat(begins[first] - word_ends + sizes, sizes) + np.arange(sizes.sum())
            added = Lattice(self.vocabulary, data[inside], word_ends, self.temperature)
            starts[new] = word_ends - sizes + (0 if self.lattice is None else len(self.lattice.last))
            if self.lattice is None:
                self.lattice = added
            else:
                self.lattice.extend(added)
            self.starts = np.insert(self.starts, at[new], starts[new])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
        return starts[number]


@lru_cache(maxsize=1)
def _known_words(model: bytes, temperature: float) -> _Words:
    """The words that this Python process has seen, in whichever task; they change no result."""
    return _Words(vocabulary(model), temperature)


def _spelled(vocabulary: Vocabulary, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """The texts of several lists of pieces that lie after each other; ``ends`` begins with 0."""
    parts = list(map(vocabulary.bytes.__getitem__, ids.tolist()))
    return [b"".join(parts[a:b])[1:].decode("utf-8", "surrogatepass") for a, b in zip(ends, ends[1:], strict=False)]


def _encoder(model, k: int, temperature: float, columns: int, decoded: bool):
    def run(batches):
        import pyarrow as pa

        from kiln.llm import arrays

        words = _known_words(model.value, temperature)
        for batch in arrays.slices(batches, 1 << 19, "encoded_text"):
            texts = [t or "" for t in batch["encoded_text"].to_pylist()]
            data, begins, ends, text_of = _words_of(texts)
            starts = words.find(data, begins, ends)
            keys = np.asarray(batch["encoded_key"], np.int64).view(np.uint64)
            *turns, rest = sample_segmentations(words.lattice, starts, text_of, keys, k)
            for turn, (owner, ids, has, total) in enumerate(turns):
                has = has | (turn == 0)  # an empty text has one segmentation, without pieces
                with np.errstate(over="ignore"):
                    inclusion = -np.expm1(-np.exp(np.minimum(total - rest, 700)))
                ends = np.searchsorted(owner, np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                made = [pa.array(np.full(len(texts), turn + 1), pa.int32()), lists, pa.array(total), pa.array(inclusion)]
                if decoded:
                    made.append(pa.array(_spelled(words.vocabulary, ids, ends), pa.string()))
                names = [*batch.schema.names[:columns], *_MADE.names[: len(made)]]
                yield pa.RecordBatch.from_arrays([*batch.columns[:columns], *made], names).filter(pa.array(has))

    return run


_MADE = (
    T.StructType()
    .add("sample", T.IntegerType())
    .add("pieces", T.ArrayType(T.IntegerType()))
    .add("log_probability", T.DoubleType())
    .add("inclusion", T.DoubleType())
    .add("decoded", T.StringType())
)


def encode_samples(
    docs: DataFrame, model_path: str, k: int = 2, temperature: float = 1.0, keep: list[str] | None = None, decoded: bool = False
) -> DataFrame:
    """``k`` different random segmentations of each ``text``, one a row.

    Adds to the columns ``keep`` of ``docs`` (all by default): ``sample`` from 1
    to ``k``; ``pieces``, the ids; ``log_probability`` of the segmentation; and
    ``inclusion``, the probability with which such a draw has it, given the
    largest perturbed value that was not taken; and with ``decoded`` the text that
    the pieces spell.  Kept columns of these names are replaced.  The row's key is its ``doc_id``
    and text.  A ``temperature`` above 1 evens out the pieces' probabilities, one
    below 1 (0.5 at least) sharpens them.  A null or empty text has one segmentation, without pieces; a text
    with fewer than ``k`` has all it has.
    """
    if temperature < 0.5:
        raise ValueError("temperature must be 0.5 or more")
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file; it doesn't grow with the data
    made = _MADE.fields[: 4 + decoded]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in made}]
    rows = docs.select(*kept, docs["text"].alias("encoded_text"), F.xxhash64("doc_id", "text").alias("encoded_key"))
    return rows.mapInArrow(_encoder(model, k, temperature, len(kept), decoded), T.StructType([*rows.schema.fields[: len(kept)], *made]))


def encode_with_hash(docs: DataFrame, model_path: str, k: int = 2, keep: list[str] | None = None) -> DataFrame:
    """:func:`encode_samples` with ``decoded_sha256``, the hash of the text that the pieces spell, to hold against the original's."""
    return encode_samples(docs, model_path, k=k, keep=keep, decoded=True).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def decode_samples(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its column ``pieces``."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        import pyarrow as pa

        known = vocabulary(model.value)
        for batch in batches:
            lists = batch["pieces"].to_pylist()
            ids = np.fromiter((i for ids in lists for i in ids or ()), np.int64)
            texts = _spelled(known, ids, np.cumsum([0, *(len(ids or ()) for ids in lists)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
