"""SentencePiece vocabularies as unigram models: a double-array trie, best and all segmentations.

A text is cut before each run of spaces, since no piece holds a space after
another character; each part is then segmented by itself, which gives the same
result as segmenting the text at once.
"""

from __future__ import annotations

import functools
import math
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from hazardlens.llm.texts import PART_ROWS, each_text
from hazardlens.session import ship_package

CACHE_WORDS, CACHE_BYTES = 150_000, 1 << 25
#: Up to so many words of one length are segmented one after another, each in stretches of so many bytes.
FEW_WORDS, STRETCH = 4, 1 << 16
MARK = "▁"
_PART = re.compile(rb" ( *[^ ]*)")


class PieceTrie:
    """Double-array trie: a step from state s by byte b leads to t = base[s] + b if check[t] == s."""

    def __init__(self, pieces: dict[bytes, int]):
        children: dict[bytes, set] = {b"": set()}
        for piece in pieces:
            for i in range(len(piece)):
                children.setdefault(piece[:i], set()).add(piece[i])
        self.base, self.check, self.piece = [0], [-2], [-1]
        free, wide, queue = 256, 256, [(b"", 0)]  # every byte can reach place 256
        for prefix, state in queue:  # breadth first; the list grows while it is read
            next_bytes = sorted(children.get(prefix, ()))
            if not next_bytes:
                continue
            # One byte fits at the first free place; several are sought from where the last search went long.
            at = tried = (free if len(next_bytes) == 1 else wide) - next_bytes[0]
            while True:
                self._grow(at + 256)
                if all(self.check[at + b] == -1 for b in next_bytes):
                    break
                at += 1
            self.base[state] = at
            if at - tried > 64:
                wide = at
            for b in next_bytes:
                self.check[at + b] = state
                whole = prefix + bytes([b])
                self.piece[at + b] = pieces.get(whole, -1)
                queue.append((whole, at + b))
            while free < len(self.check) and self.check[free] != -1:
                free += 1

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.piece += [-1] * more

    def freeze(self) -> None:
        self.base, self.check, self.piece = (np.array(x, np.int32) for x in (self.base, self.check, self.piece))

    def matches(self, words: np.ndarray):
        """(start, end, rows, pieces) of all pieces in words of one length, a row of bytes each; starts ascend."""
        n_rows, n = words.shape
        for i in range(n):
            rows, state = np.arange(n_rows), np.zeros(n_rows, np.int32)
            for j in range(i, n):
                to = self.base[state] + words[rows, j]
                on = self.check[to] == state
                rows, state = rows[on], to[on]
                if not len(rows):
                    break
                found = self.piece[state]
                hit = found >= 0
                if hit.any():
                    yield i, j + 1, rows[hit], found[hit]

    def matches_from(self, word: np.ndarray, first: int, last: int):
        """(starts, ends, pieces) of all pieces in one word that start from ``first`` to before ``last``; lengths ascend."""
        start, length = np.arange(first, last), 0
        state = np.zeros(len(start), np.int32)
        while len(start):
            inside = start + length < len(word)
            start, state = start[inside], state[inside]
            to = self.base[state] + word[start + length]
            on = self.check[to] == state
            start, state, length = start[on], to[on], length + 1
            hit = self.piece[state] >= 0
            yield start[hit], start[hit] + length, self.piece[state[hit]]


class PieceModel:
    """Pieces with log probabilities, from a SentencePiece model file's bytes.

    A file of the unigram kind has them as scores. A file of the BPE kind has
    merge ranks instead, which follow frequency; by Zipf's law the probability
    of rank r is then in proportion to 1 / (r + 2.7). Pieces that the file gives
    no real score, as is usual for blanks, take that of their neighbours in the
    file, which is in order of scores. Byte pieces come after every other piece.
    """

    def __init__(self, proto: bytes):
        p = SentencePieceProcessor(model_proto=proto)
        n = p.vocab_size()
        self.n_pieces, self.end_id = n, p.eos_id()
        self.byte_ids, plain, scores = np.zeros(256, np.int32), {}, np.full(n, -np.inf)
        for i in range(n):
            name = p.id_to_piece(i)
            if p.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
            elif not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i)):
                plain[name.replace(MARK, " ").encode()] = i
                scores[i] = p.get_score(i)
        known = np.fromiter(plain.values(), int)
        scored = known[scores[known] > -1e8]
        scores[known] = np.interp(known, scored, scores[scored])
        if np.all(scores[known] == np.round(scores[known])):  # merge ranks
            scores[known] = -np.log(2.7 - scores[known])
        scores[self.byte_ids] = scores[known].min() - math.log(256)
        scores[self.end_id] = np.median(scores[known])
        self.log_p = scores - np.log(np.exp(scores[np.isfinite(scores)]).sum())
        self.plain = plain
        self.texts = [b""] * n
        for text, i in plain.items():
            self.texts[i] = text
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])

    @functools.cached_property
    def trie(self) -> PieceTrie:
        """Built at first use, as decoding does without it."""
        trie = PieceTrie(self.plain)
        trie.freeze()
        return trie

    def arcs(self, words: np.ndarray):
        """All pieces in words of one length, byte pieces included."""
        every, at = np.arange(len(words)), -1
        for i, j, rows, pieces in self.trie.matches(words):
            while at < i:
                at += 1
                yield at, at + 1, every, self.byte_ids[words[:, at]]
            yield i, j, rows, pieces
        for at in range(at + 1, words.shape[1]):
            yield at, at + 1, every, self.byte_ids[words[:, at]]

    def arcs_from(self, word: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
        """(starts, ends, pieces) of one word's pieces that start in the stretch from ``first`` on; starts ascend."""
        last = min(len(word), first + STRETCH)
        at = np.arange(first, last)
        found = [(at, at + 1, self.byte_ids[word[first:last]]), *self.trie.matches_from(word, first, last)]
        starts, ends, pieces = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], pieces[order]

    def best_alone(self, word: np.ndarray) -> np.ndarray:
        """As ``best``, for one word of any length."""
        n = len(word)
        score, start, last = array("d", [-math.inf]) * (n + 1), array("q", [0]) * (n + 1), array("i", [0]) * (n + 1)
        score[0] = 0
        for first in range(0, n, STRETCH):
            starts, ends, pieces = self.arcs_from(word, first)
            for i, j, piece, log_p in zip(*(c.tolist() for c in (starts, ends, pieces, self.log_p[pieces]))):
                new = score[i] + log_p
                if new > score[j]:
                    score[j], start[j], last[j] = new, i, piece
        path = array("i")
        while n:
            path.append(last[n])
            n = start[n]
        return np.array(path[::-1], np.int32)

    def best(self, words: np.ndarray) -> list[np.ndarray]:
        """Viterbi: each word's segmentation of the highest probability."""
        if len(words) <= FEW_WORDS:
            return [self.best_alone(word) for word in words]
        n_rows, n = words.shape
        score = np.full((n + 1, n_rows), -np.inf)
        start, last = np.zeros((n + 1, n_rows), np.int32), np.zeros((n + 1, n_rows), np.int32)
        score[0] = 0
        for i, j, rows, pieces in self.arcs(words):
            new = score[i, rows] + self.log_p[pieces]
            up = new > score[j, rows]
            rows = rows[up]
            score[j, rows], start[j, rows], last[j, rows] = new[up], i, pieces[up]
        at, every, path = np.full(n_rows, n), np.arange(n_rows), []
        while at.any():  # words that are done repeat place 0, which has no piece
            path.append(np.where(at > 0, last[at, every], -1))
            at = start[at, every]
        steps = np.array(path[::-1], np.int32).T
        return [row[row >= 0] for row in steps]

    @functools.cached_property
    def text_array(self) -> pa.Array:
        return pa.array(self.texts, pa.large_binary())

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The texts of whole encodings: bytes joined, without the space that encoding put in front."""
        ends = lists.offsets.to_numpy()
        joined = self.text_array.take(lists.values[ends[0]:ends[-1]])
        _, places, data = joined.buffers()
        places = np.frombuffer(places, np.int64, len(joined) + 1)[ends - ends[0]].tolist()
        data = memoryview(data or b"")
        return [str(data[a + 1:b], "utf-8", "replace") for a, b in zip(places, places[1:])]


@functools.lru_cache(maxsize=2)
def piece_model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def parts_by_length(words):
    """Words with the same number of bytes at a time, in parts of about 256 KB."""
    groups: dict[int, list] = {}
    for w in words:
        groups.setdefault(len(w), []).append(w)
    for n, group in groups.items():
        size = max(1, (1 << 18) // (n + 1))
        for at in range(0, len(group), size):
            yield group[at:at + size]


def as_rows(words: list[bytes]) -> np.ndarray:
    """Words of one length, each with a space in front, as rows of bytes."""
    return np.frombuffer(b"".join(b" " + w for w in words), np.uint8).reshape(len(words), -1)


class WordCache(dict):
    """What ``compute(words of one length)`` gives for each word, kept between batches while there is room."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.size = compute, 0

    def learn(self, texts: list[list[bytes]]) -> None:
        """Make sure that every word of the texts is here."""
        words = set().union(*texts)
        if len(self) > CACHE_WORDS or self.size > CACHE_BYTES:
            self.clear()
            self.size = 0
        for part in parts_by_length([w for w in words if w not in self]):
            self.update(zip(part, self.compute(as_rows(part))))
            self.size += len(part) * len(part[0])


@functools.lru_cache(maxsize=2)
def _encodings(proto: bytes) -> WordCache:
    model = piece_model(proto)
    return WordCache(lambda rows: [ids.tobytes() for ids in model.best(rows)])


def spaced_words(text: bytes) -> list[bytes]:
    """Words with the run of spaces before them, less one space; the text counts as having one in front."""
    return _PART.findall(b" " + text)


def in_parts(texts: list, split, size: int = 500):
    """Word lists of ``size`` texts at a time."""
    for at in range(0, len(texts), size):
        yield [split(t) if t else [] for t in texts[at:at + size]]


def encode_pieces(docs: DataFrame, model_path: str, *, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """Piece ids of every text, their number, and how many of them are byte pieces.

    Characters outside the vocabulary become byte pieces, so decoding gives
    the text back exactly. Null and empty texts have no pieces.
    """
    with open(model_path, "rb") as f:
        proto = f.read()

    def columns_of(texts):
        known, coded = _encodings(proto), []
        for part in in_parts(texts, spaced_words):
            known.learn(part)
            coded += [b"".join(map(known.__getitem__, words)) for words in part]
        sizes = np.array([len(c) // 4 for c in coded], np.int64)
        ids = np.frombuffer(b"".join(coded), "<i4")
        ends = np.concatenate([[0], np.cumsum(sizes)])
        as_bytes = np.concatenate([[0], np.cumsum(np.isin(ids, piece_model(proto).byte_ids))])
        return (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), sizes,
                as_bytes[ends[1:]] - as_bytes[ends[:-1]])

    return each_text(docs, columns_of, "piece_ids array<int>, n_pieces long, n_byte_pieces long", keep=keep, text=text)


def decode_pieces(encoded: DataFrame, model_path: str, *, pieces: str = "piece_ids",
                  keep: tuple = ("doc_id",)) -> DataFrame:
    """Texts of the id lists; null and empty lists give empty texts."""
    ship_package(encoded.sparkSession)
    with open(model_path, "rb") as f:
        proto = f.read()
    source = encoded.select(*keep, F.coalesce(F.col(pieces).cast("array<int>"), F.array().cast("array<int>")).alias("_ids"))
    out = StructType([*source.schema.fields[:-1], StructField("text", StringType())])

    def run(batches):
        model = piece_model(proto)
        for batch in (b.slice(at, PART_ROWS) for b in batches for at in range(0, len(b), PART_ROWS)):
            texts = pa.array(model.decode(batch.column(len(keep))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=out.names)

    return source.mapInArrow(run, out)
