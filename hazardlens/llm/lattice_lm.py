"""Language-model scores from a subword lattice.

A word's probability is the sum over all its segmentations into pieces, each
the product of its pieces' probabilities; a forward recursion in log space
adds them up. The vocabulary file's scores are the prior. Expected piece
counts over the training words then re-estimate them.
"""

from __future__ import annotations

import functools
import math
from array import array
from collections import Counter
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.pieces import (
    CACHE_BYTES, FEW_WORDS, STRETCH, PieceModel, as_rows, in_parts, parts_by_length, piece_model)
from hazardlens.llm.texts import each_text, from_texts, stored
from hazardlens.session import ship_package

#: A word above this share of all training tokens is in the broadcast table, so that has 2**18 words at most.
FREQUENT_SHARE = 1 / (1 << 18)
#: Weight of the vocabulary file's scores, in pieces.
PRIOR_PIECES = 10_000
SMOOTHING = 0.1
CACHE_WORDS = 400_000


def log_likelihoods(model: PieceModel, words: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """Natural log of the sum over all segmentations, for words of one length."""
    if len(words) <= FEW_WORDS:
        return np.array([_forward_alone(model, word, log_p)[-1] for word in words])
    return _forward(model.arcs(words), words, log_p)[-1]


def _log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a + math.log1p(math.exp(b - a))


def _forward_alone(model: PieceModel, word: np.ndarray, log_p: np.ndarray) -> array:
    """As ``_forward``, for one word of any length."""
    sums = array("d", [-math.inf]) * (len(word) + 1)
    sums[0] = 0
    for first in range(0, len(word), STRETCH):
        starts, ends, pieces = model.arcs_from(word, first)
        for i, j, p in zip(starts.tolist(), ends.tolist(), log_p[pieces].tolist()):
            if p > -math.inf:
                sums[j] = _log_add(sums[i] + p, sums[j])
    return sums


def _counts_alone(model: PieceModel, word: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in one word of any length."""
    left, right = np.array(_forward_alone(model, word, model.log_p)), array("d", [-math.inf]) * (len(word) + 1)
    right[-1] = 0
    found = np.zeros(model.n_pieces)
    for first in reversed(range(0, len(word), STRETCH)):
        starts, ends, pieces = model.arcs_from(word, first)
        log_p = model.log_p[pieces]
        for i, j, p in zip(*(c[::-1].tolist() for c in (starts, ends, log_p))):
            right[i] = _log_add(right[j] + p, right[i])
        share = np.exp(left[starts] + log_p + np.array(right[first:first + STRETCH + int((ends - starts).max())])[ends - first] - left[-1])
        found += np.bincount(pieces, share, model.n_pieces)
    return found


def _forward(arcs, words: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    sums = np.full((words.shape[1] + 1, len(words)), -np.inf)
    sums[0] = 0
    for i, j, rows, pieces in arcs:
        sums[j, rows] = np.logaddexp(sums[j, rows], sums[i, rows] + log_p[pieces])
    return sums


def expected_counts(model: PieceModel, words: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations of words that occur ``times`` times."""
    if len(words) <= FEW_WORDS:
        return sum(n * _counts_alone(model, word) for word, n in zip(words, times))
    arcs = list(model.arcs(words))
    left, right = _forward(arcs, words, model.log_p), np.full((words.shape[1] + 1, len(words)), -np.inf)
    right[-1] = 0
    for i, j, rows, pieces in reversed(arcs):
        right[i, rows] = np.logaddexp(right[i, rows], model.log_p[pieces] + right[j, rows])
    found = np.zeros(model.n_pieces)
    for i, j, rows, pieces in arcs:
        share = np.exp(left[i, rows] + model.log_p[pieces] + right[j, rows] - left[-1, rows])
        found += np.bincount(pieces, share * times[rows], model.n_pieces)
    return found


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, A-Z in lower case; each batch counts its own words first."""
    def tally(texts):
        found = Counter()
        for t in texts:
            found.update((t or b"").lower().split())
        return list(found), list(found.values())

    return from_texts(docs, tally, "word binary, n long", text=text).groupBy("word").agg(F.sum("n").alias("n"))


def piece_probabilities(counts: DataFrame, n_texts: int, proto: bytes) -> np.ndarray:
    """Log probabilities of all pieces after one re-estimation; one number for each piece."""
    ship_package(counts.sparkSession)

    def expect(batches):
        model = piece_model(proto)
        sums = np.zeros(model.n_pieces)
        for batch in batches:
            times = dict(zip(*(c.to_pylist() for c in batch.columns)))
            for group in parts_by_length(times):
                sums += expected_counts(model, as_rows(group), np.array([times[w] for w in group], float))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums[used])], names=["piece", "n"])

    model = piece_model(proto)
    sums = PRIOR_PIECES * np.exp(model.log_p)
    sums[model.end_id] += n_texts
    for r in counts.select("word", "n").mapInArrow(expect, "piece int, n double").groupBy("piece").sum("n").collect():
        sums[r[0]] += r[1]
    with np.errstate(divide="ignore"):
        return np.log(sums / sums.sum())


class ScoredWords(dict):
    """Place of each word in the arrays ``lattice`` and ``base`` of log10 probabilities.

    Rare words have no base score here. Words are kept between batches while there is room.
    """

    def __init__(self, model: PieceModel, log_p: np.ndarray, frequent: dict):
        super().__init__()
        self.model, self.log_p, self.frequent = model, log_p, frequent
        self.words, self.lattice, self.base, self.size = [], np.empty(0), np.empty(0), 0

    def learn(self, words: set) -> None:
        if len(self) > CACHE_WORDS or self.size > CACHE_BYTES:
            self.clear()
            self.words, self.lattice, self.base, self.size = [], np.empty(0), np.empty(0), 0
        new, scores = [], [self.lattice]
        for part in parts_by_length([w for w in words if w not in self]):
            new += part
            self.size += len(part) * len(part[0])
            scores.append(log_likelihoods(self.model, as_rows(part), self.log_p) / math.log(10))
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.words += new
        self.lattice = np.concatenate(scores)
        self.base = np.concatenate([self.base, [self.frequent.get(w, np.nan) for w in new]])

    def of_texts(self, texts: list[list[bytes]]) -> tuple:
        """Words, frequent words, both scores, and the rare words with their numbers, for each text."""
        self.learn(set().union(*texts))
        sizes = np.array([len(words) for words in texts], np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, len(text))
        base, total = self.base[place], partial(np.bincount, minlength=len(texts))
        rare = np.isnan(base)
        pairs, times = np.unique(text[rare] * len(self) + place[rare], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(self))
        words = pa.StructArray.from_arrays([
            pa.array([self.words[i] for i in (pairs % max(1, len(self))).tolist()], pa.binary()),
            pa.array(times, pa.int32())], names=["word", "times"])
        return (sizes, total(text[~rare]), total(text, np.where(rare, 0, base)), total(text, self.lattice[place]),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words))


@functools.lru_cache(maxsize=1)
def _scored_words(proto: bytes, log_p: bytes, frequent: tuple) -> ScoredWords:
    return ScoredWords(piece_model(proto), np.frombuffer(log_p), dict(frequent))


def lm_scores(docs: DataFrame, training: Column, model_path: str, *, doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``training`` holds.

    ``score`` is the lattice model's; ``base_score`` that of a smoothed model of
    whole words. Each text ends with one end token. Null and empty texts have
    that token alone. Repeated rows get equal scores each.
    """
    with open(model_path, "rb") as f:
        proto = f.read()
    trained = docs.where(training)
    counts = stored(word_counts(trained, text), "word-counts")
    n_texts = trained.count()
    seen = counts.agg(F.sum("n"), F.count("*")).first()
    total, distinct = (seen[0] or 0) + n_texts, seen[1] + (n_texts > 0)
    frequent = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") > total * FREQUENT_SHARE).collect()}
    log_p = piece_probabilities(counts, n_texts, proto)
    divisor = total + SMOOTHING * (distinct + 1)
    end = math.log10((n_texts + SMOOTHING) / divisor), float(log_p[piece_model(proto).end_id]) / math.log(10)
    log_p = log_p.tobytes()
    logs = tuple((w, math.log10((n + SMOOTHING) / divisor)) for w, n in frequent.items())

    def columns_of(texts):
        known = _scored_words(proto, log_p, logs)
        parts = [known.of_texts(part) for part in in_parts(texts, lambda t: t.lower().split())] or [known.of_texts([])]
        sizes, frequent_known, base, lattice = (np.concatenate(c) for c in list(zip(*parts))[:4])
        return [sizes + 1, frequent_known + (n_texts > 0), base + end[0], lattice + end[1],
                pa.concat_arrays([p[4] for p in parts])]

    scored = each_text(docs.withColumn("_held_out", ~training), columns_of,
                       "n_tokens long, frequent_known long, frequent_score double, score double, "
                       "rare array<struct<word: binary, times: int>>", keep=(doc_id, "_held_out"), text=text)
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "lattice-scores")
    # Each rare word has a small share of the tokens, so no key of this join is large.
    rare = scored.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", "r.times") \
        .join(counts, "word", "left") \
        .groupBy("_row").agg(
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / divisor)).alias("rare_score"))
    return scored.drop("rare").join(rare, "_row", "left").select(
        doc_id, F.col("_held_out").alias("held_out"), "n_tokens",
        (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
