"""Benchmark decontamination: find and remove benchmark passages in training texts.

The passages to look for are all windows of ten consecutive words of the
benchmark items; a shorter item is one window. Their distinct words get
numbers, and a rolling hash of the numbers finds candidate windows in the
training texts. Every hit is verified word by word.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.texts import each_text, from_texts, stored

WINDOW_WORDS = 10
#: Windows that one broadcast table holds, about 100 MB. More are searched in further passes.
TABLE_WINDOWS = 1_000_000

#: A-Z in lower case; all that is neither letter nor digit nor beyond ASCII becomes a blank.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010FFFF]+")


def words_of(text: bytes | None) -> list:
    return text.translate(_NORMAL).split() if text else []


def benchmark_windows(benchmark: DataFrame, *, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each distinct window of the benchmark with the sorted ids, as text, of the items that hold it.

    Items without words have none; an item without an id counts as one with an empty id.
    """
    def windows(texts, items):
        rows = []
        for t, name in zip(texts, items):
            words = words_of(t)
            rows += [(b" ".join(words[i:i + WINDOW_WORDS]), name)
                     for i in range(max(len(words) - WINDOW_WORDS, 0) + 1) if words]
        return list(zip(*rows)) or [[], []]

    named = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    return (from_texts(named, windows, "window binary, item string", keep=["item"])
            .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))


class WindowTable:
    """Windows by length and rolling hash, to be sent to the tasks."""

    def __init__(self, rows: list):
        split = [r["window"].split() for r in rows]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
        self.factor = 0x9E3779B97F4A7C15
        while not self._fill(split, [r["items"] for r in rows]):
            self.factor = (self.factor * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1

    def _fill(self, split: list, items: list) -> bool:
        """Sort the windows by hash; False if two of them share one."""
        self.by_length = {}
        for n in sorted({len(words) for words in split}):
            own = [i for i, words in enumerate(split) if len(words) == n]
            words = np.array([[self.numbers[w] for w in split[i]] for i in own], np.int32)
            keys = np.zeros(len(own), np.uint64)
            for k in range(n):
                keys = keys * np.uint64(self.factor) + words[:, k].astype(np.uint64)
            order = np.argsort(keys)
            keys = keys[order]
            if (keys[1:] == keys[:-1]).any():
                return False
            self.by_length[n] = keys, words[order], [items[own[i]] for i in order]
        return True

    def search(self, codes: np.ndarray):
        """(start, length, items) of every window in a sequence of word numbers, 0 being any other word."""
        keys = np.zeros(len(codes), np.uint64)
        starts = np.arange(len(codes))
        for n in range(1, max(self.by_length, default=0) + 1):
            # Only places where n known words follow each other go on.
            starts = starts[:np.searchsorted(starts, len(codes) - n, "right")]
            known = codes[starts + n - 1] > 0
            starts = starts[known]
            keys = keys[:len(known)][known] * np.uint64(self.factor) + codes[starts + n - 1].astype(np.uint64)
            if n in self.by_length:
                wanted, words, items = self.by_length[n]
                place = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                for i in np.flatnonzero(wanted[place] == keys):
                    if (codes[starts[i]:starts[i] + n] == words[place[i]]).all():
                        yield int(starts[i]), n, items[place[i]]


def _scan(texts: list, table: WindowTable) -> list:
    """Number of words, merged spans of hit words, and items found, for each text."""
    number = table.numbers.get
    codes, sizes = [], []
    for t in texts:
        words = words_of(t)
        sizes.append(len(words))
        codes.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
        codes.append(np.zeros(1, np.int32))  # no window runs on into the next text
    starts = np.cumsum([0] + [n + 1 for n in sizes])
    spans, items = [[] for _ in texts], [set() for _ in texts]
    hits = sorted(table.search(np.concatenate(codes)), key=lambda h: h[0]) if codes else []
    for at, n, names in hits:
        i = int(np.searchsorted(starts, at, "right")) - 1
        at -= int(starts[i])
        items[i].update(names)
        if spans[i] and at <= spans[i][-1]["end"]:
            spans[i][-1]["end"] = max(spans[i][-1]["end"], at + n)
        else:
            spans[i].append({"start": at, "end": at + n})
    return [sizes, spans, [sorted(x) for x in items]]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                   keep: tuple = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and, for each text, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the runs of words that lie in an occurrence of a benchmark
    window (word numbers from 0, ``end`` exclusive), ``items`` the sorted ids of the
    items found. Null and empty texts have no words. Repeated rows are judged
    alike, and without a benchmark nothing is found.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    passes = max(1, -(-windows.count() // TABLE_WINDOWS))
    found = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        table = spark.sparkContext.broadcast(WindowTable(part.collect()))
        before = [c for c in found.columns if c != "text"]
        found = each_text(found, lambda texts, table=table: _scan(texts, table.value),
                          f"n{i} long, spans{i} array<struct<start:int,end:int>>, items{i} array<string>",
                          keep=(*before, "text") if i + 1 < passes else tuple(before))
        if passes > 1:
            found = stored(found, "benchmark-hits")  # one table at a time in a worker's memory
    found = found.withColumn("_spans", F.array_sort(F.flatten(F.array(*[f"spans{i}" for i in range(passes)]))))
    return found.select("row.*", F.col("n0").alias("n_words"), _merged("_spans").alias("spans"),
                        F.array_sort(F.array_distinct(F.flatten(F.array(*[f"items{i}" for i in range(passes)])))).alias("items"))


def _merged(spans: str):
    """Sorted spans, those that touch or overlap joined."""
    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(s))
                .when(s["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(s))))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.size(spans) < 2, F.col(spans)).otherwise(F.aggregate(spans, empty, add))


def hit_words(spans: str = "spans"):
    """Number of words in the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def decontaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", whole: bool = False) -> DataFrame:
    """``docs`` without the benchmark's passages, all columns kept.

    Each span is cut from its first to its last word; with ``whole``,
    documents that hold one are dropped instead.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = benchmark_hits(rows, benchmark, keep=("row",))
    if whole:
        return found.where(F.size("spans") == 0).select("row.*")

    def cut(t: str | None, spans: list) -> str | None:
        if t is None:
            return None
        places = [m.span() for m in _WORD.finditer(t)]
        edges = [0, *(x for s in spans for x in (places[s["start"]][0], places[s["end"] - 1][1])), len(t)]
        return "".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))

    own = F.col("row")[text]
    # Texts without a hit do not travel to the Python workers again.
    cleaned = F.udf(cut, "string", useArrow=True)(F.when(F.size("spans") > 0, own), F.col("spans"))
    return found.select("row", F.coalesce(cleaned, own).alias("text")).select(
        *[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
