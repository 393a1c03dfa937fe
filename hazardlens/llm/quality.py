"""Quality rules: how far a text's letters and common words lie from its language.

Two histograms describe a text: its characters by class, and its language's
most common words (each word a bin, all other words one bin). Each is compared
with the histogram of all texts of the same language by Jensen-Shannon
distance (base 2, so 0 to 1). Short texts have noisy histograms, so a minimum
length guards each comparison.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.texts import each_text, from_texts

#: Words of each language that have a bin of their own.
COMMON_WORDS = 24
#: Character classes by first UTF-8 byte; later bytes of a character belong to none.
CLASSES = ("blank", "lower", "upper", "digit", "sentence", "symbol", "control", "accented", "wide")
N_CLASSES = len(CLASSES)
MIN_CHARS, MIN_WORDS = 200, 60
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.23, 0.36
WINDOW = 8

_CLASS = np.full(256, N_CLASSES, np.uint8)
_CLASS[:32], _CLASS[127] = 6, 6
_CLASS[33:127] = 5
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[0xC2:0xE0], _CLASS[0xE0:0xF5] = 7, 8
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)], np.int64)
#: Tokens without a letter, such as table borders, are no common words.
_LETTER = re.compile(rb"[a-z\x80-\xFF]")
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


def _class_counts(by_byte: np.ndarray) -> np.ndarray:
    return np.bincount(_CLASS, weights=by_byte, minlength=N_CLASSES + 1)[:N_CLASSES]


def _word_counts(words: list, bins: dict) -> np.ndarray:
    common = np.bincount([bins[w] for w in words if w in bins], minlength=len(bins))
    return np.append(common, len(words) - common.sum()).astype(float)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """(character histogram, bins of common words, word histogram) of every language, counted over all texts.

    Texts without a language share the entry None. Words count with A-Z in
    lower case. Each language adds a few dozen numbers to the result, whatever
    the size of ``docs``.
    """
    def count(texts, langs):
        words, classes = {}, {}
        for t, name in zip(texts, langs):
            t = t or b""
            words.setdefault(name, Counter()).update(t.lower().split())
            classes[name] = classes.get(name, 0) + np.bincount(np.frombuffer(t, np.uint8), minlength=256)
        rows = [(name, i, None, int(n)) for name, by_byte in classes.items() for i, n in enumerate(_class_counts(by_byte))]
        rows += [(name, N_CLASSES, None, found.total()) for name, found in words.items()]
        rows += [(name, -1, w, n) for name, found in words.items() for w, n in found.items() if _LETTER.search(w)]
        return list(zip(*rows)) or [[]] * 4

    parts = from_texts(docs, count, "lang string, bin int, word binary, n long", keep=[lang], text=text)
    place = F.row_number().over(Window.partitionBy("lang", "bin").orderBy(F.desc("n"), "word"))
    sums: dict = {}
    for r in parts.groupBy("lang", "bin", "word").agg(F.sum("n").alias("n")).withColumn("place", place) \
            .where(F.col("place") <= COMMON_WORDS).orderBy("place").collect():
        classes, common = sums.setdefault(r["lang"], (np.zeros(N_CLASSES + 1), {}))
        if r["word"] is None:
            classes[r["bin"]] = r["n"]
        else:
            common[bytes(r["word"])] = r["n"]
    return {name: (h[:-1], {w: i for i, w in enumerate(common)}, np.array([*common.values(), h[-1] - sum(common.values())], float))
            for name, (h, common) in sums.items()}


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of two histograms; 0 if either is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    m = (p + q) / 2
    kl = lambda x: np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0]))
    return float(np.sqrt(max(0.0, (kl(p) + kl(q)) / 2)))


def repeated_words(words: list) -> int:
    """Words inside windows of eight words that occur twice or more, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        keys += codes[k:k + n] * _POWERS[k]
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    hit = np.flatnonzero(np.isin(keys, twice))
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def quality_rules(docs: DataFrame, references: dict | None = None, *, text: str = "text", lang: str = "lang",
                  keep: tuple = ("doc_id",), min_chars: int = MIN_CHARS, min_words: int = MIN_WORDS,
                  max_class_distance: float = MAX_CLASS_DISTANCE,
                  max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every text.

    A text fails the base rules with fewer than 20 words or with over 30 % of
    its words in repeated eight-word windows. It fails the distances if one
    exceeds its limit and the text is long enough for it. Null and empty texts
    have no words and fail. Texts without a language are compared with each
    other; a language that given ``references`` lack has no distances (0).
    Repeated rows are judged alike.
    """
    refs = language_references(docs, text, lang) if references is None else references

    def judge(pairs):
        rows = []
        for t, name in pairs:
            words = t.split()
            by_byte = np.bincount(np.frombuffer(t, np.uint8), minlength=256)
            lines = [x for x in t.split(b"\n") if x and not x.isspace()]
            classes = _class_counts(by_byte)
            far = [0.0, 0.0]
            if name in refs:
                usual_classes, bins, usual_words = refs[name]
                far = [js_distance(classes, usual_classes), js_distance(_word_counts(t.lower().split(), bins), usual_words)]
            repeats, chars = repeated_words(words), int(by_byte @ _STARTS)
            failed = len(words) < 20 or 100 * repeats > 30 * len(words)
            odd = chars >= min_chars and far[0] > max_class_distance \
                or len(words) >= min_words and far[1] > max_word_distance
            rows.append((len(words), chars - int(classes[0]), int(by_byte @ _SYMBOLS),
                         len(lines) - len(set(lines)), repeats, *far, failed, not failed and not odd))
        return list(zip(*rows)) or [[]] * 9

    # The language rides in front of the text, in hexadecimal digits, so one column carries both.
    known = F.coalesce(F.hex(F.col(lang).cast("string")), F.lit("-"))
    tagged = docs.select(*[F.col(c) for c in keep],
                         F.concat(known, F.lit("\n"), F.coalesce(F.col(text), F.lit(""))).alias("_tagged"))

    def columns_of(tagged_texts):
        parts = (x.partition(b"\n") for x in tagged_texts)
        return judge([(t, None if name == b"-" else bytes.fromhex(name.decode()).decode()) for name, _, t in parts])

    return each_text(tagged, columns_of,
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "class_distance double, word_distance double, base_failed boolean, kept boolean",
                     keep=keep, text="_tagged")
