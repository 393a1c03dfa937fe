"""Filter interaction audit: what each filter removes in every order of the filters.

A document's outcome depends only on which filters it fails, its mask. Each
mask has one big integer with a field for every step of every order, 1 where
that step removes such documents. The integers of a part's documents are
added up, and the fields of the sum are the removals of all 600 steps. A field
has 64 bits, so that no count of rows can run into the next one.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.texts import each_text
from hazardlens.session import ship_package

#: A: short, B: few distinct words, C: many capitals, D: symbols, E: copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
FIELD_BYTES = 8
MIN_WORDS = 200
#: An id that comes after all others, for rows without one.
LAST_ID = (1 << 63) - 1

_CAPITALS = bytes(range(65, 91))
_LATER_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def wide_counters() -> list[int]:
    """For every mask, the integer whose fields tell at which step of each order the document goes."""
    wide = []
    for mask in range(1 << len(FILTERS)):
        failed = mask >> STEPS & 1
        removed = (failed == 1) & (np.cumsum(failed, axis=1) == 1)
        wide.append(int.from_bytes(removed.astype("<u8").tobytes(), "little"))
    return wide


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of wide counters: removals by order and step."""
    return np.frombuffer(total.to_bytes(FIELD_BYTES * STEPS.size, "little"), "<u8").astype(np.int64).reshape(STEPS.shape)


def _own_filters(texts: list) -> list:
    """Bits of the filters that look at one text alone, and a digest that tells equal texts."""
    masks, digests = [], []
    for t in texts:
        t = t or b""
        words = t.split()
        capitals = len(t) - len(t.translate(None, _CAPITALS))
        masks.append((len(words) < MIN_WORDS)
                     | (100 * len(set(words)) < 50 * len(words)) << 1
                     | (100 * capitals > 2 * len(t.translate(None, _LATER_BYTES))) << 2
                     | any(s in t for s in _SYMBOLS) << 3)
        digests.append(hashlib.sha256(t).digest())
    return [masks, digests]


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic, n): documents of each source by the filters that they fail and their labels.

    A null text is empty and a null source an empty name. Filter E fails for
    all rows whose text occurs under a smaller ``doc_id``; rows without an id
    come last and are no copies of each other. Repeated rows count each time.
    A document is good or toxic if any of its labels says so.
    """
    named = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.coalesce("source", F.lit("")).alias("part"), "text")
    own = each_text(named, _own_filters, "mask int, digest binary", keep=("doc", "part"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("doc")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kinds = ["part", "mask", "good", "toxic"]
    rows = (own.join(known, "doc", "left").na.fill(False, ["good", "toxic"])
            .groupBy("doc", "digest", *kinds).agg(F.count("*").alias("n")))
    # Equal texts are summed before they meet, so a text with very many copies is a few rows.
    texts = rows.groupBy("digest", *kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc", "n")).alias("first"))
    earliest = F.min(F.col("first.doc")).over(Window.partitionBy("digest"))
    kept = F.when(F.col("first.doc") == earliest, F.col("first.n")).otherwise(0)
    copy = 1 << FILTERS.index("E")
    split = texts.withColumn("kept", kept).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct("mask", F.col("kept").alias("n")),
            F.struct(F.col("mask").bitwiseOR(F.lit(copy)).alias("mask"), (F.col("n") - F.col("kept")).alias("n")))))
    return split.where("n > 0").groupBy(*kinds).agg(F.sum("n").alias("n"))


AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def interaction_audit(masks: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``failure_masks``.

    A part has at most 128 rows to add, however many documents it holds.
    """
    ship_package(masks.sparkSession)
    wide = wide_counters()

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        sums = [0, 0, 0]
        for mask, good, toxic, n in zip(rows["mask"], rows["good"], rows["toxic"], rows["n"]):
            for i, counts in enumerate((True, good, toxic)):
                if counts:
                    sums[i] += int(n) * wide[mask]
        removed, good_lost, toxic_lost = map(unpacked, sums)
        number = range(len(FILTERS))
        failed = np.array([removed[STEPS[:, 0] == f, 0][0] for f in number])
        alone = np.array([removed[STEPS[:, -1] == f, -1][0] for f in number])
        shapley = np.array([removed[STEPS == f].sum() for f in number])
        columns = {"kept": rows["n"].sum() - np.cumsum(removed, axis=1), "removed": removed,
                   "redundant": failed[STEPS] - removed, "unique_fails": alone[STEPS],
                   "good_lost": good_lost, "toxic_lost": toxic_lost, "shapley": shapley[STEPS]}
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)),
                             "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
                             **{name: values.ravel() for name, values in columns.items()}})

    return masks.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)
