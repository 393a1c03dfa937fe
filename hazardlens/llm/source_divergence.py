"""Source divergence audit: how the words of each source differ from those of the others.

One pass over the texts counts the terms of each language and source, and the
documents that hold them. Terms that enough documents of a language hold are kept,
and their shares are compared between all sources of the language. Everything is
whole-number arithmetic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.texts import PART_ROWS, stored
from hazardlens.session import ship_package

MIN_DOCS = 30
#: Added to every count, so that no term has a share of zero.
PRIOR = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Terms whose counts a task holds, for all its sources, before it hands them on.
VOCABULARY_TERMS = 1_000_000
#: Terms and sources of a block in which all pairs of sources are compared.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 128

#: A-Z in lower case; all that is neither letter nor beyond ASCII becomes a blank.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _part_counts(texts: list, langs: list, sources: list) -> pa.Table:
    """(lang, source, term, n, docs) of some texts: occurrences of each term, and texts that hold it."""
    joined, sizes = [], []
    for t in texts:
        words = t.translate(_NORMAL).split()
        joined += [b" ".join(words), b" "] if words else []
        sizes.append(len(words))
    # Each term keeps the blank after it, so that one buffer holds them all without a gap.
    data = b"".join(joined)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    coded = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)).dictionary_encode()
    terms = max(1, len(coded.dictionary))
    in_text, n = np.unique(np.repeat(np.arange(len(texts)), sizes) * terms + coded.indices.to_numpy(), return_counts=True)
    groups = {}
    group = np.array([groups.setdefault(key, len(groups)) for key in zip(langs, sources)], np.int64)
    key = group[in_text // terms] * terms + in_text % terms
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    found = key[order][starts]
    names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(found // terms)) for i in (0, 1)]
    return pa.table({"lang": names[0], "source": names[1], "term": coded.dictionary.take(pa.array(found % terms)).cast(pa.string()),
                     "n": np.add.reduceat(n[order], starts) if len(starts) else n,
                     "docs": np.diff(np.append(starts, len(order)))})


def _task_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) with a few rows for each term of a source, to be added up."""
    ship_package(docs.sparkSession)
    keys = ["lang", "source", "term"]

    def added(parts):
        whole = pa.concat_tables(parts)
        if len(parts) > 1:
            whole = whole.group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")]).rename_columns([*keys, "n", "docs"])
        return whole.to_batches(max_chunksize=100_000)

    def run(batches):
        held = []
        for part in (b.slice(at, PART_ROWS) for b in batches for at in range(0, len(b), PART_ROWS)):
            held.append(_part_counts(*[c.to_pylist() for c in part.columns]))
            if sum(map(len, held)) > VOCABULARY_TERMS:
                yield from added(held)
                held = []
        if held:
            yield from added(held)

    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return (named.withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(run, "lang string, source string, term string, n long, docs long"))


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, source, place, term, n): occurrences of each kept term, absent ones left out. ``place`` numbers the terms.

    A term is kept in a language if at least ``min_docs`` of its documents hold it.
    """
    of_term = Window.partitionBy("lang", "term")
    return (_task_counts(docs).repartition("lang", "term").withColumn("place", F.monotonically_increasing_id())
            .withColumn("place", F.min("place").over(of_term)).withColumn("docs", F.sum("docs").over(of_term))
            .where(F.col("docs") >= min_docs)
            .groupBy("lang", "source", "place", "term").agg(F.sum("n").alias("n"))
            .withColumn("term", F.rtrim("term")))


def _share(n: str, total: str, terms: str):
    """1 + floor(SCALE * (n + PRIOR) / (total + PRIOR * terms)), exactly."""
    return F.expr(f"1L + (CAST({SCALE} AS DECIMAL(10,0)) * (CAST({n} AS DECIMAL(20,0)) + {PRIOR}) "
                  f"div nullif(CAST({total} AS DECIMAL(20,0)) + {PRIOR} * {terms}, 0))")


def pair_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, a, b, sum, seen) for sources numbered a < b of a language.

    ``sum`` adds up how far their shares differ over ``seen`` terms; all other terms
    occur in neither. ``shares`` has (lang, a, place, p). ``sources`` has (lang, a, p0,
    chunks, blocks): the share of a term that the source lacks, and into how many parts the
    language's terms and sources are dealt.
    """
    ship_package(shares.sparkSession)
    dealt = sources.select("lang", "a", "chunks", "blocks")
    # A term that no source has stands for the absent ones, so that every source is in every chunk.
    absent = sources.where("chunks > 0").select(
        "lang", "a", F.lit(-1).cast("long").alias("place"), F.col("p0").alias("p"), "blocks",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    placed = (shares.join(dealt, ["lang", "a"])
              .select("lang", "a", "place", "p", "blocks", F.pmod("place", "chunks").alias("chunk")).union(absent))
    block = F.floor(F.col("a") / BLOCK_SOURCES)
    placed = (placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least(block, "other")).withColumn("high", F.greatest(block, "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names, row = np.unique(rows["a"].to_numpy(), return_inverse=True)
        terms, column = np.unique(rows["place"].to_numpy(), return_inverse=True)
        table = np.zeros((len(names), len(terms)), np.int64)
        table[row, column] = rows["p"].to_numpy()
        table = np.where(table > 0, table, table[:, :1])  # shares are never zero; place -1 comes first
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        parts = [[], [], []]
        for i in np.flatnonzero(names // BLOCK_SOURCES == low):
            j = np.flatnonzero((names > names[i]) & (names // BLOCK_SOURCES == high))
            for part, values in zip(parts, (np.full(len(j), names[i]), names[j], np.abs(table[j] - table[i]).sum(axis=1))):
                part.append(values)
        a, b, far = map(np.concatenate, parts)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "a": a, "b": b, "sum": far, "seen": len(terms)})

    return (placed.groupBy("lang", "chunk", "low", "high")
            .applyInPandas(compare, "lang string, a long, b long, sum long, seen long")
            .groupBy("lang", "a", "b").agg(F.sum("sum").alias("sum"), F.sum("seen").alias("seen")))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How every source of a language differs from each other one, and by which terms from the language.

    Rows (lang, source, part, item, value, rank). Part ``pair``: ``item`` is another
    source of the language, ``value`` the sum over all kept terms of the difference of their
    shares, in billionths. Part ``term``: the ``top_terms`` terms whose share in the source
    exceeds that in the language most. Ties go to the smaller name.

    Null texts, languages and sources count as empty ones. A source without a kept
    term is compared like any other, and a language without one has distances of 0.
    Repeated rows count each time.
    """
    counts = stored(term_counts(docs, min_docs), "term-counts")
    of_lang = counts.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"))
    langs = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    every = Window.partitionBy("lang")
    sources = stored(
        named.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
        .withColumn("a", F.row_number().over(every.orderBy("source")).cast("long") - 1)
        .withColumn("blocks", F.ceil((F.max("a").over(every) + 1) / BLOCK_SOURCES))
        .withColumn("chunks", F.ceil(F.col("terms") / BLOCK_TERMS))
        .withColumn("p0", F.coalesce(_share("0", "total", "terms"), F.lit(0))), "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.join(of_lang, ["lang", "place"])
             .withColumn("value", F.col("p") - _share("lang_n", "lang_total", "terms")).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))

    one = sources.select("lang", "a", F.col("source").alias("name_a"), F.col("p0").alias("p0_a"), "terms")
    two = sources.select("lang", F.col("a").alias("b"), F.col("source").alias("name_b"), F.col("p0").alias("p0_b"))
    distance = F.col("sum") + (F.col("terms") - F.col("seen")) * F.abs(F.col("p0_a") - F.col("p0_b"))
    pairs = (one.join(two, "lang").where("a < b")
             .join(pair_distances(shares.select("lang", "a", "place", "p"), sources), ["lang", "a", "b"], "left")
             .withColumn("value", F.coalesce(distance, F.lit(0)).cast("long"))
             .select("lang", F.lit("pair").alias("part"), "value", F.inline(F.array(
                 F.struct(F.col("name_a").alias("source"), F.col("name_b").alias("item")),
                 F.struct(F.col("name_b").alias("source"), F.col("name_a").alias("item")))))
             .select("lang", "source", "part", "item", "value").withColumn("rank", F.row_number().over(by_value)))
    return pairs.union(terms)
