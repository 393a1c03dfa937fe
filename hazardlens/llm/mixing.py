"""Mixing sources to target weights in fixed-length blocks of words.

Each source's texts, laid end to end, are cut into blocks of equal length:
BLOCK_WORDS, or a little less so that the last block is full too. A source
gets as many slots in the mix as its target needs; the slots fall to
output shards with multinomial counts. Slot i of a source takes the block that
a pseudorandom permutation of the source's blocks puts at place i. After one
pass over all blocks the next pass has another permutation.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.texts import each_text, stored
from hazardlens.operators.reports import with_place
from hazardlens.session import ship_package

WEIGHTS, SHARE, MOST_PASSES = (5, 2, 1), 1.5, 2
BLOCK_WORDS, SHARD_SLOTS, BUCKET_TEXTS, PART_SLOTS = 256, 4096, 5_000, 65_536
_WORD = re.compile(rb"[^ \t-\r]+")


def with_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """``sources`` (source_no from 1, size) with each source's ``target`` in words.

    Targets are ``share`` of all words by weight, none above ``most`` times its source's own. What a
    source cannot take goes to the others by weight: all that are not full get ``level`` words for each unit
    of their weight. Each round sums the sources up once and raises the level, until no further source is full.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    size = F.col("size").cast("double")
    full, level, known = most * size / weight, 0.0, -1
    wanted = share * float(sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    while True:
        above = full >= level
        r = sources.agg(F.sum(F.when(above, weight)), F.sum(F.when(~above, most * size)), F.count(F.when(~above, 1))).first()
        if not r[0] or r[2] == known:
            break
        level, known = (wanted - (r[1] or 0.0)) / r[0], r[2]
    return sources.withColumn("target", F.when(above, F.lit(level) * weight).otherwise(most * size))


def with_blocks(sources: DataFrame) -> DataFrame:
    """Words in a block, blocks, and slots in the mix of each source; one slot at least if it has a target."""
    words = F.ceil(F.col("size") / F.ceil(F.greatest("size", F.lit(1)) / BLOCK_WORDS))
    slots = F.greatest(F.lit(1), F.rint(F.col("target") * F.col("blocks") / F.greatest("size", F.lit(1)))).cast("long")
    return (sources.withColumn("block_words", F.greatest(words, F.lit(1)))
            .withColumn("blocks", F.ceil(F.col("size") / F.col("block_words")))
            .withColumn("slots", F.when((F.col("target") > 0) & (F.col("size") > 0), slots).otherwise(0)))


def permuted(i: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of range(n) at the places ``i``: a Feistel network, walked until inside."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), i.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - half))
        out[todo] = (left << np.uint64(half)) | right
        todo &= out >= n
    return out.astype(np.int64)


def shard_slots(slots: int, shards: int, low: int, high: int, seed: int):
    """(shard, first slot, slots) for the shards from ``low`` to before ``high`` that get any of a source's slots.

    The range of shards is halved again and again, and a binomial draw splits
    the slots each time, so parts of the shards can be drawn apart and agree.
    """
    open_ = [(0, shards, 0, slots)]
    while open_:
        a, b, first, n = open_.pop()
        if not n or b <= low or a >= high:
            continue
        if b - a == 1:
            yield a, first, n
            continue
        middle = (a + b) // 2
        left = int(np.random.default_rng([seed, a, b]).binomial(n, (middle - a) / (b - a)))
        open_ += [(middle, b, first + left, n - left), (a, middle, first, left)]


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                row: str | None = None, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The texts' sizes, and the mix as pieces of texts.

    Sizes: (row, doc_id, source, size, source_size, target), one row per text.
    Mix: (shard, place, source, slot, block, row, doc_id, first_word, n_words); the
    pieces of a source's slot make up its block, and ``place`` puts the slots of a shard in random
    order. Sources are weighed in the order of their names, null last. Null and blank texts have
    no words and no pieces. Repeated rows count as texts of their own; ``row`` names a column that tells
    them apart, by default they are numbered. Equal rows and ``seed`` give an equal mix, however the
    rows are dealt to files and tasks.
    """
    ship_package(docs.sparkSession)
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    named = docs.select(number.alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    sized = stored(each_text(named, lambda texts: [[len((t or b"").split()) for t in texts]], "size long",
                             keep=("row", "doc_id", "source", "digest")), "sizes")
    known = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("texts"))
    numbered = stored(with_place(known, [F.asc_nulls_last("source")], "source_no"), "sources")
    plan = stored(with_blocks(with_targets(numbered)), "source-plan").withColumnRenamed("size", "source_size")
    texts, slots = plan.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("slots"), F.lit(0))).first()
    sized = sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Place of each text in its source: within a bucket of texts, and after the buckets before.
    # Only the texts themselves decide; rows that are equal in id and text may change places.
    dealt = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(max(1, texts // BUCKET_TEXTS))))
    so_far = lambda by, *order: Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("source_no", "bucket").agg(F.sum("size").alias("n")) \
        .select("source_no", "bucket", F.coalesce(F.sum("n").over(so_far(["source_no"], "bucket")), F.lit(0)).alias("before"))
    in_bucket = so_far(["source_no", "bucket"], "doc_id", "digest", "row")
    laid = dealt.withColumn("at", F.coalesce(F.sum("size").over(in_bucket), F.lit(0))) \
        .join(before, ["source_no", "bucket"]).withColumn("at", F.col("at") + F.col("before")).where("size > 0")
    start = F.greatest("at", F.col("block") * F.col("block_words"))
    pieces = laid.withColumn("block", F.explode(F.expr("sequence(at div block_words, (at + size - 1) div block_words)"))) \
        .select("source_no", "source", "block", "row", "doc_id", (start - F.col("at")).alias("first_word"),
                (F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * F.col("block_words")) - start).alias("n_words"))

    shards = max(1, -(-slots // SHARD_SLOTS))

    def draw(batches):
        for batch in batches:
            for no, blocks, slots, part, parts in zip(*[c.to_pylist() for c in batch.columns]):
                own = list(shard_slots(slots, shards, shards * part // parts, shards * (part + 1) // parts, seed + 7919 * no))
                if not own:
                    continue
                at = np.arange(own[0][1], own[-1][1] + own[-1][2])
                taken = np.empty(len(at), np.int64)
                for turn in np.unique(at // blocks):
                    same = at // blocks == turn
                    taken[same] = permuted(at[same] % blocks, blocks, seed + 7919 * no + 104729 * int(turn))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([s for s, _, _ in own], [n for _, _, n in own]), pa.int64()), pa.array(at, pa.int64()),
                    pa.array(np.full(len(at), no), pa.int32()), pa.array(taken, pa.int64())],
                    names=["shard", "slot", "source_no", "block"])

    # A large source's shards are drawn in parts, so that no task holds all its slots.
    parts = F.least(F.ceil(F.col("slots") / PART_SLOTS), F.lit(shards))
    drawn = plan.where("slots > 0").withColumn("parts", parts) \
        .select("source_no", "blocks", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "parts") \
        .mapInArrow(draw, "shard long, slot long, source_no int, block long")
    mix = drawn.join(pieces, ["source_no", "block"]) \
        .select("shard", F.xxhash64(F.lit(seed), "source_no", "slot").alias("place"), "source", "slot", "block", "row", "doc_id",
                "first_word", "n_words")
    return sized.select("row", "doc_id", "source", "size", "source_size", "target"), mix


def words_taken(sizes: DataFrame, mix: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every text; repeats count each time."""
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def cut_text(text: bytes, pieces: list) -> list[bytes]:
    """The parts of ``text`` that (first_word, n_words) pieces name; neighbours join, repeats start anew."""
    passes: list[list] = []
    for first, n in sorted((p["first_word"], p["n_words"]) for p in pieces):
        for runs in passes:  # the first pass that has not come as far as this piece
            if runs[-1][1] <= first:
                break
        else:
            passes.append(runs := [[first, first]])
        if runs[-1][1] == first:
            runs[-1][1] = first + n
        else:
            runs.append([first, first + n])
    places = [m.span() for m in _WORD.finditer(text)]
    return [text if b - a == len(places) else text[places[a][0]:places[b - 1][1]] for runs in passes for a, b in runs]


def mixed_texts(docs: DataFrame, *, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them, each with the part of its text that it takes.

    A text that a pass takes whole comes back as it is. All columns stay, whatever their names. Rows without an
    id and repeated ones take part like any other; rows without words are in no mix and go.
    """
    ship_package(docs.sparkSession)
    # The rows are written once with a number, which stays the same if a task is run again.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    own = rows.select("row", *[F.col("doc")[c].alias(name) for c, name in ((doc_id, "doc_id"), (source, "source"), (text, "text"))])
    taken = mix_sources(own, row="row", seed=seed)[1].groupBy("row").agg(F.collect_list(F.struct("first_word", "n_words")).alias("pieces"))

    @F.udf("array<string>", useArrow=True)
    def parts(whole, pieces):
        return [p.decode() for p in cut_text(whole.encode(), pieces)]

    return rows.join(taken, "row").select("doc", F.explode(parts(F.col("doc")[text], "pieces")).alias("part")) \
        .select(*[F.col("part").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
