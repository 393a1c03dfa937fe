"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

Fingerprints within ``max_bits`` of each other agree on all but that many of
their bit blocks, so any such pair shares a bucket under some choice of
blocks. Within a bucket, the Hamming distances of every fingerprint to fixed
reference fingerprints are tabled first. By the triangle inequality no
coordinate of a close pair differs by more than ``max_bits``, which discards
nearly all pairs; the rest are compared bit by bit. Buckets return a spanning
forest of their links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.components import connected_components
from hazardlens.llm.texts import each_text, stored
from hazardlens.session import ship_package

REFERENCES = np.random.default_rng(7).integers(0, 1 << 64, 24, np.uint64)
BUCKET_ROWS, SLICE_ROWS = 64, 2048


def simhash(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """Fingerprint of a text's word shingles: a bit is set if over half of their XXH64 values have it.

    A-Z count as lower case. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    digest = xxhash.xxh64_intdigest
    codes = np.array([digest(line[a:b], seed) for a, b in
                      zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(codes), 4096):
        part = codes[at:at + 4096]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(codes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, *, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """``fingerprint`` of every text as a signed long."""
    def columns_of(texts):
        return [np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return each_text(docs, columns_of, "fingerprint long", keep=keep, text=text)


def block_masks(n_rows: int, max_bits: int) -> list[int]:
    """Bit masks of all choices of blocks that a close pair may agree on.

    More fingerprints take more blocks, which keeps the mean bucket at
    ``BUCKET_ROWS`` rows or fewer as far as 64 bits allow.
    """
    blocks = max_bits + 1
    while n_rows >> int(64 * (blocks - max_bits) / blocks) > BUCKET_ROWS and blocks < 2 * max_bits + 2:
        blocks += 1
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def forest(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect what chains of close pairs connect, one fewer than members for each group."""
    table = np.bitwise_count(codes[:, None] ^ REFERENCES).astype(np.int16)
    if len(codes) <= 96:
        near = (np.abs(table[:, None] - table[None]).max(2) <= max_bits) & ~np.eye(len(codes), dtype=bool)
        i, j = np.nonzero(near)
        if not np.any(np.bitwise_count(codes[i] ^ codes[j]) <= max_bits):
            return []
    links, rest = [], np.arange(len(codes))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            maybe = np.flatnonzero(np.abs(table[rest, 0] - table[i, 0]) <= max_bits)
            maybe = maybe[np.abs(table[rest[maybe]] - table[i]).max(1, initial=0) <= max_bits]
            close = maybe[np.bitwise_count(codes[rest[maybe]] ^ codes[i]) <= max_bits]
            found = rest[close].tolist()
            links += [(i, j) for j in found]
            reached += found
            rest = np.delete(rest, close)
    return links


def close_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between nodes (node, fingerprint) that connect all within ``max_bits`` of each other."""
    ship_package(nodes.sparkSession)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits"))
            for i, m in enumerate(block_masks(nodes.count(), max_bits))]
    rows = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("k")).select("node", "fingerprint", "k.*")
    # A bucket over SLICE_ROWS is cut into slices; every pair of its slices meets in a bucket of its own.
    large = rows.groupBy("choice", "bits").count().where(F.col("count") > SLICE_ROWS)
    part, parts = F.col("part"), F.col("parts")
    rows = rows.join(large, ["choice", "bits"], "left") \
        .withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / SLICE_ROWS).cast("int")) \
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select("choice", "bits", F.least(part, "other").alias("low"), F.greatest(part, "other").alias("high"),
                "node", "fingerprint")
    buckets = rows.repartition("choice", "bits", "low", "high") \
        .sortWithinPartitions("choice", "bits", "low", "high", "node")

    def links_of(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            held = yield from cut(table, last=False)
        if held is not None:
            yield from cut(held, last=True)

    def cut(table, last):
        """Links of the whole buckets in ``table``; returns the rows of the last one, which may go on."""
        keys = np.stack([table.column(i).to_numpy() for i in range(4)])
        edges = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], 0)) + 1
        edges = [0, *edges.tolist(), *[table.num_rows] * last]
        node, code = table.column(4).to_numpy(), table.column(5).to_numpy().view(np.uint64)
        a, b = [], []
        for start, stop in zip(edges, edges[1:]):
            if stop - start > 1:
                for i, j in forest(code[start:stop], max_bits):
                    a.append(node[start + i])
                    b.append(node[start + j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        return None if last else table.slice(edges[-1])

    return buckets.mapInArrow(links_of, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    The component is the smallest ``doc_id`` that chains of close fingerprints
    reach. Null, empty and blank texts have fingerprint 0 and are linked like
    others. Rows with a null ``doc_id`` get the component of their fingerprint,
    which is null if no numbered row shares it.
    """
    coded = stored(fingerprints(docs, shingle_words, text=text, keep=(doc_id,)).withColumnRenamed(doc_id, "doc_id"),
                   "fingerprints")
    nodes = stored(coded.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("node")), "nodes")
    found = connected_components(close_links(nodes.where("node is not null"), max_bits))
    groups = nodes.join(found, "node", "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return coded.join(groups, "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
