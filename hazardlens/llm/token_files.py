"""Token-ID files: Simple-8b word-aligned coding with block offsets.

Each 64-bit word holds a 4-bit selector and as many ids of equal width as fit
in the other 60 bits. Ids of over 60 bits are escapes: their words hold a
place in a list of raw values behind the packed words. A file row is one block
of whole documents, with the offsets that let a reader decode it at once and
find each document in it.
"""

from __future__ import annotations

import functools
import string
import zlib
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hazardlens.llm.texts import PART_ROWS
from hazardlens.session import ship_package

#: Ids in a word, by selector, and the width of each; selector 14 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14
BLOCK_IDS = 1 << 18
CACHE_WORDS = 900_000
LONG_WORD = 100
PUNCTUATION = string.punctuation.encode()
_LOWER = np.uint64((1 << 60) - 1)
_NARROWEST = np.array([np.searchsorted(WIDTHS[:ESCAPE], bits) for bits in range(66)], np.uint8)


def encode(ids: np.ndarray) -> bytes:
    """Pack unsigned integers of up to 64 bits, each word taking as many as it can."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    # The narrowest selector for each id, by its number of bits.
    need = _NARROWEST[np.frexp(ids.astype(np.float64))[1]]
    raw = np.flatnonzero(need == ESCAPE)
    values = ids.copy()
    values[raw] = np.arange(len(raw), dtype=np.uint64)
    best, widest = need.copy(), {1: need}  # widest[k][i]: the greatest need among k ids from i on
    for k in (2, 4, 8, 16, 32):
        half = widest[k // 2]
        widest[k] = np.maximum(half[:-(k // 2)], half[k // 2:])
    for s in range(ESCAPE - 1, -1, -1):  # of the selectors whose next ids all fit, the first wins
        count = int(COUNTS[s])
        if count <= n:
            part = widest[1 << (count.bit_length() - 1)]
            most = np.maximum(part[:n - count + 1], part[len(part) - (n - count + 1):])
            np.copyto(best[:n - count + 1], s, where=most <= s)
    steps, starts, i = COUNTS[best].tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, np.int64)
    selectors = best[starts] if n else best
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        at = np.flatnonzero(selectors == s)
        first = starts[at]
        for k in range(int(COUNTS[s])):
            words[at] |= values[first + k] << np.uint64(k * int(WIDTHS[s]))
    head = np.array([n, len(words), len(raw)], np.uint64)
    return np.concatenate([head, words, ids[raw]]).astype("<u8").tobytes()


def decode(block: bytes) -> np.ndarray:
    """The integers of ``encode``, all words of a selector at once."""
    data = np.frombuffer(block, "<u8")
    n, n_words = int(data[0]), int(data[1])
    words, raw = data[3:3 + n_words], data[3 + n_words:]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    out = np.empty(n, np.uint64)
    for s in np.unique(selectors):
        at, width = selectors == s, int(WIDTHS[s])
        body, first = words[at] & _LOWER, starts[at]
        if s == ESCAPE:
            out[first] = raw[body.astype(np.int64)]
            continue
        for k in range(int(COUNTS[s])):
            out[first + k] = (body >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out


class WordIds(dict):
    """Token ids by word as little-endian 32-bit bytes, for tokenizers that drop blanks.

    Unknown words of a batch are encoded together: those of letters alone in
    one text, cut where a token ends a word. Punctuation that closes a word of
    letters is encoded apart from it, as the tokenizer splits there too.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.long: list[bytes] = []
        self[b""] = b""
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        known = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(known.values()) + 1, bool)
        self.ends[[i for token, i in known.items() if token.endswith("</w>")]] = True
        # Small ASCII letters stay as they are, so blanks are all there is to split at.
        self.plain = Tokenizer.from_str(vocabulary)
        self.plain.normalizer, self.plain.pre_tokenizer = None, WhitespaceSplit()

    def ids(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Make sure that every word is here; long ones stay until the next call only."""
        if len(self) > CACHE_WORDS:
            self.clear()
            self[b""] = b""
        for w in self.long:
            self.pop(w, None)
        new = list(filterfalse(self.__contains__, words))
        self.long = [w for w in new if len(w) > LONG_WORD]
        plain = [w for w in new if w.isalpha()]  # for bytes, that is ASCII letters
        others, closed, cores = set(), [], set()
        for w in new:
            if not w.isalpha():
                core = w.rstrip(PUNCTUATION)
                if core != w and (core.isalpha() or core.decode().isalpha()):
                    closed.append((w, core, w[len(core):]))
                    cores.add(core)
                else:
                    others.add(w)
        others.update(tail for tail in {tail for _, _, tail in closed} if tail not in self)
        cores = set(filterfalse(self.__contains__, cores)).difference(plain)
        plain += [w for w in cores if w.isalpha()]
        others.update(w for w in cores if not w.isalpha())
        self._encode_together(self.plain, plain)
        self._encode_together(self.tokenizer, [w for w in others if w.decode().isalpha()])
        for w in others:
            if w not in self:
                self[w] = self.ids(w)
        for w, core, tail in closed:
            self[w] = self[core] + self[tail]

    def _encode_together(self, tokenizer: Tokenizer, words: list[bytes]) -> None:
        """Add words of letters, encoded as one text, or one by one if it has other word ends than they."""
        ids = np.array(tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(stops) == len(words):
            self.update(zip(words, map(ids.tobytes().__getitem__, map(slice, [0, *stops], stops))))
        else:
            self.update((w, self.ids(w)) for w in words)

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text. Letter case matters in special strings, so texts with such go to the tokenizer whole."""
        out = []
        for at in range(0, len(texts), PART_ROWS):
            part = pc.fill_null(texts.slice(at, PART_ROWS).cast(pa.string()), "")
            special = np.zeros(len(part), bool)
            for s in self.specials:
                special |= pc.match_substring(part, s[:2]).to_numpy(zero_copy_only=False)
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pa.array(special), "", part)))
            # Each word is looked up once for all texts of the part; blanks at a text's ends make empty words.
            coded = split.flatten().cast(pa.binary()).dictionary_encode()
            words = coded.dictionary.to_pylist()
            self.learn(words)
            ids = pa.array(map(self.__getitem__, words), pa.large_binary()).take(coded.indices)
            _, places, data = ids.buffers()
            ends = split.offsets.to_numpy() - split.offsets[0].as_py()
            places = np.frombuffer(places, np.int64, len(ids) + 1)[ends].tolist()
            data = memoryview(data or b"")
            out += [self.ids(part[i].as_py().encode()) if special[i] else bytes(data[a:b])
                    for i, (a, b) in enumerate(zip(places, places[1:]))]
        return out


@functools.lru_cache(maxsize=2)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, *, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id``, and write blocks to ``path`` in ascending ``doc_id`` order.

    For tokenizers that lower-case texts and drop blanks. Shards follow each
    other in id order, and blocks within a shard carry their first id's
    position there. Null and empty texts have the end id alone; null document
    ids come first; equal ones stay next to each other.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = f.read()
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .withColumn("shard", F.spark_partition_id())
    key = source.schema[0].dataType
    out = StructType([StructField("shard", ordered.schema["shard"].dataType)]) \
        .add("start", LongType()).add("doc_ids", ArrayType(key)).add("ends", ArrayType(LongType())) \
        .add("block", BinaryType())

    def run(batches):
        of_texts, start = _word_ids(vocabulary).of_texts, 0
        for batch in batches:
            ids, texts, shard = batch.column(0), of_texts(batch.column(1)), batch.column(2)[0].as_py() if len(batch) else 0
            first, parts, size = 0, [], 0
            for i in range(len(batch)):
                parts.append(texts[i] + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS or i == len(batch) - 1:
                    ends = np.cumsum([len(p) // 4 for p in parts])
                    block = encode(np.frombuffer(b"".join(parts), "<u4"))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([shard], pa.int32()), pa.array([start], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, i + 1 - first], pa.int32()), ids.slice(first, i + 1 - first)),
                        pa.array([ends.tolist()], pa.list_(pa.int64())), pa.array([block], pa.binary())], names=out.names)
                    start, first, parts, size = start + size, i + 1, [], 0

    ordered.mapInArrow(run, out).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: its id, the number of ids before it, its own number, and their CRC-32."""
    files = spark.read.parquet(path)
    key = files.schema["doc_ids"].dataType.elementType
    # One number for each shard: there are as many as shuffle partitions.
    sizes = files.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n")).orderBy("shard").collect()
    before, total = {}, 0
    for r in sizes:
        before[r["shard"]], total = total, total + r["n"]
    out = StructType([StructField("doc_id", key)])
    for name in ("start", "n_tokens", "ids_crc32"):
        out = out.add(name, LongType())

    def run(batches):
        for batch in batches:
            shards, starts, ends, blocks = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
            for i, (shard, start, stops, block) in enumerate(zip(shards, starts, ends, blocks)):
                ids = decode(block).astype("<u4")
                stops = np.array(stops)
                begins = np.concatenate([[0], stops[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, stops)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(2).slice(i, 1).flatten(), pa.array(begins + start + before[shard], pa.int64()),
                    pa.array(stops - begins, pa.int64()), pa.array(sums, pa.int64())], names=out.names)

    return files.select("shard", "start", "doc_ids", "ends", "block").mapInArrow(run, out)
