"""Jobs that apply each corpus operator to the whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.decontamination import benchmark_hits, hit_words
from hazardlens.llm.filter_audit import failure_masks, interaction_audit
from hazardlens.llm.lattice_lm import lm_scores
from hazardlens.llm.licenses import license_scan
from hazardlens.llm.mixing import mix_sources, words_taken
from hazardlens.llm.pieces import decode_pieces, encode_pieces
from hazardlens.llm.pii import find_pii
from hazardlens.llm.quality import quality_rules
from hazardlens.llm.simhash import near_duplicates
from hazardlens.llm.source_divergence import source_divergence
from hazardlens.llm.texts import new_path, tokenizer_file
from hazardlens.llm.token_files import read_token_files, write_token_files
from hazardlens.llm.topk import top_k
from hazardlens.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances from the language, and the verdict for each document."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return words_taken(*mix_sources(read_table(spark, data_dir, "documents")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and tags in each document."""
    return license_scan(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and the text decoded from them."""
    path = tokenizer_file("piece_bpe_32k.model")
    coded = encode_pieces(read_table(spark, data_dir, "documents"), path)
    return decode_pieces(coded, path, keep=tuple(coded.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data and secrets in each document."""
    return find_pii(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list each document's place and checksum."""
    path = new_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of each document; a tenth of the ids is held out of training."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return lm_scores(read_table(spark, data_dir, "documents"), F.crc32(key) % 10 != 0,
                     tokenizer_file("piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order of the filters."""
    return interaction_audit(failure_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source lie from the other sources of its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items that they come from."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
