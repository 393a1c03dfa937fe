"""Corpus pipeline: from raw documents to encoded training text.

Each stage takes (spark, docs, data_dir) and returns what it kept, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.mixing import mixed_texts
from hazardlens.llm.pieces import encode_pieces
from hazardlens.llm.pii import redacted_texts
from hazardlens.llm.quality import quality_rules
from hazardlens.llm.simhash import near_duplicates
from hazardlens.llm.texts import stored, tokenizer_file
from hazardlens.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    whole = docs.select(F.struct("*").alias("_row"), "text", "lang")
    return quality_rules(whole, keep=("_row",)).where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and documents without an id."""
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return redacted_texts(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut documents so that each source has its share of the words. Rows without words go."""
    return mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each row of the mix."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
