"""The corpus pipeline's stages on rows without an id, repeated rows, and clashing column names."""

import corpus_pipeline
from pyspark.sql import functions as F

from hazardlens.llm.texts import stored

from .odd_texts import TEXTS, documents

NAMES = {"kept": "_clean", "size": "row", "fingerprint": "_pieces"}


def test_stages_keep_odd_rows(spark):
    prose = TEXTS[-2][:3000]
    docs = documents(spark, [*TEXTS, prose + " mail a@b.example.org"]).withColumnsRenamed(NAMES)
    unnamed = docs.where(F.col("text").startswith(prose)).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.union(unnamed).union(docs.limit(30))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, ""), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
            assert docs.where("doc_id is null").count() > 0, name
    assert docs.count() > 0


def test_stages_on_an_empty_table(spark):
    docs = documents(spark).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
