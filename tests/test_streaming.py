import os

import pytest
from pyspark.sql import functions as F
from hazardlens.plans import jobs
from hazardlens.sinks import store as store_module
from hazardlens.sinks.store import ConcurrentCommitError, TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_commit_is_all_or_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit("g", replace={"a": spark.range(3), "b": spark.range(2)})
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).alias("id"))
    try:
        store.commit("g", replace={"a": spark.range(10), "b": bad})
    except Exception:
        pass
    assert store.read("g", "a").count() == 3 and store.read("g", "b").count() == 2
    store.commit("g", replace={"a": spark.range(0)})
    assert store.read("g", "a").count() == 0 and store.read("g", "a").columns == ["id"]


def test_overlapping_commit_is_refused(spark, scratch_dir, monkeypatch):
    ours, theirs = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    ours.commit("g", replace={"a": spark.range(3)})
    new_version = store_module.new_version

    def while_theirs_commits():
        monkeypatch.setattr(store_module, "new_version", new_version)
        version = new_version()
        theirs.commit("g", append={"a": spark.range(4)})
        return version

    monkeypatch.setattr(store_module, "new_version", while_theirs_commits)
    with pytest.raises(ConcurrentCommitError):
        ours.commit("g", append={"a": spark.range(5)})
    assert ours.read("g", "a").count() == 7
    ours.commit("g", append={"a": spark.range(5)})
    assert ours.read("g", "a").count() == 12


def test_registered_stream_resumes(spark, sf0001):
    from hazardlens.plans import jobs
    first = jobs.feed_stream_upsert(spark, sf0001).collect()
    assert sorted(map(repr, jobs.feed_stream_upsert(spark, sf0001).collect())) == sorted(map(repr, first))
