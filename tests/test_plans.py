"""Plan checks: Python workers only where Spark has no operator, column
pruning down to the Parquet scan, and no nested-loop joins."""

import datetime as dt

import pytest

from hazardlens.functions.text import strip_ws
from hazardlens.operators import roads
from hazardlens.plans import jobs
from hazardlens.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "FlatMapGroupsInPandas", "BatchEvalPython", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs._country_months, jobs.district_enrichment, jobs.road_model_risk,
    jobs._near_roads, jobs.district_heatmap, jobs._clean_months,
    jobs.route_stop_costs, jobs.catalog_preferred_resource,
])
def test_no_python_workers_in_jvm_jobs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_python_workers_where_expected(spark, sf0001):
    assert "FlatMapGroupsInPandas" in _plan(jobs.route_plan_greedy(spark, sf0001))
    assert "ArrowEvalPython" in _plan(roads.simplify_roads(read_table(spark, sf0001, "road_segments")))


def _scans(df, column: str) -> int:
    """Parquet scans that read ``column``."""
    return sum("FileScan parquet" in line and column in line for line in _plan(df).splitlines())


def test_road_jobs_measure_each_road_once(spark, sf0001):
    # One scan for the measures; the others feed the segments and the roads that lie inside a district.
    assert _scans(jobs.road_model_risk(spark, sf0001), "highway") == 3
    assert _scans(jobs.road_observed_risk(spark, sf0001), "highway") == 2


def test_grids_keep_their_sums(spark, sf0001):
    for job in (jobs.district_heatmap, jobs.region_event_pivot, jobs.region_fatality_ranking):
        assert "FileScan parquet" not in _plan(job(spark, sf0001))


def test_point_job_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.event_points(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    for unused in ("notes", "actor1", "source", "admin2"):
        assert unused not in read


def test_strip_handles_unicode_white_space(spark):
    # Made-up values padded with tab, no-break, ideographic and other spaces.
    rows = [("\t XES ",), ("　a b ",), ("\x1cz\x1f",), (None,), ("",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(strip_ws("v")).collect()]
    assert got == ["XES", "a b", "z", None, ""]
