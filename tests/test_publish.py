import json
import os

import pytest

from hazardlens.functions.schema import validate_table_name
from hazardlens.plans import jobs
from hazardlens.session import job_dir
from hazardlens.sinks.store import TableStore
from hazardlens.tables import read_table


def test_good_table_names():
    assert validate_table_name("analytics.country_monthly") == "analytics.country_monthly"


def _exported(spark, data_dir, job):
    """The file folder of a job's last export."""
    base = f"{job_dir(spark, job, data_dir)}/exports"
    last = f"{base}/{max(os.listdir(base))}"
    return f"{last}/{os.listdir(last)[0]}"


@pytest.mark.parametrize("job", [jobs.dashboard_slice, jobs.event_pull_selection, jobs.national_series_tidy])
def test_csv_exports_hold_the_returned_rows(spark, sf0001, job):
    rows = job(spark, sf0001)
    back = (spark.read.schema(rows.schema).option("header", True).option("escape", '"').option("multiLine", True)
            .csv(_exported(spark, sf0001, job.__name__)))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect())) != []


def test_layer_files_hold_all_features(spark, sf0001):
    roads = jobs.road_geojson_export(spark, sf0001)
    lines = [r[0] for r in spark.read.text(_exported(spark, sf0001, "road_geojson_export")).collect()]
    assert sorted(lines) == sorted(r["feature"] for r in roads.collect())
    routes = jobs.route_layer_export(spark, sf0001).collect()
    features = [json.loads(r[0]) for r in spark.read.text(_exported(spark, sf0001, "route_layer_export")).collect()]
    lines = {f["properties"]["route_id"]: f for f in features if f["geometry"]["type"] == "LineString"}
    assert set(lines) == {r["route_id"] for r in routes}
    for r in routes:
        assert lines[r["route_id"]]["geometry"]["coordinates"] == [list(p) for p in r["path"]]
        stops = {f["properties"]["label"]: f["geometry"]["coordinates"] for f in features
                 if f["geometry"]["type"] == "Point" and f["properties"]["route_id"] == r["route_id"]}
        assert stops == {str(i): list(p) for i, p in enumerate(r["path"])}


def test_published_tables_have_their_companions(spark, sf0001):
    n_roads = read_table(spark, sf0001, "road_segments").count()
    for job, other, expected in (
            (jobs.road_layer_normalise, "quarantine", lambda n: n_roads - n),
            (jobs.district_boundary_check, "district_boundaries", lambda n: n),
            (jobs.feed_response_ingest, "report", lambda n: jobs.feed_response_report(spark, sf0001).count()),
            (jobs.staging_retention, "clean", lambda n: jobs.monthly_clean_promote(spark, sf0001).count())):
        rows = job(spark, sf0001)
        store = TableStore(spark, job_dir(spark, job.__name__, sf0001))
        assert store.read("published", job.__name__).count() == rows.count() > 0
        assert store.read("published", other).count() == expected(rows.count())


def test_refreshed_layers_are_published(spark, sf0001):
    counts = {r["layer"]: r["rows"] for r in jobs.derived_layers_refresh(spark, sf0001).collect()}
    assert counts["enriched_events"] >= jobs.current_events(spark, sf0001).count()
    assert counts["simplified_roads"] == jobs.road_layer_normalise(spark, sf0001).count()
    assert counts["events_near_primary_roads"] == jobs.events_near_primary_roads(spark, sf0001).count()
