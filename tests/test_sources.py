import datetime as dt
import json

import pytest

from hazardlens.operators import feed
from hazardlens.plans import jobs
from hazardlens.sinks import exports
from hazardlens.sources import catalog, feed_responses, files


def test_events_without_an_id_give_monthly_totals(spark, scratch_dir):
    """Three days of each month; the file has a column that no job knows."""
    path = f"{scratch_dir}/landed.csv"
    with open(path, "w") as f:
        print("event_date,severity,iso", file=f)
        for month in range(1, 13):
            for day in (3, 11, 27):
                print(f"2021-{month:02}-{day:02},{day * month},XHS", file=f)
    totals = feed.monthly_rollup(feed.clean_events(files.read_event_csv(spark, path))).collect()
    assert sorted((r.month, r.events, r.fatalities) for r in totals) == [(m, 3, 0) for m in range(1, 13)]


def test_unusable_event_csv(spark, scratch_dir):
    path = f"{scratch_dir}/no_dates.csv"
    with open(path, "w") as f:
        print("severity\n4", file=f)
    with pytest.raises(ValueError, match="event_date, iso"):
        files.read_event_csv(spark, path)
    with pytest.raises(FileNotFoundError):
        files.read_event_csv(spark, f"{scratch_dir}/absent.csv")


@pytest.mark.parametrize("written", ["1.50", "1e3", "12345678901234567890", "-0", "true", "null", '"a b"', "[1.0]"])
def test_feed_values_stay_as_written(spark, written):
    body = '\n {"success": true, "data": [{"latitude": %s}]} ' % written
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 200, body), (2, dt.datetime(2024, 1, 1), 200, body + "x")],
                                 "response_id long, requested_at timestamp, http_status int, body string")
    want = None if written == "null" else "[\"1.0\"]" if written[0] == "[" else written.strip('"')
    assert [(r.response_id, r.latitude) for r in feed_responses.response_events(rows).collect()] == [(1, want)]


def test_second_catalog_run_finds_no_change(spark, sf0001):
    jobs.catalog_changed_resources(spark, sf0001)
    assert jobs.catalog_changed_resources(spark, sf0001).count() == 0


def test_csv_export_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v long")
    name = exports.snapshot_name(["Arvenia", "coastal_belt"], dt.date(2026, 12, 15))
    assert name == "events_arvenia_coastal_belt_2026-12-15"
    out = exports.write_csv(df, f"{scratch_dir}/{name}")
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["k", "v"] and back.count() == 2


def test_feed_replies(spark):
    # Replies made up for the test: good, failed, truncated, empty, not successful.
    good = json.dumps({"status": 200, "success": True, "count": 2, "data": [
        {"event_id": "1", "iso": 12, "fatalities": None, "notes": "x"},
        {"event_id": "1", "event_date": "2024-01-01", "latitude": 1.50}]})
    rows = [(1, dt.datetime(2024, 1, 1), "q", 200, good),
            (2, dt.datetime(2024, 1, 1), "q", 500, good),
            (3, dt.datetime(2024, 1, 1), "q", 200, good[:40]),
            (4, dt.datetime(2024, 1, 1), "q", 200, json.dumps({"success": True, "data": []})),
            (5, dt.datetime(2024, 1, 1), "q", 200, json.dumps({"success": False, "data": [{}]})),
            (6, dt.datetime(2024, 1, 1), "q", 200, "[1, 2]")]
    df = spark.createDataFrame(rows, "response_id long, requested_at timestamp, query string, "
                                     "http_status int, body string")
    ev = feed_responses.response_events(df).orderBy("position").collect()
    assert [(r["response_id"], r["position"]) for r in ev] == [(1, 0), (1, 1)]
    assert ev[0]["iso"] == "12" and ev[0]["fatalities"] is None and ev[1]["latitude"] == "1.5"
    rep = {r["response_id"]: r["reason"] for r in feed_responses.response_report(df).collect()}
    assert rep == {2: "http status", 3: "unparseable", 4: "no events", 5: "not successful",
                   6: "unparseable"}


def _pkg(pid, at, name, resources):
    return (pid, at, {"name": name, "title": name, "resources": resources})


def _res(rid, name, url, fmt, lm, rev=None):
    return {"id": rid, "name": name, "url": url, "format": fmt, "last_modified": lm,
            "revision_timestamp": rev}


CAT_SCHEMA = ("package_id string, fetched_at timestamp, result struct<name:string, title:string, "
              "resources:array<struct<id:string,name:string,url:string,format:string,"
              "last_modified:string,revision_timestamp:string>>>")


def test_catalog_choice_and_changes(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    pk = spark.createDataFrame([
        _pkg("p1", t0, "d1", [_res("r1", "Admin2 by Month", "http://x/a.CSV", "CSV", "v1")]),
        _pkg("p1", t1, "d1", [_res("r0", "readme", "http://x/r.txt", "txt", None),
                              _res("r1", "ADMIN2 BY MONTH data", "http://x/a.csv", "CSV", "", "v2"),
                              _res("r2", "monthly", "http://x/b.csv", "csv", "v9")]),
        _pkg("p2", t1, "d2", [_res("r3", None, "http://x/c.xlsx", "Csv", None)]),
        _pkg("p3", t1, "d3", [_res("r4", "Monthly", "http://x/d.xlsx", "xlsx", "v1")])], CAT_SCHEMA)
    pref = {r["dataset"]: r for r in catalog.preferred_resources(pk).collect()}
    assert pref["d1"]["resource_id"] == "r1" and pref["d1"]["version"] == "v2"
    assert pref["d2"]["resource_id"] == "r3" and pref["d2"]["version"] is None
    assert "d3" not in pref
    assert [r["dataset"] for r in catalog.unresolved_packages(pk).collect()] == ["d3"]
    found = {(r["dataset"], r["resource_id"], r["file_name"]) for r in
             catalog.resource_search(pk).collect()}
    assert found == {("d1", "r2", "b.csv"), ("d3", "r4", "d.xlsx")}
    manifest = spark.createDataFrame(
        [("d1", "r1", "v1", "http://x/a.csv", t0), ("d2", "r3", None, "http://x/c.xlsx", t0),
         ("d9", "r9", "v1", "http://x/z.csv", t0)],
        "dataset string, resource_id string, last_modified string, download_url string, "
        "recorded_at timestamp")
    changed = catalog.changed_resources(catalog.preferred_resources(pk), manifest)
    assert [(r["dataset"], r["last_modified"]) for r in changed.collect()] == [("d1", "v2")]
    updated = catalog.updated_manifest(manifest, changed, t1)
    assert updated.count() == 3
    again = catalog.changed_resources(catalog.preferred_resources(pk), updated)
    assert again.count() == 0
