"""What is built from the feed and kept between runs: pull cycle, CSV snapshots, warnings, tiles."""

import csv
import datetime as dt
import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import tiles
from hazardlens.plans import jobs, pull_cycle
from hazardlens.sinks import exports
from hazardlens.sinks.store import TableStore
from hazardlens.sources import files


def _rows(df):
    return sorted(map(repr, df.collect()))


# --- the pull cycle ---------------------------------------------------------

REPLY = "response_id long, requested_at timestamp, query string, http_status int, body string"


def _reply(number, day, events, status=200):
    return (number, dt.datetime(2024, 3, day), "q", status, json.dumps({"success": True, "data": events}))


def _event(event, day, deaths, iso="XAR", updated=None):
    return {"event_id": event, "event_date": f"2024-02-{day:02}", "iso": iso, "fatalities": str(deaths), "timestamp": updated}


REPLIES = [
    _reply(1, 1, [_event("7", 1, 5), _event(" 8 ", 2, 1), _event("", 2, 100), {"event_date": "2024-02-02"}]),
    _reply(2, 3, [_event("7", 1, 2), _event("9", 3, 4, "XES")]),  # fewer deaths after all
    _reply(3, 2, [_event("7", 1, 50), _event("8", 2, 1, "XES")]),  # asked for before reply 2
    _reply(4, 4, []), _reply(5, 4, [_event("9", 1, 1)], status=500),
    _reply(6, 5, [_event("10", 9, 1, updated="20"), _event("10", 9, 3, updated="100"), _event("10", 9, 9)]),
    _reply(7, 6, [{**_event("9", 3, 4, "XES"), "event_date": "soon"}]),  # no date any more: it no longer counts
]
# Event 7 from reply 2, event 8 from reply 3, event 9 has lost its date, event 10 in its latest update.
TOTALS = {("XAR", 2, 5), ("XES", 1, 1)}


@pytest.mark.parametrize("order", [[[1, 2, 3, 4, 5, 6, 7]], [[7], [6, 5], [4], [3], [2], [1]], [[2, 1], [2, 1, 3], [1, 2, 3, 4, 5, 6, 7]]])
def test_replies_in_any_order(spark, scratch_dir, order):
    store = TableStore(spark, scratch_dir)
    for numbers in order:
        totals = pull_cycle.run_pull_cycle(store, spark.createDataFrame([REPLIES[i - 1] for i in numbers], REPLY))
    assert {(r.iso, r.events, r.fatalities) for r in totals.collect()} == TOTALS
    before = store.manifest("feed")
    again = pull_cycle.run_pull_cycle(store, spark.createDataFrame(REPLIES[:3], REPLY))
    assert _rows(again) == _rows(totals) and store.manifest("feed") == before
    assert store.read("feed", "set_aside").count() == 2
    assert {r.response_id: r.reason for r in store.read("feed", "report").collect()} == {4: "no events", 5: "http status"}
    saved = [r.snapshots for r in store.read("feed", "ledger").where("response_id = 2").collect()]
    assert {r.event_id for r in files.read_event_csv(spark, f"{saved[0]}/snapshot=2").collect()} == {"7", "9"}


def test_no_replies_at_all(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert pull_cycle.run_pull_cycle(store, spark.createDataFrame([], REPLY)).collect() == []


# --- CSV snapshots ------------------------------------------------------------

# Made-up cells that a careless writer or reader would change.
CELLS = ["plain", "a,b", 'say "no"', '"', '""', "two\nlines", "dos\r\nlines", "old\rmac", "  blanks  ", "\ttab\t", "back\\slash", '\\"', "#hash",
         "'", "é — 世界", "null", "NaN", ";", ",", "\n", " "]


def test_cells_come_back_exactly(spark, scratch_dir):
    rows = [(i, c, d) for i, (c, d) in enumerate((c, d) for c in CELLS for d in (CELLS[3], "x", None, ""))]
    df = spark.createDataFrame(rows, "n int, iso string, event_date string").withColumn("pull", F.col("n") % 3)
    path = exports.write_snapshots(df, "pull", f"{scratch_dir}/out")
    got = {int(r.n): (r.iso, r.event_date) for r in files.read_event_csv(spark, path).collect()}
    assert got == {i: (c or None, d or None) for i, c, d in rows}


def test_columns_are_matched_by_name(spark, scratch_dir):
    """Files with other column orders, without a country, and with more columns."""
    rows = [{"pull_id": n % 3, "iso": f"X{n % 2}", "event_date": f"2024-01-{n + 1:02}", "country": f"c{n % 2}", "fatalities": n, "more": "m"}
            for n in range(12)]
    heads = [["event_date", "fatalities", "country", "pull_id", "iso"], ["iso", "pull_id", "event_date", "fatalities"],
             ["more", "country", "iso", "event_date", "pull_id"]]
    for i, names in enumerate(heads):
        with open(f"{scratch_dir}/pull{i}.csv", "w", newline="") as f:
            writer = csv.DictWriter(f, names, extrasaction="ignore", quoting=csv.QUOTE_ALL if i == 1 else csv.QUOTE_MINIMAL)
            writer.writeheader()
            writer.writerows(r for r in rows if r["pull_id"] == i)
    want = Counter()
    for r in rows:
        country = r["country"] if "country" in heads[r["pull_id"]] else r["iso"]
        want[r["pull_id"], r["iso"], country, "events"] += 1
        want[r["pull_id"], r["iso"], country, "fatalities"] += r["fatalities"] * ("fatalities" in heads[r["pull_id"]])
    got = jobs.snapshot_rollup(spark, *[f"{scratch_dir}/pull{i}.csv" for i in range(3)]).collect()
    assert {(r.pull_id, r.iso, r.country, m): r[m] for r in got for m in ("events", "fatalities")} == want
    with pytest.raises(FileNotFoundError):
        jobs.snapshot_rollup(spark, f"{scratch_dir}/pull0.csv", f"{scratch_dir}/pull9.csv")


# --- road warnings --------------------------------------------------------------

AS_OF = dt.date(2026, 12, 15)


# --- map tiles ----------------------------------------------------------------------

def test_tiles(spark):
    r = random.Random(5)
    points = [(30.0, 15.0), (-180.0, 90.0), (180.0, -90.0), (0.0, 0.0)] + [(r.uniform(-180, 180), r.uniform(-84, 84)) for _ in range(60)]
    rows = [(dt.date(2024, 1 + i % 2, 5), {"lon": x, "lat": y}, "ab"[i % 2]) for i, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows + [(None, {"lon": 1.0, "lat": 1.0}, "a"), (dt.date(2024, 1, 1), None, "a")],
                               "event_date date, geom struct<lon double, lat double>, event_type string")
    want = Counter()
    for day, p, kind in rows:
        lat = math.radians(max(-89.0, min(89.0, p["lat"])))
        for zoom in range(11):
            n = 1 << zoom
            x, y = n * (p["lon"] + 180) / 360, n * (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2
            want[(zoom, *(max(0, min(n - 1, math.floor(v))) for v in (x, y)), day.replace(day=1), kind)] += 1
    got = {tuple(r[:5]): r.events for r in tiles.event_tiles(df).collect()}
    assert got == want and got[5, 18, 14, dt.date(2024, 1, 1), "a"] == 1
