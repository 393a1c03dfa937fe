"""Histories, forecasts and comparisons of monthly figures against plain loops."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import reconciliation, reports, risk

WORKBOOK = ("file_name string, landed_at timestamp, sheet_row long, country string, admin1 string, admin2 string, iso3 string, "
            "admin2_pcode string, admin1_pcode string, month string, year string, events string, fatalities string")


def _file(number, day, figures):
    """A workbook file with one row per (code, month name, events)."""
    return [(f"f{number}", dt.datetime(2024, 5, day), i, "c", "a", "b", "XAR", code, "p", month, "2023", str(n), None)
            for i, (code, month, n) in enumerate(figures)]


def _files():
    r = random.Random(1)
    files = [_file(i, 1 + i // 2, [(code, month, r.choice([3, 3, 4])) for code in "PQR" for month in ("Jan", "Feb") if r.random() < 0.8])
             for i in range(9)]
    files[4] += [(*files[4][0][:2], 50, *files[4][0][3:-2], "77", None), ("f4", dt.datetime(2024, 5, 3), 51, *["x"] * 4, "", "p", "Jan", "2023", "1", "1")]
    return files


def _versions(files):
    """Walk through the files in order and open a version at each change."""
    held = {}
    for f in sorted(files, key=lambda rows: (rows[0][1], rows[0][0])):
        seen = set()
        for _, landed, _, _, _, _, _, code, _, month, _, events, _ in f:
            key = code, {"Jan": 1, "Feb": 2}[month]
            if not code or key in seen:
                continue
            seen.add(key)
            own = held.setdefault(key, [])
            if not own or own[-1][0] != int(events):
                if own:
                    own[-1][2] = landed
                own.append([int(events), landed, None])
    return {(code, 2023, month, i, v[0], 0, v[1], v[2]) for (code, month), own in held.items() for i, v in enumerate(own, 1)}


def test_backtest_fits_on_earlier_months_only(spark):
    r = random.Random(3)
    rows = [(f"p{d}", dt.date(2020 + m // 12, m % 12 + 1, 1), name, r.randint(1, 9))
            for d, name in enumerate(["a", "a", "b", "c", None]) for m in range(20) if r.random() < 0.5]
    got = {r.month_start: r for r in risk.rate_backtest(
        spark.createDataFrame(rows, "admin2_pcode string, month_start date, admin2_name string, events long"), 2.0, 3.0).collect()}
    assert got.keys() == {m for _, m, _, _ in rows}
    for month, found in got.items():
        errors, unseen = [], 0
        for _, _, name, events in (x for x in rows if x[1] == month):
            past = [n for _, m, other, n in rows if m < month and name is not None and other == name]
            if past:
                errors.append(events - (2 + sum(past)) / (3 + len(past)))
            else:
                unseen += 1
        assert (found.n, found.unseen) == (len(errors), unseen)
        assert found.rmse == (pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors))) if errors else None)


def test_national_rows_left_out_have_a_reason(spark):
    codes = spark.createDataFrame([("here", "1", "XA"), ("here", "1", "XA"), ("here", "2", "XB"), ("bare", "3", "")], "country string, iso string, iso3 string")
    sheet = spark.createDataFrame(
        [("here", "2020", "May", "3", None), ("here", "2020", " MAY ", "3", ""), ("here", "2020", "may", None, None), ("here", "2020", "May", "4", "1"),
         ("here", "2020", "13", "1", "1"), ("here", "20x", "May", "1", "1"), ("gone", "2020", "May", "1", "1"), ("bare", "2020", "May", "1", "1")],
        "country string, year string, month string, events string, fatalities string")
    assert {(r.country, r.year, r.month): r.reason for r in reconciliation.left_out(sheet, codes).collect()} == {
        ("here", "2020", "13"): "unreadable month", ("here", "20x", "May"): "unreadable year",
        ("gone", "2020", "May"): "unknown country", ("bare", "2020", "May"): "country without a code"}
    national = reconciliation.national_totals(sheet, codes)
    assert {tuple(r) for r in national.collect()} == {("XA", 2020, 5, 7, 1), ("XB", 2020, 5, 7, 1)}
    none = spark.createDataFrame([], "iso string, year int, month int, events long, fatalities long")
    feed = spark.createDataFrame([("XA", 2020, 5, 9, 0), ("", 2020, 5, 9, 0), (None, 2020, 5, 1, 1), ("XC", 2020, 5, 2, 2)], none.schema)
    got = {r.iso: (r.feed_events, r.workbook_events, r.national_events, r.national_fatalities, r.events_gap)
           for r in reconciliation.side_by_side(feed, none, national).collect()}
    assert got == {"XA": (9, None, 7, 1, 2), "XB": (None, None, 7, 1, None), "XC": (2, None, None, None, None)}


def test_places_over_many_partitions(spark):
    df = spark.range(5000, numPartitions=7).select((F.col("id") * 7919 % 1009).alias("k"), "id")
    placed = reports.with_place(df, [F.desc("k"), F.col("id")], "place")
    rows = sorted(df.collect(), key=lambda r: (-r.k, r.id))
    assert {r.id: r.place for r in placed.collect()} == {r.id: i for i, r in enumerate(rows, 1)}
    assert "SinglePartition" not in placed._jdf.queryExecution().toString()
    assert reports.with_place(df.where("false"), [F.col("k")], "place").collect() == []
