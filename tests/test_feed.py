import datetime as dt
import itertools

import pytest

from hazardlens.operators import feed, feed_sql
from hazardlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", [
    (jobs.feed_event_upsert, feed_sql.CURRENT_EVENTS_SQL),
    (jobs.event_cleaning, feed_sql.CLEAN_EVENTS_SQL),
    (jobs.events_monthly_rollup, feed_sql.COUNTRY_MONTH_TOTALS_SQL),
    (jobs.country_series, feed_sql.COUNTRY_SERIES_SQL),
    (jobs.country_list, feed_sql.COUNTRY_LIST_SQL),
    (jobs.name_resolution, feed_sql.NAME_RESOLUTION_SQL),
    (jobs.event_pull_selection, feed_sql.PULL_SELECTION_SQL),
])
def test_feed_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


CODES = {"XGH": "XGH", " xdf": "XDF", "": "", None: None}
DATES = {"2022-07-09": 7, "\t2022-12-31 ": 12, "2022-02-29": None, "unknown": None, None: None}
DEATHS = {"14": 14, "7.99 ": 7, "many": 0, "": 0, None: 0}


def test_every_mix_of_clean_and_dirty_fields(spark):
    """A row survives if it has a code and a real date; unreadable counts are zero."""
    mixes = list(itertools.product(CODES, DATES, DEATHS))
    rows = spark.createDataFrame([(i, *m, None) for i, m in enumerate(mixes)],
                                 "event_id long, iso string, event_date string, fatalities string, country string")
    want = {i: (CODES[c], DATES[d], DEATHS[n]) for i, (c, d, n) in enumerate(mixes)
            if CODES[c] is not None and DATES[d]}
    cleaned = feed.clean_events(rows)
    assert {r.event_id: (r.iso, r.event_date.month, r.fatalities) for r in cleaned.collect()} == want
    sums = {(r.iso, r.month): (r.events, r.fatalities) for r in feed.monthly_rollup(cleaned).collect()}
    assert sums == {(c, m): (len(DEATHS), sum(DEATHS.values())) for c, m in {w[:2] for w in want.values()}}


def test_rollup_requires_columns(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="event_date, iso"):
        feed.clean_events(df)


def test_empty_rollup_is_typed(spark):
    df = spark.createDataFrame([], "event_id long, iso string, country string, "
                                   "event_date string, fatalities string")
    out = feed.monthly_rollup(feed.clean_events(df))
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == ["iso", "country", "year", "month",
                                                   "events", "fatalities"]


def test_latest_version_wins_and_is_idempotent(spark):
    cols = ", ".join(f"{c} string" for c in ["event_id_cnty", "event_date", "year", "event_type",
                                              "sub_event_type", "actor1", "actor2", "iso",
                                              "country", "region", "admin1", "admin2",
                                              "location", "latitude", "longitude",
                                              "geo_precision", "source", "notes",
                                              "fatalities", "timestamp"])
    schema = f"event_id long, {cols}, pull_id long, pulled_at timestamp"

    def row(eid, fat, ts, pull, at):
        vals = ["c", "2024-01-01", "2024", "t", "s", "a", None, "XAR", "Arvenia", "r", "a1",
                "a2", "l", "1.0", "2.0", "1", "src", "n", fat, ts]
        return (eid, *vals, pull, dt.datetime(2024, 1, at))

    a = spark.createDataFrame([row(1, "1", "10", 1, 1), row(1, "4", "11", 2, 8),
                               row(2, "0", None, 2, 8), row(2, "0", "5", 2, 8)], schema)
    once = feed.latest_versions(a)
    got = {r["event_id"]: (r["fatalities"], r["timestamp"]) for r in once.collect()}
    assert got == {1: ("4", "11"), 2: ("0", "5")}
    twice = feed.merge_pulls(once, a)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
