import datetime as dt
import hashlib
import itertools

import pytest

from hazardlens.operators import monthly, monthly_sql
from hazardlens.plans import jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


CLEAN_COLS = ["_row_hash", "event_month", "event_year", "admin1", "admin2", "events",
              "fatalities", "month_start", "_loaded_at"]


@pytest.mark.parametrize("job, sql", [
    (jobs.district_month_tidy, monthly_sql.DISTRICT_MONTH_TIDY_SQL),
    (jobs.district_country_totals, monthly_sql.DISTRICT_COUNTRY_TOTALS_SQL),
    (jobs.district_monthly_publish, monthly_sql.DISTRICT_COUNTRY_TOTALS_SQL),
    (jobs.monthly_raw_tidy, monthly_sql.MONTHLY_RAW_SQL),
    (jobs.monthly_row_hash, monthly_sql.ROW_HASH_SQL),
    (jobs.monthly_staging_append, monthly_sql.STAGING_SQL),
    (jobs.staging_retention, monthly_sql.STAGING_RETENTION_SQL),
    (jobs.latest_snapshot_file, monthly_sql.LATEST_SNAPSHOT_SQL),
    (jobs.monthly_totals, monthly_sql.MONTHLY_TOTALS_SQL),
    (jobs.trailing_month_totals, monthly_sql.TRAILING_TOTALS_SQL),
    (jobs.dashboard_slice, monthly_sql.DASHBOARD_SLICE_SQL),
    (jobs.dashboard_headline_totals, monthly_sql.HEADLINE_TOTALS_SQL),
    (jobs.dashboard_monthly_totals, monthly_sql.SLICE_MONTHLY_TOTALS_SQL),
    (jobs.dashboard_monthly_long, monthly_sql.SLICE_MONTHLY_LONG_SQL),
    (jobs.district_heatmap, monthly_sql.DISTRICT_HEATMAP_SQL),
    (jobs.top_districts, monthly_sql.TOP_DISTRICTS_SQL),
    (jobs.region_list, monthly_sql.REGION_LIST_SQL),
    (jobs.region_event_pivot, monthly_sql.REGION_EVENT_PIVOT_SQL),
    (jobs.region_fatality_ranking, monthly_sql.REGION_FATALITY_RANKING_SQL),
    (jobs.top_regions, monthly_sql.TOP_REGIONS_SQL),
    (jobs.top_months, monthly_sql.TOP_MONTHS_SQL),
    (jobs.national_series_tidy, monthly_sql.NATIONAL_SERIES_SQL),
])
def test_monthly_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job", [jobs.monthly_clean_promote, jobs.monthly_incremental_load])
def test_clean_layer_matches_sql_and_ids_unique(spark, sf001, con, job):
    clean = job(spark, sf001)
    assert_same(clean.select(*CLEAN_COLS), con, monthly_sql.CLEAN_ROWS_SQL)
    assert clean.select("id").distinct().count() == clean.count()


def test_row_hash_of_every_mix_of_nulls(spark):
    mixes = list(itertools.product(["Oct", "OCT", None], [1999, None], ["Tessin‖Ost", "", None], [12, 0, None]))
    df = spark.createDataFrame(mixes, "event_month string, event_year int, admin2 string, fatalities long")
    got = [r[0] for r in df.select(monthly.row_hash()).collect()]
    # Null parts are left out together with their separator; null counts are zero.
    texts = ["‖".join(str(x) for x in (m, y, a, n or 0) if x is not None) for m, y, a, n in mixes]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]


def test_year_beyond_an_int_is_rejected(spark):
    row = ("f", 1, "c", "a", "b", "XGH", "p2", "p1", "May", "99999999999", "1", "1")
    rows = spark.createDataFrame([row], ["file_name", "sheet_row", "country", "admin1", "admin2", "iso3",
                                         "admin2_pcode", "admin1_pcode", "month", "year", "events", "fatalities"])
    assert monthly.district_month_tidy(rows).count() == 0
    assert [r.reason for r in monthly.rejected_rows(rows).collect()] == ["year"]


def test_national_series_lists_all_unreadable_rows(spark):
    from hazardlens.operators import reports
    sheet = spark.createDataFrame([("c", "2020", f"month {i}", "1", "1") for i in range(37)],
                                  "country string, year string, month string, events string, fatalities string")
    with pytest.raises(ValueError, match="unreadable") as error:
        reports.national_series_tidy(sheet)
    assert spark.read.parquet(str(error.value).rpartition(" at ")[2]).count() == 37


def test_every_mix_of_readable_and_unreadable_cells(spark):
    """A row counts if all its cells can be read; else the first bad one is the reason."""
    cells = {"month": {"dec": 12, "\tMarch ": 3, "Augment": 8, "": None, "7": None, None: None},
             "year": {" 1987": 1987, "+2031": 2031, "1987.0": None, None: None},
             "events": {None: 0, " ": 0, "0012": 12, "1.0": None}, "fatalities": {"": 0, "-4": -4, "many": None}}
    mixes = list(itertools.product(*cells.values()))
    rows = spark.createDataFrame(
        [("book", i, *["\u2003Name "] * 3, "xq", None, " q7", *mix) for i, mix in enumerate(mixes)],
        "file_name string, sheet_row long, ` COUNTRY` string, Admin1 string, admin2 string, ISO3 string, `Admin2 Pcode` string, "
        "`admin1 pcode` string, Month string, YEAR string, Events string, fatalities string")
    read = {i: {name: own[cell] for (name, own), cell in zip(cells.items(), mix)} for i, mix in enumerate(mixes)}
    tidy = {r["sheet_row"]: r.asDict() for r in monthly.district_month_tidy(rows).collect()}
    assert tidy == {i: {"file_name": "book", "sheet_row": i, "country": "Name", "admin1": "Name", "admin2": "Name", "iso3": "XQ",
                        "admin1_pcode": "q7", "admin2_pcode": None, **values}
                    for i, values in read.items() if None not in values.values()}
    bad = {r["sheet_row"]: r["reason"] for r in monthly.rejected_rows(monthly.normalise_headers(rows)).collect()}
    assert bad == {i: next(name for name, v in values.items() if v is None)
                   for i, values in read.items() if None in values.values()}


def test_required_columns_listed_sorted(spark):
    df = spark.createDataFrame([("f", 1, "x")], "file_name string, sheet_row long, country string")
    with pytest.raises(ValueError, match="admin1, admin1_pcode, admin2"):
        monthly.district_month_tidy(df)


def test_retention_keeps_row_exactly_thirty_days_old(spark):
    now = dt.datetime(2024, 6, 30, 12, 0)
    df = spark.createDataFrame([(1, now - dt.timedelta(days=30)),
                                (2, now - dt.timedelta(days=30, seconds=1))],
                               "k int, _loaded_at timestamp")
    assert [r["k"] for r in monthly.retain(df, now).collect()] == [1]


def test_staging_append_takes_new_files_only(spark, sf0001):
    first = jobs.monthly_staging_append(spark, sf0001).count()
    assert jobs.monthly_staging_append(spark, sf0001).count() == first > 0
