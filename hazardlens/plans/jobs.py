"""Runnable jobs: each reads the landed tables of a data folder and returns
its result as a lazy DataFrame.

Every job takes ``(spark, data_dir)`` and reads whole tables. Parameters
default to the settings the bundled reports use; jobs that publish tables
or files write under the shared folder named by ``spark.checkpoint.dir``,
each job in a folder of its own, and return the rows they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.functions.schema import validate_table_name
from hazardlens.operators import (feed, history, monthly, network, reconciliation, reports, risk, roads, routing,
                                  spatial, tiles)
from hazardlens.plans import loads, pull_cycle, refresh
from hazardlens.session import cut_lineage, job_dir
from hazardlens.sinks import exports
from hazardlens.sinks.store import TableStore, new_version
from hazardlens.sources import catalog, feed_responses, files
from hazardlens.streaming import feed_stream, road_warnings
from hazardlens.tables import read_table

# Reference date of the bundled reports (the "today" of trailing windows).
REPORT_DATE = dt.date(2026, 12, 15)
# Names a pull is requested for, in the bundled pull configuration.
PULL_NAMES = ["Arvenia", "coastal_belt"]
# Names checked by the bundled name-resolution report (repeats on purpose).
RESOLUTION_NAMES = ["Arvenia", "coastal_belt", "Kestmark", "arvenia", "Nowhere", "Arvenia"]


# Landed feed files that one step of a stream takes in.
STREAM_FILES = 1000


def _publish(spark: SparkSession, data_dir: str, job: str, rows: DataFrame,
             **others: DataFrame) -> DataFrame:
    """Replace a job's table, and those that belong to it, in one commit."""
    store = TableStore(spark, job_dir(spark, job, data_dir))
    store.commit("published", replace={job: rows} | others)
    return store.read("published", job)


def _export_path(spark: SparkSession, data_dir: str, job: str, name: str) -> str:
    """A new folder for an exported file; the newest one sorts last."""
    return f"{job_dir(spark, job, data_dir)}/exports/{new_version()}/{name}"


# --- event feed -----------------------------------------------------------

def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_versions(read_table(spark, data_dir, "incident_feed"))


def feed_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed pulls into the current events table: one row per
    event, the latest pulled version."""
    store = TableStore(spark, job_dir(spark, "feed_event_upsert", data_dir))
    return refresh.merge_feed(store, read_table(spark, data_dir, "incident_feed"))


def event_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.clean_events(current_events(spark, data_dir))


def _country_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.monthly_rollup(event_cleaning(spark, data_dir))


def events_monthly_rollup(spark: SparkSession, data_dir: str, table_name: str = "country_monthly") -> DataFrame:
    """Country-month event and death counts over the current events, published in one step."""
    return loads.replace_table(spark, job_dir(spark, "events_monthly_rollup", data_dir), table_name,
                               _country_months(spark, data_dir))


def country_series(spark: SparkSession, data_dir: str, iso: str = "XES") -> DataFrame:
    return feed.country_series(_country_months(spark, data_dir), iso)


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.country_list(read_table(spark, data_dir, "country_codes"))


def name_resolution(spark: SparkSession, data_dir: str,
                    names: list[str] | None = None) -> DataFrame:
    res = feed.name_resolution(spark, read_table(spark, data_dir, "country_codes"),
                               read_table(spark, data_dir, "region_aliases"),
                               RESOLUTION_NAMES if names is None else names)
    return res.select("item", "name", "kind", "code")


def event_pull_selection(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                         as_of: dt.date = REPORT_DATE, days_back: int = 14) -> DataFrame:
    """The events that a pull of the named places would fetch, also as a CSV snapshot."""
    names = PULL_NAMES if names is None else names
    res = feed.name_resolution(spark, read_table(spark, data_dir, "country_codes"),
                               read_table(spark, data_dir, "region_aliases"), names)
    feed.require_resolved(res)
    chosen = _publish(spark, data_dir, "event_pull_selection",
                      feed.pull_selection(current_events(spark, data_dir), res, as_of, days_back))
    exports.write_csv(chosen, _export_path(spark, data_dir, "event_pull_selection",
                                           exports.snapshot_name(names, as_of)))
    return chosen


def event_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.event_points(current_events(spark, data_dir))


def events_monthly_publish(spark: SparkSession, data_dir: str,
                           table_name: str = "country_monthly") -> DataFrame:
    """Publish the country-month table atomically and return its rows."""
    validate_table_name(table_name)
    return loads.replace_table(spark, job_dir(spark, "events_monthly_publish", data_dir), table_name,
                               _country_months(spark, data_dir))


def event_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the animated event map's data: located events per map tile, month and type."""
    points = feed.event_points(current_events(spark, data_dir), keep=("event_type",))
    return _publish(spark, data_dir, "event_map_tiles", tiles.event_tiles(points))


def event_csv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each pull of the feed as a CSV snapshot, and count country-months from these files alone."""
    pulls = read_table(spark, data_dir, "incident_feed").drop("event_id", "event_id_cnty")
    path = exports.write_snapshots(pulls, "pull_id", _export_path(spark, data_dir, "event_csv_rollup", "pulls"))
    return snapshot_rollup(spark, path)


def snapshot_rollup(spark: SparkSession, *paths: str) -> DataFrame:
    """Country-month events and deaths of each exported pull. Snapshots overlap in time, so they
    are never added up, and without event ids repeated rows count each time."""
    exported = files.read_event_csv(spark, *paths)
    pull = F.col("pull_id").cast("bigint").alias("pull_id")
    return feed.monthly_rollup(feed.clean_events(exported, keep=(pull,)), by=("pull_id",))


def feed_pull_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in new feed replies and return the country-month totals that they lead to."""
    store = TableStore(spark, job_dir(spark, "feed_pull_cycle", data_dir))
    return pull_cycle.run_pull_cycle(store, read_table(spark, data_dir, "feed_responses"))


# --- district-month workbooks and the monthly layers ----------------------

def district_month_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.district_month_tidy(read_table(spark, data_dir, "district_months"))


def district_month_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.rejected_rows(read_table(spark, data_dir, "district_months"))


def district_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.district_country_totals(district_month_tidy(spark, data_dir))


def district_monthly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the district and country tables together; return the country table."""
    root = job_dir(spark, "district_monthly_publish", data_dir)
    published = loads.publish_district_monthly(
        spark, root, read_table(spark, data_dir, "district_months"))
    return published["country"]


def district_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new workbook files into the history of each district-month's figures, and return it."""
    store = TableStore(spark, job_dir(spark, "district_month_history", data_dir))
    return loads.load_history(store, read_table(spark, data_dir, "district_months"))


def country_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country-month totals of feed, workbooks and national sheet side by side, with a
    table of the national rows that were left out."""
    sheet, codes = read_table(spark, data_dir, "national_months"), read_table(spark, data_dir, "country_codes")
    workbook = reconciliation.workbook_totals(district_country_totals(spark, data_dir),
                                              read_table(spark, data_dir, "district_months"))
    rows = reconciliation.side_by_side(reconciliation.feed_totals(_country_months(spark, data_dir)), workbook,
                                       reconciliation.national_totals(sheet, codes))
    return _publish(spark, data_dir, "country_month_reconciliation", rows, left_out=reconciliation.left_out(sheet, codes))


def monthly_raw_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_raw_tidy(read_table(spark, data_dir, "district_months"))


def monthly_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return (monthly_raw_tidy(spark, data_dir)
            .select("file_name", "sheet_row", monthly.row_hash().alias("_row_hash")))


def monthly_staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed files that staging does not hold yet, and return staging."""
    store = TableStore(spark, job_dir(spark, "monthly_staging_append", data_dir))
    return loads.append_staging(store, read_table(spark, data_dir, "district_months"))


def _clean_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean monthly rows: one per content hash, first-loaded wins."""
    return monthly.promote(monthly.staging_rows(monthly_raw_tidy(spark, data_dir)))


def monthly_clean_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add staged rows whose content is new to the clean table, and return the table."""
    store = TableStore(spark, job_dir(spark, "monthly_clean_promote", data_dir))
    return loads.promote_new(store, monthly.staging_rows(monthly_raw_tidy(spark, data_dir)))


def staging_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Staging after the 30-day retention, now being the latest landing.
    The clean rows are published with it and keep what staging drops."""
    staging = monthly.staging_rows(monthly_raw_tidy(spark, data_dir))
    # A file without a single readable row has still landed.
    now = F.lit(read_table(spark, data_dir, "district_months").agg(F.max("landed_at")).first()[0])
    cutoff = now - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return _publish(spark, data_dir, "staging_retention", staging.where(F.col("_loaded_at") >= cutoff),
                    clean=monthly.promote(staging))


def monthly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed file in turn into raw, staging and clean."""
    return loads.incremental_monthly_load(spark, job_dir(spark, "monthly_incremental_load", data_dir),
                                          read_table(spark, data_dir, "district_months"))


def latest_snapshot_file(spark: SparkSession, data_dir: str, pattern: str = "*monthly*",
                         source: str | None = None) -> DataFrame:
    return monthly.latest_snapshot_file(read_table(spark, data_dir, "district_months"),
                                        pattern, source)


# --- reports over the clean monthly layer ----------------------------------

def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_totals(_clean_months(spark, data_dir))


def trailing_month_totals(spark: SparkSession, data_dir: str,
                          as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Publish the totals of the current month and the twelve before it."""
    return _publish(spark, data_dir, "trailing_month_totals",
                    reports.trailing_month_totals(_clean_months(spark, data_dir), as_of))


def _slice(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, months: int = 12,
           admin1: str = "All") -> DataFrame:
    return reports.dashboard_slice(_clean_months(spark, data_dir), as_of, months, admin1)


def dashboard_slice(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                    months: int = 12, admin1: str = "All") -> DataFrame:
    """The dashboard's recent rows, also as a CSV download."""
    rows = _publish(spark, data_dir, "dashboard_slice", _slice(spark, data_dir, as_of, months, admin1))
    exports.write_csv(rows, _export_path(spark, data_dir, "dashboard_slice", "slice"))
    return rows


def dashboard_headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_totals(_slice(spark, data_dir))


def dashboard_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slice_monthly_totals(_slice(spark, data_dir))


def dashboard_monthly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_long(dashboard_monthly_totals(spark, data_dir))


def district_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_heatmap(_slice(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_districts(_slice(spark, data_dir), n)


def region_list(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reports.region_list(_clean_months(spark, data_dir), as_of)


def region_event_pivot(spark: SparkSession, data_dir: str,
                       as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reports.region_event_pivot(_clean_months(spark, data_dir), as_of)


def region_fatality_ranking(spark: SparkSession, data_dir: str,
                            as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reports.region_fatality_ranking(_clean_months(spark, data_dir), as_of)


def top_regions(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reports.top_regions(_clean_months(spark, data_dir), as_of)


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_months(reports.trailing_month_totals(_clean_months(spark, data_dir), REPORT_DATE))


def national_series_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national sheet in time order, also as a CSV file."""
    tidy = _publish(spark, data_dir, "national_series_tidy",
                    reports.national_series_tidy(read_table(spark, data_dir, "national_months")))
    exports.write_csv(tidy.orderBy("rank"),
                      _export_path(spark, data_dir, "national_series_tidy", "national_months"))
    return tidy


# --- feed replies and the catalog ------------------------------------------

def feed_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event rows of the usable feed replies, every field as
    text, with a report of the replies that gave none."""
    replies = read_table(spark, data_dir, "feed_responses")
    return _publish(spark, data_dir, "feed_response_ingest", feed_responses.response_events(replies),
                    report=feed_responses.response_report(replies))


def feed_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_responses.response_report(read_table(spark, data_dir, "feed_responses"))


def catalog_resource_search(spark: SparkSession, data_dir: str,
                            pattern: str = "monthly") -> DataFrame:
    return catalog.resource_search(read_table(spark, data_dir, "catalog_packages"), pattern)


def catalog_preferred_resource(spark: SparkSession, data_dir: str,
                               hint: str = "admin2 by month") -> DataFrame:
    return catalog.preferred_resources(read_table(spark, data_dir, "catalog_packages"), hint)


def catalog_changed_resources(spark: SparkSession, data_dir: str,
                              hint: str = "admin2 by month") -> DataFrame:
    """Resources to download again; the updated manifest is published.

    The published manifest of an earlier run takes the place of the landed
    one, so a run without a change in the catalog returns no rows.
    """
    preferred = catalog_preferred_resource(spark, data_dir, hint)
    store = TableStore(spark, job_dir(spark, "catalog_changed_resources", data_dir))
    manifest = (store.read("downloads", "manifest") if "manifest" in store.manifest("downloads")
                else read_table(spark, data_dir, "resource_manifest"))
    changed = catalog.changed_resources(preferred, manifest)
    store.commit("downloads", replace={
        "changed": changed,
        "manifest": catalog.updated_manifest(manifest, changed, dt.datetime.now(dt.timezone.utc))})
    return store.read("downloads", "changed")


# --- roads and districts ----------------------------------------------------

def _roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_segments")


def _districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_shapes")


def road_layer_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable roads, with a quarantine of the others."""
    return _publish(spark, data_dir, "road_layer_normalise", roads.normalise_roads(_roads(spark, data_dir)),
                    quarantine=roads.quarantined_roads(_roads(spark, data_dir)))


def road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_lengths(_roads(spark, data_dir))


def road_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_midpoints(_roads(spark, data_dir))


def road_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lightweight road layer."""
    return _publish(spark, data_dir, "road_simplification", roads.simplify_roads(_roads(spark, data_dir)))


def roads_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.roads_by_class(_roads(spark, data_dir))


def road_preview_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.preview_roads(_roads(spark, data_dir))


def road_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON feature per usable road, also written as lines of a layer file."""
    features = _publish(spark, data_dir, "road_geojson_export", roads.road_features(_roads(spark, data_dir)))
    exports.write_lines(features, "feature", _export_path(spark, data_dir, "road_geojson_export", "roads"))
    return features


def district_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the district boundaries with a summary of each."""
    districts = _districts(spark, data_dir)
    return _publish(spark, data_dir, "district_boundary_check", roads.boundary_summary(districts),
                    district_boundaries=districts)


# --- spatial joins, rates and road risk ------------------------------------

def district_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every current event with the district names containing its point."""
    located = spatial.locate_points(event_points(spark, data_dir).select("event_id", "geom"),
                                    _districts(spark, data_dir), "left")
    return _publish(spark, data_dir, "district_enrichment",
                    located.select("event_id", "admin2_pcode", "admin2_name", "admin1_name"))


def district_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the located events and deaths per district and month."""
    return _publish(spark, data_dir, "district_month_counts", _month_counts(spark, data_dir))


def _month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_events(spark, data_dir)
    located = risk.located_events(cur, _districts(spark, data_dir))
    return risk.district_month_counts(located)


def district_event_rates(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                         beta: float = 1.0) -> DataFrame:
    return risk.district_event_rates(_month_counts(spark, data_dir), alpha, beta)


def district_rates_by_pcode(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                            beta: float = 1.0) -> DataFrame:
    """Event rates keyed by district code rather than name."""
    return risk.district_rates_by_pcode(_month_counts(spark, data_dir), alpha, beta)


def rate_validation_rmse(spark: SparkSession, data_dir: str,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    counts = cut_lineage(_month_counts(spark, data_dir))
    return risk.rate_rmse(counts, risk.district_event_rates(counts), as_of)


def rate_backtest(spark: SparkSession, data_dir: str, alpha: float = 1.0, beta: float = 1.0) -> DataFrame:
    """The rate model tested as a forecast: every month against the rates learned before it."""
    return risk.rate_backtest(_month_counts(spark, data_dir), alpha, beta)


def road_district_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts each primary road touches; a null row for roads in none."""
    primary = roads.primary_roads(_roads(spark, data_dir))
    pairs = spatial.line_district_pairs(primary, _districts(spark, data_dir))
    return (primary.select(F.col("id").alias("road_id")).join(pairs, "road_id", "left")
            .select("road_id", "admin2_pcode", "admin2_name"))


def road_model_risk(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                    beta: float = 1.0) -> DataFrame:
    """The flagship: modelled district event rate per metre of primary road."""
    primary = roads.primary_roads(_roads(spark, data_dir))
    return risk.road_model_risk(roads.road_measures(primary),
                                spatial.line_district_pairs(primary, _districts(spark, data_dir)),
                                district_event_rates(spark, data_dir, alpha, beta))


def events_near_primary_roads(spark: SparkSession, data_dir: str,
                              radius_m: float = 5000.0) -> DataFrame:
    """Publish every pair of a current event and a primary road within the radius."""
    return _publish(spark, data_dir, "events_near_primary_roads", _near_roads(spark, data_dir, radius_m))


def _near_roads(spark: SparkSession, data_dir: str, radius_m: float = 5000.0) -> DataFrame:
    primary = roads.primary_roads(_roads(spark, data_dir))
    pts = event_points(spark, data_dir)
    return (spatial.near_line_pairs(pts, primary, radius_m)
            .select("road_id", "event_id", "event_date", "distance_m"))


def road_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    primary = roads.primary_roads(_roads(spark, data_dir))
    return risk.road_event_counts(primary, spatial.near_line_counts(event_points(spark, data_dir), primary))


def _observed_risk(spark: SparkSession, data_dir: str, chosen: DataFrame) -> DataFrame:
    """Observed risk of the chosen roads; no other road is joined with the events."""
    return risk.road_observed_risk(roads.road_measures(chosen),
                                   spatial.near_line_counts(event_points(spark, data_dir), chosen))


def road_observed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _observed_risk(spark, data_dir, roads.primary_roads(_roads(spark, data_dir)))


def road_network_paths(spark: SparkSession, data_dir: str, weight: float = 1.0) -> DataFrame:
    """The least risky way from each road network's first road to all others,
    moving only between primary roads that meet."""
    primary = roads.primary_roads(_roads(spark, data_dir))
    observed = cut_lineage(road_observed_risk(spark, data_dir))
    return network.least_risky_ways(observed, network.network_steps(spatial.meeting_lines(primary), observed, weight))


# --- routes -----------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests")


def route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    chosen = routing.requested_roads(requests, roads.primary_roads(_roads(spark, data_dir)))
    return routing.route_stops(requests, _observed_risk(spark, data_dir, chosen))


def route_stop_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.stop_costs(cut_lineage(route_stops(spark, data_dir)), _requests(spark, data_dir))


def route_plan_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = routing.plan_routes(route_stops(spark, data_dir), _requests(spark, data_dir), "greedy")
    return plan.select("route_id", "order", "stop", "road_id", "leg_km")


def route_plan_two_opt(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = routing.plan_routes(route_stops(spark, data_dir), _requests(spark, data_dir),
                               "two_opt")
    return plan.select("route_id", "order", "stop", "road_id")


def _planned_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = cut_lineage(route_stops(spark, data_dir))
    plan = routing.plan_routes(stops, _requests(spark, data_dir))
    return routing.planned_stops(plan, stops)


def route_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every requested route, planned by its own method, stops in visit order."""
    return _publish(spark, data_dir, "route_plan", _planned_routes(spark, data_dir))


def shipped_route_plan(spark: SparkSession, data_dir: str, limit: int = 20,
                         weight: float = 1.0) -> DataFrame:
    """The route over the ``limit`` lowest-id primary roads, greedy."""
    first = roads.primary_roads(_roads(spark, data_dir)).orderBy("id").limit(int(limit))
    stops = cut_lineage(_observed_risk(spark, data_dir, first).select(
        F.lit(0).cast("long").alias("route_id"),
        (F.row_number().over(Window.orderBy("road_id")) - 1).cast("int").alias("stop"),
        "road_id", *routing.STOP_COLUMNS))
    plan = routing.order_stops(stops.select("*", F.lit(float(weight)).alias("weight"),
                                            F.lit("greedy").alias("method")))
    return (routing.planned_stops(plan, stops)
            .select("order", "road_id", *routing.STOP_COLUMNS))


def route_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.route_centres(_planned_routes(spark, data_dir))


def route_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each planned route as a line with its centre, also written as a layer
    file that has the numbered stops as points."""
    layers = _publish(spark, data_dir, "route_layer_export",
                      routing.route_layers(_planned_routes(spark, data_dir)))
    exports.write_lines(exports.route_features(layers), "feature",
                        _export_path(spark, data_dir, "route_layer_export", "routes"))
    return layers


# --- streaming upkeep -------------------------------------------------------

def _feed_stream(spark: SparkSession, data_dir: str, job: str, with_counts: bool, upkeep=None):
    base = job_dir(spark, job, data_dir)
    return feed_stream.run_feed_stream(
        spark, f"{data_dir.rstrip('/')}/incident_feed*.parquet", f"{base}/tables",
        f"{base}/progress", with_counts=with_counts, files_per_batch=STREAM_FILES, upkeep=upkeep)


def feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current events, maintained by the feed stream over every landed row."""
    return feed_stream.current_events(_feed_stream(spark, data_dir, "feed_stream_upsert", False))


def events_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-month counts kept current by the feed stream."""
    store = _feed_stream(spark, data_dir, "events_monthly_stream", True)
    return feed_stream.country_monthly(store)


def road_warnings_stream(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                         days_back: int = 14) -> DataFrame:
    """Primary roads with recent events nearby, kept current by the feed stream."""
    keep = road_warnings.keep_warnings(roads.primary_roads(_roads(spark, data_dir)), as_of, days_back)
    # Another day's warnings are another table, with progress of its own.
    job = f"road_warnings_stream/{as_of}-{days_back}"
    return _feed_stream(spark, data_dir, job, False, keep).read(feed_stream.GROUP, road_warnings.WARNINGS)


# --- end-to-end refreshes ---------------------------------------------------

def risk_table_refresh(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                       beta: float = 1.0) -> DataFrame:
    """Rebuild and publish the road risk scores from the landed tables."""
    return refresh.refresh_risk_table(
        spark, job_dir(spark, "risk_table_refresh", data_dir), read_table(spark, data_dir, "incident_feed"),
        _districts(spark, data_dir), _roads(spark, data_dir), alpha, beta)


def derived_layers_refresh(spark: SparkSession, data_dir: str,
                           as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Rebuild every derived layer in one run; one row per layer."""
    return refresh.refresh_derived_layers(
        spark, job_dir(spark, "derived_layers_refresh", data_dir),
        read_table(spark, data_dir, "incident_feed"), _clean_months(spark, data_dir),
        _districts(spark, data_dir), _roads(spark, data_dir), as_of)


# --- quarantines and reports of rejected input ------------------------------

def route_dropped_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed road ids that are not stops: unknown, not primary, or repeated."""
    return routing.dropped_stops(_requests(spark, data_dir), _roads(spark, data_dir),
                                 roads.primary_roads(_roads(spark, data_dir)))


def catalog_unresolved_packages(spark: SparkSession, data_dir: str,
                                hint: str = "admin2 by month") -> DataFrame:
    return catalog.unresolved_packages(read_table(spark, data_dir, "catalog_packages"), hint)


def road_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.quarantined_roads(_roads(spark, data_dir)).select("id", "highway", "reason")
