"""The road, catalog, feed-reply, spatial and route jobs against their
independent DuckDB statements (every pair tested, no grid)."""

import pytest

from hazardlens.operators import feed_sql, monthly_sql, reconciliation_sql, roads_sql, spatial_sql
from hazardlens.plans import jobs
from hazardlens.sources import sources_sql
from tests.oracle import assert_same, duck

CASES = [
    (jobs.roads_by_class, roads_sql.ROADS_BY_CLASS_SQL),
    (jobs.road_preview_selection, roads_sql.ROAD_PREVIEW_SQL),
    (jobs.road_layer_normalise, roads_sql.ROAD_NORMALISED_SQL),
    (jobs.road_quarantine, roads_sql.ROAD_QUARANTINE_SQL),
    (jobs.road_lengths, roads_sql.ROAD_LENGTHS_SQL),
    (jobs.district_boundary_check, roads_sql.BOUNDARY_CHECK_SQL),
    (jobs.catalog_resource_search, sources_sql.RESOURCE_SEARCH_SQL),
    (jobs.catalog_preferred_resource, sources_sql.PREFERRED_RESOURCE_SQL),
    (jobs.catalog_changed_resources, sources_sql.CHANGED_RESOURCES_SQL),
    (jobs.catalog_unresolved_packages, sources_sql.UNRESOLVED_PACKAGES_SQL),
    (jobs.feed_response_ingest, sources_sql.FEED_RESPONSE_EVENTS_SQL),
    (jobs.event_points, spatial_sql.EVENT_POINTS_SQL),
    (jobs.district_enrichment, spatial_sql.DISTRICT_ENRICHMENT_SQL),
    (jobs.district_month_counts, spatial_sql.DISTRICT_MONTH_COUNTS_SQL),
    (jobs.district_event_rates, spatial_sql.DISTRICT_EVENT_RATES_SQL),
    (jobs.district_rates_by_pcode, spatial_sql.DISTRICT_RATES_BY_PCODE_SQL),
    (jobs.rate_validation_rmse, spatial_sql.RATE_RMSE_SQL),
    (jobs.road_district_pairs, spatial_sql.ROAD_DISTRICT_PAIRS_SQL),
    (jobs.road_midpoints, spatial_sql.ROAD_MIDPOINTS_SQL),
    (jobs.road_model_risk, spatial_sql.ROAD_MODEL_RISK_SQL),
    (jobs.events_near_primary_roads, spatial_sql.EVENTS_NEAR_ROADS_SQL),
    (jobs.road_event_counts, spatial_sql.ROAD_EVENT_COUNTS_SQL),
    (jobs.road_observed_risk, spatial_sql.ROAD_OBSERVED_RISK_SQL),
    (jobs.rate_backtest, spatial_sql.RATE_BACKTEST_SQL),
    (jobs.road_warnings_stream, spatial_sql.ROAD_WARNINGS_SQL),
    (jobs.event_map_tiles, feed_sql.EVENT_TILES_SQL),
    (jobs.event_csv_rollup, feed_sql.PULL_ROLLUP_SQL),
    (jobs.feed_pull_cycle, sources_sql.REPLY_TOTALS_SQL),
    (jobs.district_month_history, monthly_sql.DISTRICT_MONTH_HISTORY_SQL),
    (jobs.country_month_reconciliation, reconciliation_sql.COUNTRY_MONTH_RECONCILIATION_SQL),
    (jobs.route_stops, spatial_sql.ROUTE_STOPS_SQL),
    (jobs.route_stop_costs, spatial_sql.ROUTE_STOP_COSTS_SQL),
    (jobs.route_centres, spatial_sql.ROUTE_CENTRES_SQL),
    (jobs.route_plan_greedy, spatial_sql.ROUTE_GREEDY_SQL),
    (jobs.shipped_route_plan, spatial_sql.SHIPPED_ROUTE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql, digits=9)
