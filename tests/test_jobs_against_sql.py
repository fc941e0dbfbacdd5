"""Test that every job expressible in SQL exactly matches its reference query run in DuckDB."""

import pytest

from tabulary.plans import (
    calendar_reads,
    calendar_sql,
    calendar_writes,
    catalogue,
    catalogue_sql,
    enrichment,
    enrichment_sql,
    models,
    models_sql,
    traffic,
    traffic_sql,
)
from tests.support import assert_same_rows, query_duckdb

SQL_BY_JOB = {
    catalogue.catalogue_profile_and_trim: catalogue_sql.MISSING_BY_COLUMN,
    catalogue.catalogue_clean: catalogue_sql.CLEAN_PLACES_AND_YEARS,
    catalogue.publications_after: catalogue_sql.LONDON_PUBLICATIONS_AFTER_1866,
    catalogue.search_catalogue: catalogue_sql.LATER_BOOKS_OUTSIDE_LONDON,
    catalogue.publications_by_country: catalogue_sql.PUBLICATIONS_BY_COUNTRY,
    catalogue.books_with_cities: catalogue_sql.BOOKS_WITH_CITIES,
    catalogue.unmatched_places: catalogue_sql.UNMATCHED_PLACES,
    catalogue.column_value_profile: catalogue_sql.COLUMN_VALUE_PROFILE,
    catalogue.preview: catalogue_sql.FIRST_BOOKS,
    traffic.traffic_null_profile: traffic_sql.MISSING_BY_COLUMN,
    traffic.flow_direction: traffic_sql.FLOW_DIRECTION,
    traffic.direction_counts: traffic_sql.DIRECTION_COUNTS,
    traffic.period_average: traffic_sql.PERIOD_AVERAGE,
    traffic.top_outbound_countries: traffic_sql.TOP_OUTBOUND_COUNTRIES,
    traffic.orient_endpoints: traffic_sql.ORIENTED_SERVICES,
    traffic.pivot_counts: traffic_sql.SERVICES_BY_YEAR,
    traffic.route_service_trend: traffic_sql.ROUTE_SERVICE_TREND,
    traffic.airline_service_distribution: traffic_sql.AIRLINE_SERVICE_DISTRIBUTION,
    traffic.distinct_seat_reports: traffic_sql.DISTINCT_SEAT_REPORTS,
    traffic.services_with_traffic: traffic_sql.SERVICES_WITH_TRAFFIC,
    traffic.country_year_totals: traffic_sql.COUNTRY_YEAR_TOTALS,
    traffic.traffic_seats_reconciliation: traffic_sql.UNMATCHED_ROUTE_MONTHS,
    traffic.route_month_utilisation: traffic_sql.ROUTE_MONTH_UTILISATION,
    traffic.monthly_utilisation: traffic_sql.MONTHLY_UTILISATION,
    traffic.seat_utilisation: traffic_sql.YEARLY_UTILISATION,
    traffic.traffic_upsert: traffic_sql.CURRENT_TRAFFIC,
    calendar_reads.lookup_by_key: calendar_sql.EVENTS_BY_KEY,
    calendar_reads.validate_events: calendar_sql.CREATION_VALIDATION_RESULTS,
    calendar_reads.interval_overlap: calendar_sql.SLOT_CONFLICTS,
    calendar_reads.free_ids: calendar_sql.FREE_IDS,
    calendar_reads.free_slots: calendar_sql.FREE_SLOTS,
    calendar_reads.double_bookings: calendar_sql.DOUBLE_BOOKINGS,
    calendar_reads.validate_list_requests: calendar_sql.LISTING_VALIDATION_RESULTS,
    calendar_reads.list_events: calendar_sql.LISTED_EVENTS,
    calendar_reads.calendar_pages: calendar_sql.CALENDAR_PAGES,
    calendar_reads.events_page: calendar_sql.EARLIEST_EVENTS,
    calendar_reads.sort_events: calendar_sql.EVENTS_BY_DATE_AND_NAME,
    calendar_reads.adjacent_events: calendar_sql.ADJACENT_EVENTS,
    calendar_reads.event_statistics: calendar_sql.EVENT_STATISTICS,
    calendar_reads.events_per_day: calendar_sql.EVENTS_PER_DAY,
    calendar_writes.delete_events: calendar_sql.DELETION_OUTCOMES,
    calendar_writes.calendar_store: calendar_sql.STORED_CALENDAR,
    enrichment.holiday_lookup: enrichment_sql.EVENT_HOLIDAYS,
    enrichment.suburb_base_map: enrichment_sql.BOUNDARY_VERTICES,
    enrichment.geocode_lookup: enrichment_sql.EVENT_POINTS,
    enrichment.flatten_hourly_forecast: enrichment_sql.HOURLY_STEPS,
    enrichment.flatten_daily_forecast: enrichment_sql.DAILY_STEPS,
    enrichment.forecast_asof: enrichment_sql.NEXT_FORECAST_STEPS,
    enrichment.city_forecasts: enrichment_sql.CITY_FORECASTS,
    enrichment.city_weather: enrichment_sql.LARGEST_CITIES_WEATHER,
    enrichment.enrich_events: enrichment_sql.ENRICHED_EVENTS,
    enrichment.event_outlook: enrichment_sql.EVENT_OUTLOOK,
    models.ordinal_encode: models_sql.ENCODED_SITES,
    models.drop_near_constant: models_sql.NEAR_CONSTANT_FEATURES,
    models.chi2_select: models_sql.FEATURE_SCORES,
    models.rating_by_shops: models_sql.RATING_BY_SHOPS,
    models.grouped_trend: models_sql.REVENUE_TRENDS,
    models.assemble_features: models_sql.DIET_FEATURES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = query_duckdb(data_dir, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(job(spark, data_dir), expected)
