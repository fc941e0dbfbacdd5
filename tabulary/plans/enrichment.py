"""Jobs that ingest holiday, location and weather data and use it to enrich events and cities."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.geo import geo_point
from tabulary.operators import forecasts, holidays, places
from tabulary.operators.calendar import enrichment
from tabulary.operators.calendar.events import EVENT_KEY, filter_scheduled, parse_events
from tabulary.operators.forecasts import WEATHER_COLUMNS
from tabulary.operators.projections import cast_columns
from tabulary.plans.calendar_reads import DEFAULT_TODAY
from tabulary.sources.delimited import read_delimited
from tabulary.sources.json_records import read_json_records
from tabulary.sources.layouts import (
    CALENDAR_EVENTS,
    CITY_POPULATIONS,
    EVENT_REQUESTS,
    FORECAST_DOCS,
    HOLIDAY_FEEDS,
    SUBURBS,
)
from tabulary.sources.store import write_table
from tabulary.sources.tables import load


def _load_enrichment_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    """Load the parsed events, holidays, gazetteer and forecast documents."""
    return (
        parse_events(load(spark, data_dir, CALENDAR_EVENTS)),
        holidays.parse_holiday_feeds(load(spark, data_dir, HOLIDAY_FEEDS)),
        load(spark, data_dir, SUBURBS),
        load(spark, data_dir, FORECAST_DOCS),
    )


def holidays_ingest(
    spark: SparkSession, json_path: str, output: str | None = None
) -> DataFrame:
    """Ingest holidays from JSON files landed as `feed_no=<n>/<file>`, in feed order."""
    records = read_json_records(spark, json_path, holidays.HOLIDAY_SCHEMA)
    feed_no = F.regexp_extract("file_path", r"/feed_no=(-?[0-9]+)/[^/]+\z", 1).cast(
        "bigint"
    )
    return write_table(
        holidays.parse_holiday_records(records.withColumn("feed_no", feed_no)),
        output,
        "holidays",
    )


def holiday_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend flag and holiday name for each scheduled event."""
    events = filter_scheduled(parse_events(load(spark, data_dir, CALENDAR_EVENTS)))
    parsed_holidays = holidays.parse_holiday_feeds(load(spark, data_dir, HOLIDAY_FEEDS))
    return enrichment.with_day_flags(
        events.select(*EVENT_KEY, "event_date"), parsed_holidays
    )


def suburbs_ingest(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest the semicolon-delimited gazetteer, and return suburb coordinates and shape lengths."""
    suburbs = read_delimited(spark, csv_path, SUBURBS, multi_line)
    suburbs = suburbs.withColumn("point", geo_point("geo_point"))
    return write_table(suburbs, output, "suburbs").select(
        "suburb_no",
        "suburb_name",
        "state_name",
        "point.lat",
        "point.lon",
        F.length("geo_shape").alias("shape_length"),
    )


def suburb_base_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the boundary of each suburb record with no nulls, and return the boundary vertices."""
    boundaries = places.suburb_boundaries(load(spark, data_dir, SUBURBS))
    return places.boundary_vertices(write_table(boundaries, output, "boundaries"))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each event by the suburb of its first location."""
    events = load(spark, data_dir, CALENDAR_EVENTS).select(*EVENT_KEY, "locations")
    return places.geocode_lookup(events, load(spark, data_dir, SUBURBS)).drop(
        "locations"
    )


def flatten_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each hourly forecast document into one row per time step."""
    return forecasts.flatten_forecast(
        load(spark, data_dir, FORECAST_DOCS), forecasts.HOURLY
    )


def flatten_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each daily forecast document into one row per day."""
    return forecasts.flatten_forecast(
        load(spark, data_dir, FORECAST_DOCS), forecasts.DAILY
    )


def forecast_asof(
    spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY
) -> DataFrame:
    """As-of join each upcoming event to the next forecast step for its suburb."""
    matched = forecasts.forecast_asof(
        filter_scheduled(parse_events(load(spark, data_dir, CALENDAR_EVENTS))),
        load(spark, data_dir, SUBURBS),
        load(spark, data_dir, FORECAST_DOCS),
        today,
    )
    return matched.select(
        *EVENT_KEY,
        "days_ahead",
        "hour_offset",
        "fetch_id",
        "timepoint",
        *WEATHER_COLUMNS,
    )


def city_forecasts(
    spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY
) -> DataFrame:
    """Return each city's daily forecast for the seven days starting on `today`."""
    daily_forecasts = forecasts.forecast_for_week(
        load(spark, data_dir, CITY_POPULATIONS),
        load(spark, data_dir, FORECAST_DOCS),
        today,
    )
    return daily_forecasts.select(
        "city_no", "forecast_date", "city", "weather", "temp_max", "temp_min"
    )


def city_weather(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = DEFAULT_TODAY,
    day: dt.date | None = None,
    k: int = 10,
) -> DataFrame:
    """Label the `k` most populous cities with their weather on `day`, by default two days ahead."""
    labelled_cities = forecasts.city_weather(
        load(spark, data_dir, CITY_POPULATIONS),
        load(spark, data_dir, FORECAST_DOCS),
        day or today + dt.timedelta(days=2),
        today,
        k,
    )
    row_no = F.col("row_no").cast("int")
    return labelled_cities.select(
        "city_no",
        row_no,
        "city",
        "lat",
        "lng",
        "weather",
        "temp_max",
        "temp_min",
        "label",
    )


def enrich_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Store and return scheduled events with their weekend flag, holiday, weather and links."""
    events, *reference_tables = _load_enrichment_inputs(spark, data_dir)
    enriched = enrichment.enrich_events(
        filter_scheduled(events), *reference_tables, today
    )
    return write_table(enriched, output, "enriched_events").select(
        *EVENT_KEY,
        "event_date",
        "weekend",
        "holiday",
        *WEATHER_COLUMNS,
        "self_href",
        "previous_href",
        "next_href",
    )


def event_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Write the full JSON response, with metadata and links, for each single-event GET request."""
    enriched = enrichment.enrich_events(
        *_load_enrichment_inputs(spark, data_dir), today
    )
    responses = enrichment.build_event_responses(
        load(spark, data_dir, EVENT_REQUESTS), enriched
    )
    stored_responses = write_table(responses, output, "event_responses", "json")
    return cast_columns(stored_responses, {"document": "string"})


def event_outlook(
    spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY
) -> DataFrame:
    """Summarise upcoming events by date and forecast weather."""
    return enrichment.summarise_upcoming_events(
        *_load_enrichment_inputs(spark, data_dir), today
    )
