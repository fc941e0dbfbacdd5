"""Parse raw weather documents and join their forecast steps to events and cities."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.dates import days_ahead, forecast_offset_hours
from tabulary.functions.documents import parse_json_column
from tabulary.functions.geo import location_suburb
from tabulary.functions.text import format_label, fill_unknown
from tabulary.operators.aggregates import last_per_key
from tabulary.operators.joins import null_safe_join, prefilter_by_keys
from tabulary.operators.places import suburb_points
from tabulary.operators.sorting import top_k
from tabulary.scratch import stage

HOURLY = "hourly"
DAILY = "daily"
HOURLY_STEP_SCHEMA = "struct<timepoint:int,weather:string,rh2m:string,temp2m:int>"
DAILY_STEP_SCHEMA = "struct<weather:string,temp2m:struct<max:int,min:int>>"

# Inclusive forecast horizon used for each product; today is day 0.
HOURLY_HORIZON_DAYS = 7
DAILY_HORIZON_DAYS = 6

COORDINATE_COLUMNS = ("lat", "lon")
FORECAST_KEY = ("product", *COORDINATE_COLUMNS)
FETCH_ORDER = ("fetched_at", "fetch_id")
WEATHER_COLUMNS = ("weather", "humidity", "temperature")
CITY_LABEL_TEMPLATE = "{}\n{}\ntemp_max: {}\ntemp_min: {}"


def parse_forecast_steps(step_schema: str) -> Column:
    """Parse the forecast steps from `payload`; null if it is malformed or has no `dataseries`."""
    return parse_json_column("payload", f"struct<dataseries:array<{step_schema}>>")[
        "dataseries"
    ]


def _hourly_fields(step: Column) -> dict[str, Column]:
    return {
        "timepoint": step["timepoint"],
        "weather": step["weather"],
        "humidity": step["rh2m"],
        "temperature": step["temp2m"],
    }


def _daily_fields(step: Column) -> dict[str, Column]:
    return {
        "weather": step["weather"],
        "temp_max": step["temp2m"]["max"],
        "temp_min": step["temp2m"]["min"],
    }


_PRODUCTS = {
    HOURLY: (HOURLY_STEP_SCHEMA, _hourly_fields),
    DAILY: (DAILY_STEP_SCHEMA, _daily_fields),
}


def flatten_forecast(docs: DataFrame, product: str) -> DataFrame:
    """Explode a product's documents into one row per forecast step, with a zero-based `step_no`."""
    if product not in _PRODUCTS:
        raise ValueError(
            f"Unknown forecast product {product!r}; choose from {list(_PRODUCTS)}"
        )
    step_schema, extract_fields = _PRODUCTS[product]
    steps = F.posexplode(parse_forecast_steps(step_schema)).alias("step_no", "step")
    return (
        docs.where(F.col("product") == product)
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", steps, *COORDINATE_COLUMNS)
        .withColumns(extract_fields(F.col("step")))
        .drop("step")
    )


def get_latest_documents(docs: DataFrame) -> DataFrame:
    """Return the latest document per product and location, even if its payload is malformed."""
    return last_per_key(docs, FORECAST_KEY, FETCH_ORDER)


def _get_latest_steps(docs: DataFrame, product: str) -> DataFrame:
    """Return the `steps` of the latest document per location. Older documents are never parsed."""
    step_schema, _ = _PRODUCTS[product]
    product_docs = docs.where(F.col("product") == product).where(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    steps = parse_forecast_steps(step_schema).alias("steps")
    return get_latest_documents(product_docs).select(
        *COORDINATE_COLUMNS, "fetch_id", steps
    )


def within_hourly_horizon(today: dt.date) -> Column:
    """Return whether `event_date` falls within the hourly forecast horizon."""
    return F.col("event_date").between(
        today, today + dt.timedelta(days=HOURLY_HORIZON_DAYS)
    )


def with_forecast(
    events: DataFrame, suburbs: DataFrame, docs: DataFrame, today: dt.date
) -> DataFrame:
    """Enrich each event with the next forecast step for its suburb, or dashes outside the horizon.

    The next step is the first, in document order, after the hour in which the event starts. It is
    looked up once per suburb and hour; joining on the hour also reduces skew from popular suburbs.
    The lookup is staged first so that Spark knows its size and can avoid shuffling the events.
    """
    forecasts = null_safe_join(
        suburb_points(suburbs),
        _get_latest_steps(docs, HOURLY),
        COORDINATE_COLUMNS,
        "inner",
    )
    keyed_events = events.withColumns(
        {
            "suburb": location_suburb("locations"),
            "days_ahead": days_ahead("event_date", today),
            "hour_offset": forecast_offset_hours("event_date", "start_min", today),
        }
    )
    later_steps = F.filter(
        "steps", lambda step: step["timepoint"] > F.col("hour_offset")
    )
    lookup_keys = (
        keyed_events.where(within_hourly_horizon(today))
        .select("suburb", "hour_offset")
        .distinct()
    )
    forecast_lookup = (
        null_safe_join(
            lookup_keys,
            forecasts.select("suburb", "fetch_id", "steps"),
            ["suburb"],
            "inner",
        )
        .withColumn("step", F.get(later_steps, 0))
        .withColumns(_hourly_fields(F.col("step")))
        .drop("steps", "step")
    )
    enriched = null_safe_join(
        keyed_events, stage(forecast_lookup, "forecasts"), lookup_keys.columns
    )
    return enriched.withColumns({name: fill_unknown(name) for name in WEATHER_COLUMNS})


def forecast_asof(
    events: DataFrame, suburbs: DataFrame, docs: DataFrame, today: dt.date
) -> DataFrame:
    """Filter events to the hourly forecast horizon and enrich them using `with_forecast`."""
    return with_forecast(
        events.where(within_hourly_horizon(today)), suburbs, docs, today
    )


def _with_daily_steps(cities: DataFrame, docs: DataFrame) -> DataFrame:
    forecasts = _get_latest_steps(docs, DAILY).select(
        "lat", F.col("lon").alias("lng"), "steps"
    )
    return null_safe_join(cities, forecasts, ["lat", "lng"])


def forecast_for_day(
    cities: DataFrame, docs: DataFrame, day: dt.date, today: dt.date
) -> DataFrame:
    """Add each city's weather and temperatures on `day`, treating a document's first step as today."""
    offset = (day - today).days
    if not 0 <= offset <= DAILY_HORIZON_DAYS:
        raise ValueError(f"{day} is not 0 to {DAILY_HORIZON_DAYS} days after {today}")
    step = F.get("steps", offset)
    return (
        _with_daily_steps(cities, docs).withColumns(_daily_fields(step)).drop("steps")
    )


def forecast_for_week(cities: DataFrame, docs: DataFrame, today: dt.date) -> DataFrame:
    """Return one row per city and `forecast_date` in the daily horizon, even with no forecast."""
    offset = F.col("offset")
    return (
        _with_daily_steps(cities, docs)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(DAILY_HORIZON_DAYS)))
        )
        .withColumn("forecast_date", F.date_add(F.lit(today), offset))
        .withColumns(_daily_fields(F.get("steps", offset)))
        .drop("steps", "offset")
    )


def city_weather(
    cities: DataFrame, docs: DataFrame, day: dt.date, today: dt.date, k: int = 10
) -> DataFrame:
    """Return the `k` most populous cities with their forecast for `day` and a map `label`."""
    top_cities = top_k(cities, "-population,+city_no", k)
    city_docs = prefilter_by_keys(
        docs, top_cities.select("lat", F.col("lng").alias("lon")), k
    )
    label = format_label(CITY_LABEL_TEMPLATE, "city", "weather", "temp_max", "temp_min")
    return forecast_for_day(top_cities, city_docs, day, today).withColumn(
        "label", label
    )
