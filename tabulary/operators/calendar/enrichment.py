"""Enrich events with weekend and holiday flags, weather forecasts and navigation links."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.dates import (
    format_time_of_day,
    format_date,
    is_weekend,
    parse_date,
)
from tabulary.functions.documents import to_nested_struct
from tabulary.functions.links import event_link, neighbour_link
from tabulary.operators.calendar.events import (
    EVENT_KEY,
    lookup_events,
    filter_scheduled,
)
from tabulary.operators.forecasts import WEATHER_COLUMNS, forecast_asof, with_forecast
from tabulary.operators.holidays import holiday_lookup
from tabulary.operators.ranking import with_lag_and_lead

TIMELINE_ORDER = ("event_date", "start_min", *EVENT_KEY)


def find_adjacent_events(
    events: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return each scheduled event's key with the keys of the previous and next events.

    By default all events share one timeline; `partition_by=["calendar_id"]` gives one per calendar.
    """
    order_by = [name for name in TIMELINE_ORDER if name not in partition_by]
    timeline = filter_scheduled(events).select(*partition_by, *order_by)
    linked = with_lag_and_lead(timeline, order_by, EVENT_KEY, partition_by)
    neighbour_columns = (
        f"{side}_{key}" for side in ("previous", "next") for key in EVENT_KEY
    )
    return linked.select(*EVENT_KEY, *neighbour_columns)


def with_day_flags(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `weekend` and `holiday` for each row's `event_date`."""
    return holiday_lookup(df.withColumn("weekend", is_weekend("event_date")), holidays)


def enrich_events(
    events: DataFrame,
    holidays: DataFrame,
    suburbs: DataFrame,
    forecast_docs: DataFrame,
    today: dt.date,
) -> DataFrame:
    """Add day flags, weather and links to the adjacent events in the same calendar.

    Events without a valid slot are excluded from the timeline, so they have no previous or next
    link and no other event links to them.
    """
    enriched = with_forecast(
        with_day_flags(events, holidays), suburbs, forecast_docs, today
    )
    neighbours = find_adjacent_events(events, ["calendar_id"])
    return enriched.join(neighbours, list(EVENT_KEY), "left").select(
        *events.columns,
        "weekend",
        "holiday",
        *WEATHER_COLUMNS,
        event_link("event_id").alias("self_href"),
        neighbour_link("previous_event_id").alias("previous_href"),
        neighbour_link("next_event_id").alias("next_href"),
    )


def summarise_upcoming_events(
    events: DataFrame,
    holidays: DataFrame,
    suburbs: DataFrame,
    forecast_docs: DataFrame,
    today: dt.date,
) -> DataFrame:
    """Count upcoming events, distinct calendars and booked minutes by date and forecast weather."""
    totals = (
        forecast_asof(filter_scheduled(events), suburbs, forecast_docs, today)
        .groupBy("event_date", "weather")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("calendar_id").alias("calendar_count"),
            F.sum(F.col("end_min") - F.col("start_min")).alias("booked_minutes"),
        )
    )
    keys = totals.columns[:2]
    measures = totals.columns[2:]
    return with_day_flags(totals, holidays).select(
        *keys, "weekend", "holiday", *measures
    )


def build_event_responses(requests: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build a nested `document` for each single-event GET from its `enrich_events` row.

    Events are looked up by id alone; the document is null if the calendar has no such id.
    """
    layout = {
        "id": "event_id",
        "name": "event_name",
        "date": format_date("event_date"),
        "from": format_time_of_day("start_min"),
        "to": format_time_of_day("end_min"),
        "location": "locations",
        "description": "description",
        "_metadata": {name: name for name in (*WEATHER_COLUMNS, "weekend", "holiday")},
        "_links": {
            rel: {"href": f"{rel}_href"} for rel in ("self", "previous", "next")
        },
    }
    document = F.when(F.col("is_found"), to_nested_struct(layout)).alias("document")
    return lookup_events(requests, enriched).select("request_id", "is_found", document)


def build_event_documents(raw_events: DataFrame) -> DataFrame:
    """Return each stored event's `calendar_id` and a nested `document` of its raw values."""
    layout = {
        "id": "event_id",
        "name": "event_name",
        "date": "event_date",
        "from": "from_time",
        "to": "to_time",
        "location": "locations",
        "description": "description",
        "_metadata": {"weekend": is_weekend(parse_date("event_date"))},
        "_links": {"self": {"href": event_link("event_id")}},
    }
    return raw_events.select("calendar_id", to_nested_struct(layout).alias("document"))
