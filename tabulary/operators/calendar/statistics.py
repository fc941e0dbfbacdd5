"""Aggregate statistics for scheduled events. Overlapping events are all counted."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.dates import format_date
from tabulary.functions.text import format_label
from tabulary.operators.calendar.events import DAY_KEY, filter_scheduled
from tabulary.operators.ranking import with_row_number

# The response format clients expect, and the response for a calendar with no scheduled events.
_STATISTICS_TEMPLATE = (
    '{"total":{},"total-current-week":{},"total-current-month":{},"per-day":{}}'
)
_NO_EVENTS_RESPONSE = '{"message":"no any event exist"}'


def daily_totals(events: DataFrame) -> DataFrame:
    """Count events and booked minutes per calendar and date. Supports streaming DataFrames."""
    return (
        filter_scheduled(events)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.col("end_min") - F.col("start_min")).alias("booked_minutes"),
        )
    )


def event_totals(events: DataFrame, today: dt.date) -> DataFrame:
    """Count events per calendar: overall, from today through Sunday, and in the whole current month.

    `per_day` is a JSON object of counts in date order. It is built from daily totals, so its size
    depends on the number of distinct dates rather than the number of events.
    """
    date = F.col("event_date")
    sunday = today + dt.timedelta(days=6 - today.weekday())

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("event_count")).otherwise(0))

    in_current_month = F.trunc(date, "month") == today.replace(day=1)
    day_entry = F.struct(date, format_date(date).alias("text"), "event_count")
    return (
        daily_totals(events)
        .groupBy("calendar_id")
        .agg(
            F.sum("event_count").alias("total"),
            count_where(date.between(today, sunday)).alias("total_current_week"),
            count_where(in_current_month).alias("total_current_month"),
            F.sort_array(F.collect_list(day_entry)).alias("days"),
        )
        .withColumn(
            "per_day", F.to_json(F.map_from_arrays("days.text", "days.event_count"))
        )
        .drop("days")
    )


def statistics_documents(
    events: DataFrame, requests: DataFrame, today: dt.date
) -> DataFrame:
    """Render `event_totals` as an HTTP `status` and JSON `document` per calendar in either input."""
    calendar_ids = (
        events.select("calendar_id").union(requests.select("calendar_id")).distinct()
    )
    totals = event_totals(events, today)
    document = format_label(_STATISTICS_TEMPLATE, *totals.columns[1:])
    return calendar_ids.join(totals, "calendar_id", "left").select(
        "calendar_id",
        F.when(F.col("total").isNotNull(), 200).otherwise(404).alias("status"),
        F.coalesce(document, F.lit(_NO_EVENTS_RESPONSE)).alias("document"),
    )


def events_per_day(events: DataFrame) -> DataFrame:
    """Count events and calendars per date across all calendars, with row numbers in date order."""
    counts_by_date = (
        daily_totals(events)
        .groupBy("event_date")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("calendar_count"),
        )
    )
    return with_row_number(counts_by_date, ["event_date"])
