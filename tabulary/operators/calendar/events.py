"""Event parsing and lookup, plus the key and ordering columns for events and requests.

A slot is a date with `start_min` and `end_min` in minutes since midnight. It is a half-open
interval, [start, end), so adjacent slots don't overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.dates import parse_clock, parse_date
from tabulary.operators.joins import null_safe_join
from tabulary.operators.projections import with_struct_fields

EVENT_KEY = ("calendar_id", "event_id")
DAY_KEY = ("calendar_id", "event_date")
SLOT_COLUMNS = ("event_date", "start_min", "end_min")
DETAIL_COLUMNS = ("event_name", "locations", "description")
EVENT_COLUMNS = (*EVENT_KEY, *SLOT_COLUMNS, *DETAIL_COLUMNS)
REQUEST_ORDER = ("received_at", "request_id")
WRITE_VERBS = ("POST", "PUT", "DELETE")


def with_slots(raw_events: DataFrame) -> DataFrame:
    """Parse the raw date and time strings into slot columns. Invalid values become null.

    The original date string is kept in `date_text`.
    """
    slot = F.struct(
        parse_date("date_text").alias("event_date"),
        parse_clock("from_time").alias("start_min"),
        parse_clock("to_time").alias("end_min"),
    )
    return with_struct_fields(
        raw_events.withColumnRenamed("event_date", "date_text"), slot
    )


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse all stored events into typed columns, including events with an invalid slot."""
    return with_slots(raw_events).select(*EVENT_COLUMNS)


def slot_reject_reason(date: Column, start: Column, end: Column) -> Column:
    """Return the first validation error for a parsed slot, or null if it is valid."""
    return (
        F.when(date.isNull(), "bad_date")
        .when(start.isNull() | end.isNull(), "bad_time")
        .when(start >= end, "time_conflict")
    )


def filter_scheduled(events: DataFrame) -> DataFrame:
    """Return the events with a valid slot. The others still reserve their ids but occupy no time."""
    return events.where("event_date IS NOT NULL AND start_min < end_min")


def invalid_events(raw_events: DataFrame) -> DataFrame:
    """Return the stored events with an invalid slot, in raw form, with a `reject_reason`."""
    return (
        with_slots(raw_events)
        .withColumn("reject_reason", slot_reject_reason(*map(F.col, SLOT_COLUMNS)))
        .where(F.col("reject_reason").isNotNull())
        .withColumn("event_date", F.col("date_text"))
        .select(*raw_events.columns, "reject_reason")
    )


def deduplicate_requests(requests: DataFrame, *verbs: str) -> DataFrame:
    """Filter requests to the given HTTP verbs and deduplicate them by `request_id`."""
    return requests.where(F.col("verb").isin(*verbs)).dropDuplicates(["request_id"])


def count_events_by_calendar(events: DataFrame) -> DataFrame:
    """Count the events in each non-empty calendar as `stored_events`."""
    return events.groupBy("calendar_id").agg(F.count("*").alias("stored_events"))


def with_event_count(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add `stored_events`, the event count of each row's calendar (0 for an unknown calendar)."""
    return null_safe_join(df, count_events_by_calendar(events), ["calendar_id"]).fillna(
        0, ["stored_events"]
    )


def lookup_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join each single-event GET to its event, flagging matches with `is_found`."""
    reads = deduplicate_requests(requests.where(F.col("event_id").isNotNull()), "GET")
    flagged_events = events.select(F.lit(True).alias("is_found"), "*")
    joined = null_safe_join(
        reads.select("request_id", *EVENT_KEY), flagged_events, EVENT_KEY
    )
    return joined.fillna(False, ["is_found"])
