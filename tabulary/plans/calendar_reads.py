"""Jobs that query, list, count and audit the stored calendars without modifying them."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.geo import location_count
from tabulary.operators.calendar import (
    enrichment,
    ids,
    listing,
    slots,
    statistics,
    validation,
)
from tabulary.operators.calendar.events import (
    EVENT_KEY,
    SLOT_COLUMNS,
    deduplicate_requests,
    lookup_events,
    filter_scheduled,
    parse_events,
)
from tabulary.operators.ranking import with_row_number
from tabulary.operators.sorting import paginate, parse_order
from tabulary.scratch import materialise
from tabulary.sources.layouts import CALENDAR_EVENTS, EVENT_REQUESTS
from tabulary.sources.store import write_table
from tabulary.sources.tables import load

# Default reporting date. Jobs never read the system clock.
DEFAULT_TODAY = dt.date(2023, 3, 15)


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(load(spark, data_dir, CALENDAR_EVENTS))


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stored event, or a not-found result, for each single-event read request."""
    stored_events = load(spark, data_dir, CALENDAR_EVENTS).drop("locations")
    return lookup_events(load(spark, data_dir, EVENT_REQUESTS), stored_events)


def validate_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each create request's first validation error or its slot, and quarantine rejects."""
    validated = validation.validate_events(load(spark, data_dir, EVENT_REQUESTS))
    rejected_payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    results = materialise(
        validated.withColumn("payload", rejected_payload).select(
            *validation.QUARANTINE_COLUMNS, *SLOT_COLUMNS
        )
    )
    write_table(validation.get_rejected_requests(results), output, "quarantine")
    return results.select("request_id", "reject_reason", *SLOT_COLUMNS)


def interval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each create request's slot for overlaps with stored events, without booking it."""
    create_requests = deduplicate_requests(
        load(spark, data_dir, EVENT_REQUESTS), "POST"
    )
    candidates = materialise(
        filter_scheduled(validation.requested_slots(create_requests))
    )
    return slots.interval_overlap(candidates, _load_events(spark, data_dir)).drop(
        *SLOT_COLUMNS
    )


def free_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs that would be assigned to each calendar's pending create requests."""
    create_requests = deduplicate_requests(
        load(spark, data_dir, EVENT_REQUESTS), "POST"
    )
    return ids.free_ids(load(spark, data_dir, CALENDAR_EVENTS), create_requests)


def free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the available time slots on each day that has bookings."""
    return slots.free_slots(_load_events(spark, data_dir))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of stored events that overlap."""
    return slots.double_bookings(_load_events(spark, data_dir))


def validate_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the page, fields and sort order of each list request against its calendar."""
    validated = listing.validate_list_requests(
        load(spark, data_dir, EVENT_REQUESTS), load(spark, data_dir, CALENDAR_EVENTS)
    )
    return validated.select("request_id", "outcome", "max_page", "self_href")


def list_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the page of events for each list request, and write the pages as JSON."""
    pages = materialise(
        listing.list_events(
            load(spark, data_dir, EVENT_REQUESTS), _load_events(spark, data_dir)
        )
    )
    write_table(listing.build_page_documents(pages), output, "pages", "json")
    return pages.drop("page", "page_size", "self_href")


def calendar_pages(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Paginate every calendar's default listing and return all pages."""
    return listing.paginate_calendars(load(spark, data_dir, CALENDAR_EVENTS), size)


def events_page(
    spark: SparkSession,
    data_dir: str,
    order: str = "+event_date,+start_min",
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """Return one page of events across all calendars, sorted by any of the listing columns."""
    listing_df = listing.select_listing_fields(_load_events(spark, data_dir))
    return paginate(listing_df, f"{order},+calendar_id,+event_id", page, size).rows


def sort_events(
    spark: SparkSession, data_dir: str, order: str = "+date,-name"
) -> DataFrame:
    """Assign each event a global row number by `order` across all calendars."""
    keys = [*parse_order(order, listing.FIELDS), *EVENT_KEY]
    listing_df = listing.select_listing_fields(_load_events(spark, data_dir))
    return with_row_number(
        listing_df, keys, keep=[*EVENT_KEY, "event_date", "event_name"]
    )


def adjacent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's previous and next event in chronological order across all calendars."""
    return enrichment.find_adjacent_events(_load_events(spark, data_dir))


def event_statistics(
    spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY
) -> DataFrame:
    """Count each calendar's events in total, for the rest of the week, this month and per day."""
    return statistics.event_totals(_load_events(spark, data_dir), today)


def statistics_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Write a JSON statistics document, or a not-found response, for each known calendar."""
    requests = load(spark, data_dir, EVENT_REQUESTS)
    documents = statistics.statistics_documents(
        _load_events(spark, data_dir), requests, today
    )
    return write_table(documents, output, "statistics_documents")


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and calendars per date for a bar chart."""
    return statistics.events_per_day(_load_events(spark, data_dir))


def event_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every event as a nested JSON document, then read back and return the export."""
    documents = enrichment.build_event_documents(load(spark, data_dir, CALENDAR_EVENTS))
    return write_table(documents, output, "event_documents", "json").select(
        "calendar_id",
        F.col("document.id").alias("event_id"),
        F.to_json("document").alias("document"),
        F.col("document.name").alias("event_name"),
        "document.description",
        location_count(F.col("document.location")).alias("location_count"),
        F.try_element_at("document.location", F.lit(-1))["street"].alias("last_street"),
        "document._metadata.weekend",
        F.col("document._links.self.href").alias("self_href"),
    )
