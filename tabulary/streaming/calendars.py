"""Streaming jobs for calendar requests and events.

Duplicate requests can arrive arbitrarily late, so deduplication keeps request IDs in state without
a watermark. On a cluster, use Spark's RocksDB state store for this unbounded state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulary.functions.dates import truncate_to_hour, is_weekend
from tabulary.operators.calendar import validation
from tabulary.operators.calendar.events import (
    DAY_KEY,
    DETAIL_COLUMNS,
    SLOT_COLUMNS,
    deduplicate_requests,
    parse_events,
)
from tabulary.operators.calendar.statistics import daily_totals
from tabulary.operators.holidays import first_holiday_per_date, with_holiday
from tabulary.operators.places import suburb_points, with_point
from tabulary.plans.calendar_writes import apply_requests, create_calendars
from tabulary.scratch import materialise, stage
from tabulary.sources.store import Transaction, TableStore
from tabulary.streaming.sink import write_stream_to_store

_CREATE_REQUEST_COLUMNS = (
    "request_id",
    "calendar_id",
    "received_at",
    *SLOT_COLUMNS,
    *DETAIL_COLUMNS,
)


def process_requests(
    requests_df: DataFrame,
    events_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply requests to the `events` table, initialised from `events_df`, and log their `outcomes`.

    Requests are applied batch by batch, in arrival order within each batch. Events are stored
    sorted by calendar so that a small batch reads only the row groups for its calendars.
    """
    create_calendars(store, events_df.orderBy("calendar_id"))
    return write_stream_to_store(
        requests_df, store, "requests", apply_requests, interval=interval
    )


def validate_create_requests(
    requests_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Route create requests to `valid_requests` or `quarantine`, and update `hourly_outcomes`."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = materialise(validation.check_creations(batch_df))
        is_valid = F.col("reject_reason").isNull()
        txn.append(
            "valid_requests",
            validated_df.where(is_valid).select(*_CREATE_REQUEST_COLUMNS),
        )
        txn.append("quarantine", validation.get_rejected_requests(validated_df))
        counts_df = validated_df.select(
            truncate_to_hour("received_at").alias("hour_start"),
            F.coalesce("reject_reason", F.lit("valid")).alias("outcome"),
            F.lit(1).alias("request_count"),
        )
        if txn.has("hourly_outcomes"):
            counts_df = counts_df.unionByName(txn.read("hourly_outcomes"))
        total = F.sum("request_count").alias("request_count")
        txn.replace(
            "hourly_outcomes", counts_df.groupBy("hour_start", "outcome").agg(total)
        )

    create_requests_df = deduplicate_requests(requests_df, "POST")
    return write_stream_to_store(
        create_requests_df, store, "validation", write_batch, interval=interval
    )


def enrich_create_requests(
    requests_df: DataFrame,
    holidays_df: DataFrame,
    suburbs_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid create requests to `enriched_creations` with weekend, holiday and location data.

    Both lookup tables are staged once, when the query starts. They are joined per micro-batch,
    where adaptive query execution can handle skew on the suburb join key.
    """
    holiday_lookup_df = stage(first_holiday_per_date(holidays_df), "holidays")
    suburb_lookup_df = stage(suburb_points(suburbs_df), "points")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = validation.check_creations(batch_df).where(
            F.col("reject_reason").isNull()
        )
        flagged_df = valid_df.select(
            *_CREATE_REQUEST_COLUMNS, is_weekend("event_date").alias("weekend")
        )
        txn.append(
            "enriched_creations",
            with_point(with_holiday(flagged_df, holiday_lookup_df), suburb_lookup_df),
        )

    create_requests_df = deduplicate_requests(requests_df, "POST")
    return write_stream_to_store(
        create_requests_df, store, "enrichment", write_batch, interval=interval
    )


def track_daily_totals(
    events_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert event counts and booked minutes per calendar and day into `daily_totals`."""

    def write_batch(txn: Transaction, updated_totals_df: DataFrame) -> None:
        txn.upsert("daily_totals", updated_totals_df, DAY_KEY)

    totals_df = daily_totals(parse_events(events_df))
    return write_stream_to_store(
        totals_df, store, "daily_totals", write_batch, "update", interval
    )
