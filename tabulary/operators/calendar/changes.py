"""Batch event inserts and deletes, with the same result as applying the requests sequentially.

Neither needs a sequential pass over a calendar: inserts only conflict within a day and are
assigned ids by rank, and only the first delete request for an event succeeds.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.operators.aggregates import first_per_key
from tabulary.operators.calendar.events import (
    DETAIL_COLUMNS,
    EVENT_COLUMNS,
    EVENT_KEY,
    REQUEST_ORDER,
    SLOT_COLUMNS,
    deduplicate_requests,
    with_event_count,
)
from tabulary.operators.calendar.ids import free_ids
from tabulary.operators.calendar.slots import admit_in_order
from tabulary.operators.calendar.validation import validate_events
from tabulary.operators.ranking import with_row_number, with_running_total
from tabulary.scratch import materialise, stage
from tabulary.sources.store import DELETED_COLUMN

REQUEST_COLUMNS = ("request_id", "calendar_id", "received_at", "verb")


class Changes(NamedTuple):
    """The result of applying a batch of requests to the typed events table.

    Attributes:
        outcomes: One row per request with its `outcome` and `event_id`.
        events: The final state of each changed event; `_deleted` marks tombstones.
    """

    outcomes: DataFrame
    events: DataFrame


def apply_changes(events: DataFrame, changed: DataFrame) -> DataFrame:
    """Merge a batch's `Changes.events` into `events` and return the full updated table."""
    unchanged = events.join(changed.select(*EVENT_KEY), list(EVENT_KEY), "left_anti")
    return unchanged.unionByName(
        changed.where(~F.col(DELETED_COLUMN)).select(*events.columns)
    )


def insert_events(events: DataFrame, requests: DataFrame) -> Changes:
    """Apply the POST requests. Each outcome is `created`, `overlap` or the rejection reason."""
    validated = validate_events(requests).select(
        *REQUEST_COLUMNS, "reject_reason", *SLOT_COLUMNS, *DETAIL_COLUMNS
    )
    validated = stage(validated, "creations")
    valid_requests = validated.where(F.col("reject_reason").isNull())
    accepted = admit_in_order(valid_requests, REQUEST_ORDER, booked=events).select(
        "calendar_id", F.inline("admitted")
    )
    ranked = with_row_number(
        accepted, REQUEST_ORDER, ["calendar_id"], keep=["calendar_id", "request_id"]
    )
    assigned_ids = ranked.join(
        free_ids(events, ranked), ["calendar_id", "row_no"]
    ).select("request_id", F.col("free_id").alias("event_id"))
    is_created = F.col("event_id").isNotNull()
    outcome = F.when(is_created, "created").otherwise(
        F.coalesce("reject_reason", F.lit("overlap"))
    )
    results = validated.join(stage(assigned_ids, "ids"), "request_id", "left")
    return Changes(
        results.select(*REQUEST_COLUMNS, outcome.alias("outcome"), "event_id"),
        results.where(is_created).select(
            *EVENT_COLUMNS, F.lit(False).alias(DELETED_COLUMN)
        ),
    )


def delete_events(events: DataFrame, requests: DataFrame) -> Changes:
    """Apply the DELETE requests. Outcomes include `events_left`, the calendar's remaining count."""
    deletions = deduplicate_requests(requests, "DELETE").select(
        *REQUEST_COLUMNS, "event_id"
    )
    successful = (
        first_per_key(
            deletions.select(*EVENT_KEY, *REQUEST_ORDER), EVENT_KEY, REQUEST_ORDER
        )
        .join(events, list(EVENT_KEY), "left_semi")
        .select("request_id", F.lit(1).alias("removed"))
    )
    results = with_running_total(
        deletions.join(successful, "request_id", "left"),
        F.col("removed"),
        REQUEST_ORDER,
        ["calendar_id"],
        "removed_so_far",
    )
    is_deleted = F.col("removed").isNotNull()
    outcomes = materialise(
        with_event_count(results, events).select(
            *REQUEST_COLUMNS,
            F.when(is_deleted, "deleted").otherwise("not_found").alias("outcome"),
            "event_id",
            (F.col("stored_events") - F.col("removed_so_far")).alias("events_left"),
        )
    )
    null_cols = [
        F.lit(None).cast(events.schema[c].dataType).alias(c)
        for c in (*SLOT_COLUMNS, *DETAIL_COLUMNS)
    ]
    deleted = outcomes.where(F.col("outcome") == "deleted")
    return Changes(
        outcomes,
        deleted.select(*EVENT_KEY, *null_cols, F.lit(True).alias(DELETED_COLUMN)),
    )
