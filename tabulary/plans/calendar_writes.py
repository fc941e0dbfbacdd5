"""Jobs that persist calendars in a table store and apply requests to them.

The store holds the typed `events` table and the `outcomes` table, which has one row per request.
Both are updated in a single commit, and a request that has an outcome is never applied again.
Calendars in the data directory only seed a store that has no `events` table yet.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.dates import format_time_of_day, format_date, format_timestamp
from tabulary.functions.geo import location_count, location_suburb
from tabulary.functions.links import event_link
from tabulary.operators.calendar import changes, history, replay, responses
from tabulary.operators.calendar.changes import Changes
from tabulary.operators.calendar.events import (
    WRITE_VERBS,
    EVENT_COLUMNS,
    EVENT_KEY,
    SLOT_COLUMNS,
    deduplicate_requests,
    invalid_events,
    filter_scheduled,
    parse_events,
)
from tabulary.operators.calendar.listing import select_listing_fields
from tabulary.operators.calendar.slots import repair_calendar
from tabulary.operators.joins import prefilter_by_keys
from tabulary.scratch import materialise
from tabulary.sources.layouts import CALENDAR_EVENTS, EVENT_REQUESTS
from tabulary.sources.store import Transaction, TableStore, write_table
from tabulary.sources.tables import load, locate, read_input

MAX_PUSHED_CALENDARS = 1_000
OUTCOME_COLUMNS = {
    "request_id": "bigint",
    "calendar_id": "bigint",
    "received_at": "timestamp_ntz",
    "verb": "string",
    "outcome": "string",
    "event_id": "bigint",
    "event_name": "string",
    "event_date": "date",
    "start_min": "int",
    "end_min": "int",
    "events_left": "bigint",
}


def create_calendars(store: TableStore, stored: DataFrame) -> None:
    """Create the `events` table, if missing, by parsing `stored`, which may be empty."""
    if not store.snapshot().has("events"):
        with store.commit() as txn:
            txn.replace("events", parse_events(stored))


def apply_requests(
    version: Transaction,
    requests: DataFrame,
    operator: Callable[[DataFrame, DataFrame], Changes] = replay.replay_requests,
) -> DataFrame:
    """Apply the requests that have no outcome yet, and return the operator's outcomes for them."""
    events = version.read("events")
    if version.has("outcomes"):
        min_received_at = F.min("received_at").cast("string")
        batch_start, calendar_count = requests.agg(
            min_received_at, F.count_distinct("calendar_id")
        ).first()
        # Incremental batches are usually small, so avoid reading or shuffling unaffected calendars.
        calendars = requests.select("calendar_id").distinct()
        if calendar_count <= MAX_PUSHED_CALENDARS:
            calendar_ids = [calendar_id for (calendar_id,) in calendars.collect()]
            events = events.where(F.col("calendar_id").isin(calendar_ids))
        else:
            events = prefilter_by_keys(events, calendars, calendar_count)
        # Duplicate requests share a timestamp, so outcomes older than this batch can be skipped.
        existing_outcomes = version.read("outcomes").where(
            F.col("received_at") >= F.lit(batch_start).cast("timestamp_ntz")
        )
        requests = requests.join(existing_outcomes, "request_id", "left_anti")
    result = operator(events, requests)
    result_columns = result.outcomes.columns
    outcomes = result.outcomes.select(
        [
            name if name in result_columns else F.lit(None).cast(data_type).alias(name)
            for name, data_type in OUTCOME_COLUMNS.items()
        ]
    )
    version.upsert("events", result.events, EVENT_KEY)
    version.append("outcomes", outcomes)
    return result.outcomes


def _apply_verb(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    operator: Callable,
    verb: str,
) -> DataFrame:
    """Apply the logged requests with the given HTTP verb, and return all its stored outcomes."""
    store = TableStore(spark, output)
    create_calendars(store, load(spark, data_dir, CALENDAR_EVENTS))
    matches_verb = F.col("verb") == verb
    with store.commit() as txn:
        apply_requests(
            txn, load(spark, data_dir, EVENT_REQUESTS).where(matches_verb), operator
        )
    return txn.read("outcomes").where(matches_verb)


def insert_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply POST requests, rejecting invalid or overlapping events and assigning the rest ids."""
    outcomes = _apply_verb(spark, data_dir, output, changes.insert_events, "POST")
    last_update = F.when(F.col("outcome") == "created", format_timestamp("received_at"))
    return outcomes.select(
        "request_id",
        "calendar_id",
        "outcome",
        "event_id",
        event_link("event_id").alias("self_href"),
        last_update.alias("last_update"),
    )


def patch_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the partial updates, checking each merged event for validity and overlap."""
    outcomes = _apply_verb(spark, data_dir, output, replay.patch_events, "PUT")
    return outcomes.select(
        "request_id", *EVENT_KEY, "outcome", "event_name", *SLOT_COLUMNS
    )


def delete_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply DELETE requests, reporting unknown ids and each calendar's remaining event count."""
    outcomes = _apply_verb(spark, data_dir, output, changes.delete_events, "DELETE")
    return outcomes.select("request_id", *EVENT_KEY, "outcome", "events_left")


def replay_log(
    spark: SparkSession, calendar_path: str, log_path: str, output: str | None = None
) -> DataFrame:
    """Replay a log of inserts, updates and deletes, and return the resulting calendars.

    Rejected requests are also appended to the `refusals` table, with their payloads and reasons.
    """
    store = TableStore(spark, output)
    create_calendars(store, read_input(spark, calendar_path, CALENDAR_EVENTS))
    write_requests = read_input(spark, log_path, EVENT_REQUESTS).where(
        F.col("verb").isin(*WRITE_VERBS)
    )
    with store.commit() as txn:
        outcomes = apply_requests(txn, write_requests)
        rejected = outcomes.where(~F.col("outcome").isin(*replay.ACCEPTED_OUTCOMES))
        reject_reasons = rejected.select(
            "request_id", F.col("outcome").alias("reject_reason")
        )
        unique_requests = deduplicate_requests(
            write_requests.drop("list_args"), *WRITE_VERBS
        )
        txn.append("refusals", unique_requests.join(reject_reasons, "request_id"))
    return select_listing_fields(txn.read("events"))


def calendar_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all write requests in a data directory against its calendars."""
    paths = (
        locate(spark, data_dir, layout) for layout in (CALENDAR_EVENTS, EVENT_REQUESTS)
    )
    return replay_log(spark, *paths, output)


def write_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all logged write requests, and store the status and JSON response for each."""
    store = TableStore(spark, output)
    create_calendars(store, load(spark, data_dir, CALENDAR_EVENTS))
    write_requests = load(spark, data_dir, EVENT_REQUESTS).where(
        F.col("verb").isin(*WRITE_VERBS)
    )
    with store.commit() as txn:
        txn.append(
            "responses", responses.build_responses(apply_requests(txn, write_requests))
        )
    return txn.read("responses")


def answer_reads(
    spark: SparkSession, calendar_path: str, log_path: str, output: str | None = None
) -> DataFrame:
    """Resolve each logged read and list request against its calendar as of the request time."""
    events = parse_events(read_input(spark, calendar_path, CALENDAR_EVENTS))
    read_results = history.resolve_reads_as_of(
        events, read_input(spark, log_path, EVENT_REQUESTS)
    )
    return write_table(read_results, output, "read_answers")


def calendar_reads_as_of(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve a data directory's read and list requests, each reflecting all earlier writes."""
    paths = (
        locate(spark, data_dir, layout) for layout in (CALENDAR_EVENTS, EVENT_REQUESTS)
    )
    return answer_reads(spark, *paths, output)


def calendar_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite `events` with the data directory's valid events, and quarantine invalid ones."""
    raw_events = load(spark, data_dir, CALENDAR_EVENTS)
    store = TableStore(spark, output)
    create_calendars(store, raw_events.limit(0))
    with store.commit() as txn:
        txn.replace("events", filter_scheduled(parse_events(raw_events)))
        txn.replace("invalid_events", invalid_events(raw_events))
    return txn.read("events").select(
        *EVENT_KEY,
        "event_name",
        *SLOT_COLUMNS,
        format_date("event_date").alias("date_text"),
        format_time_of_day("start_min").alias("from_text"),
        format_time_of_day("end_min").alias("to_text"),
        location_count("locations").alias("location_count"),
        location_suburb("locations").alias("suburb"),
        "description",
    )


def calendar_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the calendars without double bookings, keeping the event with the smaller id."""
    raw_events = load(spark, data_dir, CALENDAR_EVENTS)
    repair_results = materialise(repair_calendar(parse_events(raw_events)))
    is_kept = F.col("kept")
    with TableStore(spark, output).commit() as txn:
        txn.replace("events", repair_results.where(is_kept).select(*EVENT_COLUMNS))
        txn.replace("removed_events", repair_results.where(~is_kept).drop("kept"))
        txn.replace("invalid_events", invalid_events(raw_events))
    return repair_results.select(*EVENT_KEY, "kept", "blocked_by")
