"""Replay a mixed request log with results equivalent to serial execution.

Only requests whose outcome depends on earlier ones are processed sequentially. Spark parses and
validates all requests, resolves the stateless ones, and builds a single snapshot of the free ids,
days and events that the rest can affect. Locations and descriptions are merged afterwards.

The remaining requests are resolved in shards (the `lane` column). A calendar with create requests
is a single shard, because each assigned id depends on every earlier outcome and determines which
event a later request refers to. Otherwise a long queue is split into independent shards: the
connected components of its days and events.

A shard with more than `wave_size` requests is resolved in consecutive batches (the `wave` column),
with only the changes carried forward. A task processes at most that many requests per shard, plus
the state they need, and never loads a whole calendar.
"""

import datetime as dt
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulary.functions.numbers import integer_divide
from tabulary.operators.aggregates import last_per_key
from tabulary.operators.calendar.changes import REQUEST_COLUMNS, Changes, apply_changes
from tabulary.operators.calendar.events import (
    DAY_KEY,
    EVENT_COLUMNS,
    EVENT_KEY,
    REQUEST_ORDER,
    SLOT_COLUMNS,
    deduplicate_requests,
)
from tabulary.operators.calendar.ids import free_ids
from tabulary.operators.calendar.sequencer import (
    DECISION_SCHEMA,
    INVALID,
    UNCHANGED,
    Step,
    decide,
)
from tabulary.operators.calendar.slots import longest_slots
from tabulary.operators.calendar.validation import (
    creation_error,
    parse_payloads,
    unknown_property_error,
)
from tabulary.operators.components import connected_components, replace_with_roots
from tabulary.operators.joins import null_safe_join, broadcast_if_small
from tabulary.operators.ranking import with_row_number
from tabulary.scratch import materialise, new_scratch_path
from tabulary.sources.store import DELETED_COLUMN

WAVE_SIZE = 200_000
LONG_QUEUE_THRESHOLD = 20_000
ACCEPTED_OUTCOMES = ("created", "updated", "deleted")

# Columns tracked by the sequencer, and large columns that bypass it.
TRACKED_COLUMNS = (*SLOT_COLUMNS, "event_name")
LARGE_COLUMNS = ("locations", "description")
_SHARD_KEY = ("calendar_id", "lane")
_MIN_EPOCH_DAY = (dt.date.min - dt.date(1970, 1, 1)).days


def replay_requests(
    events: DataFrame,
    requests: DataFrame,
    wave_size: int = WAVE_SIZE,
    long_queue: int = LONG_QUEUE_THRESHOLD,
) -> Changes:
    """Apply POST, PUT and DELETE requests together, and resolve each single-event GET.

    The outcome of an accepted create or update includes the event's resulting slot and name, and
    the large fields it set, each wrapped in a struct. A rejection includes the `refused_slot` or
    `stray_property` that caused it. `wave_size` and `long_queue` only affect how work is distributed.
    """
    parsed = materialise(_parse_requests(requests))
    is_pending = F.col("settled").isNull()
    pending = _PendingRequests(
        parsed.where(is_pending).drop(*LARGE_COLUMNS, "stray_property")
    )
    snapshot = pending.facts(events.select(*EVENT_KEY, *TRACKED_COLUMNS))
    classified = _resolve_stateless_requests(pending.requests, snapshot)
    stateless = classified.where(~is_pending).select(
        "request_id", F.col("settled").alias("outcome")
    )
    decisions = _resolve_by_shard(
        classified.where(is_pending), snapshot, pending.longest, wave_size, long_queue
    )
    decisions = decisions.unionByName(stateless, allowMissingColumns=True)

    nested_decisions = decisions.select(
        "request_id", F.struct("outcome", "event_id", *TRACKED_COLUMNS).alias("new")
    )
    outcome = F.coalesce("settled", "new.outcome")
    slot = F.struct(
        *(F.coalesce(f"new.{name}", name).alias(name) for name in SLOT_COLUMNS)
    )
    outcomes = materialise(
        parsed.join(nested_decisions, "request_id", "left").select(
            *REQUEST_COLUMNS,
            outcome.alias("outcome"),
            F.coalesce("new.event_id", "event_id").alias("event_id"),
            *(
                F.when(outcome.isin(*ACCEPTED_OUTCOMES), F.col(f"new.{n}")).alias(n)
                for n in TRACKED_COLUMNS
            ),
            *LARGE_COLUMNS,
            F.when(outcome.isin("overlap", "time_conflict"), slot).alias(
                "refused_slot"
            ),
            "stray_property",
        )
    )
    return Changes(outcomes, _final_event_states(events, outcomes, pending.size))


def patch_events(events: DataFrame, requests: DataFrame, **sharing: int) -> Changes:
    """Apply only the PUT requests, in arrival order, so each sees the effect of earlier ones."""
    return replay_requests(events, requests.where(F.col("verb") == "PUT"), **sharing)


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the requests, setting `settled` for those that fail regardless of calendar state."""
    verb = F.col("verb")
    has_id = F.col("event_id").isNotNull()
    deduplicated = deduplicate_requests(
        requests.where((verb != "GET") | has_id), "POST", "PUT", "DELETE", "GET"
    )
    return parse_payloads(deduplicated).select(
        *REQUEST_COLUMNS,
        F.when(verb != "POST", F.col("event_id")).alias("event_id"),
        F.when(verb == "POST", creation_error())
        .when(~has_id, "not_found")
        .alias("settled"),
        F.coalesce("fault", unknown_property_error()).alias("fault"),
        "stray_property",
        *TRACKED_COLUMNS,
        *(f"sets_{name}" for name in TRACKED_COLUMNS),
        # Wrap in a struct to distinguish an explicit null from an unset field.
        *(
            F.when(F.col(f"sets_{name}"), F.struct(name)).alias(name)
            for name in LARGE_COLUMNS
        ),
    )


class _CalendarSnapshot(NamedTuple):
    """The targeted `events`, the `busy` slots of other events, and `free` ids if any are needed."""

    events: DataFrame
    busy: DataFrame
    free: DataFrame | None


class _PendingRequests:
    """Unresolved requests, with counts that bound the size of the join key tables built from them."""

    def __init__(self, requests: DataFrame):
        self.requests = requests
        calendar_counts = requests.groupBy("calendar_id").agg(
            F.count("*").alias("length"),
            F.count_if(F.col("verb") == "POST").alias("creations"),
        )
        stats = calendar_counts.agg(
            F.sum("length"), F.max("length"), F.sum("creations")
        )
        self.size, self.longest, self.creations = stats.fillna(0).first()

    def facts(self, events: DataFrame) -> _CalendarSnapshot:
        """Build a snapshot of the calendar state needed to resolve these requests."""
        create_requests = self.requests.where(F.col("verb") == "POST")
        free = None
        if self.creations:
            free = free_ids(events, create_requests).drop("row_no").toDF(*EVENT_KEY)
        return _CalendarSnapshot(*self.surroundings(events), free)

    def surroundings(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the targeted events and the busy slots of other events on the affected days."""
        keys = broadcast_if_small(
            self.requests.select(*EVENT_KEY).dropna().distinct(), self.size
        )
        target_events = materialise(events.join(keys, list(EVENT_KEY), "left_semi"))
        other_events = events.join(keys, list(EVENT_KEY), "left_anti")
        days = (
            self.requests.select(*DAY_KEY)
            .union(target_events.select(*DAY_KEY))
            .distinct()
        )
        same_day_events = null_safe_join(
            other_events, broadcast_if_small(days, 2 * self.size), DAY_KEY, "left_semi"
        )
        return target_events, longest_slots(same_day_events)


def _resolve_stateless_requests(
    requests: DataFrame, snapshot: _CalendarSnapshot
) -> DataFrame:
    """Resolve requests for ids that never exist, and reads and invalid updates of ids that always do."""
    verb = F.col("verb")
    sources = {
        "stored": snapshot.events,
        "deleted": requests.where(verb == "DELETE"),
        "free": snapshot.free,
    }
    flags = [F.bool_or(verb == source).alias(source) for source in sources]
    id_flags = _union_with_verb(sources).groupBy(*EVENT_KEY).agg(*flags)
    flagged_requests = null_safe_join(requests, id_flags, EVENT_KEY).fillna(
        False, [*sources]
    )

    outcome_if_exists = (
        F.when(verb == "GET", "found")
        .when(verb == "DELETE", None)
        .when(F.col("fault").isin("bad_type", "id_changed"), F.col("fault"))
        .when(F.col("sets_event_date") & F.col("event_date").isNull(), "bad_date")
    )
    outcome = (
        F.when(verb == "POST", None)
        .when(~F.col("stored") & ~F.col("free"), "not_found")
        .when(F.col("stored") & ~F.col("deleted"), outcome_if_exists)
    )
    return flagged_requests.withColumn("settled", F.coalesce("settled", outcome)).drop(
        *sources
    )


def _resolve_by_shard(
    requests: DataFrame,
    snapshot: _CalendarSnapshot,
    max_queue_length: int,
    wave_size: int,
    long_queue: int,
) -> DataFrame:
    """Return one decision per request. `max_queue_length` is the most requests for any calendar."""
    shards = (
        _find_independent_shards(requests, snapshot, long_queue)
        if max_queue_length > long_queue
        else None
    )
    if max_queue_length > wave_size:
        shard_sizes = _with_shard(requests, shards).groupBy(*_SHARD_KEY).count()
        max_queue_length = shard_sizes.agg(F.max("count")).first()[0] or 0
    if max_queue_length <= wave_size:
        return _resolve_requests(requests, snapshot, shards)
    return _resolve_in_batches(
        requests, snapshot, shards, math.ceil(max_queue_length / wave_size), wave_size
    )


def _node_id(name: str) -> Column:
    """Hash a calendar's event id or date to a graph node id. A collision only merges two shards."""
    return F.when(F.col(name).isNotNull(), F.xxhash64("calendar_id", F.lit(name), name))


def _find_independent_shards(
    requests: DataFrame, snapshot: _CalendarSnapshot, long_queue: int
) -> DataFrame:
    """Map each `node` to its shard (`lane`) for calendars with a long queue and no create requests.

    An event is in the same shard as its current day and every day a request would move it to.
    """
    is_splittable = (F.count("*") > long_queue) & ~F.bool_or(F.col("verb") == "POST")
    calendars = (
        requests.groupBy("calendar_id")
        .agg(is_splittable.alias("splits"))
        .where("splits")
    )
    event_days = requests.select(*EVENT_KEY, "event_date").union(
        snapshot.events.select(*EVENT_KEY, "event_date")
    )
    edges = null_safe_join(event_days, calendars, ["calendar_id"], "left_semi").select(
        _node_id("event_id").alias("event"), _node_id("event_date").alias("day")
    )
    nodes = (
        edges.select(F.explode(F.array("event", "day")).alias("node"))
        .dropna()
        .distinct()
    )
    shards = nodes.withColumn("lane", F.col("node"))
    return materialise(replace_with_roots(shards, connected_components(edges), "lane"))


def _with_shard(rows: DataFrame, shards: DataFrame | None) -> DataFrame:
    if shards is None:
        return rows.withColumn("lane", F.lit(0))
    with_node = rows.withColumn(
        "node", F.coalesce(_node_id("event_id"), _node_id("event_date"))
    )
    return null_safe_join(with_node, shards, ["node"]).fillna(0, ["lane"]).drop("node")


def _union_with_verb(tables: dict[str, DataFrame | None]) -> DataFrame:
    """Union the tables, setting each row's `verb` to the name of its source table."""
    combined, *remaining = (
        df.withColumn("verb", F.lit(name))
        for name, df in tables.items()
        if df is not None
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def _resolve_requests(
    requests: DataFrame, snapshot: _CalendarSnapshot, shards: DataFrame | None
) -> DataFrame:
    """Resolve the requests sequentially within each shard, using `snapshot` as the initial state."""
    snapshot_rows = _union_with_verb(
        {"EVENT": snapshot.events, "BUSY": snapshot.busy, "FREE": snapshot.free}
    )
    steps = _with_shard(
        requests.unionByName(snapshot_rows, allowMissingColumns=True), shards
    )
    # Snapshot rows have a null arrival time, so they sort before the requests.
    return (
        _encode_steps(steps)
        .repartition(*_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY, *REQUEST_ORDER)
        .select(*Step._fields)
        .mapInArrow(decide, from_arrow_schema(DECISION_SCHEMA))
        .withColumn("event_date", F.date_from_unix_date(F.col("day") + _MIN_EPOCH_DAY))
    )


def _resolve_in_batches(
    requests: DataFrame,
    snapshot: _CalendarSnapshot,
    shards: DataFrame | None,
    batch_count: int,
    wave_size: int,
) -> DataFrame:
    """Resolve batches of `wave_size` requests per shard against the snapshot plus earlier changes."""
    spark = requests.sparkSession
    scratch_path = new_scratch_path(spark, "replay")
    numbered = with_row_number(
        _with_shard(requests, shards), REQUEST_ORDER, _SHARD_KEY, name="wave"
    )
    batched = numbered.withColumn(
        "wave", integer_divide(F.col("wave") - 1, wave_size)
    ).drop("lane")
    batched.write.parquet(f"{scratch_path}/asked", partitionBy="wave")
    events = snapshot.events
    busy = materialise(snapshot.busy)
    free = snapshot.free
    for batch_index in range(batch_count):
        batch = _PendingRequests(
            spark.read.parquet(f"{scratch_path}/asked/wave={batch_index}")
        )
        slots = events.unionByName(busy, allowMissingColumns=True)
        unused_ids = _smallest_ids(free, wave_size) if batch.creations else None
        decisions = _resolve_requests(
            batch.requests,
            _CalendarSnapshot(*batch.surroundings(slots), unused_ids),
            shards,
        )
        decisions.write.parquet(f"{scratch_path}/decided/wave={batch_index}")

        accepted = spark.read.parquet(f"{scratch_path}/decided").where(
            F.col("outcome").isin(*ACCEPTED_OUTCOMES)
        )
        changes = last_per_key(accepted, EVENT_KEY, ["wave", "turn"])
        changes = changes.withColumn(DELETED_COLUMN, F.col("outcome") == "deleted")
        events = apply_changes(snapshot.events, changes)
        if free is not None:
            # Deleting an event adds its id to the free pool; any other change removes it.
            free = apply_changes(
                snapshot.free,
                changes.withColumn(DELETED_COLUMN, ~F.col(DELETED_COLUMN)),
            )
    return spark.read.parquet(f"{scratch_path}/decided")


def _smallest_ids(free: DataFrame, count: int) -> DataFrame:
    ranked = with_row_number(
        free.where(F.col("event_id") >= 0), ["event_id"], ["calendar_id"]
    )
    return ranked.where(F.col("row_no") <= count).drop("row_no")


def _encode_steps(steps: DataFrame) -> DataFrame:
    """Encode the sequencer's input as non-null integer columns, which Arrow transfers fastest."""

    def encode_column(name: str, value: Column) -> Column:
        return F.when(~F.col(f"sets_{name}"), UNCHANGED).otherwise(
            F.coalesce(value, F.lit(INVALID))
        )

    encoded_columns = {
        "day": encode_column("event_date", F.unix_date("event_date") - _MIN_EPOCH_DAY),
        "start_min": encode_column("start_min", F.col("start_min")),
        "end_min": encode_column("end_min", F.col("end_min")),
    }
    fill_values = {"request_id": 0, "event_id": 0, "sets_event_name": True}
    return steps.withColumns(encoded_columns).fillna(fill_values)


def _final_event_states(
    events: DataFrame, outcomes: DataFrame, request_count: int
) -> DataFrame:
    """Return the state of each changed event after its last accepted request.

    Each large column comes from the last accepted request that set it, or else the stored event.
    """
    arrival_order = F.struct(*REQUEST_ORDER)
    state = F.struct(
        *TRACKED_COLUMNS, (F.col("outcome") == "deleted").alias(DELETED_COLUMN)
    )
    accepted = outcomes.where(F.col("outcome").isin(*ACCEPTED_OUTCOMES))
    changes = accepted.groupBy(*EVENT_KEY).agg(
        F.max_by(state, arrival_order).alias("state"),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), arrival_order)).alias(name)
            for name in LARGE_COLUMNS
        ),
    )
    updated_keys = (
        accepted.where(F.col("outcome") == "updated").select(*EVENT_KEY).distinct()
    )
    stored_events = events.join(
        broadcast_if_small(updated_keys, request_count), list(EVENT_KEY), "left_semi"
    )
    stored_values = stored_events.select(
        *EVENT_KEY, *(F.struct(name).alias(f"stored_{name}") for name in LARGE_COLUMNS)
    )
    large_values = (
        F.coalesce(name, f"stored_{name}")[name].alias(name) for name in LARGE_COLUMNS
    )
    merged = changes.join(stored_values, list(EVENT_KEY), "left").select(
        *EVENT_KEY, "state.*", *large_values
    )
    return merged.select(*EVENT_COLUMNS, DELETED_COLUMN)
