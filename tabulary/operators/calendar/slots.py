"""Overlap detection for time slots.

A day has 1,439 possible start times and about a million possible slots. Events are first reduced
to the distinct start times or slots of their day, so the per-day arrays have a bounded size
regardless of how many events fall on that day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.dates import LAST_MINUTE_OF_DAY
from tabulary.functions.numbers import integer_divide
from tabulary.operators.aggregates import first_per_key
from tabulary.operators.calendar.events import DAY_KEY, EVENT_KEY, filter_scheduled
from tabulary.operators.joins import null_safe_join, salt_skewed_keys

TIME_COLUMNS = ("start_min", "end_min")
CELL_MINUTES = 30
EVENTS_PER_TILE = 2_000
_TREE_LEVELS = LAST_MINUTE_OF_DAY.bit_length()


def overlaps(left: Column, right: Column) -> Column:
    """Return whether two structs with `start_min` and `end_min` overlap by at least a minute."""
    return (left["start_min"] < right["end_min"]) & (
        right["start_min"] < left["end_min"]
    )


def longest_slots(events: DataFrame) -> DataFrame:
    """Return the longest slot per day and start time. These cover the same minutes as all events."""
    return (
        filter_scheduled(events)
        .groupBy(*DAY_KEY, "start_min")
        .agg(F.max("end_min").alias("end_min"))
    )


def free_slots(events: DataFrame) -> DataFrame:
    """Return the maximal free intervals for each day that has at least one event."""
    day_window = Window.partitionBy(*DAY_KEY).orderBy("start_min")
    prev_max_end = F.max("end_min").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last = F.lead("start_min").over(day_window).isNull()
    boundaries = longest_slots(events).withColumns(
        {
            "free_from": F.coalesce(prev_max_end, F.lit(0)),
            "evening_from": F.when(is_last, F.greatest(prev_max_end, "end_min")),
        }
    )

    def make_slot(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start_min"), end.alias("end_min"))

    preceding_gap = make_slot(F.col("free_from"), F.col("start_min"))
    trailing_gap = make_slot(F.col("evening_from"), F.lit(LAST_MINUTE_OF_DAY))
    return boundaries.select(
        *DAY_KEY, F.inline(F.array(preceding_gap, trailing_gap))
    ).where("start_min < end_min")


def _filter_to_candidate_days(candidates: DataFrame, events: DataFrame) -> DataFrame:
    return null_safe_join(
        events, candidates.select(*DAY_KEY).distinct(), DAY_KEY, "left_semi"
    )


def _explode_to_segment_tree(
    slots: DataFrame, start_role: str, range_role: str
) -> DataFrame:
    """Explode each slot into (`role`, `node`) rows of a segment tree over the day's minutes.

    The start minute maps to its leaf and that leaf's ancestors. The remaining minutes map to the
    minimal set of nodes covering their range. A minute lies in such a range if and only if the two
    share a node, and they never share more than one.
    """
    level = F.col("level")

    def get_ancestor(minute: Column) -> Column:
        return F.call_function("shiftright", minute + (1 << _TREE_LEVELS), level)

    def make_entry(role: str, node: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), node.alias("node"))

    start = get_ancestor(F.col("start_min"))
    end = get_ancestor(F.col("end_min"))
    has_nodes_between = start + 1 < end
    entries = F.array(
        make_entry(start_role, start),
        make_entry(range_role, F.when(has_nodes_between & (start % 2 == 0), start + 1)),
        make_entry(range_role, F.when(has_nodes_between & (end % 2 == 1), end - 1)),
        make_entry("together", F.when(level == 0, start)),
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(_TREE_LEVELS - 1)))
    nodes = slots.withColumn("level", levels).select(*slots.columns, F.inline(entries))
    return nodes.where(F.col("node").isNotNull())


def interval_overlap(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Add `has_conflict`, `conflict_count` and `first_conflict_id` to each candidate slot.

    An event conflicts if it starts at the same time as the candidate, starts during it, or starts
    earlier and is still running when the candidate starts. Events are pre-aggregated per segment
    tree node, and each candidate sums about twenty nodes. This avoids a pairwise join of candidates
    and events, and distributes a skewed day across all tasks.
    """
    candidate_slots = candidates.select(*DAY_KEY, *TIME_COLUMNS).distinct()
    booked = _filter_to_candidate_days(
        candidates, filter_scheduled(events).select(*DAY_KEY, *TIME_COLUMNS, "event_id")
    )
    node_key = [*DAY_KEY, "role", "node"]
    counts = _explode_to_segment_tree(booked, "later", "earlier").groupBy(*node_key)
    counts = counts.agg(
        F.count("*").alias("events"), F.min("event_id").alias("first_id")
    )
    conflicts = (
        null_safe_join(
            _explode_to_segment_tree(candidate_slots, "earlier", "later"),
            counts,
            node_key,
        )
        .groupBy(*DAY_KEY, *TIME_COLUMNS)
        .agg(
            (F.count("events") > 0).alias("has_conflict"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("conflict_count"),
            F.min("first_id").alias("first_conflict_id"),
        )
    )
    return null_safe_join(candidates, conflicts, [*DAY_KEY, *TIME_COLUMNS])


def double_bookings(events: DataFrame, tile_events: int = EVENTS_PER_TILE) -> DataFrame:
    """Return each pair of overlapping events once, with the overlap in minutes.

    Two events overlap when one starts during the other. Each event is therefore joined only to
    events that start in a half-hour bucket it spans, which keeps the work proportional to the
    output. Skewed buckets are salted across many tasks.
    """
    slots = filter_scheduled(events).select(*EVENT_KEY, "event_date", *TIME_COLUMNS)
    event = F.struct("start_min", "event_id", "end_min")
    start_bucket = integer_divide("start_min", CELL_MINUTES)
    buckets = F.sequence(
        start_bucket, integer_divide(F.col("end_min") - 1, CELL_MINUTES)
    )
    join_keys = [*DAY_KEY, "cell"]
    running, starting = salt_skewed_keys(
        slots.select(*DAY_KEY, F.explode(buckets).alias("cell"), event.alias("early")),
        slots.select(*DAY_KEY, start_bucket.alias("cell"), event.alias("late")),
        join_keys,
        tile_events,
        tile_events,
    )
    early, late = F.col("early"), F.col("late")
    ids = early["event_id"], late["event_id"]
    overlap_minutes = F.least(early["end_min"], late["end_min"]) - late["start_min"]
    # Force a sort-merge join: a broadcast would leave all salted groups in the scan tasks.
    return (
        running.join(starting.hint("merge"), [*join_keys, "shard", "lane"])
        .where((early < late) & (late["start_min"] < early["end_min"]))
        .select(
            "calendar_id",
            F.least(*ids).alias("event_id"),
            F.greatest(*ids).alias("other_event_id"),
            "event_date",
            overlap_minutes.alias("overlap_minutes"),
        )
    )


def admit_in_order(
    candidates: DataFrame, order_by: Sequence[str], booked: DataFrame | None = None
) -> DataFrame:
    """Greedily admit candidates sorted by `order_by`, returning an `admitted` array per day.

    A candidate is admitted unless it overlaps a `booked` event or a previously admitted candidate;
    rejected candidates block nothing. Each day's `queue` is deduplicated to the first candidate per
    slot, as only that one can be admitted. Elements hold the `order_by` columns, `start_min` and
    `end_min`.
    """
    deduplicated = first_per_key(
        candidates.select(*DAY_KEY, *TIME_COLUMNS, *order_by),
        [*DAY_KEY, *TIME_COLUMNS],
        order_by,
    )
    days = deduplicated.groupBy(*DAY_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*order_by, *TIME_COLUMNS))).alias("queue")
    )

    def is_blocked(slot: Column, occupied_slots: Column) -> Column:
        return F.exists(occupied_slots, lambda other: overlaps(slot, other)).eqNullSafe(
            True
        )

    def admit_if_free(admitted: Column, slot: Column) -> Column:
        extended = F.array_append(admitted, slot)
        return F.when(is_blocked(slot, admitted), admitted).otherwise(extended)

    queue = F.col("queue")
    if booked is not None:
        busy = longest_slots(_filter_to_candidate_days(candidates, booked)).groupBy(
            *DAY_KEY
        )
        days = null_safe_join(
            days,
            busy.agg(F.collect_list(F.struct(*TIME_COLUMNS)).alias("busy")),
            DAY_KEY,
        )
        queue = F.filter(queue, lambda slot: ~is_blocked(slot, F.col("busy")))
    empty_array = F.slice("queue", 1, 0)
    return days.select(
        *DAY_KEY,
        "queue",
        F.aggregate(queue, empty_array, admit_if_free).alias("admitted"),
    )


def repair_calendar(events: DataFrame) -> DataFrame:
    """Resolve overlaps between scheduled events in id order, adding `kept` and `blocked_by`."""
    events = filter_scheduled(events)

    def with_first_overlap_id(slot: Column) -> Column:
        overlapping = F.filter("admitted", lambda other: overlaps(other, slot))
        return slot.withField("event_id", F.get(overlapping, 0)["event_id"])

    slots = (
        admit_in_order(events, ["event_id"])
        .select(*DAY_KEY, F.inline(F.transform("queue", with_first_overlap_id)))
        .withColumnRenamed("event_id", "first_id")
    )
    # Kept events don't overlap each other, so a kept event's first overlap is always itself.
    first_id = F.col("first_id")
    event_id = F.col("event_id")
    return (
        null_safe_join(events, slots, [*DAY_KEY, *TIME_COLUMNS], "inner")
        .withColumns(
            {"kept": first_id == event_id, "blocked_by": F.nullif(first_id, event_id)}
        )
        .drop("first_id")
    )
