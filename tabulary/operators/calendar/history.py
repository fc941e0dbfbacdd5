"""Point-in-time reads and listings, resolved against the calendar as of each request's arrival.

Writes are replayed once to produce every event version and its validity interval. All versions in
a calendar are ranked under each ordering in use, and the ranks form the leaves of an
order-statistic tree whose depth depends on that calendar's size. Each request descends from the
root using only the number of versions active under each child node at its arrival time. This
avoids a calendar snapshot per request and lets requests to the same calendar run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.geo import location_suburb
from tabulary.functions.links import neighbour_link
from tabulary.functions.numbers import integer_divide
from tabulary.operators.calendar import listing
from tabulary.operators.calendar.events import (
    WRITE_VERBS,
    EVENT_KEY,
    REQUEST_ORDER,
    SLOT_COLUMNS,
    deduplicate_requests,
    slot_reject_reason,
)
from tabulary.operators.calendar.replay import (
    ACCEPTED_OUTCOMES,
    LARGE_COLUMNS,
    TRACKED_COLUMNS,
    replay_requests,
)
from tabulary.operators.joins import null_safe_join
from tabulary.operators.ranking import running_totals_at, forward_fill, with_row_number
from tabulary.scratch import stage

FAN_OUT = 64

# Ordering for single-event reads, in which events without a valid slot aren't counted. Normalised
# listing orderings never repeat a field, so the repeated "+from" prevents a collision with them.
_TIMELINE_ORDERING = "+date,+from,+from,+id"
_RANKING_KEY = ("calendar_id", "ordering")
_READ_REQUEST_KEY = ("calendar_id", *REQUEST_ORDER)


def resolve_reads_as_of(
    events: DataFrame, requests: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Resolve each GET in a log against the state produced by all writes that arrived before it.

    Returns its `outcome`, the `event_ids` and `event_names` of the event or page, and links to a
    found event's neighbours or to a listing's next page. `fan_out` does not affect the results.
    """
    versions = stage(_build_event_versions(events, requests), "versions")
    listings = _with_version_total_as_of(
        listing.get_listing_requests(requests),
        versions,
        ["calendar_id"],
        F.lit(1),
        "stored_events",
    )
    listings = stage(listing.validate_listings(listings), "listings")
    pages = listing.get_requested_pages(listings)
    reads = deduplicate_requests(
        requests.where(F.col("event_id").isNotNull()), "GET"
    ).select(
        *_READ_REQUEST_KEY, "event_id", F.lit(_TIMELINE_ORDERING).alias("ordering")
    )

    ranked = _rank_versions(
        versions,
        pages.select(*_RANKING_KEY).union(reads.select(*_RANKING_KEY)).distinct(),
    )
    timeline = ranked.where(F.col("ordering") == _TIMELINE_ORDERING)
    requested_versions = null_safe_join(
        timeline, reads.select(*EVENT_KEY), EVENT_KEY, "left_semi"
    )
    # At most one version of an event is active at a time, so the sum is its position, or 0 if none.
    reads = stage(
        _with_version_total_as_of(
            reads, requested_versions, EVENT_KEY, F.col("position"), "own"
        ),
        "reads",
    )
    is_found = F.col("own") > 0
    valid_requests = pages.select(
        *_READ_REQUEST_KEY, "ordering", "skipped", "last"
    ).unionByName(reads.where(is_found).drop("event_id"), allowMissingColumns=True)

    offset_sign = F.coalesce(F.signum(F.col("position") - F.col("own")), F.lit(0))
    result_entry = F.when(
        offset_sign == 0, F.struct("position", "event_id", "event_name")
    )
    previous_id = F.max_by("event_id", F.when(offset_sign < 0, F.col("position")))
    next_id = F.min_by("event_id", F.when(offset_sign > 0, F.col("position")))
    is_on_timeline = F.min("counts") > 0
    results = (
        null_safe_join(
            _descend(valid_requests, ranked, fan_out),
            ranked,
            [*_RANKING_KEY, "position"],
            "inner",
        )
        .groupBy("request_id")
        .agg(
            F.sort_array(F.collect_list(result_entry)).alias("shown"),
            F.when(is_on_timeline, previous_id).alias("previous_id"),
            F.when(is_on_timeline, next_id).alias("next_id"),
        )
    )
    outcomes = listings.join(
        pages.select("request_id", "next_href"), "request_id", "left"
    )
    outcomes = outcomes.unionByName(
        reads.withColumn("outcome", F.when(is_found, "found").otherwise("not_found")),
        allowMissingColumns=True,
    )
    return outcomes.join(results, "request_id", "left").select(
        "request_id",
        "calendar_id",
        "outcome",
        F.coalesce("shown.event_id", F.array()).alias("event_ids"),
        F.coalesce("shown.event_name", F.array()).alias("event_names"),
        F.when(is_found, neighbour_link("previous_id")).alias("previous_href"),
        F.coalesce(F.when(is_found, neighbour_link("next_id")), "next_href").alias(
            "next_href"
        ),
    )


def _build_event_versions(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each event's version history, with validity bounded by requests `since` and `until`.

    `since` is null for the initial stored version, and `until` is null for the current version.
    """
    writes = requests.where(F.col("verb").isin(*WRITE_VERBS))
    changes = replay_requests(events, writes).outcomes.where(
        F.col("outcome").isin(*ACCEPTED_OUTCOMES)
    )
    states = events.withColumns(
        {name: F.struct(name) for name in LARGE_COLUMNS}
    ).unionByName(
        changes.select(
            *EVENT_KEY,
            *TRACKED_COLUMNS,
            *LARGE_COLUMNS,
            "outcome",
            F.struct(*REQUEST_ORDER).alias("since"),
        ),
        allowMissingColumns=True,
    )
    # Listings only expose the suburb, so avoid shuffling the rest of the location data.
    suburb = F.struct(location_suburb(F.col("locations.locations")).alias("suburb"))
    states = states.withColumn("suburb", F.when(F.col("locations").isNotNull(), suburb))
    text_columns = ("suburb", "description")
    states = states.select(
        *EVENT_KEY, *TRACKED_COLUMNS, *text_columns, "outcome", "since"
    )
    versions = forward_fill(
        states, ["since"], EVENT_KEY, text_columns, ahead=["since"]
    ).withColumns(
        {
            **{name: F.col(name)[name] for name in text_columns},
            "until": F.col("next_since"),
        }
    )
    non_deleted = versions.where(~F.col("outcome").eqNullSafe("deleted"))
    return non_deleted.select("calendar_id", *listing.FIELDS.values(), "since", "until")


def _rank_versions(versions: DataFrame, orderings: DataFrame) -> DataFrame:
    """Rank the versions within each calendar and ordering.

    `position` is the rank and `positions` the group size. `counts` is 0 for an invalid slot in the
    timeline ordering, and 1 otherwise.
    """
    keyed, order_by = listing.expand_by_ordering(versions, orderings)
    is_counted = (F.col("ordering") != _TIMELINE_ORDERING) | slot_reject_reason(
        *map(F.col, SLOT_COLUMNS)
    ).isNull()
    ranked = with_row_number(
        keyed.withColumn("counts", is_counted.cast("int")),
        [*order_by, "since"],
        _RANKING_KEY,
        name="position",
        size_name="positions",
        keep=[*_RANKING_KEY, "event_id", "event_name", "since", "until", "counts"],
    )
    return stage(ranked, "ranks")


def _version_deltas(
    versions: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Emit (`moment`, `step`) deltas: `amount` when a version starts and `-amount` when it ends."""
    deltas = F.array(
        F.struct(F.col("since").alias("moment"), amount.alias("step")),
        F.when(
            F.col("until").isNotNull(),
            F.struct(F.col("until").alias("moment"), (-amount).alias("step")),
        ),
    )
    return versions.select(*keys, F.inline(deltas)).where(F.col("step") != 0)


def _net_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the deltas by key and `moment`, dropping those that net to zero."""
    grouped = deltas.groupBy(*deltas.drop("step").columns)
    return grouped.agg(F.sum("step").alias("step")).where(F.col("step") != 0)


def _with_totals_as_of(
    requests: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[Column],
    output_column: str,
) -> DataFrame:
    """Add an array of running totals of `amounts` over earlier deltas matching each request's keys."""
    log = requests.withColumn("moment", F.struct(*REQUEST_ORDER))
    log = log.unionByName(deltas, allowMissingColumns=True)
    totals = running_totals_at(
        log, F.col("step").isNull(), amounts, ["moment"], keys, output_column
    )
    return totals.select(*requests.columns, output_column)


def _with_version_total_as_of(
    requests: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add the sum of `amount` over versions that match a request's keys and are active on arrival."""
    deltas = _net_deltas(_version_deltas(versions, keys, amount))
    totals = _with_totals_as_of(requests, deltas, keys, [F.col("step")], output_column)
    return totals.withColumn(output_column, F.col(output_column)[0])


def _descend(requests: DataFrame, ranked: DataFrame, fan_out: int) -> DataFrame:
    """Traverse the tree to find a page's positions, or a read's `own` and candidate neighbours.

    Each calendar enters the traversal at its own root level, so a large calendar adds no work for
    smaller ones.
    """
    version_count = F.col("positions")
    sizes = ranked.where(F.col("position") == 1).select(*_RANKING_KEY, version_count)
    spans = [1]
    max_version_count = sizes.agg(F.max(version_count)).first()[0] or 0
    while spans[0] * fan_out < max_version_count:
        spans.insert(0, spans[0] * fan_out)

    frontier = null_safe_join(requests, sizes, _RANKING_KEY, "inner").withColumns(
        {"node": F.lit(0).cast("long"), "before": F.lit(0).cast("long")}
    )
    for span in spans:
        frontier = stage(frontier, "frontier")
        has_level = (version_count > span) | F.lit(span == 1)
        children = _expand_frontier(
            frontier.where(has_level), ranked.where(has_level), span, fan_out
        )
        frontier = children.unionByName(frontier.where(~has_level))
    return frontier.select(
        "request_id", *_RANKING_KEY, "own", (F.col("node") + 1).alias("position")
    )


def _expand_frontier(
    frontier: DataFrame, ranked: DataFrame, span: int, fan_out: int
) -> DataFrame:
    """Replace each `node` with the children its request needs, each covering `span` positions.

    A listing keeps the children that overlap its page. A read keeps the child containing its event
    and the nearest child on each side with an active version. Only one row per node is shuffled,
    and the counts for all its children are computed together.
    """
    node = F.col("node")
    child = F.col("child")
    level_index = integer_divide(F.col("position") - 1, span)
    keys = [*_RANKING_KEY, "node"]
    node_versions = ranked.withColumns(
        {"node": integer_divide(level_index, fan_out), "child": level_index % fan_out}
    )
    deltas = _version_deltas(node_versions, [*keys, "child"], F.col("counts"))
    if span > 1:
        deltas = _net_deltas(deltas)
    amounts = [F.expr(f"IF(child < {bound}, step, 0)") for bound in range(fan_out + 1)]
    with_counts = _with_totals_as_of(frontier, deltas, keys, amounts, "alive")

    def count_active_before(child_index: Column) -> Column:
        return F.col("alive")[
            F.least(F.greatest(child_index, F.lit(0)), F.lit(fan_out)).cast("int")
        ]

    start = count_active_before(child)
    end = count_active_before(child + 1)
    offset = F.col("before")
    target = integer_divide(F.col("own") - 1, span) - fan_out * node
    is_nearest = target.isNotNull() & (
        (end == count_active_before(target))
        | (start == count_active_before(target + 1))
    )
    is_on_page = (offset + start < F.col("last")) & (offset + end > F.col("skipped"))
    return (
        with_counts.withColumn(
            "child", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1)))
        )
        .where((child == target) | ((end > start) & (is_on_page | is_nearest)))
        .withColumns({"node": fan_out * node + child, "before": offset + start})
        .select(*frontier.columns)
    )
