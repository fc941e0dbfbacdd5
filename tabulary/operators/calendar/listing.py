"""Calendar listings with sorting, pagination and field projection."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import array_literal
from tabulary.functions.dates import format_time_of_day, format_date
from tabulary.functions.documents import to_nested_struct
from tabulary.functions.geo import location_suburb
from tabulary.functions.links import next_page_link, page_link
from tabulary.functions.numbers import integer_divide
from tabulary.operators.calendar.events import (
    EVENT_KEY,
    deduplicate_requests,
    with_event_count,
)
from tabulary.operators.joins import null_safe_join, broadcast_if_small
from tabulary.operators.ranking import explode_range, with_row_number
from tabulary.operators.sorting import validate_page_size
from tabulary.scratch import materialise

# API fields that clients can sort by and select, mapped to their column names.
FIELDS = {
    "id": "event_id",
    "name": "event_name",
    "date": "event_date",
    "from": "start_min",
    "to": "end_min",
    "location": "suburb",
    "description": "description",
}
# Listing arguments and their defaults, in the order they appear in page links.
DEFAULT_ARGUMENTS = {
    "sort_order": "+id",
    "page": 1,
    "page_size": 10,
    "field_list": "id,name",
}
# Spark pushes a rank limit down into each task if the limit is a constant of at most 1,000.
PRUNED_DEPTHS = (100, 1_000)


def select_listing_fields(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Project parsed events to the listing columns, plus any `extra_columns`."""
    with_suburb = events.withColumn("suburb", location_suburb("locations"))
    return with_suburb.select("calendar_id", *FIELDS.values(), *extra_columns)


def _page_count(event_count: Column, page_size: Column | int) -> Column:
    return integer_divide(event_count + page_size - 1, page_size)


def get_listing_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated listing requests, with defaults applied to missing arguments."""
    return deduplicate_requests(
        requests.where(F.col("event_id").isNull()), "GET"
    ).select(
        "request_id",
        "calendar_id",
        "received_at",
        *(
            F.coalesce(f"list_args.{name}", F.lit(default)).alias(name)
            for name, default in DEFAULT_ARGUMENTS.items()
        ),
    )


def validate_list_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Run `validate_listings` on a log's listing requests, using the stored event counts."""
    return validate_listings(with_event_count(get_listing_requests(requests), events))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add `max_page`, `outcome` and `self_href` to listings that have a `stored_events` column.

    The outcome is the first of bad_size, bad_page, bad_filter and bad_order that applies, or ok.
    """

    def all_items_allowed(column_name: str, allowed: list[str]) -> Column:
        return F.forall(F.split(column_name, ","), lambda item: item.isin(allowed))

    page_size = F.col("page_size")
    outcome = (
        F.when(page_size < 1, "bad_size")
        .when(~F.col("page").between(1, F.col("max_page")), "bad_page")
        .when(~all_items_allowed("field_list", list(FIELDS)), "bad_filter")
        .when(
            ~all_items_allowed(
                "sort_order", [sign + f for f in FIELDS for sign in "+-"]
            ),
            "bad_order",
        )
        .otherwise("ok")
    )
    max_page = F.when(page_size >= 1, _page_count(F.col("stored_events"), page_size))
    return (
        listings.withColumn("max_page", max_page)
        .withColumn("outcome", outcome)
        .withColumn(
            "self_href", F.when(F.col("outcome") == "ok", page_link(*DEFAULT_ARGUMENTS))
        )
    )


def get_requested_pages(validated_listings: DataFrame) -> DataFrame:
    """Return valid listings with their `ordering`, page bounds (`skipped`, `last`) and next link."""
    offset = (F.col("page").cast("bigint") - 1) * F.col("page_size")
    return validated_listings.where(F.col("outcome") == "ok").withColumns(
        {
            "ordering": _normalize_sort_order(F.col("sort_order")),
            "skipped": offset,
            "last": F.least(offset + F.col("page_size"), "stored_events"),
            "next_href": next_page_link(*DEFAULT_ARGUMENTS, "max_page"),
        }
    )


def _normalize_sort_order(sort_order: Column) -> Column:
    """Deduplicate a valid sort order's fields and end it at the id, appending `+id` if absent."""
    items = F.array_append(F.split(sort_order, ","), "+id")
    fields = F.transform(items, lambda item: F.substr(item, F.lit(2)))

    def affects_order(item: Column, index: Column) -> Column:
        is_first_occurrence = (
            F.array_position(fields, F.substr(item, F.lit(2))) == index + 1
        )
        return is_first_occurrence & (index < F.array_position(fields, "id"))

    return F.array_join(F.filter(items, affects_order), ",")


def expand_by_ordering(
    events: DataFrame, orderings: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return one row per event and `ordering` of its calendar, and sort expressions shared by all.

    The n-th item of an ordering populates either the n-th ascending or the n-th descending sort key
    with an order-preserving string encoding of the field, and leaves the other key null.
    """
    items = F.split("ordering", ",")
    ordering_count, max_items = orderings.agg(
        F.count("*"), F.max(F.size(items))
    ).first()
    sort_values = {
        field: F.col(name).cast("string")
        for field, name in FIELDS.items()
        if field != "id"
    }
    sort_values |= {
        field: F.lpad(sort_values[field], 4, "0") for field in ("from", "to")
    }

    field_indices, order_by = {}, []
    for index in range((max_items or 1) - 1):
        for sign, direction in (("+", F.asc_nulls_last), ("-", F.desc_nulls_last)):
            key = f"key_{len(order_by)}"
            signed_fields = array_literal(
                (sign + field for field in sort_values), "string"
            )
            field_indices[key] = F.nullifzero(
                F.array_position(signed_fields, F.get(items, index))
            )
            order_by.append(direction(key))
    sort_keys = {
        key: F.elt(F.col(key).cast("int"), *sort_values.values())
        for key in field_indices
    }
    is_id_descending = F.col("ordering").endswith("-id")
    sort_keys["last_key"] = F.when(
        is_id_descending, F.bitwise_not("event_id")
    ).otherwise(F.col("event_id"))

    sort_specs = broadcast_if_small(
        orderings.withColumns(field_indices), ordering_count
    )
    keyed = null_safe_join(events, sort_specs, ["calendar_id"], "inner").withColumns(
        sort_keys
    )
    return keyed, [*order_by, F.col("last_key")]


def rank_top_events(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute event `position` per calendar and ordering, far enough to cover the requested pages.

    Most clients request early pages. For those orderings Spark keeps only the top N events in each
    task before the shuffle; only deep pagination requires a full sort of the calendar.
    """
    partition_by = ["calendar_id", "ordering"]
    depth = F.col("depth")
    orderings = pages.groupBy(*partition_by).agg(F.max("last").alias("depth"))
    keyed, order_by = expand_by_ordering(events, orderings)
    position = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    tier = F.coalesce(
        *(F.when(depth <= limit, limit) for limit in PRUNED_DEPTHS), F.lit(0)
    )
    output_columns = [*EVENT_KEY, "ordering"]

    def rank_tier(limit: int) -> DataFrame:
        tier_events = keyed.where(tier == limit)
        if not limit:
            return with_row_number(
                tier_events,
                order_by,
                partition_by,
                name="position",
                keep=output_columns,
            )
        return tier_events.select(*output_columns, position.alias("position")).where(
            F.col("position") <= limit
        )

    active_tiers = orderings.agg(F.collect_set(tier)).first()[0] or PRUNED_DEPTHS[:1]
    return reduce(DataFrame.unionByName, map(rank_tier, active_tiers))


def list_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per event on the page of each valid listing request, numbered by `row_no`.

    Unrequested fields are null. A calendar is ranked once per distinct ordering, however many
    requests use it; each request then looks up only the positions on its page.
    """
    listings = materialise(
        get_requested_pages(validate_list_requests(requests, events))
    )
    projected_events = select_listing_fields(events)
    ranked = rank_top_events(projected_events, listings)
    offset = F.col("skipped")
    requested_positions = explode_range(listings, offset + 1, F.col("last"), "position")
    page_rows = null_safe_join(
        requested_positions, ranked, ["calendar_id", "ordering", "position"], "inner"
    )
    requested_fields = F.split("field_list", ",")
    return null_safe_join(page_rows, projected_events, EVENT_KEY, "inner").select(
        "request_id",
        "page",
        "page_size",
        (F.col("position") - offset).cast("int").alias("row_no"),
        *(
            F.when(F.array_contains(requested_fields, field), F.col(name)).alias(name)
            for field, name in FIELDS.items()
        ),
        "self_href",
        "next_href",
    )


def build_page_documents(page_rows: DataFrame) -> DataFrame:
    """Aggregate the rows from `list_events` into one nested page `document` per request."""
    formatted_fields = {
        "date": format_date("event_date"),
        "from": format_time_of_day("start_min"),
        "to": format_time_of_day("end_min"),
    }
    entry = F.struct(
        "row_no", to_nested_struct(FIELDS | formatted_fields).alias("event")
    )
    pages = page_rows.groupBy(
        "request_id", "page", "page_size", "self_href", "next_href"
    ).agg(F.sort_array(F.collect_list(entry))["event"].alias("events"))
    layout = {
        "page": "page",
        "page-size": "page_size",
        "events": "events",
        "_links": {"self": {"href": "self_href"}, "next": {"href": "next_href"}},
    }
    return pages.select("request_id", to_nested_struct(layout).alias("document"))


def paginate_calendars(events: DataFrame, page_size: int = 10) -> DataFrame:
    """Return every page of each calendar's default listing, with its event ids and links."""
    validate_page_size(page_size)
    numbered = with_row_number(
        events.select(*EVENT_KEY),
        ["event_id"],
        ["calendar_id"],
        size_name="stored_events",
    )
    pages = numbered.groupBy(
        "calendar_id",
        _page_count(F.col("row_no"), page_size).alias("page_no"),
        _page_count(F.col("stored_events"), page_size).alias("max_page"),
    ).agg(F.sort_array(F.collect_list("event_id")).alias("event_ids"))
    arguments = DEFAULT_ARGUMENTS | {"page": F.col("page_no"), "page_size": page_size}
    link_args = [F.lit(value) for value in arguments.values()]
    return pages.withColumns(
        {
            "self_href": page_link(*link_args),
            "next_href": next_page_link(*link_args, "max_page"),
        }
    )
